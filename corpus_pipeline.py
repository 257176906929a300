"""A training corpus from raw documents, stage by stage.

Each stage is written and read back before the next one begins. A run that is
given a work folder leaves its stages there, and a later run with the same folder
goes on after the last finished one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.line_dedup import dedup_lines
from cardveil.llm.mixing import TARGETS, label_domains, mix
from cardveil.llm.near_dedup import near_duplicates
from cardveil.llm.piece_encoding import encode
from cardveil.llm.quality import score_quality
from cardveil.session import new_run_dir
from cardveil.sources.files import path_exists

# The quality classifier leaves no poor documents to mix; the other domains keep their proportions.
KEPT_TARGETS = {domain: share for domain, share in TARGETS.items() if domain != "poor"}


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return score_quality(docs).filter("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that other documents repeat; ``n_chars`` follows the text."""
    cut = dedup_lines(docs).select("row.*")
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; those without an id stay."""
    copies = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the domains reach their shares of tokens."""
    mixed = mix(docs, label_domains(table(spark, sf_dir, "labels")), KEPT_TARGETS).filter("copies > 0")
    # Numbers are exploded and not rows, as a rate has no upper bound.
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the source bytes of each token."""
    encoded = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("row.doc_id", "row.source", "row.lang", "ids", "starts", "ends")


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("mixing", mix_to_targets),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """All stages applied to the documents in ``sf_dir``.

    ``work_dir`` holds the finished stages of a run over these documents, which
    are not done again; without it, the run takes a new folder.
    """
    work_dir = work_dir or new_run_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES[:-1], 1):
        path = f"{work_dir}/{number}-{name.replace(' ', '-')}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
