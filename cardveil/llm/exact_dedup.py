"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of one row per distinct text, bucketed and sorted
by digest. A delivery of documents is reduced to its distinct digests, the
digests already stored are removed by a sort-merge anti-join that does not move
the index, and the rest are appended. Running a delivery again changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import lower_ascii, saved
from cardveil.session import new_run_dir


def open_index(spark: SparkSession, location: str, buckets: int | None = None) -> str:
    """The name of the digest index stored at ``location``, created if it is new.

    ``buckets`` must stay the same for one location; it defaults to the
    session's number of shuffle partitions, so that a bucket is what one task
    handles comfortably.
    """
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {count} BUCKETS LOCATION '{location}'"
    )
    return name


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) whether its text is new.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal
    when they are identical after A-Z are lower-cased; a null text counts as
    empty. A text that the index already holds keeps its stored document; of
    new equal texts the largest id stays. ``group_size`` counts the rows of
    this delivery. Rows repeated under one id share that id's decision, a group
    without any id keeps none of its rows out, and other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = saved(docs.select("doc_id", F.sha2(lower_ascii(text), 256).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    fresh.select("digest", "keep_id").write.insertInto(index)
    stored = spark.table(index).hint("merge")
    # Written out so that the last join shuffles both sides and a hot digest can be split.
    resolved = saved(groups.drop("keep_id").join(stored, "digest"), "digest-groups")
    return digests.join(resolved, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, decided through a new index."""
    index = open_index(spark, new_run_dir(spark, "digest-index"))
    return deduplicate(table(spark, folder, "documents"), index)


# The same decisions in DuckDB: copies by lower-cased text, the largest id stays.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
      'abcdefghijklmnopqrstuvwxyz') AS t FROM documents)
WINDOW w AS (PARTITION BY t)
"""
