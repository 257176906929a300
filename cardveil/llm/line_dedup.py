"""Removal of lines that repeat across documents, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import ASCII_SPACE, lower_ascii, saved

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Positions of the lines to drop: ``doc_id, text_hash, dropped`` (array of 0-based positions).

    A line's key is the line without surrounding ASCII white space and with A-Z
    lower-cased. A key of at least ``min_chars`` characters that occurs in at
    least ``min_documents`` documents loses its lines in all documents but the
    one with the largest id. Rows without an id count as one document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)))
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode_outer(keys).alias("position", "key"))
    lines = lines.filter(F.length("key") >= min_chars).withColumn("key", F.unhex(F.md5("key")))
    lines = saved(lines, "line-keys")
    common = (
        lines.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("owner"))
        .filter(F.col("documents") >= min_documents)
    )
    # Joined from files, a line that fills many rows can be split over tasks.
    common = saved(common, "common-lines")
    return (
        lines.join(common, "key")
        .filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
    )


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``row`` (the input row with its text rebuilt), ``n_lines`` and ``n_dropped`` for every input row.

    ``docs`` needs ``doc_id`` and ``text``; all its columns come back inside
    ``row``, whatever their names. A null text is one empty line. Lines that
    stay keep their order and their exact characters.
    """
    drops = repeated_lines(docs, min_chars, min_documents)
    drops = drops.select(F.col("doc_id").alias("drop_id"), F.col("text_hash").alias("drop_hash"), "dropped")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("whole"))
    joined = rows.join(
        drops,
        F.col("row.doc_id").eqNullSafe(F.col("drop_id")) & (F.xxhash64("whole") == F.col("drop_hash")),
        "left",
    ).select("row", "whole", "dropped", F.split("whole", "\n").alias("lines"))
    n_lines = F.size("lines")
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("dropped"))
    rebuilt = F.array_join(F.transform(stay, lambda i: F.col("lines")[i]), "\n")
    return joined.select(
        F.col("row").withField("text", F.when(F.col("dropped").isNull(), F.col("whole")).otherwise(rebuilt)).alias("row"),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document, with a digest of the text that stays."""
    return dedup_lines(table(spark, folder, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("row.text"), 256).alias("kept_sha256")
    )


# The same result in DuckDB, by windows over all lines.
_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
REPEATED_LINES_SQL = f"""
WITH lines AS (
  SELECT doc_id, unnest(l) AS line, generate_subscripts(l, 1) AS position
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)),
keyed AS (
  SELECT *, translate(trim(line, {_SPACE}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
common AS (
  SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= {MIN_CHARS}
  GROUP BY key HAVING count(DISTINCT doc_id) >= {MIN_DOCUMENTS}),
marked AS (
  SELECT k.*, c.key IS NOT NULL AND k.doc_id <> c.owner AS dropped FROM keyed k LEFT JOIN common c USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
