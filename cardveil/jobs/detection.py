"""Jobs that find card numbers: candidates, Luhn, keys, segments and text scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.functions.cards import (
    card_candidates,
    card_key,
    is_valid_candidate,
    luhn_valid,
    rebuild_text,
    segment_text,
)
from cardveil.functions.sql import register_sql_functions
from cardveil.jobs.common import NOTE_TEXT_COLUMNS, duckdb_candidates, duckdb_card_key, duckdb_luhn, table
from cardveil.operators.leaks import candidates_in, scan_text, unpivot_cells, valid_candidates
from cardveil.operators.tokenize import apply_text_tokens, lookup_stored, text_column_keys


def _note_cells(spark: SparkSession, folder: str) -> DataFrame:
    notes = table(spark, folder, "contract_notes")
    return unpivot_cells(notes, ["delivery", "kyf"], list(NOTE_TEXT_COLUMNS))


def card_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every card-shaped substring of the note text columns, valid or not, with its ordinal."""
    c = candidates_in(_note_cells(spark, folder))
    return c.select("delivery", "kyf", "column_name", "ordinal", "candidate", "digits")


def filter_valid_cards_job(spark: SparkSession, folder: str, min_len: int = 14, max_len: int = 18) -> DataFrame:
    """Candidates of the note text columns that are Luhn-valid and within the digit-length range."""
    v = valid_candidates(_note_cells(spark, folder), min_len=min_len, max_len=max_len)
    return v.select("delivery", "kyf", "column_name", "candidate", "card_key")


def luhn_valid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct card cell value and whether it passes Luhn."""
    auths = table(spark, folder, "card_auths")
    values = auths.where(F.col("cno").isNotNull()).select(F.col("cno").alias("value")).distinct()
    return values.select("value", luhn_valid(F.col("value")).alias("valid"))


def card_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct card cell value (both card columns) with its 16-digit key."""
    auths = table(spark, folder, "card_auths")
    values = (
        auths.select(F.col("cno").alias("value"))
        .unionByName(auths.select(F.col("custno").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", card_key(F.col("value")).alias("card_key"))


def segment_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each note's first text column as ordered (gap, candidate) segments."""
    notes = table(spark, folder, "contract_notes")
    return notes.select(
        "delivery", "kyf", F.col("nni_clm_1").alias("text"), segment_text(F.col("nni_clm_1")).alias("segments")
    )


def number_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per segment of each non-null text cell, numbered from 1 in reading order."""
    notes = table(spark, folder, "contract_notes").where(F.col("nni_clm_1").isNotNull())
    exploded = notes.select("delivery", "kyf", F.posexplode(segment_text(F.col("nni_clm_1"))).alias("pos", "seg"))
    return exploded.select(
        "delivery",
        "kyf",
        (F.col("pos") + 1).cast("int").alias("segment_no"),
        F.col("seg.gap").alias("gap"),
        F.col("seg.candidate").alias("candidate"),
    )


def reassemble_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each text cell from its segments, and a rewrite with stored tokens, proving the round trip."""
    notes = table(spark, folder, "contract_notes").where(F.col("nni_clm_1").isNotNull())
    token_map = table(spark, folder, "token_map")
    keys = text_column_keys(notes, ["nni_clm_1"])
    stored = lookup_stored(keys, token_map).where(F.col("token").isNotNull()).checkpoint()
    base = notes.select("delivery", "kyf", F.col("nni_clm_1").alias("text"), F.col("nni_clm_1").alias("rewritten"))
    rewritten = apply_text_tokens(base, ["rewritten"], stored)
    original = rebuild_text(segment_text(F.col("text")))
    return rewritten.select(
        "delivery", "kyf", original.alias("original"), "rewritten", (original == F.col("text")).alias("round_trip")
    )


def luhn_sql_function_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register ``luhn_checksum`` for SQL and count valid and other card cells per delivery with it."""
    register_sql_functions(spark)
    auths = table(spark, folder, "card_auths")
    passes = F.expr("luhn_checksum(cno)")
    return auths.groupBy("delivery").agg(
        F.count_if(passes).alias("valid_cards"), F.count_if(~passes).alias("other_cards")
    )


def scan_documents_for_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Luhn-valid card numbers in prose documents, masked, with their ordinal and digit count."""
    docs = table(spark, folder, "documents")
    return scan_text(docs, ["doc_id"], "text")


def scan_pages_for_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Luhn-valid card numbers in raw page markup (tags included), masked."""
    pages = table(spark, folder, "pages")
    return scan_text(pages, ["page_id"], "html").drop("length")


def scan_conversations_for_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per conversation and role: valid card numbers found and turns containing any.

    Counted inside each row with a higher-order filter, so the only shuffle is
    the final partial+final aggregation.
    """
    conv = table(spark, folder, "conversations")
    empty = F.array().cast("array<string>")
    per_turn = F.size(F.filter(F.coalesce(card_candidates(F.col("text")), empty), lambda c: is_valid_candidate(c)))
    counted = conv.select("conv_id", "role", per_turn.alias("n"))
    agg = counted.groupBy("conv_id", "role").agg(
        F.sum("n").cast("bigint").alias("findings"), F.count_if(F.col("n") > 0).alias("turns")
    )
    return agg.where(F.col("findings") > 0)


# Reference SQL (DuckDB, tables as views by name) for the per-value card checks.
CARD_VALUE_LUHN_SQL = f"""
SELECT DISTINCT cno AS value, {duckdb_luhn('cno')} AS valid FROM card_auths WHERE cno IS NOT NULL
"""

CARD_VALUE_KEY_SQL = f"""
SELECT DISTINCT v AS value, {duckdb_card_key('v')} AS card_key
FROM (SELECT cno AS v FROM card_auths UNION ALL SELECT custno FROM card_auths) WHERE v IS NOT NULL
"""

VALID_CARDS_PER_DELIVERY_SQL = f"""
SELECT delivery, count(*) FILTER (WHERE {duckdb_luhn('cno')}) AS valid_cards,
       count(*) FILTER (WHERE NOT {duckdb_luhn('cno')}) AS other_cards
FROM card_auths GROUP BY delivery
"""

_NOTE_CELLS = (
    "(SELECT delivery, kyf, 'key_clm' AS column_name, key_clm AS value FROM contract_notes "
    "UNION ALL SELECT delivery, kyf, 'nni_clm_1', nni_clm_1 FROM contract_notes "
    "UNION ALL SELECT delivery, kyf, 'nni_clm_2', nni_clm_2 FROM contract_notes "
    "UNION ALL SELECT delivery, kyf, 'nni_clm_3', nni_clm_3 FROM contract_notes)"
)

NOTE_CANDIDATES_SQL = f"""
SELECT delivery, kyf, column_name, ordinal, candidate, digits
FROM ({duckdb_candidates(_NOTE_CELLS, 'delivery, kyf, column_name', 'value')})
"""

NOTE_VALID_CANDIDATES_SQL = f"""
SELECT delivery, kyf, column_name, candidate, {duckdb_card_key('digits')} AS card_key
FROM ({duckdb_candidates(_NOTE_CELLS, 'delivery, kyf, column_name', 'value')})
WHERE length(digits) BETWEEN 14 AND 18 AND {duckdb_luhn(duckdb_card_key('digits'))}
"""

DOCUMENT_CARD_FINDINGS_SQL = f"""
SELECT doc_id, ordinal, repeat('*', length(digits) - 4) || right(digits, 4) AS masked,
       CAST(length(digits) AS INTEGER) AS length
FROM ({duckdb_candidates('documents', 'doc_id', 'text')})
WHERE {duckdb_luhn(duckdb_card_key('digits'))}
"""

PAGE_CARD_FINDINGS_SQL = f"""
SELECT page_id, ordinal, repeat('*', length(digits) - 4) || right(digits, 4) AS masked
FROM ({duckdb_candidates('pages', 'page_id', 'html')})
WHERE {duckdb_luhn(duckdb_card_key('digits'))}
"""
