"""Shared pieces of the batch jobs: table access and run settings.

Every job takes the session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.sources.files import read_table

# Column names of the two delivery tables.
AUTH_CARD_COLUMNS = ("cno", "custno")
NOTE_CARD_COLUMNS = ("kyf",)
NOTE_TEXT_COLUMNS = ("key_clm", "nni_clm_1", "nni_clm_2", "nni_clm_3")

# Reports that age files do so as of this UTC time (``yyyy-mm-dd hh:mm:ss``), taken from the
# session setting or else the environment variable; without either, as of the current time.
NOW_CONF = "spark.cardveil.now"
NOW_VARIABLE = "CARDVEIL_NOW"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def now(spark: SparkSession) -> Column:
    """The time at which files are aged, whatever the session's zone."""
    value = spark.conf.get(NOW_CONF, None) or os.environ.get(NOW_VARIABLE)
    return F.to_timestamp(F.lit(f"{value}Z")) if value else F.current_timestamp()


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duckdb_luhn(expr: str) -> str:
    """DuckDB text of "non-empty, ASCII digits only and Luhn-valid" for ``expr`` (reference SQL)."""
    digit = f"TRY_CAST(substr(reverse({expr}), i + 1, 1) AS INTEGER)"
    total = (
        f"list_sum(list_transform(range(length({expr})), lambda i: CASE WHEN i % 2 = 1 "
        f"THEN [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][{digit} + 1] ELSE {digit} END))"
    )
    return f"coalesce(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN {total} % 10 = 0 ELSE false END, false)"


def duckdb_card_key(expr: str) -> str:
    """DuckDB text of the 16-digit card key of ``expr`` (reference SQL)."""
    return f"lpad(right(regexp_replace({expr}, '[^0-9]', '', 'g'), 16), 16, '0')"


# DuckDB text of "a supplied key normalizes to 14-16 digits" and of its normalized form.
DUCKDB_FEED_KEY_OK = "regexp_full_match(regexp_replace(ctrt_nmb, '[-\\s]', '', 'g'), '[0-9]{14,16}')"
DUCKDB_FEED_KEY = "lpad(regexp_replace(ctrt_nmb, '[-\\s]', '', 'g'), 16, '0')"
DUCKDB_FEED_VALID = (
    f"ctrt_nmb IS NOT NULL AND {DUCKDB_FEED_KEY_OK} AND contract_uid IS NOT NULL AND trim(contract_uid, ' \t\n\v\f\r') <> ''"
)
# The latest event per delivery: greatest seq, then later logged_at.
DUCKDB_LATEST_EVENTS = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivery ORDER BY seq DESC, logged_at DESC, "
    "status DESC) AS rn FROM (SELECT DISTINCT * FROM ingest_ledger)) WHERE rn = 1"
)


# DuckDB has no lookaround: every digit run is wrapped in chr(1)...chr(2) and the candidate
# grammar is matched against the markers instead (reference SQL).
DUCKDB_MARKED_CANDIDATE = (
    "\\x010{0,2}(?:[0-9]{14,16}|(?:[0-9]{4}\\x02[-\\t\\n\\x0B\\f\\r ]\\x01){3}[0-9]{2,4})\\x02"
)


def duckdb_candidates(source: str, id_cols: str, text_expr: str) -> str:
    """DuckDB query: ``id_cols, ordinal, candidate, digits`` for every candidate of ``text_expr``."""
    marked = f"regexp_replace({text_expr}, '([0-9]+)', chr(1) || '\\1' || chr(2), 'g')"
    return f"""
SELECT {id_cols}, CAST(ordinal AS INTEGER) AS ordinal, candidate,
       regexp_replace(candidate, '[-\\t\\n\\x0B\\f\\r ]', '', 'g') AS digits
FROM (
  SELECT {id_cols}, replace(replace(unnest(c), chr(1), ''), chr(2), '') AS candidate,
         generate_subscripts(c, 1) AS ordinal
  FROM (SELECT {id_cols}, regexp_extract_all({marked}, '{DUCKDB_MARKED_CANDIDATE}') AS c
        FROM {source} WHERE {text_expr} IS NOT NULL))
"""
