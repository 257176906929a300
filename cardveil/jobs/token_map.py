"""Jobs over the stored token map and the supplied mapping feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import DUCKDB_FEED_KEY, DUCKDB_FEED_KEY_OK, DUCKDB_FEED_VALID, duckdb_luhn, table
from cardveil.operators import token_map as tm
from cardveil.session import new_run_dir
from cardveil.sources.token_store import COMPACT_FILES, TokenStore


def _store(spark: SparkSession, folder: str, purpose: str) -> TokenStore:
    """A fresh store whose version zero is the folder's stored map."""
    return TokenStore(
        spark, f"{new_run_dir(spark, purpose)}/map", initial=f"{folder.rstrip('/')}/token_map.parquet"
    )


def load_token_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the map as two string columns (empty when none exists)."""
    return _store(spark, folder, "token-map").load()


def dedup_token_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored key with its smallest non-null token."""
    return tm.dedup_token_map(table(spark, folder, "token_map"))


def new_mapping_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid supplied pairs whose normalized key is not yet stored, one per key."""
    return tm.new_mapping_rows(table(spark, folder, "mapping_feed"), table(spark, folder, "token_map"))


def union_token_maps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row plus one row per new supplied pair, matched by column name."""
    stored = table(spark, folder, "token_map")
    new = tm.new_mapping_rows(table(spark, folder, "mapping_feed"), stored)
    return tm.union_token_maps(stored, new)


def compact_token_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the deduplicated map into 24 files as a new version and read that version back."""
    store = _store(spark, folder, "token-map")
    path = store.compact(COMPACT_FILES)
    return spark.read.parquet(path).select(tm.KEY, tm.TOKEN)


def token_map_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with disagreeing tokens in the stored map or between map and feeds, and the winner."""
    return tm.token_map_conflicts(table(spark, folder, "token_map"), table(spark, folder, "mapping_feed"))


def luhn_valid_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tokens that pass the card checksum, with their key counts."""
    return tm.luhn_valid_tokens(table(spark, folder, "token_map"))


def quarantine_feed_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Supplied rows that cannot be merged, unchanged, with the problem."""
    feed = table(spark, folder, "mapping_feed")
    return tm.quarantine_feed_rows(feed).select("received_at", tm.KEY, tm.TOKEN, "problem")


def merge_mapping_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only merge of all supplied pairs into the stored map, as a new 24-file version.

    Invalid supplied rows and conflicts with stored tokens are written next to
    the new version; the version read as input is never overwritten.
    """
    store = _store(spark, folder, "token-map")
    stored = store.load()
    feed = table(spark, folder, "mapping_feed")
    report_dir = f"{store.root}/reports/{store.current_version() + 1:06d}"
    tm.quarantine_feed_rows(feed).write.mode("errorifexists").parquet(f"{report_dir}/quarantine")
    tm.token_map_conflicts(stored, feed).write.mode("errorifexists").parquet(f"{report_dir}/conflicts")
    path = store.write_version(tm.merge_token_map(stored, feed), COMPACT_FILES)
    return spark.read.parquet(path).select(F.col(tm.KEY), F.col(tm.TOKEN))


# Reference SQL (DuckDB, tables as views by name) for the token-map reports.
SMALLEST_TOKEN_PER_KEY_SQL = """
SELECT ctrt_nmb, min(contract_uid) AS contract_uid FROM token_map WHERE ctrt_nmb IS NOT NULL GROUP BY ctrt_nmb
"""

NEW_SUPPLIED_PAIRS_SQL = f"""
SELECT {DUCKDB_FEED_KEY} AS ctrt_nmb, min(trim(contract_uid, ' \t\n\v\f\r')) AS contract_uid
FROM mapping_feed
WHERE {DUCKDB_FEED_VALID}
  AND {DUCKDB_FEED_KEY} NOT IN (SELECT ctrt_nmb FROM token_map WHERE ctrt_nmb IS NOT NULL)
GROUP BY 1
"""

MERGED_TOKEN_MAP_SQL = f"""
{SMALLEST_TOKEN_PER_KEY_SQL}
UNION ALL
{NEW_SUPPLIED_PAIRS_SQL}
"""

TOKEN_DISAGREEMENTS_SQL = f"""
WITH s AS (SELECT ctrt_nmb, list_sort(list(DISTINCT contract_uid)) AS st FROM token_map
           WHERE ctrt_nmb IS NOT NULL AND contract_uid IS NOT NULL GROUP BY 1),
f AS (SELECT {DUCKDB_FEED_KEY} AS ctrt_nmb, list_sort(list(DISTINCT trim(contract_uid, ' \t\n\v\f\r'))) AS su FROM mapping_feed
      WHERE {DUCKDB_FEED_VALID} GROUP BY 1),
j AS (SELECT coalesce(s.ctrt_nmb, f.ctrt_nmb) AS ctrt_nmb,
             coalesce(st, CAST([] AS VARCHAR[])) AS stored_tokens, coalesce(su, CAST([] AS VARCHAR[])) AS supplied_tokens
      FROM s FULL JOIN f ON s.ctrt_nmb = f.ctrt_nmb)
SELECT ctrt_nmb, stored_tokens, supplied_tokens, coalesce(stored_tokens[1], supplied_tokens[1]) AS winner
FROM j WHERE len(list_distinct(list_concat(stored_tokens, supplied_tokens))) > 1
"""

CARD_LIKE_TOKENS_SQL = f"""
SELECT contract_uid, count(DISTINCT ctrt_nmb) AS keys FROM token_map
WHERE contract_uid IS NOT NULL AND {duckdb_luhn('contract_uid')} GROUP BY 1
"""

UNMERGEABLE_FEED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT received_at, ctrt_nmb, contract_uid,
    CASE WHEN ctrt_nmb IS NULL THEN 'null key'
         WHEN NOT {DUCKDB_FEED_KEY_OK} THEN 'bad key'
         WHEN contract_uid IS NULL OR trim(contract_uid, ' \t\n\v\f\r') = '' THEN 'missing token' END AS problem
  FROM mapping_feed)
WHERE problem IS NOT NULL
"""

TOKEN_MAP_HEALTH_SQL = """
WITH k AS (SELECT ctrt_nmb, count(*) AS n, count(DISTINCT contract_uid) AS t FROM token_map
           WHERE ctrt_nmb IS NOT NULL GROUP BY 1),
s AS (SELECT contract_uid FROM token_map WHERE ctrt_nmb IS NOT NULL AND contract_uid IS NOT NULL
      GROUP BY 1 HAVING count(DISTINCT ctrt_nmb) > 1)
SELECT (SELECT count(*) FROM token_map) AS row_count,
       (SELECT count(*) FROM token_map WHERE contract_uid IS NULL) AS null_tokens,
       (SELECT count(*) FROM token_map WHERE contract_uid IS NOT NULL AND trim(contract_uid, ' \t\n\v\f\r') = '') AS empty_tokens,
       (SELECT count(*) FROM k) AS distinct_keys,
       (SELECT count(*) FROM k WHERE n > 1) AS repeated_keys,
       (SELECT count(*) FROM k WHERE t > 1) AS conflicting_keys,
       (SELECT count(*) FROM k WHERE NOT regexp_full_match(ctrt_nmb, '[0-9]{16}')) AS irregular_keys,
       (SELECT count(*) FROM s) AS shared_tokens,
       (SELECT count(*) FROM token_map WHERE contract_uid IS NULL OR trim(contract_uid, ' \t\n\v\f\r') = '') = 0 AS passed
"""
