"""Jobs over the landing listing, the ingest ledger and the lake listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.functions import names as N
from cardveil.jobs.common import DUCKDB_LATEST_EVENTS, now, table, union_all
from cardveil.operators import ledger as L
from cardveil.operators import routing as R
from cardveil.operators.policy import project_by_policy
from cardveil.operators.publish import verify_published_copies
from cardveil.session import shared_dir


def _delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Names of deliveries that have data rows, from both delivery tables."""
    return union_all(
        [table(spark, folder, t).select("delivery") for t in ("card_auths", "contract_notes")]
    ).distinct()


def classify_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing file labelled data, mapping, partial or other."""
    return R.classify_arrivals(table(spark, folder, "landing_files"))


def parse_delivery_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """Table, sequence, date, year and month from each data file's name."""
    return R.parse_delivery_names(table(spark, folder, "landing_files"))


def route_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Container, delimiter and lake destination of each dated data file, or 'no route'."""
    return R.route_deliveries(table(spark, folder, "landing_files"), table(spark, folder, "table_policies"))


def find_empty_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Data files with no data row in either delivery table."""
    return R.find_empty_deliveries(table(spark, folder, "landing_files"), _delivered(spark, folder))


def skip_published_job(spark: SparkSession, folder: str) -> DataFrame:
    """Routed deliveries that must not run again because data, marker or a finished ledger entry exists."""
    return R.skip_published(
        table(spark, folder, "landing_files"),
        table(spark, folder, "table_policies"),
        table(spark, folder, "lake_objects"),
        table(spark, folder, "ingest_ledger"),
    )


def oldest_deliveries_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The next ``k`` files to backfill: oldest modification time first."""
    return R.oldest_deliveries(table(spark, folder, "landing_files"), k)


def late_arrivals_job(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Data files that arrived at least ``days`` after the date in their name."""
    return R.late_arrivals(table(spark, folder, "landing_files"), days)


def latest_delivery_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger delivery's current state from its latest event."""
    return L.latest_delivery_status(table(spark, folder, "ingest_ledger"))


def ingest_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries processed, failed and waiting, and rows processed."""
    return L.ingest_metrics(table(spark, folder, "ingest_ledger"))


def audit_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failed deliveries still present, vanished entries and stale partial uploads."""
    return L.audit_backlog(table(spark, folder, "ingest_ledger"), table(spark, folder, "landing_files"), now(spark))


def ingest_metrics_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Processed, failed and queued deliveries every 1000 seconds since the start of 2024."""
    events = union_all([table(spark, folder, t) for t in ("ingest_ledger", "ledger_archive")])
    return L.ingest_metrics_history(events, "2024-01-01 00:00:00", "2025-01-05 00:00:00")


def verify_published_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Local output tree against its lake copy by MD5: match, missing, different, extra."""
    return verify_published_copies(table(spark, folder, "lake_objects"))


def rows_by_table_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery volume per table and delivery month, by the date in the delivery name."""
    rows = union_all([table(spark, folder, t).select("delivery") for t in ("card_auths", "contract_notes")])
    name = F.col("delivery")
    dated = rows.select(
        "delivery",
        N.table_name(name).alias("table_name"),
        N.year_string(N.file_date(name)).alias("year"),
        N.month_string(N.file_date(name)).alias("month"),
    )
    return dated.groupBy("table_name", "year", "month").agg(
        F.count_distinct("delivery").alias("deliveries"), F.count(F.lit(1)).alias("row_count")
    )


def project_by_policy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery column's role under its policy, and policy columns the input lacks."""
    auth_cols = [c for c in table(spark, folder, "card_auths").columns if c != "delivery"]
    note_cols = [c for c in table(spark, folder, "contract_notes").columns if c != "delivery"]
    mapping = {"t_pay_auth": auth_cols, "t_pay_alert": auth_cols, "t_ctr_note": note_cols}
    return project_by_policy(mapping, table(spark, folder, "table_policies"))


def with_row_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Authorizations with a stable, unique ``row_id``; checkpointed so ids never change within a job."""
    shared_dir(spark)
    auths = table(spark, folder, "card_auths")
    with_id = auths.select(F.monotonically_increasing_id().alias("row_id"), *auths.columns)
    return with_id.checkpoint()


# Reference SQL (DuckDB, tables as views by name) for the landing and ledger reports.
ARRIVAL_KINDS_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS name,
  CASE WHEN ends_with(regexp_extract(path, '[^/]*$'), '.filepart')
         OR ends_with(regexp_extract(path, '[^/]*$'), '.tmp') THEN 'partial'
       WHEN regexp_extract(path, '[^/]*$') = 'contract_uid_mapping_table.csv' THEN 'mapping'
       WHEN ends_with(regexp_extract(path, '[^/]*$'), '.csv') THEN 'data'
       ELSE 'other' END AS kind
FROM landing_files
"""

DELIVERY_NAME_PARTS_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM landing_files),
d AS (SELECT path, substr(name, 1, length(name) - 4) AS base FROM f
      WHERE ends_with(name, '.csv') AND name <> 'contract_uid_mapping_table.csv'),
q AS (SELECT path, base,
        CAST(try_strptime(regexp_extract(base, '^(.+?)(?:_([0-9]+))?_([0-9]{8})$', 3), '%Y%m%d') AS DATE) AS file_date
      FROM d)
SELECT path,
  CASE WHEN file_date IS NOT NULL THEN regexp_extract(base, '^(.+?)(?:_([0-9]+))?_([0-9]{8})$', 1) END AS table_name,
  CASE WHEN file_date IS NOT NULL
       THEN TRY_CAST(NULLIF(regexp_extract(base, '^(.+?)(?:_([0-9]+))?_([0-9]{8})$', 2), '') AS BIGINT) END AS seq,
  file_date, strftime(file_date, '%Y') AS year, strftime(file_date, '%m') AS month
FROM q
"""

OLDEST_CSV_FILES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY mtime, path) AS INTEGER) AS rank_no, path, mtime
  FROM landing_files WHERE ends_with(regexp_extract(path, '[^/]*$'), '.csv'))
WHERE rank_no <= 10
"""

EMPTY_DELIVERIES_SQL = """
SELECT path, length FROM landing_files
WHERE ends_with(regexp_extract(path, '[^/]*$'), '.csv')
  AND regexp_extract(path, '[^/]*$') <> 'contract_uid_mapping_table.csv'
  AND regexp_extract(path, '[^/]*$') NOT IN (SELECT delivery FROM card_auths UNION SELECT delivery FROM contract_notes)
"""

CURRENT_DELIVERY_STATE_SQL = f"""
WITH l AS ({DUCKDB_LATEST_EVENTS}),
t AS (SELECT delivery, table_name FROM (
        SELECT delivery, table_name,
               row_number() OVER (PARTITION BY delivery ORDER BY seq DESC, logged_at DESC) AS r
        FROM ingest_ledger WHERE table_name IS NOT NULL) WHERE r = 1),
e AS (SELECT delivery, count(*) AS events FROM (SELECT DISTINCT * FROM ingest_ledger) GROUP BY delivery)
SELECT l.delivery, t.table_name, l.status, l.row_count, l.reason, l.logged_at, e.events
FROM l JOIN e USING (delivery) LEFT JOIN t USING (delivery)
"""

INGEST_HEALTH_SQL = f"""
WITH l AS ({DUCKDB_LATEST_EVENTS})
SELECT count(*) FILTER (WHERE status = 'processed') AS processed,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status IN ('pending', 'processing')) AS backlog,
       coalesce(sum(row_count) FILTER (WHERE status = 'processed'), 0) AS rows_processed
FROM l
"""

BACKLOG_ISSUES_SQL = f"""
WITH l AS ({DUCKDB_LATEST_EVENTS})
SELECT 'failed_present' AS issue, delivery AS item FROM l
  WHERE status = 'failed' AND '/srv/landing/' || delivery IN (SELECT path FROM landing_files)
UNION
SELECT 'vanished', delivery FROM l
  WHERE status <> 'processed' AND '/srv/landing/' || delivery NOT IN (SELECT path FROM landing_files)
UNION
SELECT 'stale_partial', path FROM landing_files
  WHERE (ends_with(path, '.filepart') OR ends_with(path, '.tmp'))
    AND mtime < TIMESTAMPTZ '2025-01-05 00:00:00+00' - INTERVAL 3600 SECOND
"""

COPY_COMPARISON_SQL = """
WITH k AS (SELECT DISTINCT store, rel_path, md5(content) AS m FROM lake_objects
           WHERE NOT ends_with(regexp_extract(rel_path, '[^/]*$'), '.crc')
             AND regexp_extract(rel_path, '[^/]*$') <> '_SUCCESS'),
s AS (SELECT rel_path, min(m) AS source_md5 FROM k WHERE store = 'local' GROUP BY 1),
t AS (SELECT rel_path, min(m) AS target_md5 FROM k WHERE store = 'lake' GROUP BY 1)
SELECT coalesce(s.rel_path, t.rel_path) AS rel_path,
  CASE WHEN source_md5 IS NULL THEN 'extra' WHEN target_md5 IS NULL THEN 'missing'
       WHEN source_md5 = target_md5 THEN 'match' ELSE 'different' END AS state,
  source_md5, target_md5
FROM s FULL JOIN t ON s.rel_path = t.rel_path
"""

VOLUME_BY_TABLE_MONTH_SQL = """
WITH r AS (SELECT delivery FROM card_auths UNION ALL SELECT delivery FROM contract_notes),
p AS (SELECT delivery,
        regexp_extract(delivery, '^(.+?)(?:_([0-9]+))?_([0-9]{8})\\.csv$', 1) AS tn,
        try_strptime(regexp_extract(delivery, '^(.+?)(?:_([0-9]+))?_([0-9]{8})\\.csv$', 3), '%Y%m%d') AS d
      FROM r)
SELECT CASE WHEN d IS NOT NULL THEN tn END AS table_name, strftime(d, '%Y') AS year, strftime(d, '%m') AS month,
       count(DISTINCT delivery) AS deliveries, count(*) AS row_count
FROM p GROUP BY ALL
"""


def processing_times_by_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Durations of delivery runs per table and outcome, over the current ledger and its archive."""
    return L.processing_times(union_all([table(spark, folder, t) for t in ("ingest_ledger", "ledger_archive")]))


PROCESSING_TIMES_SQL = """
WITH raw AS (SELECT * FROM ingest_ledger UNION ALL BY NAME SELECT * FROM ledger_archive),
chosen AS (SELECT delivery, seq, arg_max(status, (logged_at, status)) AS status FROM raw GROUP BY ALL),
events AS (SELECT c.delivery, c.seq, c.status, min(r.logged_at) AS began
           FROM chosen c JOIN raw r USING (delivery, seq, status) GROUP BY ALL),
runs AS (SELECT delivery, status, began, lead(status) OVER w AS outcome, lead(began) OVER w AS ended
         FROM events WINDOW w AS (PARTITION BY delivery ORDER BY seq)),
timed AS (SELECT regexp_replace(delivery, '((_[0-9]+)?_[0-9]{8})?\\.csv$', '') AS table_name, outcome,
                 greatest(0, epoch_us(ended) - epoch_us(began)) / 1e6 AS s
          FROM runs WHERE status = 'processing' AND outcome IN ('processed', 'failed'))
SELECT table_name, outcome, count(*) AS runs, quantile_disc(s, 0.5) AS median_s, quantile_disc(s, 0.95) AS p95_s, max(s) AS max_s
FROM timed GROUP BY ALL
"""
