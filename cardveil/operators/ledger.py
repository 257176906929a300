"""Reports over the append-only ingest ledger.

The ledger holds one row per delivery event (``seq`` 1 pending, 2
processing, 3 outcome). A delivery's state is its latest event, found with a
partial+final ``max_by`` aggregation rather than a window over all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardveil.functions.names import name_stem
from cardveil.operators.routing import STALE_SECONDS, is_stale, latest_events

LANDING_PREFIX = "/srv/landing/"


def latest_delivery_status(ledger: DataFrame) -> DataFrame:
    """Each delivery's current state, latest non-null table name and distinct event count."""
    order_key = F.struct(F.col("seq"), F.col("logged_at"), F.col("status"))
    named = F.when(F.col("table_name").isNotNull(), F.struct(F.col("seq"), F.col("logged_at")))
    latest = ledger.groupBy("delivery").agg(
        F.max_by(F.struct("status", "row_count", "reason", "logged_at"), order_key).alias("__cv_latest"),
        F.max_by(F.col("table_name"), named).alias("table_name"),
    )
    events = ledger.distinct().groupBy("delivery").agg(F.count(F.lit(1)).alias("events"))
    return latest.join(events, "delivery").select(
        "delivery",
        "table_name",
        "__cv_latest.status",
        "__cv_latest.row_count",
        "__cv_latest.reason",
        "__cv_latest.logged_at",
        "events",
    )


def ingest_metrics(ledger: DataFrame) -> DataFrame:
    """One row: deliveries processed, failed, waiting or in progress, and rows processed."""
    latest = latest_events(ledger)
    status = F.col("status")
    return latest.agg(
        F.count_if(status == "processed").alias("processed"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status.isin("pending", "processing")).alias("backlog"),
        F.coalesce(F.sum(F.when(status == "processed", F.col("row_count"))), F.lit(0)).cast("bigint").alias(
            "rows_processed"
        ),
    )


def ingest_metrics_history(events: DataFrame, start: str, end: str, step: int = 1000) -> DataFrame:
    """Deliveries processed, failed and queued at every multiple of ``step`` seconds from ``start`` to ``end`` (UTC).

    Each change of a delivery's state becomes a +1 and a -1 at the next sample;
    the running totals then cover samples only, however many events there are.
    """
    spark = events.sparkSession
    events = events.where(F.col("logged_at").isNotNull()).select("delivery", "seq", "logged_at", "status").distinct()
    so_far = Window.partitionBy("delivery").orderBy("logged_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = events.withColumn("state", F.max(F.struct("seq", "logged_at", "status")).over(so_far)["status"])
    states = states.select("delivery", "logged_at", "state").distinct()
    before = F.lag("state").over(Window.partitionBy("delivery").orderBy("logged_at"))
    states = states.withColumn("before", before)

    kinds = {"processed": ["processed"], "failed": ["failed"], "queue_size": ["pending", "processing"]}
    one = lambda col, names: F.coalesce(F.col(col).isin(names), F.lit(False)).cast("bigint")
    first, last = (F.unix_seconds(F.to_timestamp(F.lit(f"{t}Z"))) for t in (start, end))
    slot = F.greatest(F.ceil(F.unix_micros("logged_at") / (step * 1_000_000)), F.ceil(first / step)).cast("bigint")
    changes = states.groupBy(slot.alias("slot")).agg(*[F.sum(one("state", v) - one("before", v)).alias(k) for k, v in kinds.items()])
    grid = spark.range(1).select(F.explode(F.sequence(F.ceil(first / step), F.floor(last / step))).alias("slot"))
    running = Window.orderBy("slot")
    return grid.join(changes, "slot", "left").select(
        F.timestamp_seconds(F.col("slot") * step).alias("sampled_at"),
        *[F.coalesce(F.sum(k).over(running), F.lit(0)).cast("bigint").alias(k) for k in kinds],
    )


def audit_backlog(
    ledger: DataFrame, files: DataFrame, now: Column, prefix: str = LANDING_PREFIX, seconds: int = STALE_SECONDS
) -> DataFrame:
    """Failed deliveries still present, unfinished entries whose file vanished, stale partial uploads."""
    latest = latest_events(ledger).withColumn("path", F.concat(F.lit(prefix), F.col("delivery")))
    present = files.select("path").distinct()
    failed_present = latest.where(F.col("status") == "failed").join(present, "path", "left_semi").select(
        F.lit("failed_present").alias("issue"), F.col("delivery").alias("item")
    )
    vanished = latest.where(F.col("status") != "processed").join(present, "path", "left_anti").select(
        F.lit("vanished").alias("issue"), F.col("delivery").alias("item")
    )
    name = F.col("path")
    stale = files.where((name.endswith(".filepart") | name.endswith(".tmp")) & is_stale(F.col("mtime"), now, seconds))
    stale = stale.select(F.lit("stale_partial").alias("issue"), F.col("path").alias("item"))
    return failed_present.unionByName(vanished).unionByName(stale).distinct()


def processing_times(ledger: DataFrame) -> DataFrame:
    """How long delivery runs take, per table and outcome: number, median, 95th percentile and longest.

    A run lasts from a ``processing`` event to the outcome that follows it.
    Rows with one ``seq`` are one event: the latest status counts, from the
    first time it was logged. Clocks out of order give 0 seconds.
    """
    logged = ledger.groupBy("delivery", "seq", "status").agg(F.min("logged_at").alias("at"), F.max("logged_at").alias("last"))
    events = logged.groupBy("delivery", "seq").agg(F.max_by(F.struct("status", "at"), F.struct("last", "status")).alias("e"))
    following = F.lead("e").over(Window.partitionBy("delivery").orderBy("seq"))
    runs = events.withColumn("end", following).where((F.col("e.status") == "processing") & F.col("end.status").isin("processed", "failed"))
    seconds = F.greatest(F.lit(0), F.unix_micros("end.at") - F.unix_micros("e.at")) / 1e6
    runs = runs.select(name_stem("delivery").alias("table_name"), F.col("end.status").alias("outcome"), seconds.alias("seconds"))
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY seconds)")
    return runs.groupBy("table_name", "outcome").agg(
        F.count(F.lit(1)).alias("runs"), share(0.5).alias("median_s"), share(0.95).alias("p95_s"), F.max("seconds").alias("max_s")
    )
