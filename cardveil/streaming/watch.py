"""Watching a landing directory.

The stream carries the files themselves. Senders upload under a name that ends
in ``.filepart`` or ``.tmp`` and rename the file when it is complete; only then
does the stream see it. Every trigger protects the files that have come in since
the last one, with one outcome in the ledger for each. The checkpoint remembers
what has been seen, so a restart repeats no file, and a trigger that was cut
short goes on with the deliveries it had not finished.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from cardveil.functions import names as N
from cardveil.operators.routing import decide_arrivals, latest_events
from cardveil.plans.ingest import IngestTargets, carry_out, record
from cardveil.plans.protect import read_by_policy
from cardveil.session import shared_dir, ship_package
from cardveil.sources.files import path_exists, read_mapping_csv
from cardveil.sources.ledger import read_ledger
from cardveil.sources.objects import first_lines
from cardveil.streaming.ingest import MAX_FILE_AGE

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_arrivals(spark: SparkSession, paths: list[str], policies: DataFrame) -> list[DataFrame]:
    """Delivery files as tables, one for each table name and header."""
    headers: dict[str, list[str]] = {}
    for row in first_lines(spark.createDataFrame([(p,) for p in paths], "path string")).collect():
        headers.setdefault(row["line"], []).append(row["path"])
    return [df for _, files in sorted(headers.items()) for df in read_by_policy(spark, sorted(files), policies).values()]


def protect_arrivals(files: DataFrame, targets: IngestTargets, run_id: str) -> None:
    """Protect or merge each file of ``files`` (path, mtime, length) and record its outcome.

    Called again with the same ``run_id`` after a stop, it leaves out what has
    an outcome already.
    """
    spark = files.sparkSession
    names = {row["path"].rsplit("/", 1)[-1]: row for row in files.collect()}
    begun = f"{targets.work_root}/{run_id}-arrivals"
    if path_exists(spark, f"{begun}/_SUCCESS"):
        state = latest_events(read_ledger(spark, targets.ledger_path)).where("status in ('processed', 'failed')")
        ours = spark.createDataFrame([(n,) for n in names], "delivery string")
        for row in state.join(ours, "delivery", "left_semi").collect():
            del names[row["delivery"]]
    else:
        record(spark, targets.ledger_path, [(n, None, "pending", None, None) for n in sorted(names)])
        files.write.mode("overwrite").parquet(begun)
    if not names:
        return
    left = spark.createDataFrame([tuple(r) for r in names.values()], files.schema)
    paths = {kind: [r["path"] for r in left.where(N.arrival_kind(N.file_name(F.col("path"))) == kind).collect()] for kind in ("data", "mapping")}
    tables = read_arrivals(spark, paths["data"], targets.policies) if paths["data"] else []
    delivered = spark.createDataFrame([], "delivery string")
    for df in tables:
        delivered = delivered.unionByName(df.select("delivery").distinct())
    nothing = spark.createDataFrame([], "store string, rel_path string")
    decisions = decide_arrivals(left, targets.policies, nothing, delivered, F.current_timestamp()).checkpoint()
    feed = read_mapping_csv(spark, paths["mapping"]) if paths["mapping"] else None
    carry_out(decisions, replace(targets, delivery_tables=tables, mapping_feed=feed), run_id)


def watch_directory(spark: SparkSession, folder: str, targets: IngestTargets, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
    """Start protecting the ``.csv`` files of ``folder`` as they arrive, until the returned query is stopped.

    Files that are there already are taken first. A file is seen once by its
    name: a corrected delivery needs a new name, or goes through
    :func:`protect_arrivals`. Zero-length files are left alone, as uploads that
    have not begun. ``targets`` needs no delivery tables and no mapping feed.
    """
    shared_dir(spark)
    ship_package(spark)
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.csv").option("maxFileAge", MAX_FILE_AGE)
    listing = files.load(folder).select("path", F.col("modificationTime").alias("mtime"), "length")

    def handle(batch: DataFrame, batch_id: int) -> None:
        protect_arrivals(batch.checkpoint(), targets, f"watch-{batch_id}")

    writer = listing.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=every).start()
