"""Partial uploads that lie in the landing directory too long.

A sender that resumes an upload renews its file time, so age counts from the
first sighting. The watcher's log of file events is read as a stream; each path
keeps its events in state, because late ones can change where a stay began. A
timer reports an upload that has gone stale although nothing happens to it.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardveil.functions.names import is_partial
from cardveil.operators.routing import STALE_SECONDS
from cardveil.session import ship_package
from cardveil.streaming.ingest import MAX_FILE_AGE

EVENT_SCHEMA = "path string, event string, event_at timestamp"
SIGHTINGS = ("create", "close_write", "moved_to")
GONE = ("moved_from", "delete")
_STAYS = "path string, first_seen bigint, gone_at bigint, sightings bigint"


def stays(marks: list[int]) -> list[tuple[int, int | None, int]]:
    """First sighting, end and number of sightings of each stay; times in microseconds.

    ``marks`` are distinct and in order: 4 x time + the kind of event, where 3
    means gone, so that sightings come first at equal times.
    """
    found, first, count = [], None, 0
    for at, kind in (divmod(mark, 4) for mark in marks):
        if kind < len(SIGHTINGS):
            first, count = at if first is None else first, count + 1
        elif first is not None:
            found.append((first, at, count))
            first, count = None, 0
    return found if first is None else [*found, (first, None, count)]


def _stale(limit: int, until: int | None):
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        marks, reported = (list(state.get[0]), state.get[1]) if state.exists else ([], False)
        if not state.hasTimedOut:
            marks = sorted(set(marks).union(*(frame["mark"].tolist() for frame in frames)))
        now = until or time.time_ns() // 1000
        found = stays(marks)
        stale = [(key[0], *stay) for stay in found if (stay[1] or now) - stay[0] > limit]
        if stale or reported:  # a row without first_seen takes an earlier report back
            yield pd.DataFrame(stale or [(key[0], None, None, None)], columns=["path", "first_seen", "gone_at", "sightings"]).astype(
                {"first_seen": "Int64", "gone_at": "Int64", "sightings": "Int64"}
            )
        state.update((marks, bool(stale)))
        if not until and found and found[-1][1] is None and now - found[-1][0] <= limit:
            state.setTimeoutDuration((found[-1][0] + limit - now) // 1000 + 1)

    return follow


def watch_uploads(
    spark: SparkSession, source: str, sink: str, checkpoint: str, now: datetime | None = None,
    stale_seconds: int = STALE_SECONDS, files_per_trigger: int = 1000,
):
    """A stream writer that follows the event files in ``source``.

    Reports go to ``sink``, from where :func:`stale_uploads` reads them. The
    clock ages open stays, so start the writer with an interval; it never runs
    out of work. ``now`` fixes the time instead and leaves out later events;
    such a run may also end when it has read all files.
    """
    ship_package(spark)
    events = spark.readStream.schema(EVENT_SCHEMA).option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    until = int(now.timestamp() * 1_000_000) if now else None
    kinds = {event: i for i, event in enumerate(SIGHTINGS)} | dict.fromkeys(GONE, len(SIGHTINGS))
    kind = F.coalesce(*[F.when(F.col("event") == event, i) for event, i in kinds.items()])
    at = F.unix_micros("event_at")
    marks = events.where(is_partial("path") & kind.isNotNull() & (at <= until if until else F.lit(True))).select("path", (at * 4 + kind).alias("mark"))
    follow = _stale(stale_seconds * 1_000_000, until)
    timers = GroupStateTimeout.NoTimeout if now else GroupStateTimeout.ProcessingTimeTimeout
    found = marks.groupBy("path").applyInPandasWithState(follow, _STAYS, "marks array<bigint>, reported boolean", "update", timers)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return found.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)


def stale_uploads(spark: SparkSession, sink: str) -> DataFrame:
    """``path, first_seen, gone_at, sightings``: each path's stays over the limit, by its latest report."""
    rows = spark.read.schema(f"{_STAYS}, batch bigint").parquet(sink)
    latest = rows.groupBy("path").agg(F.max("batch").alias("batch"))
    micros = lambda name: F.timestamp_micros(name).alias(name)
    return rows.join(latest, ["path", "batch"]).where("first_seen is not null").select("path", micros("first_seen"), micros("gone_at"), "sightings")
