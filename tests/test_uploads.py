"""Stale uploads by first sighting; paths and times are made up."""

import random
import time
from datetime import datetime, timedelta, timezone

import pytest

from cardveil.streaming.uploads import EVENT_SCHEMA, stale_uploads, watch_uploads

NOW = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def at(minutes):
    return NOW + timedelta(minutes=minutes)


EVENTS = [
    ("a.tmp", "create", at(-90)), ("a.tmp", "close_write", at(-50)), ("a.tmp", "close_write", at(-1)), ("a.tmp", "close_write", at(-1)),
    ("b.filepart", "moved_from", at(-300)), ("b.filepart", "create", at(-200)), ("b.filepart", "moved_from", at(-100)),
    ("b.filepart", "delete", at(-99)), ("b.filepart", "create", at(-70)), ("b.filepart", "delete", at(-70)), ("b.filepart", "create", at(-60)),
    ("c.tmp", "create", at(-61)), ("c.tmp", "delete", at(-2)), ("c.tmp", "create", at(5)),
    ("d.TMP", "create", at(-900)), ("e.csv", "moved_to", at(-900)), ("f.tmp", "open", at(-900)),
]
STALE = {("a.tmp", at(-90), None, 3), ("b.filepart", at(-200), at(-100), 1)}


def found(spark, sink):
    rows = stale_uploads(spark, sink).selectExpr("path", "unix_seconds(first_seen)", "unix_seconds(gone_at)", "sightings").collect()
    stamp = lambda s: None if s is None else datetime.fromtimestamp(s, timezone.utc)
    assert len(rows) == len(set(rows))
    return {(r[0], stamp(r[1]), stamp(r[2]), r[3]) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_order_batches_and_restarts_do_not_matter(spark, tmp_path, seed):
    events = random.Random(seed).sample(EVENTS, len(EVENTS))
    source, sink = str(tmp_path / "events"), str(tmp_path / "sink")
    for part in (events[:6], events[6:11], events[11:]):
        spark.createDataFrame(part, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        watch_uploads(spark, source, sink, str(tmp_path / "checkpoint"), now=NOW).trigger(availableNow=True).start().awaitTermination()
    assert found(spark, sink) == STALE


def test_an_upload_is_reported_while_it_lies_there(spark, tmp_path):
    first = datetime.now(timezone.utc).replace(microsecond=0)
    source, sink = str(tmp_path / "events"), str(tmp_path / "sink")
    spark.createDataFrame([("a.tmp", "create", first)], EVENT_SCHEMA).write.parquet(source)
    query = watch_uploads(spark, source, sink, str(tmp_path / "checkpoint"), stale_seconds=8).trigger(processingTime="1 second").start()
    try:
        reports, end = set(), time.time() + 60
        while not reports and time.time() < end:
            time.sleep(1)
            reports = found(spark, sink) if list(tmp_path.glob("sink/*/_SUCCESS")) else set()
    finally:
        query.stop()
    assert reports == {("a.tmp", first, None, 1)}
