"""The token map in key buckets, with made-up keys and tokens."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from cardveil.sources import token_store
from cardveil.sources.token_store import TokenStore

PAIR = "ctrt_nmb string, contract_uid string"


def pairs(spark, first, last, prefix="9"):
    key = F.lpad(F.col("id").cast("string"), 16, "0")
    return spark.range(first, last).select(key.alias("ctrt_nmb"), F.concat(F.lit(prefix), F.substring(key, 2, 15)).alias("contract_uid"))


def files(root):
    return {os.path.join(at, name) for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def as_dict(df):
    rows = df.distinct().collect()
    found = dict(map(tuple, rows))
    assert len(found) == len(rows)
    return found


def test_a_small_feed_rewrites_only_its_buckets(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "map"))
    store.write_version(pairs(spark, 0, 2000), 24)
    before = files(tmp_path)
    assert len(before) == 24
    feed = [("5" * 16, "8000000000000001"), ("5" * 16, "8000000000000002"), ("0" * 16, "8000000000000003"), ("bad", "1"), (None, None)]
    path = store.merge(spark.createDataFrame(feed, PAIR))
    assert path.endswith("v000002.part") and before < files(tmp_path) and len(files(tmp_path)) == 25
    want = as_dict(pairs(spark, 0, 2000)) | {"5" * 16: "8000000000000001"}
    assert as_dict(store.load()) == want and store.load().count() == 2001

    assert store.merge(spark.createDataFrame(feed, PAIR)) is None
    store.append(pairs(spark, 3000, 3010))
    store.merge(pairs(spark, 3005, 3020, prefix="7"))
    want |= as_dict(pairs(spark, 3010, 3020, prefix="7")) | as_dict(pairs(spark, 3000, 3010))
    assert as_dict(store.load()) == want
    store.compact(4)
    assert as_dict(store.load()) == want and store.load().count() == len(want)
    store.merge(spark.createDataFrame([("6" * 16, "1")], PAIR))
    assert as_dict(store.load()) == want | {"6" * 16: "1"}


def test_a_cut_off_merge_is_not_read(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write_version(pairs(spark, 0, 50), 2)
    os.makedirs(tmp_path / "v000002.part" / "bucket_of_2=0")
    assert store.load().count() == 50
    store.merge(pairs(spark, 50, 60))
    assert store.current_version() == 3 and as_dict(store.load()) == as_dict(pairs(spark, 0, 60))


def test_the_first_merge_starts_from_the_initial_table(spark, tmp_path):
    pairs(spark, 0, 5).unionByName(pairs(spark, 0, 5, prefix="8")).write.parquet(str(tmp_path / "initial"))
    store = TokenStore(spark, str(tmp_path / "map"), initial=str(tmp_path / "initial"))
    store.merge(pairs(spark, 3, 7, prefix="7"))
    assert as_dict(store.load()) == as_dict(pairs(spark, 0, 5, prefix="8")) | as_dict(pairs(spark, 5, 7, prefix="7"))


def test_writers_at_the_same_time_leave_one_token_for_each_key(spark, tmp_path):
    """Six writers know the same keys under tokens of their own; two of them also use one token for different keys."""
    root = str(tmp_path / "map")
    spares = iter(range(100))

    def mint(keys, reserved):
        spare = f"spare{next(spares)}"
        return keys.select("ctrt_nmb", F.concat(F.lit(spare), "ctrt_nmb").alias("contract_uid"))

    def write(i):
        rows = [(f"k{n}", f"w{i}-{n}") for n in range(5)] + [(f"own{i}", "same")]
        return TokenStore(spark, root).settle(spark.createDataFrame(rows, PAIR), mint).collect()

    with ThreadPoolExecutor(6) as pool:
        added = list(pool.map(write, range(6)))
    held = TokenStore(spark, root).load().collect()
    assert sorted(held) == sorted(row for rows in added for row in rows)
    assert sorted(r["ctrt_nmb"] for r in held) == sorted([f"k{n}" for n in range(5)] + [f"own{i}" for i in range(6)])
    assert len({r["contract_uid"] for r in held}) == len(held)


def test_a_writer_that_gave_up_does_not_block_the_next(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "PATIENCE", 0)
    store = TokenStore(spark, str(tmp_path / "map"))
    late = store._ticket()
    store.settle(spark.createDataFrame([("a", "1")], PAIR))
    with pytest.raises(FileExistsError):
        store._put(spark.createDataFrame([("a", "2")], PAIR), late)
    assert as_dict(store.load()) == {"a": "1"}
