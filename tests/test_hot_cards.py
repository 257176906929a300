"""Joins with tokens when one card, or no card, fills many rows. Numbers are public test numbers or counted up."""

import pytest
from pyspark.sql import functions as F

from cardveil.operators import tokenize

HOT, UNKNOWN = "4111111111111111", "4012888888881881"


@pytest.fixture
def rows(spark):
    """Of 20,000 rows a tenth hold the hot card, a tenth an unknown one and a fifth none."""
    card = F.when(F.col("id") % 10 == 0, HOT).when(F.col("id") % 10 == 1, UNKNOWN).when(F.col("id") % 10 > 3, F.lpad(F.col("id").cast("string"), 16, "0"))
    return spark.range(20_000).repartition(4).select(card.alias("card"), F.lit("x").alias("token_note"))


@pytest.fixture
def shuffled(spark, monkeypatch):
    """No table is small enough for a broadcast, and tasks stay as the shuffle deals them."""
    monkeypatch.setattr(tokenize, "MAX_BROADCAST_ROWS", 0)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def sizes(df):
    counts = df.groupBy(F.spark_partition_id()).count().collect()
    return sorted(r["count"] for r in counts)


def test_frequent_keys_are_found(rows):
    found = tokenize.frequent_keys(rows, "card").collect()
    assert found == []  # a tenth is less than one of eight tasks holds
    many = rows.unionByName(rows.where(F.col("card") == HOT)).unionByName(rows.where(F.col("card") == HOT))
    assert [r["card"] for r in tokenize.frequent_keys(many, "card").collect()] == [HOT]


def test_no_task_gets_far_more_rows_than_others(spark, rows, shuffled, monkeypatch):
    monkeypatch.setattr(tokenize, "frequent_keys", lambda df, key: spark.createDataFrame([(HOT,), (UNKNOWN,)], f"{key} string"))
    token = F.concat(F.lit("9"), F.substring("card", 2, 15))
    known = rows.where((F.col("card") != UNKNOWN) & F.col("card").isNotNull()).select(F.col("card").alias("card_key"), token.alias("token")).distinct()
    out = tokenize.apply_card_tokens(rows, ["card"], known.checkpoint())
    spread = sizes(out)
    assert len(spread) == 8 and spread[-1] < 2 * spread[4]
    want = rows.select(F.when(F.col("card") != UNKNOWN, token).alias("card"), "token_note")
    assert out.columns == rows.columns and out.exceptAll(want).isEmpty() and want.exceptAll(out).isEmpty()


def test_lookup_keeps_every_row_once(spark, rows):
    pairs = [(HOT, "9000000000000002"), (HOT, "9000000000000001"), (HOT, ""), ("0000000000000004", "9000000000000003")]
    found = tokenize.lookup_tokens(rows, "card", spark.createDataFrame(pairs, "ctrt_nmb string, contract_uid string"))
    assert found.columns == ["card", "token_note", "card_key", "token"]
    counts = {(r["card_key"], r["token"]): r["count"] for r in found.where("token is not null").groupBy("card_key", "token").count().collect()}
    assert counts == {(HOT, "9000000000000001"): 2000, ("0000000000000004", "9000000000000003"): 1}
    assert found.count() == 20_000
