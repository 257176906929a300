"""Token minting and token-map maintenance. Keys and tokens are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cardveil.operators.minting import ff1_encrypt, ff1_encrypt_columns, mint_tokens, mint_tokens_batched, session_secret
from cardveil.operators.token_map import dedup_token_map, merge_token_map, quarantine_feed_rows
from cardveil.sources.token_store import TokenStore

NIST_KEY = bytes.fromhex("2B7E151628AED2A6ABF7158809CF4F3C")


def test_ff1_nist_samples(spark):
    df = spark.createDataFrame([("0123456789",)], "x string")
    assert df.select(ff1_encrypt(spark, "x", NIST_KEY, n=10).alias("t")).first()["t"] == "2433477484"
    tweak = bytes.fromhex("39383736353433323130")
    assert df.select(ff1_encrypt(spark, "x", NIST_KEY, n=10, tweak=tweak).alias("t")).first()["t"] == "6124200773"
    assert ff1_encrypt_columns(df, "x", "t", NIST_KEY, n=10).first()["t"] == "2433477484"
    assert ff1_encrypt_columns(df, "x", "t", NIST_KEY, n=10, tweak=tweak).first()["t"] == "6124200773"


def test_unrolled_and_aggregate_forms_agree(spark):
    keys = spark.range(300).select(F.lpad((F.col("id") * 7919).cast("string"), 16, "0").alias("k"))
    a = ff1_encrypt_columns(keys, "k", "t", NIST_KEY)
    b = keys.select("k", ff1_encrypt(spark, "k", NIST_KEY).alias("t"))
    assert a.exceptAll(b).count() == 0


def test_a_cluster_takes_its_secret_from_the_environment(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    monkeypatch.delenv("CARDVEIL_TOKEN_SECRET", raising=False)
    with pytest.raises(RuntimeError, match="CARDVEIL_TOKEN_SECRET"):
        session_secret(spark)
    monkeypatch.setenv("CARDVEIL_TOKEN_SECRET", NIST_KEY.hex())
    assert session_secret(spark) == NIST_KEY


def test_mint_is_a_keyed_bijection(spark):
    keys = spark.range(5000).select(F.lpad(F.col("id").cast("string"), 16, "0").alias("card_key"))
    a = mint_tokens(keys, NIST_KEY)
    b = mint_tokens(keys.repartition(3), NIST_KEY)
    c = mint_tokens(keys, bytes(16))
    stats = a.agg(F.count_distinct("token").alias("n"), F.min(F.length("token")).alias("lo")).first()
    assert stats["n"] == 5000 and stats["lo"] == 16
    assert a.exceptAll(b).count() == 0
    assert a.join(c, ["card_key", "token"]).count() < 5


def test_mint_avoids_reserved_tokens(spark):
    keys = spark.createDataFrame([("4111111111111111",), ("5555555555554444",)], "card_key string")
    first = {r["card_key"]: r["token"] for r in mint_tokens(keys, NIST_KEY).collect()}
    reserved = spark.createDataFrame([(first["4111111111111111"],)], "token string")
    again = {r["card_key"]: r["token"] for r in mint_tokens(keys, NIST_KEY, reserved=reserved).collect()}
    assert again["4111111111111111"] != first["4111111111111111"]
    assert again["5555555555554444"] == first["5555555555554444"]
    assert len(set(again.values())) == 2


class ShortEncoder:
    """Returns one token too few: a provider that lost a value."""

    def __call__(self, keys):
        return ["9" * 16 for _ in keys][:-1]


def test_batched_provider_fails_on_short_response(spark):
    keys = spark.createDataFrame([("4111111111111111",), ("5555555555554444",)], "card_key string")
    with pytest.raises(Exception):
        mint_tokens_batched(keys, ShortEncoder()).collect()


def test_merge_is_insert_only_and_idempotent(spark):
    stored = spark.createDataFrame(
        [("4111111111111111", "9000000000000002"), ("4111111111111111", "9000000000000009")],
        "ctrt_nmb string, contract_uid string",
    )
    # Feed with the token column first; one stored key with another token, one new key twice, bad rows.
    feed = spark.createDataFrame(
        [("8000000000000001", "4111111111111111"), ("8000000000000007", "5555-5555-5555-4444"),
         ("8000000000000003", "5555555555554444"), ("", "378282246310005"), ("x", None), ("y", "12-34")],
        "contract_uid string, ctrt_nmb string",
    )
    once = merge_token_map(stored, feed)
    got = {r["ctrt_nmb"]: r["contract_uid"] for r in once.collect()}
    assert got == {"4111111111111111": "9000000000000002", "5555555555554444": "8000000000000003"}
    twice = merge_token_map(once, feed)
    assert sorted(twice.collect()) == sorted(once.collect())
    problems = sorted(r["problem"] for r in quarantine_feed_rows(feed).collect())
    assert problems == ["bad key", "missing token", "null key"]


def test_store_versions_never_overwrite(spark, tmp_path):
    root = str(tmp_path / "map")
    store = TokenStore(spark, root)
    assert store.load().count() == 0
    pairs = spark.createDataFrame([("4111111111111111", "9000000000000002")] * 2, "ctrt_nmb string, contract_uid string")
    store.append(pairs)
    assert store.load().count() == 2
    v1 = store.compact(files=4)
    assert store.current_version() == 1
    assert spark.read.parquet(v1).count() == 1
    store.append(spark.createDataFrame([("5555555555554444", "9000000000000003")], "ctrt_nmb string, contract_uid string"))
    assert dedup_token_map(store.load()).count() == 2
    v2 = store.compact(files=4)
    assert spark.read.parquet(v1).count() == 1 and spark.read.parquet(v2).count() == 2


def test_answered_batches_are_not_asked_for_again(spark, tmp_path):
    """A service that breaks down on its third batch; the same table evaluated again stands for a repeated task."""
    log, broken = tmp_path / "log", tmp_path / "broken"
    broken.touch()

    def service(keys):
        if broken.exists() and log.exists() and len(log.read_text().split()) >= 20:
            raise RuntimeError("out of order")
        with log.open("a") as out:
            out.write("".join(f"{k}\n" for k in keys))
        return [None if k == "7" else f"t{k}" for k in keys]

    def ask(last):
        keys = spark.range(last).coalesce(1).selectExpr("string(id) AS card_key")
        return mint_tokens_batched(keys, service, batch_size=10, allow_missing=True, answers=str(tmp_path / "answers"))

    want = {str(i): None if i == 7 else f"t{i}" for i in range(45)}
    first = ask(45)
    with pytest.raises(Exception, match="out of order"):
        first.collect()
    broken.unlink()
    assert dict(map(tuple, first.collect())) == want
    asked = log.read_text().split()
    assert sorted(asked) == sorted([*want, "7"])  # only the key without an answer comes up twice
    assert dict(map(tuple, ask(47).collect())) == want | {"45": "t45", "46": "t46"}
    assert sorted(log.read_text().split()[len(asked):]) == ["45", "46", "7"]


def test_keys_minted_again_are_told(spark):
    keys = spark.range(20).select(F.lpad(F.col("id").cast("string"), 16, "0").alias("card_key"))
    first = {r["card_key"]: r["token"] for r in mint_tokens(keys, NIST_KEY).collect()}
    reserved = spark.createDataFrame([(first[f"{n:016d}"],) for n in (3, 7)], "token string")
    again = {r["card_key"]: r["attempt"] for r in mint_tokens(keys, NIST_KEY, reserved=reserved, attempt_col="attempt").collect()}
    assert again == {key: int(int(key) in (3, 7)) for key in first}
