"""Detection, keys, Luhn and lossless rewriting on small hand-built rows.

All card numbers here are public test numbers or invented; tokens are made up.
"""

import re

import pytest
from pyspark.sql import functions as F

from cardveil.functions.cards import (
    card_candidates,
    card_key,
    luhn_valid,
    rebuild_text,
    rewrite_text,
    segment_text,
)
from cardveil.functions.names import file_date, sequence_number, table_name
from cardveil.functions.sql import register_sql_functions
from cardveil.operators.tokenize import apply_card_tokens, apply_text_tokens, resolve_tokens, tokenize_table

# Seed map: key -> token (made up for the test).
SEED = [
    ("4111111111111111", "9000000000000002"),
    ("5555555555554444", "9000000000000003"),
    ("0378282246310005", "9000000000000004"),
    ("0030569309025904", "9000000000000005"),
    ("6011111111111117", "9000000000000001"),
]
SECRET = bytes(range(16))

TEXT_CASES = [
    ("4111111111111111", "9000000000000002"),
    ("pay 4111-1111-1111-1111 now", "pay 9000000000000002 now"),
    ("4111 1111-1111 1111", "9000000000000002"),
    ("x4111111111111111y", "x9000000000000002y"),
    ("4111111111111111,5555555555554444", "9000000000000002,9000000000000003"),
    ("378282246310005", "9000000000000004"),
    ("30569309025904", "9000000000000005"),
    ("3056 9309 0259 04", "9000000000000005"),
    ("004111111111111111", "9000000000000002"),
    ("a\n4111111111111111\nb", "a\n9000000000000002\nb"),
    ("4111111111111112", "4111111111111112"),
    ("14111111111111111", "14111111111111111"),
    ("4222222222222", "4222222222222"),
    ("3782 822463 10005", "3782 822463 10005"),
    ("1234 4111 1111 1111 1111", "1234 4111 1111 1111 1111"),
    ("４１１１１１１１１１１１１１１１", "４１１１１１１１１１１１１１１１"),
    ("", ""),
    (None, None),
]


@pytest.fixture(scope="module")
def seed(spark):
    return spark.createDataFrame(SEED, "ctrt_nmb string, contract_uid string")


def test_rewrite_cases(spark, seed):
    rows = [(i, t) for i, (t, _) in enumerate(TEXT_CASES)]
    df = spark.createDataFrame(rows, "id long, text string")
    out = {r["id"]: r["text"] for r in tokenize_table(df, [], ["text"], seed, SECRET).collect()}
    for i, (_, want) in enumerate(TEXT_CASES):
        assert out[i] == want, TEXT_CASES[i]


def test_all_zero_candidate_gets_minted_token(spark, seed):
    df = spark.createDataFrame([(1, "zeros 00000000000000 end")], "id long, text string")
    out = tokenize_table(df, [], ["text"], seed, SECRET).first()["text"]
    assert re.fullmatch(r"zeros [0-9]{16} end", out)
    assert "00000000000000" not in out


def test_card_column_cases(spark, seed):
    cells = ["4111111111111111", "378282246310005", "4111111111111112", "12-34", "N/A", None]
    df = spark.createDataFrame(list(enumerate(cells)), "id long, card string")
    out = {r["id"]: r["card"] for r in tokenize_table(df, ["card"], [], seed, SECRET).collect()}
    assert out[0] == "9000000000000002"
    assert out[1] == "9000000000000004"
    assert out[5] is None
    minted = [out[2], out[3], out[4]]
    assert all(re.fullmatch(r"[0-9]{16}", t) for t in minted)
    assert len(set(minted)) == 3
    assert not set(minted) & {t for _, t in SEED}


def test_same_key_same_token_across_columns_and_text(spark, seed):
    df = spark.createDataFrame(
        [(1, "4012888888881881", "note 4012-8888-8888-1881"), (2, "x", "4012888888881881")],
        "id long, card string, text string",
    )
    resolved = resolve_tokens(
        spark.createDataFrame([("4012888888881881",), ("0000000000000000",)], "card_key string"), seed, SECRET
    )
    out = apply_text_tokens(apply_card_tokens(df, ["card"], resolved), ["text"], resolved)
    rows = {r["id"]: r for r in out.collect()}
    token = rows[1]["card"]
    assert rows[1]["text"] == f"note {token}"
    assert rows[2]["text"] == token


def test_candidates_and_segments_round_trip(spark):
    texts = [t for t, _ in TEXT_CASES if t is not None] + ["a\r\nb 4111111111111111 c", "0041111111111111111"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = df.select("text", rebuild_text(segment_text("text")).alias("back")).collect()
    assert all(r["text"] == r["back"] for r in out)
    cands = df.select(card_candidates("text").alias("c")).collect()
    assert ["1234 4111 1111 1111"] in [r["c"] for r in cands]


def test_luhn_and_key(spark):
    values = ["4111111111111111", "4111111111111112", "", "0000", "4111 1111 1111 1111", "４１１１", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["ok"] for r in df.select(luhn_valid("v").alias("ok")).collect()]
    assert got == [True, False, False, True, False, False, False]
    keys = df.select(card_key("v").alias("k")).collect()
    assert keys[0]["k"] == "4111111111111111"
    assert keys[2]["k"] == "0" * 16
    assert keys[6]["k"] is None
    long = spark.createDataFrame([("004111111111111111",)], "v string").select(card_key("v").alias("k")).first()
    assert long["k"] == "4111111111111111"


def test_rewrite_keeps_unmapped_candidates(spark):
    df = spark.createDataFrame([("see 4111111111111111 and 5555555555554444",)], "t string")
    m = F.create_map(F.lit("4111111111111111"), F.lit("T1"))
    assert df.select(rewrite_text("t", m).alias("r")).first()["r"] == "see T1 and 5555555555554444"


def test_sql_function(spark):
    register_sql_functions(spark)
    got = spark.sql(
        "SELECT luhn_checksum('4111111111111111') a, luhn_checksum('4111-1111') b, luhn_checksum(NULL) c"
    ).first()
    assert (got["a"], got["b"], got["c"]) == (True, False, False)


def test_delivery_names(spark):
    names = ["orders_20240930.csv", "orders_2_20240930.csv", "orders_12345678_20240930.csv", "orders.csv",
             "orders_20241399.csv", "t_x_20240230.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(table_name("n").alias("t"), sequence_number("n").alias("s"), file_date("n").alias("d")).collect()
    assert [r["t"] for r in rows] == ["orders", "orders", "orders", None, None, None]
    assert [r["s"] for r in rows] == [None, 2, 12345678, None, None, None]
    assert str(rows[2]["d"]) == "2024-09-30"
