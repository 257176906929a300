"""Protection gates and publishing on small built deliveries.

Card numbers are public test numbers; tokens and names are made up for the tests.
"""

import os

import pytest

from cardveil.operators.publish import stage_by_delivery
from cardveil.plans import protect
from cardveil.plans.protect import protect_deliveries
from cardveil.sources.token_store import TokenStore

SECRET = bytes(range(16))
POLICIES = [
    ("t_a", "lake1", ["card"], ["note"], ["skipme"], None),
    ("t_b", None, ["card"], [], [], None),
]
POLICY_SCHEMA = (
    "table_name string, container string, cc_columns array<string>, free_text_columns array<string>, "
    "skip_check_columns array<string>, delimiter string"
)
SCHEMA = "delivery string, card string, note string, plain string, skipme string"


def run(spark, tmp_path, rows, map_rows=None):
    df = spark.createDataFrame(rows, SCHEMA)
    policies = spark.createDataFrame(POLICIES, POLICY_SCHEMA)
    store = TokenStore(spark, str(tmp_path / "map"))
    if map_rows:
        store.append(spark.createDataFrame(map_rows, "ctrt_nmb string, contract_uid string"))
    result = protect_deliveries(
        df, policies, store, SECRET, str(tmp_path / "work"), lake_root=str(tmp_path / "lake"),
        ledger_path=str(tmp_path / "ledger"),
    )
    outcomes = {r["delivery"]: r for r in result.outcomes.collect()}
    return result, outcomes, store


def test_gates(spark, tmp_path):
    rows = [
        ("t_a_1_20240930.csv", "4111111111111111", "card 5555555555554444 here", "x", "4012888888881881"),
        ("t_a_1_20240930.csv", "4111111111111111", "card 5555555555554444 here", "x", "4012888888881881"),
        ("t_a_2_20240930.csv", "4111111111111111", None, "raw 4012888888881881", None),
        ("t_a_3_20240930.csv", "4111-1111-1111-1111", None, None, None),
        ("t_b_20240930.csv", "4111111111111111", None, None, None),
        ("t_c_20240930.csv", "4111111111111111", None, None, None),
    ]
    result, outcomes, store = run(spark, tmp_path, rows)
    assert outcomes["t_a_1_20240930.csv"]["status"] == "processed"
    assert outcomes["t_a_1_20240930.csv"]["row_count"] == 2
    assert outcomes["t_a_2_20240930.csv"]["reason"] == "raw card number detected"
    assert outcomes["t_a_3_20240930.csv"]["reason"] == "card value longer than 16 characters"
    assert outcomes["t_b_20240930.csv"]["reason"] == "no route"
    assert outcomes["t_c_20240930.csv"]["reason"] == "no policy for table"
    out = result.accepted.collect()
    assert len(out) == 2
    assert out[0]["card"] != "4111111111111111" and "5555555555554444" not in out[0]["note"]
    assert out[0]["skipme"] == "4012888888881881"
    dest = tmp_path / "lake" / "lake1" / "t_a" / "2024" / "09" / "t_a_1_20240930"
    assert (dest / "_SUCCESS").exists()
    marker = tmp_path / "lake" / "trigger" / "t_a" / "t_a_1_20240930.trigger"
    assert marker.read_text().strip() == "2"
    assert not os.path.exists(tmp_path / "lake" / "lake1" / "t_a" / "2024" / "09" / "t_a_2_20240930")
    findings = spark.read.parquet(result.findings_path).collect()
    assert {f["masked"] for f in findings} == {"************1881"}
    # Minted pairs were appended; a second run mints nothing.
    minted_first = result.minted.count()
    assert minted_first > 0
    again = protect_deliveries(
        spark.createDataFrame(rows[:2], SCHEMA), spark.createDataFrame(POLICIES, POLICY_SCHEMA), store, SECRET,
        str(tmp_path / "work2"),
    )
    assert again.minted.count() == 0
    assert sorted(again.accepted.collect()) == sorted(result.accepted.collect())


def test_known_token_is_not_a_leak_and_bad_map_rejects_all(spark, tmp_path):
    rows = [("t_a_1_20240930.csv", "4111111111111111", None, "9000000000000001", None)]
    _, outcomes, _ = run(spark, tmp_path / "one", rows, [("6011111111111117", "9000000000000001")])
    assert outcomes["t_a_1_20240930.csv"]["status"] == "processed"
    _, outcomes, _ = run(spark, tmp_path / "two", rows, [("6011111111111117", None)])
    assert outcomes["t_a_1_20240930.csv"]["reason"] == "token map has missing or empty tokens"


def test_publish_refuses_existing_folder(spark, tmp_path):
    rows = [("t_a_1_20240930.csv", "4111111111111111", None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    policies = spark.createDataFrame(POLICIES, POLICY_SCHEMA)
    store = TokenStore(spark, str(tmp_path / "map"))
    lake = str(tmp_path / "lake")
    first = protect_deliveries(df, policies, store, SECRET, str(tmp_path / "w1"), lake_root=lake)
    second = protect_deliveries(df, policies, store, SECRET, str(tmp_path / "w2"), lake_root=lake)
    assert first.outcomes.first()["status"] == "processed"
    assert second.outcomes.first()["reason"] == "publish failed"
    assert spark.read.parquet(f"{lake}/lake1/t_a/2024/09/t_a_1_20240930").count() == 1


def test_each_delivery_is_one_staged_file_whatever_the_tasks(spark, tmp_path):
    rows = [(f"t_a_{d}_20240930.csv", "4111111111111111", None, None, None) for d in range(6) for _ in range(40)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(20)
    stage_by_delivery(df, str(tmp_path / "stage"))
    assert len(list((tmp_path / "stage").glob("*/part-*"))) == 6


def test_a_lost_row_refuses_its_delivery_alone(spark, tmp_path, monkeypatch):
    rows = [(f"t_a_{d}_20240930.csv", "4111111111111111", None, None, None) for d in (1, 1, 2, 2)]
    whole = protect.apply_card_tokens
    monkeypatch.setattr(protect, "apply_card_tokens", lambda *args, **kwargs: swap(whole(*args, **kwargs)))

    def swap(df):
        """A row of the first delivery turns up in the second, so the total is right."""
        one = df.where("delivery like 't_a_1%'").limit(1)
        return df.exceptAll(one).unionByName(df.where("delivery like 't_a_2%'").limit(1))

    _, outcomes, _ = run(spark, tmp_path, rows)
    assert {r["reason"] for r in outcomes.values()} == {"row count changed"}


@pytest.mark.parametrize("movable", [True, False])
def test_deliveries_are_published_by_moving_or_by_writing(spark, tmp_path, monkeypatch, movable):
    monkeypatch.setattr(protect, "can_move", lambda *paths: movable)
    rows = [("t_a_1_20240930.csv", "4111111111111111", "n", None, None), ("t_a_2_20240930.csv", None, None, None, None)]
    result, outcomes, _ = run(spark, tmp_path, rows)
    assert {r["status"] for r in outcomes.values()} == {"processed"}
    assert {(r["delivery"], r["note"]) for r in result.accepted.collect()} == {(rows[0][0], "n"), (rows[1][0], None)}
    for name in ("t_a_1_20240930", "t_a_2_20240930"):
        assert (tmp_path / "lake/lake1/t_a/2024/09" / name / "_SUCCESS").exists()
    assert (tmp_path / "work/stage").exists() and len(list((tmp_path / "work/stage").glob("delivery=*"))) == (0 if movable else 2)


def test_the_keys_of_all_columns_come_from_one_scan(spark, capsys):
    df = spark.createDataFrame([("t_a_1_20240930.csv", "4111111111111111", "x 4012888888881881")], "delivery string, card string, note string")
    roles = df.selectExpr("*", "array('card') AS __cv_cc", "array('note') AS __cv_text").withColumnsRenamed({"__cv_cc": protect.CC, "__cv_text": protect.TEXT})
    keys = protect.delivery_keys(roles, ["card"], ["note"])
    assert {r["card_key"] for r in keys.collect()} == {"4111111111111111", "4012888888881881"}
    keys.explain()
    assert "Union" not in capsys.readouterr().out
