"""Files protected by a policy file, a caller's token service, and reports over time.

Card numbers are public test numbers; names, tokens and events are made up for the tests.
"""

import datetime
import json

from cardveil.operators.leaks import leaks_by_month
from cardveil.operators.ledger import ingest_metrics_history
from cardveil.plans.protect import protect_deliveries
from cardveil.sources.policies import read_policy_file
from cardveil.sources.token_store import TokenStore

POLICY = {
    "t_a": {"container": "lake1", "cc_columns": ["card"], "free_text_columns": ["note"], "delimiter": "\t", "owner": "x"},
    "t b": {"skip_check_columns": ["Q", "q", "Q"]},
}


def policy_file(tmp_path):
    path = tmp_path / "policy.json"
    path.write_text(json.dumps(POLICY, indent=2))
    return str(path)


def test_policy_file(spark, tmp_path):
    rows = read_policy_file(spark, policy_file(tmp_path)).orderBy("table_name").collect()
    assert rows == [("t b", None, [], [], ["Q", "q", "Q"], ","), ("t_a", "lake1", ["card"], ["note"], [], "\t")]


def test_token_service_refuses_only_what_it_cannot_answer(spark, tmp_path):
    def service(keys):
        return [None if k.endswith("4444") else "svc" + k[-4:] for k in keys]

    rows = [
        ("t_a_1_20240930.csv", "4111111111111111"),
        ("t_a_1_20240930.csv", "4012888888881881"),
        ("t_a_2_20240930.csv", "5555555555554444"),
        ("t_a_2_20240930.csv", "4111111111111111"),
    ]
    store = TokenStore(spark, str(tmp_path / "map"))
    run = protect_deliveries(
        spark.createDataFrame(rows, "delivery string, card string"),
        read_policy_file(spark, policy_file(tmp_path)),
        store,
        None,
        str(tmp_path / "work"),
        service=service,
        supplied=spark.createDataFrame([("4012-8888-8888-1881", " given ")], "ctrt_nmb string, contract_uid string"),
    )
    assert sorted(r["card"] for r in run.accepted.collect()) == ["given", "svc1111"]
    reasons = {r["delivery"]: r["reason"] for r in run.outcomes.collect()}
    assert reasons == {"t_a_1_20240930.csv": None, "t_a_2_20240930.csv": "no answer from the token service"}
    assert sorted(r[1] for r in store.load().collect()) == ["given", "svc1111"]


def test_leaks_by_month(spark):
    rows = [("t_a_1_20240930.csv", "note", 1, "**1"), ("t_a_2_20240901.csv", "note", 1, "**1"), ("t_a_2_20240901.csv", "note", 2, "**0")]
    found = leaks_by_month(spark.createDataFrame(rows, "delivery string, column_name string, ordinal int, masked string"))
    assert found.collect() == [("t_a", "note", "2024", "09", 3, 2, ["**0", "**1"])]
