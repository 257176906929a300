"""Drafted policies; card numbers are public test numbers, the rest is made up."""

from cardveil.operators.drafting import draft_policies

CARD, SPACED = "4111111111111111", "4012 8888 8888 1881"


def test_roles_follow_the_cells(spark):
    cells = [
        # card, half cards, text, merchant number, plain, empty
        (CARD, CARD, f"paid by {CARD}", CARD, "1234567890123456", None),
        (SPACED, "N/A", CARD, "12", "x", None),
        (None, None, None, "13", "", None),
    ]
    rows = [("t_a_7_20240930.csv", *c) for c in cells] + [("t_b_20240230.csv", *[None] * 6)]
    df = spark.createDataFrame(rows, "delivery string, card string, half string, note string, shop string, plain string, `none` string")
    found = {r["table_name"]: tuple(r)[1:] for r in draft_policies(df).collect()}
    assert found == {"t_a": (["card"], ["note"], ["half", "shop"]), "t_b": ([], [], [])}
    assert draft_policies(df.limit(0)).count() == 0


def test_cells_are_judged_in_one_pass(spark, capsys):
    df = spark.createDataFrame([("t_a_7_20240930.csv", CARD, "x")], "delivery string, card string, note string")
    draft_policies(df).explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and "Join" not in plan
