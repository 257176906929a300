"""Damaged rows of delimited files. Names are made up, card numbers are public test numbers."""

from cardveil.operators.lines import damaged_rows, parse_lines
from cardveil.plans.convert import column_names, convert_lines
from cardveil.sources.token_store import TokenStore

LINES = "delivery string, line_no bigint, line string"
CARD = "4111111111111111"


def numbered(name, *texts):
    return [(name, i, text) for i, text in enumerate(texts, 1)]


def test_each_kind_of_damage(spark):
    rows = numbered(
        "a", " \t", 'x,"y ""z""",w', "", "1,2,3", ",,", '"",5" pipe,"a,b"', '"a""b",c,""""', "1,2,3,4", "1,2", '"open,2,3', '1,"shut"x,3',
        '1,2,"3" ', "1,2,", '1,2,3"', 'one', '"' + "q" * 50_000 + '",2,3', "é,　,\r",
    )
    rows += numbered("b", '"open', "1", "", "2,3") + numbered("c", "only header")
    parsed = parse_lines(spark.createDataFrame(rows, LINES).repartition(3))
    found = {(r["delivery"], r["line_no"]): (r["problem"], r["fields"]) for r in damaged_rows(parsed).collect()}
    assert found == {
        ("a", 8): ("too many fields", 4), ("a", 9): ("too few fields", 2), ("a", 10): ("quotes", None), ("a", 11): ("quotes", None),
        ("a", 12): ("quotes", None), ("a", 15): ("too few fields", 1), ("b", 2): ("header", None), ("b", 4): ("header", None),
    }
    assert parsed.count() == 16
    assert parse_lines(spark.createDataFrame([], LINES), "|").count() == 0


def test_column_names_stay_apart():
    assert column_names(["a", None, "A", "delivery", "a"]) == ["a", "column#2", "A#3", "delivery#4", "a#5"]


def test_headers_in_another_order_share_a_run(spark, tmp_path):
    policy = "table_name string, container string, cc_columns array<string>, free_text_columns array<string>, skip_check_columns array<string>, delimiter string"
    policies = spark.createDataFrame([("t_t", "lake1", [], [], [], "|")], policy)
    names = [f"t_t_{i}_20240930.csv" for i in range(4)]
    rows = numbered(names[0], "a|b|c", "1|2|3") + numbered(names[1], 'c|"a"|b', "3|1|2") + numbered(names[2], "b|c|a", "2||1")
    rows += numbered(names[3], "b|a|b", "2|1|5")
    runs = convert_lines(
        spark.createDataFrame(rows, LINES), "|", policies, TokenStore(spark, str(tmp_path / "map")), bytes(16), str(tmp_path / "work"),
        lake_root=str(tmp_path / "lake"),
    )
    found = [sorted((r.asDict() for r in run.accepted.collect()), key=str) for run in runs]
    same = [{"delivery": n, "a": "1", "b": "2", "c": c} for n, c in zip(names, ("3", "3", None))]
    assert found == [same, [{"delivery": names[3], "b": "2", "a": "1", "b#3": "5"}]]
