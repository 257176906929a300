"""Publishing from a folder of small made-up tables."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from cardveil.operators.publish import read_delivery_folders, write_delivery_folders

POLICY = "table_name string, container string, cc_columns array<string>, free_text_columns array<string>, skip_check_columns array<string>, delimiter string"


@pytest.fixture
def folder(spark, tmp_path):
    names = [f"t_a_{i}_20240930.csv" for i in range(4)] + ["t_none_20240930.csv"]
    rows = [(name, "x") for name in names for _ in range(2)]
    lake = [("lake", "lake1/t_a/2024/09/t_a_0_20240930/part-0"), ("lake", "trigger/t_a/t_a_1_20240930.trigger"), ("local", "lake1/t_a/2024/09/t_a_2_20240930/part-0")]
    tables = {
        "card_auths": spark.createDataFrame(rows, "delivery string, cno string"),
        "table_policies": spark.createDataFrame([("t_a", "lake1", [], [], [], None)], POLICY),
        "lake_objects": spark.createDataFrame(lake, "store string, rel_path string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def actions(df):
    return {r["delivery"][:5]: (r["action"], r["row_count"]) for r in df.collect()}


@pytest.fixture
def writes(monkeypatch):
    """The paths of all Parquet writes."""
    found, parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args, **kwargs: (found.append(path), parquet(self, path, *args, **kwargs))[1])
    return found


def test_folders_are_replaced_together(spark, tmp_path, writes):
    targets = [(name, f"{tmp_path}/out/{name[:-4]}") for name in ("a=1.csv", "b.csv")]
    for value in ("old", "new"):
        rows = spark.createDataFrame([("a=1.csv", value), ("a=1.csv", value), ("b.csv", value)], "delivery string, cno string")
        assert write_delivery_folders(rows, targets, "overwrite", aside=f"{tmp_path}/replaced") == {"a=1.csv": None, "b.csv": None}
    assert len(writes) == 2
    errors = write_delivery_folders(rows, targets, "errorifexists")
    assert all("FileExistsError" in error for error in errors.values()) and len(errors) == 2
    found = read_delivery_folders(spark, f"{tmp_path}/out", rows.schema)
    assert sorted(map(tuple, found.collect())) == [("a=1.csv", "new"), ("a=1.csv", "new"), ("b.csv", "new")]
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == ["a=1", "b"]
