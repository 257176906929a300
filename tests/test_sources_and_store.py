"""Files, stored versions and times, with small made-up inputs."""

import os
from cardveil.operators.token_map import merge_token_map
from cardveil.sources.files import read_delivery, read_mapping_csv
from cardveil.sources.token_store import TokenStore

PAIR = "ctrt_nmb string, contract_uid string"


def test_file_names_come_back_as_they_are_on_disk(spark, tmp_path):
    (tmp_path / "t a+b_20240930.csv").write_text("x\n1\n")
    assert [tuple(r) for r in read_delivery(spark, str(tmp_path)).collect()] == [("t a+b_20240930.csv", "1")]


def test_mapping_files_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "a 1.csv").write_text("ctrt_nmb,contract_uid\n1,2\n")
    (tmp_path / "b.csv").write_text("contract_uid,other,ctrt_nmb\n4,x,3\n")
    assert sorted(map(tuple, read_mapping_csv(spark, str(tmp_path)).collect())) == [("1", "2"), ("3", "4")]


def test_supplied_tokens_are_trimmed_of_all_white_space(spark):
    stored = spark.createDataFrame([], PAIR)
    feed = spark.createDataFrame([("4" * 16, "\t"), ("5" * 16, " 12\n")], PAIR)
    assert [tuple(r) for r in merge_token_map(stored, feed).collect()] == [("5" * 16, "12")]


def test_a_half_written_version_does_not_block_the_next(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    pairs = spark.createDataFrame([("1", "2")], PAIR)
    store.write_version(pairs, 1)
    os.makedirs(tmp_path / "v000002")
    (tmp_path / "v000002" / "part-0.parquet").write_text("cut off")
    store.compact(1)
    assert store.current_version() == 3
    assert [tuple(r) for r in store.load().collect()] == [("1", "2")]
