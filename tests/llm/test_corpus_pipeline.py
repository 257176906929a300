"""The corpus pipeline and the sizes that its models learn from, on small texts made up for these tests."""

import random

import pytest

import corpus_pipeline
from cardveil.llm import mixing, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "This notice stands under every page."
pick = random.Random(11)


def prose(words=60):
    return " ".join("".join(pick.choice("abcdefghilmnoprstu") for _ in range(pick.randint(2, 8))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: f"{prose()}\n{NOTICE}" for i in range(60)}
    texts |= {100 + i: " ".join("#!" + w.upper() + "!!" for w in prose().split()) for i in range(20)}
    texts |= {200: texts[5].replace(NOTICE, "End."), 300: None, 301: ""}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_part_and_a_stopped_run_goes_on(spark, folder, tmp_path, monkeypatch):
    stages, done = corpus_pipeline.STAGES, []

    def watched(name, stage, fails):
        def call(*args):
            done.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s, n == "mixing") for n, s in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s, False) for n, s in stages])
    encoded = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    assert done == [n for n, _ in stages[:4]] + [n for n, _ in stages[3:]]

    left = [{r["doc_id"]: r for r in spark.read.parquet(f"{tmp_path}/{i}-{n.replace(' ', '-')}").collect()} for i, (n, _) in enumerate(stages[:4], 1)]
    assert set(left[0]) == {*range(60), 200}
    assert set(left[1]) == set(left[0]) and [i for i, r in left[1].items() if NOTICE in r["text"]] == [59]
    assert all(r["n_chars"] == len(r["text"]) for r in left[1].values())
    assert set(left[2]) == set(left[1]) - {200}
    assert set(left[3]) <= set(left[2]) and all(left[2][i] == r for i, r in left[3].items())
    assert {r["doc_id"] for r in encoded} == set(left[3]) and all(len(r["ids"]) > 2 for r in encoded)


def test_stages_take_an_empty_table(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, empty, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_neither_empty_nor_common_texts_fill_the_training_sample(spark, monkeypatch):
    sizes, keep = [], quality.saved
    monkeypatch.setattr(quality, "saved", lambda df, purpose: sizes.append((saved := keep(df, purpose)).count()) or saved)
    texts = [None] * 3000 + ["one common text of ordinary words"] * 3000 + [prose(20) for _ in range(600)] + ["#! !! ?? ## " * 9 + str(i) for i in range(400)]
    quality.score_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), max_training=800)
    assert 50 <= sizes[0] <= 400  # a fifth of the texts with words, each different one once


def test_all_white_space_parts_tokens(spark):
    docs = spark.createDataFrame([(1, "a b\nc d\te  f\r\n"), (2, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([], "doc_id long, domain string")
    assert {r["row"]["doc_id"]: r["n_tokens"] for r in mixing.mix(docs, labelled, {"x": 1.0}).collect()} == {1: 6, 2: 0}
