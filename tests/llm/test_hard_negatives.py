"""Mined negatives against a comparison of all vectors, on vectors made up for these tests."""

import os

import duckdb
import numpy as np
import pytest

from cardveil.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<long>, score string, windows string"  # the last two clash with names used inside


def compared(rows, anchors, positives=5, negatives=10, least=30, most=90):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-score(vector, v), i, other) for i, (other, v) in rows.items() if i != anchor)
        for value, friend, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(i, -v) for v, i, other in scored if other != label and least * -value <= 100 * -v <= most * -value]
            out |= {(anchor, friend, rank, i, -value, v) for rank, (i, v) in enumerate(hard[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [30, 8192])
def test_negatives_equal_a_comparison_of_all_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    rng = np.random.default_rng(2)
    rows = {i: (int(rng.integers(3)), rng.integers(-9, 10, 6).tolist()) for i in range(150)}
    rows |= {i: (i % 3, [5, 5, 5, 5, 0, 0]) for i in range(150, 190)}  # ties
    rows |= {200: (1, [0] * 6), 201: (2, [7, 7]), 202: (7, [1] * 6), 203: (1, [])}
    odd = [(300, None, [9] * 6), (301, 1, None), (302, 1, [9, None]), (None, 1, [9] * 6)]
    made = [(i, label, v, "s", "w") for i, (label, v) in rows.items()]
    vectors = spark.createDataFrame(made + made[:5] + [(*row, "s", "w") for row in odd], SCHEMA)
    anchors = [0, 7, 151, 200, 201, 202, 203]
    found = mining.hard_negatives(vectors, spark.createDataFrame([(i,) for i in [*anchors, 0, 300, 999]], "vec_id long"))
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == compared(rows, anchors)
    assert mining.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_search_stops_before_the_end_of_the_lists(monkeypatch):
    monkeypatch.setattr(mining, "STEP", 4)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-100, 101, (3000, 2))
    lists = mining.SortedLists(np.arange(3000), np.zeros(3000), vectors)
    reads = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            reads.append(key)
            return super().__getitem__(key)

    lists.downward = lists.downward.view(Counted)
    anchor = np.array([3, 1])
    ((places, scores),) = lists.best(anchor, np.ones(3000, bool), [(-(1 << 62), 1 << 62)], 10)
    want = sorted((-s, i) for i, s in enumerate((vectors @ anchor).tolist()))[:10]
    assert list(zip((-scores).tolist(), places.tolist())) == want
    assert max(key[1].stop for key in reads if isinstance(key[1], slice)) < 1500


def test_embeddings_equal_their_reference_query(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{folder}/embeddings.parquet'")
    want = sorted(duck.execute(mining.HARD_NEGATIVES_SQL).fetchall())
    assert sorted(tuple(r) for r in mining.mine_embeddings(spark, folder).collect()) == want
