"""Hard negatives for contrastive training, found by Fagin's threshold algorithm.

For every anchor the nearest vectors of its own label are its positives. A hard
negative has another label and a score within a window below the positive's.
Vectors are searched in blocks. A block keeps one list per dimension, sorted by
component; an anchor reads each list from the end that its own sign prefers, and
scores every vector that it meets there in whole numbers. The last components
read bound the score of all vectors not met so far, so the search ends once this
threshold falls below the k-th score of every window.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import saved
from cardveil.session import ship_package

BLOCK = 8192  # vectors or anchors that one task compares at once
STEP = 64  # entries of each list read before the first check of the threshold
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class SortedLists:
    """The vectors of a block with the order of their components in each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.upward = np.argsort(vectors, axis=0, kind="stable").T
        self.downward = self.upward[:, ::-1]

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple], k: int) -> list[np.ndarray]:
        """For each window (low, high) of 100 x score, positions and scores of the ``k`` best allowed vectors in it."""
        count, depth, step = len(self.ids), 0, STEP
        up = np.flatnonzero(anchor < 0)
        down = np.flatnonzero(anchor > 0) if anchor.any() else np.array([0])
        met, found = np.zeros(count, bool), [np.empty((2, 0), np.int64) for _ in windows]
        while depth < count:
            end = min(depth + step, count)
            now = np.zeros(count, bool)
            now[self.upward[up, depth:end]] = True
            now[self.downward[down, depth:end]] = True
            new = np.flatnonzero(now & ~met & allowed)
            met |= now
            scores = self.vectors[new] @ anchor
            threshold = sum((self.vectors[lists[dims, end - 1], dims] * anchor[dims]).sum() for lists, dims in ((self.upward, up), (self.downward, down)))
            open_windows = 0
            for i, (low, high) in enumerate(windows):
                inside = (100 * scores >= low) & (100 * scores <= high)
                both = np.concatenate([found[i], [new[inside], scores[inside]]], axis=1)
                found[i] = both[:, np.lexsort((self.ids[both[0]], -both[1]))[:k]]
                full = found[i].shape[1] == k and threshold < found[i][1, -1]
                open_windows += not (full or 100 * threshold < low)
            if not open_windows:
                break
            depth, step = end, 2 * step
        return found


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _search(vectors: DataFrame, anchors: DataFrame, width: int, count: int, n_anchors: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors for each window of each anchor, by the anchor's label or by any other.

    ``anchors`` has ``vec_id, label, vector`` and ``windows``, an array of (positive_id, positive_score, low, high).
    """
    blocks, anchor_blocks = max(1, math.ceil(count / BLOCK)), max(1, math.ceil(n_anchors / BLOCK))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    near = vectors.select("*", dealt(blocks).alias("block"), every(anchor_blocks).alias("anchor_block"))
    asked = anchors.select("*", dealt(anchor_blocks).alias("anchor_block"), every(blocks).alias("block"))

    def find(near: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(near) and len(asked):
            lists = SortedLists(near["vec_id"].to_numpy(), near["label"].to_numpy(), _matrix(near["vector"], width))
            for anchor, vector in zip(asked.itertuples(), _matrix(asked["vector"], width)):
                allowed = ((lists.labels == anchor.label) == same_label) & (lists.ids != anchor.vec_id)
                windows = [(w["low"], w["high"]) for w in anchor.windows]
                for window, (places, scores) in zip(anchor.windows, lists.best(vector, allowed, windows, k)):
                    parts.append((anchor.vec_id, window["positive_id"], window["positive_score"], lists.ids[places], scores))
        found = pd.DataFrame(parts, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
        return found.explode(["vec_id", "score"]).dropna(subset="vec_id")

    keys = ["block", "anchor_block"]
    found = saved(near.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(find, _FOUND), "found")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, vector`` (array of long), ``anchors`` has
    ids of some of them as ``vec_id``. Scores are inner products; ties go to the
    smaller id. An anchor's positives are the ``positives`` best other vectors of
    its label; each gets its ``negatives`` best vectors of other labels that
    score from ``least`` to ``most`` per cent of it, or all if there are fewer.
    Rows without an id or label, and vectors that are null or hold a null, take
    no part. Rows repeated under one id count once, the smallest label and
    vector; shorter vectors are padded with zeros. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    usable = vectors.filter(whole).groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("v"))
    usable = saved(usable.select("vec_id", "v.label", "v.vector"), "labelled-vectors")
    asked = saved(usable.join(anchors.select("vec_id"), "vec_id", "left_semi"), "anchors")
    count, width = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    sizes = {"width": max(width or 0, 1), "count": count, "n_anchors": asked.count()}

    window = "struct<positive_id: long, positive_score: long, low: long, high: long>"
    longest = F.lit((1 << 63) - 1)
    any_score = F.struct(F.lit(0), F.lit(0), -longest, longest).cast(window)
    friends = _search(usable, asked.withColumn("windows", F.array(any_score)), **sizes, k=positives, same_label=True)
    bounds = F.struct("vec_id", "score", least * F.col("score"), most * F.col("score")).cast(window)
    windows = friends.groupBy("anchor_id").agg(F.collect_list(bounds).alias("windows"))
    asked = saved(asked.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "windows")
    found = _search(usable, asked, **sizes, k=negatives, same_label=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh one has the next label instead of its own."""
    rows = table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select("vec_id", label.alias("label"), F.when(finite, whole).alias("vector"))
    return hard_negatives(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


# The same answer in DuckDB by comparing every anchor with every vector.
HARD_NEGATIVES_SQL = """
WITH v AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
         list_transform(embedding, lambda x: CAST(floor(CAST(x AS DOUBLE) * 256) AS BIGINT)) AS vector
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS same,
         CAST(list_sum(list_transform(range(1, len(a.vector) + 1), lambda i: a.vector[i] * c.vector[i])) AS BIGINT) AS score
  FROM v a JOIN v c ON a.vec_id <> c.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
  SELECT * FROM scored WHERE same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT p.anchor_id, p.vec_id AS positive_id,
       CAST(row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id) AS INTEGER) AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n ON p.anchor_id = n.anchor_id AND NOT n.same
WHERE 30 * p.score <= 100 * n.score AND 100 * n.score <= 90 * p.score
QUALIFY rank <= 10
"""
