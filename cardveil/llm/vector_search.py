"""Exact k-nearest search by inner product with a vector-approximation file.

Every component is quantised into one of 256 cells. The scan touches only the
one-byte cells and bounds each inner product from both sides; exact vectors are
then read best bound first, and reading stops once no unread vector can reach
the k-th score. The answer is exact whatever the data.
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

CELLS = 256
BLOCK = 8192  # vectors or queries that one task compares at once


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per id; ids and components must be there."""
    whole = F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    return vectors.filter(whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _padded(rows: pd.Series, width: int, dtype) -> np.ndarray:
    out = np.zeros((len(rows), width), dtype)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself excluded.

    Both inputs have ``vec_id`` and ``vector`` (array of long); more columns are
    ignored. Returns ``query_id, rank, vec_id, score``; ties go to the smaller
    id, and a query with fewer than ``k`` partners returns them all. A vector
    that is null or holds a null takes no part. Rows repeated under one id count
    once, with the smallest vector; shorter vectors are padded with zeros.
    """
    ship_package(vectors.sparkSession)
    exact = saved(_usable(vectors), "vectors")
    asked = saved(_usable(queries).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "queries")
    low, high, width, count = exact.agg(
        F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector")), F.count(F.lit(1))
    ).first()
    n_queries = asked.count()
    low, high, width = min(low or 0, 0), max(high or 0, 0), max(width or 0, 1)
    cell = (high - low) // CELLS + 1
    # Of equal vectors only the k + 1 smallest ids can appear in any answer.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = exact.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    cells = F.transform("vector", lambda x: F.floor((x - low) / cell).cast("short"))
    blocks, query_blocks = max(1, math.ceil(count / BLOCK)), max(1, math.ceil(n_queries / BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    scanned = distinct.select(
        "vec_id", cells.alias("cells"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        every(query_blocks).alias("query_block"),
    )
    asking = asked.select(
        "query_id", "query", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("query_block"),
        every(blocks).alias("block"),
    )

    def bound(near: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        """Of one block, the vectors that may be among the k best of each query."""
        parts = []
        if len(near) and len(ask):
            floor = _padded(near.cells, width, np.float64) * cell + low
            for i, row in enumerate(near.cells):
                floor[i, len(row) :] = 0
            ids = near.vec_id.to_numpy()
            for start in range(0, len(ask), 256):
                some = ask.iloc[start : start + 256]
                q = _padded(some["query"], width, np.float64)
                base = q @ floor.T
                below, above = (cell - 1) * np.minimum(q, 0).sum(1), (cell - 1) * np.maximum(q, 0).sum(1)
                for i, query_id in enumerate(some.query_id):
                    other = ids != query_id
                    s, v = base[i][other], ids[other]
                    least = np.partition(s, len(s) - k)[len(s) - k] + below[i] if len(s) > k else -np.inf
                    stay = s + above[i] >= least
                    parts.append(
                        pd.DataFrame({"query_id": query_id, "vec_id": v[stay], "lower": s[stay] + below[i], "upper": s[stay] + above[i]})
                    )
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "lower": [], "upper": []})

    keys = ["block", "query_block"]
    bounded = (
        scanned.groupBy(*keys)
        .cogroup(asking.groupBy(*keys))
        .applyInPandas(bound, "query_id long, vec_id long, lower double, upper double")
    )
    bounded = saved(bounded, "bounds")

    def kth(scores: DataFrame, by: str, name: str) -> DataFrame:
        """The k-th best value of each query that has so many."""
        best = Window.partitionBy("query_id").orderBy(F.desc(by))
        return scores.withColumn("r", F.row_number().over(best)).filter(F.col("r") <= k).groupBy("query_id").agg(
            F.when(F.count(F.lit(1)) == k, F.min(by)).otherwise(F.lit(float("-inf"))).alias(name)
        )

    def read(pairs: DataFrame) -> DataFrame:
        """Exact scores of the given pairs."""
        product = F.aggregate(
            F.zip_with("query", "vector", lambda a, b: F.coalesce(a * b, F.lit(0))), F.lit(0).cast("long"), lambda s, x: s + x
        )
        return pairs.join(exact, "vec_id").join(asked, "query_id").select("query_id", "vec_id", product.alias("score"))

    able = bounded.join(kth(bounded, "lower", "least"), "query_id").filter(F.col("upper") >= F.col("least"))
    order = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    able = saved(able.select("query_id", "vec_id", "upper", F.row_number().over(order).alias("turn")), "survivors")
    first = saved(read(able.filter(F.col("turn") <= k)), "first-read")
    rest = able.filter(F.col("turn") > k).join(kth(first, "score", "reached"), "query_id")
    scores = first.unionByName(read(rest.filter(F.col("upper") >= F.col("reached"))))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scores.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def integer_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector`` with each component x as floor(scale * x); null unless all are finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.select("vec_id", F.when(finite, whole).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = integer_vectors(table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


# The same answer in DuckDB by comparing every query with every vector.
NEAREST_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(CAST(x AS DOUBLE) * 1024) AS BIGINT)) AS vector
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_sum(list_transform(range(1, len(q.vector) + 1), lambda i: q.vector[i] * c.vector[i])) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
