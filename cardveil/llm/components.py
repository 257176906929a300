"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardveil.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (a, b); a component is its smallest id.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours to its smallest one, then its smaller neighbours. A hot id costs
    one partial minimum per task and one splittable join.
    """
    links = links.filter(F.col("a") != F.col("b"))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(links, "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.filter(F.col("b") > F.col("a")).join(least, "a")
        large = large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smaller, "a")
        small = small.select("a", F.col("least").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = saved(small.filter(F.col("a") != F.col("b")).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
