"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles is reduced to minima under many hash
functions. Bands of whole minima find candidates; only the low bits of the
minima are kept, packed into bit planes, and a count of differing bits,
corrected for chance agreement, estimates the similarity of a candidate pair.
A second bit count, over the parities of the set's hashed elements, bounds how
far two sets differ at least, and so rejects pairs for certain. What passes both
is confirmed on the full sets, so no false link remains.

Copies never meet each other pair by pair. Equal sets are one class from the
start. In a bucket every class is first compared with one leader, the member
that shares the most buckets with others; after the confirmed links are merged,
only members of *different* components are compared with each other, which finds
the links that no leader shows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import saved
from cardveil.llm.components import connected_components
from cardveil.session import ship_package

# Two sets of similarity 0.8 share no band with probability (1 - 0.8 ** 5) ** 32 = 3e-6.
BANDS, ROWS, BITS = 32, 5, 2
MINIMA = BANDS * ROWS
PLANES = -(-MINIMA // 64)
PARITIES = 1024
_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 1 << 31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, MINIMA, np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_OFFSETS = _RANDOM.integers(0, 1 << 63, BANDS, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles of ``text``.

    Words are runs without ASCII white space, with A-Z lower-cased. A shorter
    text is one shingle of all its words; without words the set is empty.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    total = np.full(max(len(parts) - size + 1, 0) if size else 0, size, np.uint64)
    for i in range(size):
        total = _mixed(total * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + len(total)])
    return np.unique(total)


def signature(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys, and the packed low bits of the minima: ``BITS`` planes of ``PLANES`` words."""
    short, least = (found >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(least, (short[start : start + 1024, None] * _FACTORS + _OFFSETS).min(0), out=least)
    bands = _mixed((least.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(1, dtype=np.uint64) + _BAND_OFFSETS)
    low = _mixed(least.astype(np.uint64))
    planes = [
        np.packbits(np.pad(((low >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), (0, 64 * PLANES - MINIMA))) for b in range(BITS)
    ]
    return bands.view(np.int64), np.concatenate(planes).view(np.int64)


def parities(found: np.ndarray) -> np.ndarray:
    """For each of ``PARITIES`` slots, whether an odd number of elements fall into it, packed into words."""
    odd = np.bincount((found & np.uint64(PARITIES - 1)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_similar(percent: int) -> Column:
    """False only for pairs that are surely less similar than ``percent``.

    Elements of both sets cancel out of the parities, so the slots that differ
    are at most as many as the elements that only one set has.
    """
    apart = F.lit(0)
    for i in range(PARITIES // 64):
        apart = apart + F.bit_count(F.col("parities_a")[i].bitwiseXOR(F.col("parities_b")[i]))
    both = F.col("n_a") + F.col("n_b")
    return 100 * (both - apart) >= percent * (both + apart)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures, corrected for bits that agree by chance."""
    differ = F.lit(0)
    for word in range(PLANES):
        either = F.lit(0).cast("long")
        for plane in range(BITS):
            i = plane * PLANES + word
            either = either.bitwiseOR(a[i].bitwiseXOR(b[i]))
        differ = differ + F.bit_count(either)
    chance = 0.5**BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def least_estimate(percent: int) -> float:
    """Six standard errors under the wanted similarity: a true pair passes but for one in a billion."""
    chance = 0.5**BITS
    agree = percent / 100 + (1 - percent / 100) * chance
    return percent / 100 - 6 * math.sqrt(agree * (1 - agree) / MINIMA) / (1 - chance)


def _features(docs: DataFrame, words: int) -> DataFrame:
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                found = shingles(text, words)
                bands, bits = signature(found) if len(found) else (None, None)
                set_id = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                out.append((doc_id, len(found), set_id, bands, bits, parities(found)))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_id", "bands", "bits", "parities"])

    schema = "doc_id long, n_shingles long, set_id binary, bands array<long>, bits array<long>, parities array<long>"
    return docs.select("doc_id", "text").filter("doc_id is not null").mapInPandas(of, schema)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                some = frame.iloc[start : start + 500]
                yield pd.DataFrame({"id": some.doc_id, "found": [shingles(t, words).view(np.int64) for t in some.text]})

    return docs.select("doc_id", "text").mapInPandas(of, "id long, found array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    pairs = saved(pairs, "candidates")
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    sets = _sets(docs.join(wanted, "doc_id", "left_semi"), words)
    one = pairs.join(sets.select(F.col("id").alias("a"), F.col("found").alias("of_a")), "a")
    both = one.join(sets.select(F.col("id").alias("b"), F.col("found").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; a component is named after
    its smallest id, and only that document is kept. Null, empty and blank texts
    have no shingles and are linked with nothing. Rows without an id are left
    out; rows repeated under one id must repeat the text. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    features = saved(_features(docs, words), "signatures")
    classes = features.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("head"))
    classes = saved(classes, "classes")
    heads = features.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
    heads = heads.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bands", "bits", "parities")
    heads = saved(heads, "heads")
    marks = lambda side: heads.select(*[F.col(c).alias(f"{c}_{side}") for c in ("n", "bits", "parities")], F.col("id").alias(side))
    alike = estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= least_estimate(percent)
    alike = alike & may_be_similar(percent)

    members = heads.select("id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = saved(members.join(sizes, "band"), "buckets")
    known = saved(shared.groupBy("id").agg(F.sum("size").alias("met")), "popularity")
    leaders = shared.join(known, "id").groupBy("band").agg(F.max(F.struct("met", "id")).alias("leader"))
    star = shared.join(leaders, "band").filter("id <> leader.id").select(F.col("id").alias("a"), F.col("leader.id").alias("b"), "leader.met").distinct()
    star = star.join(marks("a"), "a").join(marks("b"), "b").filter(alike)
    best = star.groupBy("a").agg(F.max_by("b", F.struct("met", "b")).alias("b"))
    links = saved(_confirmed(best, docs, words, percent), "leader-links")

    merged = connected_components(links)
    placed = shared.join(merged, "id", "left").select("band", "id", F.coalesce("component", "id").alias("part"))
    placed = saved(placed, "placed")
    parts = placed.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("band").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
    mixed = placed.join(mixed.filter("parts > 1"), "band").select("band", "id", "part", "main")
    mixed = saved(mixed.join(heads.drop("bands"), "id"), "mixed-buckets")
    side = lambda rows, name: rows.select("band", *[F.col(c).alias(f"{c}_{name}") for c in ("part", "n", "bits", "parities")], F.col("id").alias(name), "main")
    # Everything against what is outside the bucket's largest component, each pair once.
    once = (F.col("part_a") != F.col("part_b")) & ((F.col("part_a") == F.col("main")) | (F.col("a") < F.col("b")))
    across = side(mixed, "a").join(side(mixed.filter("part <> main"), "b").drop("main"), "band").filter(once & alike)
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = links.unionByName(_confirmed(across, docs, words, percent))

    whole = connected_components(links)
    named = classes.join(whole, classes["head"] == whole["id"], "left")
    named = saved(named.select("set_id", F.coalesce("component", "head").alias("component")), "class-components")
    component = F.coalesce(F.col("component"), F.col("doc_id"))
    return features.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their word pairs."""
    return near_duplicates(table(spark, folder, "documents"), words=2)
