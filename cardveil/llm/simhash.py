"""Near-duplicate documents by SimHash fingerprints, told apart by pivot distance tables.

Two fingerprints that differ in few bits agree in at least one of ``radius + 1``
parts, so they meet in a bucket of that part. A bucket with too many members is
dealt out again by parts of its remaining bits; as fingerprints are distinct,
that ends, and no task ever sees a large group.

Inside a bucket, a table holds every member's Hamming distance to a number of
reference fingerprints. By the triangle inequality a pair is out once its
distances to any reference differ by more than the radius. What survives all
references is verified bit by bit. Members that are linked already are not
compared again, so a group of copies gives as many links as members.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import saved
from cardveil.llm.components import connected_components
from cardveil.session import ship_package

SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 32, np.uint64, endpoint=False)
LIMIT = 4096  # most members of a bucket that one task compares
PIECE = 1 << 20  # bytes of a text that are split into words at once
_SPACE = re.compile(rb"[ \t-\r]")


def shingle_hashes(text: str | None, words: int = 3) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``words`` lower-cased words, some at a time; a shorter text is one run."""
    data, carried, start, short = (text or "").encode("utf-8").lower(), [], 0, True
    while start < len(data):
        cut = _SPACE.search(data, start + PIECE)
        end = cut.start() if cut else len(data)
        parts = carried + data[start:end].split()
        start, carried = end, parts[len(parts) - min(words - 1, len(parts)) :]
        if len(parts) >= words:
            joined = b" ".join(parts)
            ends = np.cumsum([len(p) + 1 for p in parts])
            starts = np.concatenate([[0], ends[:-words]]).tolist()
            runs = zip(starts, (ends[words - 1 :] - 1).tolist())
            yield np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in runs), np.uint64, len(starts))
            short = False
    if short and carried:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), SEED)], np.uint64)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64 bits that are set in over half of the text's shingle hashes; 0 without words."""
    ones, count = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, words):
        count += len(hashes)
        for start in range(0, len(hashes), 1 << 16):
            octets = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8)
            ones += np.unpackbits(octets).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def _fingerprints(words: int):
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "bits": [fingerprint(text, words) for text in frame["text"]]})

    return of


def _parts(fixed: int, count: int) -> list[int]:
    """The bits outside ``fixed`` dealt into ``count`` parts, each joined with ``fixed``; signed masks."""
    free = [i for i in range(64) if not fixed >> i & 1]
    masks = [(fixed & (1 << 64) - 1) | sum(1 << i for i in free[part * len(free) // count : (part + 1) * len(free) // count]) for part in range(count)]
    return [mask - (mask >> 63 << 64) for mask in masks]


def linked(bits: np.ndarray, bucket: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Positions of linked members, enough to join all that are close within a bucket.

    ``bucket`` numbers the buckets, the largest first, and their members lie together.
    """
    distances = np.bitwise_count(bits ^ PIVOTS[:, None]).astype(np.int8)
    sizes = np.bincount(bucket)
    group = np.arange(len(bits))
    links = []

    def root(x: int) -> int:
        while group[x] != x:
            x = group[x]
        return x

    for apart in range(1, int(sizes[0])):
        reach = int(sizes[sizes > apart].sum())
        a = np.flatnonzero(bucket[: reach - apart] == bucket[apart:reach])
        a = a[group[a] != group[a + apart]]
        for to_pivot in distances:
            a = a[np.abs(to_pivot[a] - to_pivot[a + apart]) <= radius]
            if not len(a):
                break
        a = a[np.bitwise_count(bits[a] ^ bits[a + apart]) <= radius]
        for x in a.tolist():
            one, other = root(x), root(x + apart)
            if one != other:
                group[max(one, other)] = min(one, other)
                links.append((x, x + apart))
        while len(a) and (group[group] != group).any():
            group = group[group]
    return links


def _links(radius: int):
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["ids"].map(len)
            frame = frame.loc[sizes.sort_values(ascending=False, kind="stable").index]
            if len(frame):
                ids = np.concatenate(frame["ids"].to_numpy())
                bits = np.concatenate(frame["bits"].to_numpy()).astype(np.int64).view(np.uint64)
                found = linked(bits, np.repeat(np.arange(len(frame)), frame["ids"].map(len)), radius)
                found = np.array(found, np.int64).reshape(-1, 2)
                yield pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return of


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that join all of ``prints`` (id, bits; distinct) within ``radius`` bits of each other."""
    links = prints.sparkSession.createDataFrame([], "a long, b long")
    masks, rest = {0: _parts(0, radius + 1)}, prints.withColumn("fixed", F.lit(0).cast("long"))
    while True:
        long = lambda x: F.lit(x).cast("long")
        finer = F.create_map(*[x for mask, parts in masks.items() for x in (long(mask), F.array(*map(long, parts)))])
        dealt = rest.select("id", "bits", F.explode(finer[F.col("fixed")]).alias("fixed"))
        dealt = saved(dealt.select("id", "bits", "fixed", F.col("bits").bitwiseAND(F.col("fixed")).alias("part")), "parts")
        sizes = saved(dealt.groupBy("fixed", "part").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "part-sizes")
        shared = dealt.join(sizes, ["fixed", "part"])
        members = F.collect_list(F.struct("id", "bits"))
        buckets = shared.filter(F.col("size") <= LIMIT).groupBy("fixed", "part").agg(members.alias("m"))
        found = buckets.select(F.col("m.id").alias("ids"), F.col("m.bits").alias("bits")).mapInPandas(_links(radius), "a long, b long")
        links = links.unionByName(saved(found, "links"))
        crowded = [row["fixed"] for row in sizes.filter(F.col("size") > LIMIT).select("fixed").distinct().collect()]
        if not crowded:
            return links
        rest = shared.filter(F.col("size") > LIMIT).select("id", "bits", "fixed")
        masks = {mask: _parts(mask, radius + 1) for mask in crowded}


def near_copies(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; a component is named after its smallest id. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Rows without an
    id are left out, rows repeated under one id are all returned, and other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    prints = saved(docs.mapInPandas(_fingerprints(words), "doc_id long, bits long"), "fingerprints")
    heads = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    parts = connected_components(close_fingerprints(heads, radius))
    named = saved(heads.join(parts, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id")), "components")
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(named, "bits").select("doc_id", text.alias("fingerprint"), "component_id")


def near_copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose fingerprints differ in three bits or fewer."""
    return near_copies(table(spark, folder, "documents"))
