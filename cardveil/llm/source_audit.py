"""How far the vocabularies of a corpus' sources lie apart, language by language.

The index is built in one pass over the texts. Each task counts terms in memory,
some words at a time, until its block of postings is full, then spills the block
as runs sorted by term, one for each hash shard of each language. The runs of a
shard are heap-merged into term frequencies, at most ``FAN_IN`` tasks' runs at a
time, so memory stays bounded however many tasks there were. Distances between
sources come from smoothed frequencies: what a pair would differ by if its
sources shared no term is summed from histograms, and one more pass over the
terms corrects that for shared ones.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import saved
from cardveil.session import ship_package

BLOCK = 500_000  # words that a task holds before it counts them, and postings before it spills them
FRAME = 100_000  # postings that are handed on at once
FAN_IN = 512  # tasks whose runs are merged at once
PIECE = 1 << 20  # bytes of a text that are split into words at once
# Letters and all bytes of non-ASCII characters form terms; A-Z become lower case.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

RUN = ["lang", "shard", "task", "terms", "sources", "counts", "docs"]
_RUNS = "lang string, shard int, task int, terms array<string>, sources array<string>, counts array<long>, docs array<long>"
_FREQUENCIES = "lang string, term string, source string, count long, total long"
_CORRECTIONS = "lang string, low int, high int, correction long"


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of ``text`` in UTF-8, some at a time."""
    letters, start = text.encode("utf-8").translate(_LETTERS), 0
    while start < len(letters):
        end = letters.find(b" ", start + PIECE)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


class Block:
    """Postings of some documents in memory: how often each group of documents has a term, as numbers."""

    def __init__(self):
        self.terms, self.groups = defaultdict(count().__next__), defaultdict(count().__next__)
        self.postings = self.times = self.docs = np.zeros(0, np.int64)
        self._await()

    def _await(self) -> None:
        self.words, self.lengths, self.of_group, self.waiting = [], [], [], 0

    def add(self, lang: str, source: str, text: str) -> None:
        found = [np.fromiter(map(self.terms.__getitem__, terms), np.int32, len(terms)) for terms in terms_of(text)]
        self.words += found
        self.lengths.append(sum(map(len, found)))
        self.of_group.append(self.groups[lang, source])
        self.waiting += self.lengths[-1]

    def fold(self) -> None:
        """Count the words that wait into the postings, which take far less room."""
        if self.waiting:
            doc = np.repeat(np.arange(len(self.lengths)) << 32, self.lengths)
            doc |= np.concatenate(self.words)
            once, times = np.unique(doc, return_counts=True)
            found = np.array(self.of_group)[once >> 32] << 32 | once & 0xFFFFFFFF
            self.postings, place = np.unique(np.concatenate([self.postings, found]), return_inverse=True)
            self.times = np.bincount(place, np.concatenate([self.times, times])).astype(np.int64)
            self.docs = np.bincount(place, np.concatenate([self.docs, np.ones_like(times)])).astype(np.int64)
        self._await()

    def runs(self, shards: int, task: int) -> Iterator[pd.DataFrame]:
        """A run for each shard of each language: its terms in order, with occurrences and documents by source."""
        self.fold()
        if len(self.postings):
            groups, names = list(self.groups), np.array([t.decode() for t in self.terms], object)
            group, term = self.postings >> 32, self.postings & 0xFFFFFFFF
            shard = np.array([xxhash.xxh32_intdigest(t) % shards for t in self.terms])[term]
            langs, sources = (np.array(column, object) for column in zip(*groups))
            ranks = [np.argsort(sorted(range(len(keys)), key=keys.__getitem__)) for keys in (groups, names)]
            lang = np.unique(langs, return_inverse=True)[1][group]
            order = np.lexsort((ranks[0][group], ranks[1][term], shard, lang))
            cuts = np.flatnonzero(np.diff(lang[order] * shards + shard[order])) + 1
            rows, size = [], 0
            for run in np.split(order, cuts):
                of = group[run]
                rows.append((langs[of[0]], shard[run[0]], task, names[term[run]], sources[of], self.times[run], self.docs[run]))
                size += len(run)
                if size > FRAME:
                    yield pd.DataFrame(rows, columns=RUN)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=RUN)


def _runs(shards: int, most: int):
    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, block = TaskContext.get().partitionId(), Block()
        # Chained, so that a frame is let go before the next one is read.
        for doc in chain.from_iterable(map(lambda frame: zip(frame["lang"], frame["source"], frame["text"]), frames)):
            block.add(*doc)
            if block.waiting > most:
                block.fold()
                if len(block.postings) > most:
                    yield from block.runs(shards, task)
                    block = Block()
        yield from block.runs(shards, task)

    return index


def _merged(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[tuple]]]:
    """Each term of the given runs in order, with ``(source, count, docs)`` of every source."""
    runs = [zip(r.terms, r.sources, r.counts.tolist(), r.docs.tolist()) for frame in frames for r in frame.itertuples()]
    for term, postings in groupby(heapq.merge(*runs), itemgetter(0)):
        sources: dict[str, tuple[int, int]] = {}
        for _, source, times, docs in postings:
            before = sources.get(source, (0, 0))
            sources[source] = before[0] + times, before[1] + docs
        yield term, [(source, *n) for source, n in sorted(sources.items())]


def _rerun(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    postings = [(term, *of_source) for term, sources in _merged(frames) for of_source in sources]
    yield pd.DataFrame([(*key, *map(list, zip(*postings)))], columns=RUN)


def _frequencies(least_docs: int):
    def frequencies(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for term, sources in _merged(frames):
            if sum(docs for _, _, docs in sources) >= least_docs:
                total = sum(times for _, times, _ in sources)
                rows += [(key[0], term, source, times, total) for source, times, _ in sources]
            if len(rows) > 50_000:
                yield pd.DataFrame(rows, columns=["lang", "term", "source", "count", "total"])
                rows = []
        yield pd.DataFrame(rows, columns=["lang", "term", "source", "count", "total"])

    return frequencies


def term_frequencies(docs: DataFrame, least_docs: int, block: int = BLOCK, fan_in: int = FAN_IN) -> DataFrame:
    """``lang, term, source, count, total`` of terms in at least ``least_docs`` documents of their language.

    ``docs`` has ``lang, source, text`` without nulls; ``total`` counts the term in its whole language.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = saved(docs.select("lang", "source", "text").mapInPandas(_runs(shards, block), _RUNS), "runs")
    tasks = (runs.agg(F.max("task")).first()[0] or 0) + 1
    while tasks > fan_in:
        some = runs.withColumn("task", F.floor(F.col("task") / fan_in).cast("int"))
        runs = saved(some.groupBy("lang", "shard", "task").applyInPandas(_rerun, _RUNS), "runs")
        tasks = -(-tasks // fan_in)
    return saved(runs.groupBy("lang", "shard").applyInPandas(_frequencies(least_docs), _FREQUENCIES), "frequencies")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share in billionths, from 1; exact for any count."""
    billion = F.lit(10**9).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)")
    whole = F.nullif(total + 5 * terms, F.lit(0)).cast("decimal(20,0)")
    return 1 + F.call_function("div", billion, whole)


def _corrections(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For sources that share a term: the true difference less what the histograms assume, summed over terms."""
    for frame in frames:
        for lang, some in frame.groupby("lang"):
            term = np.repeat(np.arange(len(some)), some.sources.map(len))
            number, share, absent = (np.concatenate(some[c].to_numpy()).astype(np.int64) for c in ("sources", "shares", "absent"))
            pairs, values = [], []
            for apart in range(1, int(some.sources.map(len).max())):
                a = np.flatnonzero(term[:-apart] == term[apart:])
                b = a + apart
                true = np.abs(share[a] - share[b]) + np.abs(absent[a] - absent[b])
                values.append(true - np.abs(share[a] - absent[b]) - np.abs(absent[a] - share[b]))
                pairs.append(np.minimum(number[a], number[b]) << 32 | np.maximum(number[a], number[b]))
            if pairs:
                pair, place = np.unique(np.concatenate(pairs), return_inverse=True)
                total = np.zeros(len(pair), np.int64)
                np.add.at(total, place, np.concatenate(values))
                yield pd.DataFrame({"lang": lang, "low": pair >> 32, "high": pair & 0xFFFFFFFF, "correction": total})


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark a source.

    ``docs`` has ``text, lang, source``; nulls count as empty strings, repeated
    rows as further documents, and other columns are ignored. Returns
    ``lang, source, part, item, value, rank``. Part ``pair`` has a row for each
    other source of the language, the most distant first; part ``term`` the
    ``top`` terms that the source uses more than its language does. Values are
    differences of smoothed shares in billionths. A language whose terms are
    all rare has distances of 0 and no terms.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = term_frequencies(docs, least_docs)
    langs = found.groupBy("lang", "term").agg(F.first("total").alias("total")).groupBy("lang")
    langs = langs.agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_count"))
    counts = found.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = docs.select("lang", "source").distinct().join(counts, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["n", "terms", "lang_count"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    absent = F.coalesce(_share(F.lit(0), F.col("n"), F.col("terms")), F.lit(0))
    groups = saved(groups.withColumn("number", number).withColumn("absent", absent), "source-groups")

    shares = found.join(groups, ["lang", "source"])
    shares = shares.withColumn("share", _share(F.col("count"), F.col("n"), F.col("terms")))
    shares = shares.withColumn("usual", _share(F.col("total"), F.col("lang_count"), F.col("terms")))
    shares = saved(shares.select("lang", "source", "number", "term", "share", "usual", "absent"), "shares")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = shares.filter("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    marks = marks.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)

    one = groups.select("lang", "source", "terms", F.col("number").alias("a"), F.col("absent").alias("absent_a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("absent").alias("absent_b"))
    neither = F.abs(F.col("absent_a") - F.col("absent_b"))
    histogram = shares.groupBy("lang", F.col("number").alias("a"), F.col("absent").alias("absent_a"), "share").agg(F.count(F.lit(1)).alias("times"))
    alone = histogram.join(other, "lang").groupBy("lang", "a", "b")
    alone = saved(alone.agg(F.sum(F.col("times") * (F.abs(F.col("share") - F.col("absent_b")) - neither)).alias("alone")), "unshared")
    postings = F.sort_array(F.collect_list(F.struct("number", "share", "absent")))
    postings = shares.groupBy("lang", "term").agg(postings.alias("p"))
    postings = postings.select("lang", F.col("p.number").alias("sources"), F.col("p.share").alias("shares"), F.col("p.absent").alias("absent"))
    shared = postings.mapInPandas(_corrections, _CORRECTIONS).groupBy("lang", "low", "high").agg(F.sum("correction").alias("correction"))

    pairs = one.join(other, "lang").filter("a <> b").withColumns({"low": F.least("a", "b"), "high": F.greatest("a", "b")})
    pairs = pairs.join(alone, ["lang", "a", "b"], "left").join(
        alone.select("lang", F.col("a").alias("b"), F.col("b").alias("a"), F.col("alone").alias("alone_b")), ["lang", "a", "b"], "left"
    )
    pairs = pairs.join(shared, ["lang", "low", "high"], "left").fillna(0, ["alone", "alone_b", "correction"])
    value = F.col("terms") * neither + F.col("alone") + F.col("alone_b") + F.col("correction")
    pairs = pairs.select("lang", "source", "item", value.alias("value")).withColumn("rank", F.row_number().over(best))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(marks.withColumn("part", F.lit("term")).select(columns))


def audit_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents differ in their words."""
    return audit_sources(table(spark, folder, "documents"))
