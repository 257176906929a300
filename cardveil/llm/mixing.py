"""Repeat or thin out documents so that each domain gets its share of tokens.

A classifier taught by labelled documents gives every document a probability
for each domain, so a document may count partly towards several. Rates, one for
each document and never negative, are then fitted by projected gradient descent
on the squared gaps between the expected tokens of each domain and its target.
Each step is one distributed sum; only a few numbers per domain reach the driver.
A target that no rates can meet is reported by a warning.
"""

from __future__ import annotations

import warnings
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import saved

# Shares of all tokens by domain.
TARGETS = {"good": 0.88, "poor": 0.10, "toxic": 0.02}
MAX_LABELLED = 10_000  # labelled documents that the classifier learns from, picked by hash
N_FEATURES = 1 << 13
MISSED = 0.005  # a share further than this from its target is reported


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``row``, ``n_tokens`` (words) and ``posterior`` (one number for each domain) for every row of ``docs``.

    ``labelled`` has ``doc_id`` and ``domain``; other domains and ids without a
    text teach nothing. With fewer than two domains left, every document gets
    the same posterior. A null text has no tokens.
    """
    whole = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    known = labelled.filter(F.col("doc_id").isNotNull() & F.col("domain").isin(domains))
    known = known.groupBy("doc_id").agg(F.min("domain").alias("domain"))
    # At most max_labelled rows, so this side may be broadcast.
    known = saved(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "labelled-documents")
    label = reduce(lambda c, i: F.when(F.col("domain") == domains[i], float(i)).otherwise(c), range(len(domains)), F.lit(None).cast("double"))
    hashing = HashingTF(inputCol="words", outputCol="counts", numFeatures=N_FEATURES)
    scaling = Normalizer(inputCol="counts", outputCol="features", p=2.0)
    taught = docs.join(F.broadcast(known), "doc_id").select(words.alias("words"), label.alias("label"))
    taught = saved(scaling.transform(hashing.transform(taught)).select("features", "label"), "mixing-training")
    rows = docs.select(F.struct("*").alias("row"), words.alias("words"))
    seen = {int(r["label"]): r["count"] for r in taught.groupBy("label").count().collect()}
    if len(seen) < 2:
        constant = [float(i in seen) if seen else 1 / len(domains) for i in range(len(domains))]
        return rows.select("row", F.size("words").cast("long").alias("n_tokens"), F.array(*map(F.lit, constant)).alias("posterior"))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=50).fit(taught)
    found = model.transform(scaling.transform(hashing.transform(rows)))
    posterior = vector_to_array("probability")
    every = F.array(*[F.coalesce(F.get(posterior, F.lit(i)), F.lit(0.0)) for i in range(len(domains))])
    return found.select("row", F.size("words").cast("long").alias("n_tokens"), every.alias("posterior"))


def fit_rates(weighed: DataFrame, shares: list[float], steps: int = 40, near: float = 1e-3) -> tuple[Column, list[float]]:
    """A column with each row's rate, and the shares of tokens it leads to.

    ``weighed`` has ``n_tokens`` and ``posterior``. Every rate starts at 1 and has
    no upper bound; a step moves it against the gradient and back to 0 if it fell
    below. Gaps are measured against how much the domains overlap, which makes a
    step of one safe, and enough by itself as long as no rate falls to 0. Targets
    of domains without tokens are shared out among the others.
    """
    n = len(shares)
    part = [F.col("posterior")[i] for i in range(n)]

    def sums(weights: list[Column]) -> np.ndarray:
        found = weighed.agg(*[F.sum(F.col("n_tokens") * w).alias(f"d{i}") for i, w in enumerate(weights)]).first()
        return np.array([x or 0.0 for x in found])

    rate = F.lit(1.0)
    first = sums(part + [p * q for p in part for q in part])
    sizes = now = first[:n]
    whole, reachable = sizes.sum(), sum(s for s, size in zip(shares, sizes) if size > 0)
    if not whole or not reachable:
        return rate, [float(x / whole) if whole else 0.0 for x in sizes]
    wanted = np.array([whole * s / reachable if size > 0 else 0.0 for s, size in zip(shares, sizes)])
    scale = np.linalg.pinv(first[n:].reshape(n, n), hermitian=True)
    for _ in range(steps):
        if np.abs(now - wanted).max() <= near * whole:
            break
        push = scale @ (now - wanted)
        rate = F.greatest(F.lit(0.0), rate - reduce(lambda x, y: x + y, [F.lit(float(g)) * p for g, p in zip(push, part)]))
        now = sums([rate * p for p in part])
    return rate, [float(x / (now.sum() or 1.0)) for x in now]


def warn_of_missed(targets: dict[str, float], reached: dict[str, float]) -> None:
    """Warn of every domain whose share of tokens is not its target's share of all targets."""
    whole = sum(targets.values()) or 1.0
    missed = [f"{d} {reached[d]:.3f} instead of {t / whole:.3f}" for d, t in targets.items() if abs(reached[d] - t / whole) > MISSED]
    if missed:
        warnings.warn(f"shares of tokens miss their targets: {', '.join(missed)}", stacklevel=3)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``row``, ``n_tokens``, ``posterior``, ``rate`` and ``copies`` for every row of ``docs`` (doc_id, text).

    ``copies`` is ``rate`` rounded up or down by a hash of id and text, so that
    the copies add up to the rates and a rerun gives the same. All input columns
    come back inside ``row``, whatever their names. Targets that the documents
    cannot meet, as those of domains that none belongs to, are reported by a warning.
    """
    domains = sorted(targets)
    # Written once with its rows: fitting reads only the numbers, and no text is scored twice.
    found = saved(domain_posteriors(docs, labelled, domains), "posteriors")
    rate, reached = fit_rates(found, [targets[d] for d in domains])
    mark = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 30)) / (1 << 30)
    warn_of_missed(targets, dict(zip(domains, reached)))
    return found.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + mark).cast("long"))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from hand labels: toxic, else poor or good by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should be read to meet the domains' target shares."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    mixed = mix(docs, label_domains(table(spark, folder, "labels")))
    return mixed.select("row.doc_id", "n_tokens", "posterior", "rate", "copies")
