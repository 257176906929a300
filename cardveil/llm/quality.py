"""Text quality without hand labels: a weak-label model teaches a linear scorer.

Several rough heuristics vote on each document, or abstain. Expectation
maximisation works out from their agreement alone how accurate each one is, and
so how likely each document is good. Those probabilities are the training
labels of a linear model on hashed word shapes, whose score decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import saved

MAX_TRAINING = 20_000  # different texts that the scorer learns from, about as many, picked by hash
KEEP_FROM = 0.5
N_FEATURES = 1 << 13
GOOD, BAD, ABSTAIN = 1, 0, -1
BLANKS = r"[\x20\x09-\x0D]+"


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the heuristics look at; null for a text without words."""
    share = lambda part: F.try_divide(F.size(part), F.size(words))
    return {
        "marks": F.try_divide(F.length(F.regexp_replace(text, r"[^#$%&*|<>{}=~^\\!?]+", "")), F.length(text)),
        "odd_words": 1 - share(F.filter(words, lambda w: w.rlike(r"^\p{L}\p{Ll}*[.,;:]?$"))),
        "sameness": 1 - share(F.array_distinct(words)),
        "repeats": share(F.filter(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: a == b), lambda same: same)),
        "word_length": F.try_divide(F.length(text), F.size(words)),
    }


# A labeller calls a text good below the first value, bad above the second, and abstains between.
LIMITS = {"marks": (0.01, 0.03), "odd_words": (0.15, 0.4), "sameness": (0.7, 0.78), "repeats": (0.1, 0.3), "word_length": (12, 25)}


def votes(limits: dict[str, tuple[float, float]] = LIMITS) -> Column:
    """The labellers' votes as one array, from the columns of :func:`measures`."""
    return F.array(*[F.when(F.col(n) < good, GOOD).when(F.col(n) > bad, BAD).otherwise(ABSTAIN) for n, (good, bad) in limits.items()])


def word_shapes(text: Column, words: Column) -> Column:
    """Words with letters as A or a and digits as 0, and marks of how varied the words are, one for eight words."""
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{L}&&[^A]]+", "a"), (r"\p{N}+", "0")):
        text = F.regexp_replace(text, pattern, sign)
    varied = F.floor(F.try_divide(10 * F.size(F.array_distinct(words)), F.size(words))).cast("string")
    return F.concat(F.split(text, BLANKS), F.array_repeat(F.concat(F.lit("varied "), F.coalesce(varied, F.lit(""))), F.ceil(F.size(words) / 8).cast("int")))


def label_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each vote pattern is good, and each labeller's accuracy on good and bad ones.

    ``votes`` has a row for each distinct pattern, ``counts`` how many documents
    show it. Starts from the belief that a document is good unless a labeller
    objects; add-one counts keep every estimate inside (0, 1).
    """
    said_good, said_bad = votes == GOOD, votes == BAD
    good = np.where(said_bad.any(1), 0.25, 0.9)
    for _ in range(rounds):
        rates = []
        for weight in (good * counts, (1 - good) * counts):
            yes, no = weight @ said_good, weight @ said_bad
            rates.append((yes + 1) / (yes + no + 2))
        prior = ((good * counts).sum() + 1) / (counts.sum() + 2)
        odds = np.log(prior / (1 - prior)) + said_good @ np.log(rates[0] / rates[1]) + said_bad @ np.log((1 - rates[0]) / (1 - rates[1]))
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return good, np.array([rates[0], 1 - rates[1]])


def score_quality(docs: DataFrame, max_training: int = MAX_TRAINING, keep_from: float = KEEP_FROM) -> DataFrame:
    """``row`` (the input row), ``weak_label``, ``score`` and ``kept`` for every row of ``docs`` with a ``text``.

    ``score`` is the model's probability that the text is good, and rows from
    ``keep_from`` on are kept. Null, empty and blank texts score 0. If all
    documents look alike, the weak label itself is the score. All input columns
    come back inside ``row``, whatever their names.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    read = docs.select(F.struct("*").alias("row"), F.col("text"), text.alias("whole"), words.alias("words"))
    read = read.withColumns(measures(F.col("whole"), F.col("words"))).withColumn("votes", votes())

    # One row for each pattern of votes, 3 ** 5 at most.
    has_words = F.size("words") > 0
    patterns = read.groupBy("votes").agg(F.count(F.lit(1)).alias("count"), F.count_if(has_words).alias("worded")).orderBy("votes").collect()
    if not patterns:
        return read.select("row", F.lit(0.0).alias("weak_label"), F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    counts = np.array([p["count"] for p in patterns], float)
    good, _ = label_probabilities(np.array([p["votes"] for p in patterns]), counts)
    known = F.create_map(*[F.lit(x) for p, g in zip(patterns, good) for x in (",".join(map(str, p["votes"])), float(g))])
    weak = F.coalesce(known[F.array_join(F.transform("votes", lambda v: v.cast("string")), ",")], F.lit(0.0))
    read = read.withColumn("weak_label", weak).withColumn("tokens", word_shapes(F.col("whole"), F.col("words")))

    score = F.col("weak_label")
    if good.min() < 0.5 < good.max():
        hashing = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=N_FEATURES)
        scaling = Normalizer(inputCol="counts", outputCol="features", p=2.0)
        part = min(1.0, max_training / max(sum(p["worded"] for p in patterns), 1))
        # A text counts once, so that a very common one cannot fill the sample; texts without words teach nothing.
        some = read.withColumn("mark", F.xxhash64("whole")).filter(has_words & (F.pmod("mark", F.lit(1 << 30)) < int(part * (1 << 30))))
        some = some.groupBy("mark").agg(F.first("tokens").alias("tokens"), F.first("weak_label").alias("weak_label"))
        some = saved(scaling.transform(hashing.transform(some)).select("features", "weak_label"), "quality-training")
        sides = ((1.0, F.col("weak_label")), (0.0, 1 - F.col("weak_label")))
        taught = [some.select("features", F.lit(label).alias("label"), weight.alias("weight")) for label, weight in sides]
        model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(taught[0].unionByName(taught[1]))
        read, score = model.transform(scaling.transform(hashing.transform(read))), vector_to_array("probability")[1]
    score = F.when(F.size("words") > 0, score).otherwise(0.0)
    return read.select("row", "weak_label", score.alias("score")).withColumn("kept", F.col("score") >= keep_from)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    scored = score_quality(table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("row.doc_id", "weak_label", "score", "kept")
