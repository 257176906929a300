"""Which licences a text contains, even where words of a notice were changed.

Texts and licence templates are cut into shingles of two words, so that a
changed word costs two shingles and not more. Windows of four shingles overlap,
one starting at each shingle that any template holds. MinHash keys of the
windows retrieve templates, and each candidate is verified by the exact share of
the template's shingles that stand where the match puts it.

Shingles that no template holds can never be a shared minimum and are left out
of the windows. A notice with one word changed so keeps at least half of some
window, and misses all sixteen one-row bands with probability 0.5 ** 16 = 2e-5
at most; longer notices span many windows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import saved
from cardveil.llm.license_texts import TEMPLATES

WIDTH = 4  # shingles in a window
BANDS = 16
CONTAINMENT = 0.8


def word_pairs(text: Column) -> Column:
    """Hashes of all runs of two words, in order, in lower case and without punctuation."""
    plain = F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}\s]+", "")
    words = F.transform(F.array(F.filter(F.split(plain, r"\s+"), lambda w: w != "")), lambda w: F.zip_with(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.xxhash64(a, b)
    ))
    return words[0]


def window_keys(known: Column) -> Column:
    """``band, shingle, position`` of the minimum of every window in every band.

    ``known`` holds structs ``position, shingle`` in order. A window with a
    single known shingle is left out: every notice shares at least two.
    """
    def keys(window: Column) -> Column:
        def least(band: int) -> Column:
            mixed = lambda k: F.struct(F.xxhash64(k["shingle"], F.lit(band)).alias("hash"), k["shingle"].alias("shingle"), k["position"].alias("position"), F.lit(band).alias("band"))
            return F.array_min(F.transform(window, mixed))

        return F.array(*[least(b) for b in range(BANDS)])

    near = lambda first, i: F.filter(F.slice(known, i + 1, WIDTH), lambda k: k["position"] < first["position"] + WIDTH)
    return F.flatten(F.transform(F.filter(F.transform(known, near), lambda w: F.size(w) > 1), keys))


def template_parts(spark: SparkSession, templates: dict[str, tuple[str, ...]]) -> DataFrame:
    """``notice, license, known, names``: each notice with its shingles in order, and those of its bracketed words."""
    rows = [(name, text.replace("[", "").replace("]", ""), re.findall(r"\[(.*?)\]", text)) for name, texts in templates.items() for text in texts]
    cut = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "notice int, license string, text string, named array<string>")
    known = F.transform(word_pairs(F.col("text")), lambda s, i: F.struct(i.alias("position"), s.alias("shingle")))
    return cut.select("notice", "license", known.alias("known"), F.array_distinct(F.flatten(F.transform("named", word_pairs))).alias("names"))


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, license, containment, word`` for each licence found in ``docs`` (doc_id, text).

    ``containment`` is the share of the notice's shingles that stand together in
    the text, and ``word`` the number of the word where they begin. A notice
    counts from a share of ``containment`` on, or with two shingles missing,
    which is one changed word; the words in its brackets must be whole. A
    licence is reported once for each row, by its best notice, so repeated rows
    report it again and rows without an id report it under null. Null, empty and
    one-word texts hold no licence. A notice needs four words; other columns are ignored.
    """
    notices = saved(template_parts(docs.sparkSession, templates), "license-templates")
    # The tables made from notices are as long as the templates' texts, which the caller holds in memory.
    parts = notices.select("notice", F.explode("known.shingle").alias("shingle")).distinct()
    shingles = [r["shingle"] for r in parts.select("shingle").distinct().collect()]
    marked = F.transform(word_pairs(F.col("text")), lambda s, i: F.when(s.isin(shingles), F.struct(i.alias("position"), s.alias("shingle"))))
    read = docs.select("doc_id", F.filter(marked, lambda k: k.isNotNull()).alias("known")).filter(F.size("known") > 1)
    read = saved(read.withColumn("row", F.monotonically_increasing_id()), "license-words")

    at = lambda rows, *columns: rows.select(*columns, F.explode(window_keys(F.col("known"))).alias("key")).select(*columns, "key.band", "key.shingle", "key.position")
    sizes = notices.select("notice", "license", "names", F.size("known").alias("length"), F.size(F.array_distinct("known.shingle")).alias("size"))
    keys = at(notices, "notice").withColumnRenamed("position", "offset")
    met = at(read, "row").join(F.broadcast(keys), ["band", "shingle"])
    found = met.select("row", "notice", (F.col("position") - F.col("offset")).alias("start")).distinct().join(F.broadcast(sizes), "notice")

    # Words may have been put in or left out, so the place is a little wider than the notice.
    slack = F.ceil(F.col("length") / 5).cast("int") + 1
    found = found.withColumns({"from": F.col("start") - slack, "to": F.col("start") + F.col("length") + slack})
    block = lambda position: F.floor(position / 64)
    found = found.withColumn("block", F.explode(F.sequence(block(F.col("from")), block(F.col("to")))))
    words = read.select("row", "doc_id", F.explode("known").alias("k")).select("row", "doc_id", "k.*").withColumn("block", block(F.col("position")))
    words = words.join(F.broadcast(parts), "shingle")
    there = found.join(words, ["row", "notice", "block"]).filter(F.col("position").between(F.col("from"), F.col("to")))
    scored = there.groupBy("row", "doc_id", "notice", "license", "start", "size", "names").agg(
        F.collect_set("shingle").alias("seen"), F.min("position").alias("word")
    )
    enough = F.size("seen") >= F.least(F.ceil(F.col("size") * containment), F.greatest(F.col("size") - 2, F.lit(2)))
    scored = scored.filter(enough & (F.size(F.array_except("names", "seen")) == 0))
    best = scored.groupBy("row", "doc_id", "license").agg(F.max(F.struct((F.size("seen") / F.col("size")).alias("share"), (-F.col("word")).alias("before"))).alias("best"))
    return best.select("doc_id", "license", F.col("best.share").alias("containment"), (-F.col("best.before")).alias("word"))


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return scan_licenses(table(spark, folder, "documents"))
