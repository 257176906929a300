"""Personal identifiers in text: known forms first, then more by the company they keep.

E-mail addresses, network addresses, payment cards and telephone numbers are
found by their form. Those finds are seeds: the two words before each one are a
pattern, and the patterns and the number-like tokens that follow them make a
graph. Belief spreads over it, from seeds to the patterns they follow and from
reliable patterns to unknown tokens, and tokens believed strongly enough are
reported too, such as a telephone number written without its country code. They
also prove further patterns, which find further tokens, until no new pattern
turns up. A number written in groups, such as (555) 010-9999, counts as one token.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.llm.common import saved

KINDS = ("email", "ip", "card", "phone")
# Cards need 16 digits or more, so shorter numbers are passed over at once.
# A match starts where its run of characters starts or where the last match ended, so that
# a long run without a match is read once and not once for each of its characters.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])(?=(?:[0-9][\x20-]?){16})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# One part of a number written in groups: digits joined by brackets, dots and hyphens, but no
# network address, and nothing after them except punctuation.
PART = r"\(?(?!(?:[0-9]++\.){3}[0-9])[0-9]++(?:[().-]++[0-9]++)*+\)?(?=[^\s\p{L}\p{N}]*+(?!\S))"
# Six digits or more in such parts, with single spaces between them.
ENOUGH = r"(?=(?:(?:(?!\x20\x20|\x20(?:[0-9]++\.){3}[0-9])[\x20().-]){0,4}[0-9]){6}[0-9().-]*+[^\s\p{L}\p{N}]*+(?!\S))"
# Seven digits in a row are a number of their own, which ends there.
GROUPED = rf"(?<![^\s\"':=]){ENOUGH}{PART}(?:(?<![0-9]{{7}})\x20(?:-\x20)?{PART})++"
# What may be an identifier of an unknown form: at least six digits, in groups or in one token, or an at sign.
UNKNOWN = rf"{GROUPED}|(?<!\S)(?=[^\s0-9]*+(?:[0-9][^\s0-9]*+){{6}}|[^\s@]++@[^\s@])[^\s]++"
LEAST_SEEDS = 5  # different identifiers that a pattern must have been seen with
BELIEVED = 0.8
SPREAD = 3  # steps of belief between patterns and tokens before new patterns are proven
CHUNK = 128  # matches whose positions are added up in one go


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _ends(lengths: Column) -> Column:
    """The running sums of an array of int."""
    longer = lambda sums, n: F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + n))
    return F.aggregate(lengths, F.array().cast("array<int>"), longer)


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as structs ``start, end, found, before``.

    Positions count code points, end excluded; ``before`` is the text since the
    last match. The pieces between the matches give the positions. They are
    added up in chunks and then over the chunks, as an array that grows by one
    match at a time is copied each time.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(between, found, lambda before, match: F.struct(before.alias("before"), match.alias("found")))
    pairs = F.filter(pairs, lambda p: p["found"].isNotNull())
    length = lambda p: F.length(p["before"]) + F.length(p["found"])

    def placed(all_pairs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_pairs), F.lit(CHUNK))
        chunks = F.transform(starts, lambda i: _bound(F.slice(all_pairs, i, CHUNK), lambda c: F.struct(c.alias("pairs"), _ends(F.transform(c, length)).alias("ends"))))
        return _bound(chunks, lambda c: F.flatten(F.zip_with(c, _ends(F.transform(c, lambda x: F.element_at(x["ends"], -1))), shifted)))

    def shifted(chunk: Column, chunk_end: Column) -> Column:
        first = chunk_end - F.element_at(chunk["ends"], -1)

        def place(p: Column, own_end: Column) -> Column:
            end = first + own_end
            return F.struct((end - F.length(p["found"])).alias("start"), end.alias("end"), p["found"].alias("found"), p["before"].alias("before"))

        return F.zip_with(chunk["pairs"], chunk["ends"], place)

    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    return _bound(pairs, lambda p: F.when(F.size(p) > 0, placed(p)).otherwise(none))


def well_formed(kind: str, found: Column) -> Column:
    """Whether a match of ``kind`` passes its check: number ranges, lengths, check digit."""
    digits = F.regexp_replace(found, "[^0-9]+", "")
    if kind == "ip":
        small = lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
        return F.forall(F.split(found, r"\."), small)
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _context(before: Column) -> Column:
    """The last two words of ``before``, whole, in lower case and joined by a space."""
    # Read backwards, so that the search starts at the end.
    words = F.regexp_extract(F.reverse(before), r"^\s*+(\S++(?:\s++\S++)?)", 1)
    return F.lower(F.reverse(F.regexp_replace(words, r"\s+", " ")))


def _scan(docs: DataFrame) -> DataFrame:
    """One row for each document: its known identifiers, and the tokens that may be unknown ones."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hint = {"email": F.contains(F.col("whole"), F.lit("@")), "phone": F.contains(F.col("whole"), F.lit("+"))}
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    slim = lambda kind: lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["found"].alias("found"), _context(m["before"]).alias("context")
    )
    found = {k: F.when(hint.get(k, F.lit(True)), matches(F.col("whole"), FORMS[k])).otherwise(none) for k in KINDS}
    read = docs.select("doc_id", text.alias("whole"))
    passing = lambda kind: F.filter(found[kind], lambda m: well_formed(kind, m["found"]))
    known = F.concat(*[F.transform(passing(kind), slim(i)) for i, kind in enumerate(KINDS)])
    read = read.select("doc_id", F.xxhash64("whole").alias("text_hash"), known.alias("known"), F.transform(matches(F.col("whole"), UNKNOWN), slim(-1)).alias("other"))
    apart = lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
    return read.withColumn("other", F.filter("other", apart))


def believed_mentions(scanned: DataFrame, least_seeds: int = LEAST_SEEDS, believed: float = BELIEVED) -> DataFrame:
    """``doc_id, text_hash, learned``: tokens that reliable patterns mark as identifiers.

    A pattern's belief in a kind is the summed belief in the different tokens
    seen with it, over their number plus one; a token's is that of its best
    pattern. A pattern counts once it was seen with ``least_seeds`` identifiers
    of the kind, known by form or believed since. Punctuation does not make
    tokens differ. Rounds go on as long as they find new reliable patterns.
    """
    each = lambda column: scanned.select("doc_id", "text_hash", F.explode(column).alias("m")).select("doc_id", "text_hash", "m.*").filter("context <> ''")
    others = each("other")
    links = each("known").unionByName(others).withColumn("found", F.regexp_replace("found", r"[^\p{L}\p{N}@]+", ""))
    links = saved(links.select("context", "found", "kind").distinct(), "pattern-graph")
    seeds = links.filter("kind >= 0").select("found", "kind", F.lit(1.0).alias("belief")).distinct()
    pairs = links.select("context", "found").distinct()
    sizes = saved(pairs.groupBy("context").agg(F.count(F.lit(1)).alias("n")), "pattern-sizes")
    unknown = links.filter("kind < 0").select("context", "found")
    trusted, reliable = seeds, 0
    while True:
        proven = pairs.join(trusted, "found").groupBy("context", "kind").agg(F.count(F.lit(1)).alias("seeds")).filter(F.col("seeds") >= least_seeds)
        proven = saved(proven.join(sizes, "context").select("context", "kind", "n"), "patterns")
        beliefs = trusted
        for _ in range(SPREAD):
            summed = pairs.join(beliefs, "found").groupBy("context", "kind").agg(F.sum("belief").alias("sum"))
            patterns = summed.join(proven, ["context", "kind"]).select("context", "kind", (F.col("sum") / (F.col("n") + 1)).alias("belief"))
            patterns = saved(patterns, "pattern-beliefs")
            learned = unknown.join(patterns, "context").select("found", "kind", "belief")
            beliefs = trusted.unionByName(learned).groupBy("found", "kind").agg(F.max("belief").alias("belief"))
        sure = patterns.filter(F.col("belief") >= believed)
        now = sure.count()
        if now <= reliable:
            break
        reliable, trusted = now, saved(beliefs.filter(F.col("belief") >= believed), "believed-tokens")
    best = sure.groupBy("context").agg(F.max_by("kind", "belief").alias("as_kind"))
    marked = others.join(best, "context").select("doc_id", "text_hash", F.struct(F.col("as_kind").alias("kind"), "start", "end").alias("span"))
    return marked.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("learned"))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` and ``learned`` for every row of ``docs`` (doc_id, text).

    Both are arrays of ``kind, start, end`` in that order: ``kind`` is a position
    in ``KINDS``, positions count code points, end excluded. ``known`` are finds
    by form, ``learned`` those by context, which never overlap them. A null text
    counts as empty; other columns are ignored.
    """
    scanned = saved(_scan(docs), "identifier-scan")
    learned = believed_mentions(scanned).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "learned")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    spans = lambda column: F.array_sort(F.transform(column, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    rows = scanned.select("doc_id", "text_hash", spans("known").alias("known"))
    return rows.join(learned, same, "left").select("doc_id", "known", F.coalesce(spans("learned"), none).alias("learned"))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = lambda i: F.array(*map(F.lit, KINDS))[i]
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal identifiers in every document."""
    found = find_identifiers(table(spark, folder, "documents"))
    of_kind = lambda i: F.size(F.filter("known", lambda s: s["kind"] == i)).cast("long")
    counts = [of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    every = F.array_sort(F.concat("known", "learned"))
    return found.select("doc_id", *counts, F.sha2(spans_as_text(F.col("known")), 256).alias("base_sha256"), spans_as_text(every).alias("spans"))
