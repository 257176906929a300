"""Distances between sources against plain counting, on small texts made up for these tests."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import pandas as pd
import pytest

from cardveil.llm import source_audit

SCHEMA = "text string, lang string, source string, value string, rank string"  # the last two clash with columns of the result
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows):
    """Occurrences by (lang, source), and documents by lang, of every term."""
    seen, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        seen[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    return seen, held


def distances(rows, least_docs, top):
    seen, held = counted(rows)
    out = {}
    for lang in held:
        kept = [term for term, n in held[lang].items() if n >= least_docs]
        of_lang = {source: counts for (where, source), counts in seen.items() if where == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        usual = shares(sum(of_lang.values(), Counter()))
        own = {source: shares(counts) for source, counts in of_lang.items()}
        for a in own:
            far = [(-sum(abs(own[a][t] - own[b][t]) for t in kept), b.encode(), b) for b in own if b != a]
            marks = [(usual[t] - own[a][t], t.encode(), t) for t in kept if of_lang[a][t] and own[a][t] > usual[t]]
            for part, found in ("pair", sorted(far)), ("term", sorted(marks)[:top]):
                out |= {(lang, a, part, item): (-value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = ["the", "The", "of", "Émile", "émile", "日本", "x1y", "it's", "rare"] + [f"w{chr(97 + i)}" for i in range(12)]
    made = [(" ".join(pick.choices(words, k=pick.randrange(1, 30))), pick.choice(["en", "fr"]), f"s{pick.randrange(5)}") for _ in range(150)]
    odd = [(None, "en", "s1"), ("", None, None), ("12 34 !", "de", "only digits"), ("lonely", "es", "a"), ("lonely", "es", "b"), ("the " * 5000, "en", "s9")]
    return made + odd + made[:3]


def test_distances_and_marks_equal_plain_counting(spark, rows):
    docs = spark.createDataFrame([(*row, "v", "r") for row in rows], SCHEMA)
    found = source_audit.audit_sources(docs, least_docs=10, top=3).collect()
    assert {(r["lang"], r["source"], r["part"], r["item"]): (r["value"], r["rank"]) for r in found} == distances(rows, 10, 3)
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_small_blocks_and_several_merges_give_the_same_counts(spark, rows):
    texts = [(lang or "", source or "", text or "") for text, lang, source in rows]
    docs = spark.createDataFrame(texts, "lang string, source string, text string").repartition(7)
    found = source_audit.term_frequencies(docs, least_docs=1, block=15, fan_in=2).collect()
    seen, _ = counted(rows)
    want = {(lang, source, term): n for (lang, source), counts in seen.items() for term, n in counts.items()}
    assert {(r["lang"], r["source"], r["term"]): r["count"] for r in found} == want
    assert all(r["total"] == sum(n for (lang, _, term), n in want.items() if (lang, term) == (r["lang"], r["term"])) for r in found)


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(source_audit, "PIECE", 5)
    assert sum(source_audit.terms_of("One TWO-three\nélan vital"), []) == "one two three élan vital".encode().split()


def test_words_that_repeat_take_little_memory(monkeypatch):
    monkeypatch.setattr(source_audit.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    docs = pd.DataFrame({"lang": "en", "source": "a", "text": ["one two three " * 20_000] * 60})
    tracemalloc.start()
    found = pd.concat(source_audit._runs(1, source_audit.BLOCK)(iter([docs])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [sum(counts) for counts in found["counts"]] == [3_600_000] and peak < 60_000_000
