"""Patterns proven by believed finds, and long texts; all numbers and addresses are made up for these tests."""

import re
import time

from pyspark.sql import functions as F

from cardveil.llm import identifiers


def learned(spark, rows):
    found = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    return {r["doc_id"]: [tuple(s) for s in r["learned"]] for r in found}


def test_a_pattern_proven_only_by_believed_numbers_finds_new_ones(spark):
    rows = [(f"seed {i}", f"please call +1 (555) 010-{1000 + i} soon") for i in range(60)]
    rows += [(f"first {i}", f"please call 555020{1000 + i}") for i in range(20)] + [(f"again {i}", f"then ring me 555020{1000 + i},") for i in range(20)]
    rows += [("new", "then ring me 5550309999"), ("order", "your order 5550408888")]
    found = learned(spark, rows)
    assert found["first 3"] == [(3, 12, 22)] and found["new"] == [(3, 13, 23)] and found["order"] == []


def test_context_is_two_whole_words_however_far_they_stand(spark):
    word = "very" * 50
    rows = [(f"seed {i}", f"{word}a call +1 (555) 010-{1000 + i}") for i in range(30)]
    rows += [("far", f"{word}a call" + " " * 200 + "5550109999"), ("other", f"{word}b call 5550109999")]
    found = learned(spark, rows)
    assert len(found["far"]) == 1 and found["other"] == []


def test_positions_equal_plain_python_in_texts_with_many_matches(spark):
    address = r"[a-zé]+@[a-z]+"
    texts = ["", "none", "é@b", "x é@b y"] + ["é ab@cd, " * n for n in (127, 128, 129, 300, 16_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    found = {r["doc_id"]: r["all"] for r in rows.select("doc_id", identifiers.matches(F.col("text"), address).alias("all")).collect()}
    assert time.monotonic() - began < 15
    for i, text in enumerate(texts):
        want, last = [], 0
        for m in re.finditer(address, text):
            want.append((m.start(), m.end(), m.group(), text[last : m.start()]))
            last = m.end()
        assert [tuple(m) for m in found[i]] == want
