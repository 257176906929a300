"""Licence scan against plain Python, on small texts made up for these tests."""

import math
import re

from cardveil.llm import licenses

SCHEMA = "doc_id string, text string, license string, row long"  # the last two clash with names used inside


def pairs(text):
    words = re.sub(r"[^\w\s]+|_", "", text.lower()).split()
    return list(zip(words, words[1:]))


def brute_force(text):
    """Licences of which a stretch of the text, a little longer than the notice, holds enough word pairs."""
    found, there = set(), pairs(text)
    for name, notices in licenses.TEMPLATES.items():
        for notice in notices:
            whole = pairs(notice)
            named = {p for part in re.findall(r"\[(.*?)\]", notice) for p in pairs(part)}
            size, slack = len(set(whole)), math.ceil(len(whole) / 5) + 1
            needed = min(math.ceil(0.8 * size), max(size - 2, 2))
            for start in range(-len(whole), len(there)):
                seen = set(there[max(start - slack, 0) : max(start + len(whole) + slack + 1, 0)]) & set(whole)
                if len(seen) >= needed and named <= seen:
                    found.add(name)
    return found


def scan(spark, rows):
    found = licenses.scan_licenses(spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)).collect()
    assert len({(r["doc_id"], r["license"]) for r in found}) == len(found)
    return {i: {r["license"] for r in found if r["doc_id"] == i} for i, _ in rows}


def test_every_notice_is_found_whole_and_with_any_one_word_changed(spark):
    rows, own = [], {}
    for name, notices in licenses.TEMPLATES.items():
        for n, notice in enumerate(notices):
            words, inside = notice.split(), False
            for i in [None, *range(len(words))]:
                inside = i is not None and (inside or "[" in words[i])
                changed = [*words]
                if i is not None and not inside:
                    changed[i] = "other"
                if i is None or not inside:
                    rows.append((f"{name}/{n}/{i}", "sun and moon " + " ".join(changed).replace("[", "").replace("]", "") + " rise"))
                    own[rows[-1][0]] = name
                inside = inside and "]" not in words[i]
    found = scan(spark, rows)
    assert not [i for i in own if own[i] not in found[i]]
    some = rows[::9]
    assert {i: found[i] for i, _ in some} == {i: brute_force(t) for i, t in some}


def test_other_names_and_ordinary_words_are_no_licence(spark):
    rows = [("other", "Released under the Foo License."), ("car", "the licence of the driver is under the seat of the car"), ("null", None), ("", ""), ("one", "MIT")]
    rows += [("far", "under the " + "sun " * 50 + "MIT License"), ("long", "under the sun of the software " * 30_000 + "Licensed under CC BY-SA 4.0.")]
    assert scan(spark, rows) == {"other": set(), "car": set(), "null": set(), "": set(), "one": set(), "far": set(), "long": {"CC-BY-SA-4.0"}}
    again = spark.createDataFrame([(None, "Licensed under CC BY 4.0.")] * 2, "doc_id string, text string")
    assert [tuple(r) for r in licenses.scan_licenses(again).collect()] == [(None, "CC-BY-4.0", 1.0, 0)] * 2
    assert licenses.scan_licenses(again.limit(0)).count() == 0
