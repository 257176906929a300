"""Fingerprints and their links against a comparison of all pairs, on texts made up for these tests."""

import random

import numpy as np
import pytest
import xxhash

from cardveil.llm import simhash


def plain_fingerprint(text):
    words = (text or "").lower().split()  # the texts here hold no other white space than ASCII
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, radius=3):
    """The smallest id reachable from each id."""
    ids, found = sorted(prints), {}
    for first in ids:
        reached = [] if first in found else [first]
        while reached:
            at = reached.pop()
            if at not in found:
                found[at] = first
                reached += [i for i in ids if i not in found and (prints[i] ^ prints[at]).bit_count() <= radius]
    return found


def test_documents_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(8)
    texts = [" ".join(pick.choices("abcdefghijklmnop", k=200)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate([None, "", " \n\t", "one", "ONE", "one two", "é " * 40_000], 1)]
    for text in texts:
        for _ in range(5):
            words = text.split()
            for _ in range(pick.randrange(4)):
                words[pick.randrange(200)] = "changed"
            rows.append((len(rows) + 1, " ".join(words)))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in [*rows, rows[-1], (None, "no id")]], "doc_id long, text string, bits string, id string")
    found = simhash.near_copies(docs).collect()
    prints = {i: plain_fingerprint(text) for i, text in rows}
    assert len(found) == len(rows) + 1
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in found} == components(prints)
    assert simhash.near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [12, 4096])
def test_crowded_buckets_are_dealt_out_and_lose_no_link(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "LIMIT", limit)
    pick = random.Random(3)
    prints = set()
    for centre in (0, 1 << 63, pick.getrandbits(64)):
        for _ in range(25):
            prints.add(centre ^ sum(1 << bit for bit in pick.sample(range(64), pick.randrange(5))))
    by_id = dict(enumerate(sorted(prints), 1))
    rows = [(i, p - (p >> 63 << 64)) for i, p in by_id.items()]
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "id long, bits long"), 3).collect()
    assert all((by_id[r["a"]] ^ by_id[r["b"]]).bit_count() <= 3 for r in links)
    joined = {i: i for i in by_id}
    for r in links:
        low, high = sorted((joined[r["a"]], joined[r["b"]]))
        joined = {i: low if g == high else g for i, g in joined.items()}
    assert joined == components(by_id)


def test_a_group_of_copies_gives_fewer_links_than_members():
    bits = np.array([1 << i for i in range(60)], np.uint64)  # all within two bits of each other
    assert len(simhash.linked(bits, np.zeros(60, int), 3)) == 59


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = "a bb ccc\ndddd eeeee f g hh iii"
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "PIECE", 4)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text) - (plain_fingerprint(text) >> 63 << 64)
