"""Corpus operators against plain Python, on small texts made up for these tests."""

import os
import random
import warnings

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cardveil.llm import exact_dedup, identifiers, licenses, line_dedup, mixing, near_dedup, piece_encoding, quality, url_filter, vector_search
from cardveil.llm.components import connected_components

DOCS = "doc_id long, text string, ids string, row string"  # the last two clash with names used inside
NOTICE = "This line stands in many documents."
ODD = [(1, None, None, None), (2, "", "x", None), (3, " \n\t", None, "y"), (None, "no id", None, None), (4, "é" * 50_000, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = ODD + [(i, f"Own words {i}\n  {NOTICE.upper()} \nend", None, None) for i in range(10, 14)] + [(13, f"Own words 13\n  {NOTICE.upper()} \nend", None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_exact_copies_keep_the_largest_id_and_a_second_delivery_meets_the_index(spark, tmp_path):
    index = exact_dedup.open_index(spark, str(tmp_path), buckets=4)
    first = spark.createDataFrame([(1, "A b"), (2, "a B"), (3, None), (4, ""), (5, "É"), (6, "é")], "doc_id long, text string")
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.deduplicate(first, index).collect()}
    assert found == {1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True), 6: (6, 1, True)}
    second = spark.createDataFrame([(9, "A B"), (8, "new")], "doc_id long, text string")
    assert {r["doc_id"]: r["keep_id"] for r in exact_dedup.deduplicate(second, index).collect()} == {9: 2, 8: 8}
    assert exact_dedup.deduplicate(second.limit(0), index).count() == 0


def test_repeated_lines_stay_only_in_the_last_document(docs):
    rows = line_dedup.dedup_lines(docs).select("row.*", "n_lines", "n_dropped").collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r["doc_id"] in (10, 11, 12):
            assert (r["text"], r["n_lines"], r["n_dropped"]) == (f"Own words {r['doc_id']}\nend", 3, 1)
        else:
            assert r["n_dropped"] == 0
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_components_take_the_smallest_id(spark):
    chain = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 50), (60, 60)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 31)} | {50: 40}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, words):
    pick = random.Random(words)
    texts = [" ".join(pick.choice("abcdefghijklmnopqrstuvwxyz") + str(pick.randrange(40)) for _ in range(60)) for _ in range(15)]
    rows = []
    for text in texts:
        for _ in range(6):
            changed = text.split()
            for _ in range(pick.randrange(8)):
                changed[pick.randrange(60)] = "new" + str(pick.randrange(999))
            rows.append((len(rows) + 1, " ".join(changed)))
    rows += [(200, None), (201, ""), (202, "one"), (203, "ONE"), (204, " \t")]
    sets = {i: set(near_dedup.shingles(t, words).tolist()) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_parities_never_reject_a_similar_pair():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 63, 500, np.uint64), rng.integers(0, 1 << 63, 80, np.uint64)
    apart = near_dedup.parities(a) ^ near_dedup.parities(np.concatenate([a, b]))
    assert sum(bin(int(x) & (1 << 64) - 1).count("1") for x in apart) <= len(b)


def test_pieces_equal_the_library_and_cover_the_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in piece_encoding.decode(piece_encoding.encode(docs, path), path).collect():
        text = r["row"]["text"] or ""
        assert r["ids"] == library.encode(text, add_bos=True, add_eos=True)
        assert r["decoded"] == library.decode(r["ids"]) == text
        assert b"".join(text.encode()[a:b] for a, b in zip(r["starts"], r["ends"])) == text.encode()


def test_character_map_takes_the_longest_prefix_and_keeps_the_source():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = piece_encoding.Model(file.read())
    model.map, model.longest, model.starts = {b"a": b"x", b"ab": b"yz", "ﬁ".encode(): b"fi"}, 3, {97, "ﬁ".encode()[0]}
    text, origin = model.normalise("abaﬁ")
    assert text == "▁yzxfi" and origin.tolist() == [0, 0, 0, 0, 0, 2, 3, 3, 6]


def test_quality_tells_prose_from_junk(spark, docs):
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdefghilmnoprstu") for _ in range(pick.randint(2, 8)))
    prose = [(i, " ".join(word() for _ in range(80)) + ".") for i in range(200)]
    junk = [(1000 + i, " ".join(word().upper() + "!!" for _ in range(80))) for i in range(40)]
    junk += [(2000 + i, " ".join(w for w in [word() for _ in range(9)] for _ in range(9))) for i in range(40)]
    found = quality.score_quality(spark.createDataFrame(prose + junk, "doc_id long, text string")).select("row.doc_id", "kept").collect()
    assert sum(r["kept"] == (r["doc_id"] < 1000) for r in found) >= 0.97 * len(found)
    odd = {r["row"]["doc_id"]: r["score"] for r in quality.score_quality(docs).collect()}
    assert odd[1] == odd[2] == odd[3] == 0
    assert quality.score_quality(docs.limit(0)).count() == 0


def test_mixing_meets_its_targets(spark, docs):
    rows = [(i, "sun moon star " * 20 if i % 4 else "bolt screw nut " * 20) for i in range(400)]
    labelled = spark.createDataFrame([(i, "sky" if i % 4 else "tools") for i in range(100)], "doc_id long, domain string")
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string"), labelled, {"sky": 0.5, "tools": 0.5})
    share = mixed.groupBy((F.col("row.doc_id") % 4 == 0).alias("tools")).agg(F.sum("copies").alias("n")).collect()
    assert all(abs(r["n"] - 200) <= 25 for r in share)
    plain = mixing.mix(docs, labelled.limit(0), {"sky": 0.5, "tools": 0.5}).collect()
    assert len(plain) == docs.count() and all(r["rate"] == pytest.approx(1) for r in plain)


def test_mixing_lifts_a_rare_domain_to_its_target_and_reports_a_missed_one(spark):
    rows = [(i, "sun moon star " * 20 if i % 50 else "bolt screw nut " * 20) for i in range(1000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "sky" if i % 50 else "tools") for i in range(500)], "doc_id long, domain string")
    with warnings.catch_warnings():
        warnings.filterwarnings("error", message="shares of tokens")
        mixed = mixing.mix(texts, labelled, {"sky": 0.7, "tools": 0.3})
    copies = {r["tools"]: r["n"] for r in mixed.groupBy((F.col("row.doc_id") % 50 == 0).alias("tools")).agg(F.sum("copies").alias("n")).collect()}
    assert copies[True] / sum(copies.values()) == pytest.approx(0.3, abs=0.03)
    with pytest.warns(UserWarning, match="sea 0.000 instead of 0.100"):
        mixing.mix(texts, labelled, {"sky": 0.6, "tools": 0.3, "sea": 0.1})


def test_longest_url_rule_wins_and_the_model_judges_the_rest(spark):
    urls = [None, "no-scheme.com/", "http://a.COM/x", "https://b.example.com/en/1?q", "http://www.example.com/en/", "ftp://x.net/fr/", "http://notcom/", "http://com", "http://online-casino.example.org/en/5", "http://m.history.example.org/en/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.filter_urls(pages).collect()}
    assert [found[i]["rule"] for i in range(10)] == [None, None, "com/", "example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, None]
    assert [found[i]["verdict"] for i in (2, 3, 4, 5, 8, 9)] == ["allow", "block", "allow", "block", "block", "allow"]
    assert (found[0]["host"], found[2]["host"], found[3]["path"], found[7]["path"]) == ("", "a.com", "/en/1", "")


def test_nearest_vectors_equal_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    data = {i: rng.integers(-500, 500, 8).tolist() for i in range(300)} | {i: [7] * 8 for i in range(300, 340)}
    rows = [*data.items(), (900, None), (901, [1, None]), (902, [])]
    data[902] = []
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0")).collect()}
    want = {}
    for q in (i for i in data if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(data[q], data[i])), i) for i in data if i != q)[:10]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert found == want


def test_identifiers_by_form_and_by_context(spark):
    # Invented numbers and addresses.
    rows = [(i, f"please call +1 (555) 010-{1000 + i} soon") for i in range(30)] + [(100, "please call 5550109999 soon"), (101, "item 5550108888 sold"), (102, None)]
    rows += [(103, "x a.b@c.example 1.2.3.4 999.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112"), (104, "1" * 100_000 + "a" * 100_000)]
    found = {r["doc_id"]: r for r in identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = lambda r: [tuple(s) for s in r["known"]]
    assert spans(found[0]) == [(3, 12, 29)] and [tuple(s) for s in found[100]["learned"]] == [(3, 12, 22)]
    assert found[101]["learned"] == [] and spans(found[102]) == []
    assert spans(found[103])[:2] == [(0, 2, 15), (1, 16, 23)]


def test_numbers_in_groups_are_found_by_context(spark):
    # Invented numbers.
    whole = ["(555) 010-9999", "555 010 9999", "020 7946 0958", "555.010 9999", "0 (20) 7946-0958", "555 - 010 - 9999", "0800 5550109", "5550109999", "555-010-9999"]
    rows = [(f"seed {i}", f"please call +1 (555) 010-{1000 + i} soon") for i in range(60)]
    rows += [(f"{n}{after}", f"please call {n}{after}") for n in whole for after in ("", " soon", ". 12 of us", ", 3rd floor")]
    rows += [("apart", "please call 5550109999 2 times"), ("sold", "item (555) 010-8888 sold"), ("few", "please call 12 34 5"), ("part", "please call 12 34 56x"), ("gap", "please call 12 34  5678"), ("address", "1.2.3.4 please call 555 010 9999")]
    rows += [("long", "1 " * 50_000 + "1" * 50_000 + "a"), ("quadratic", "12 34 56x " * 10_000)]
    found = {r["doc_id"]: [tuple(s) for s in r["learned"]] for r in identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    for n in whole:
        assert [found[n], found[f"{n} soon"]] == [[(3, 12, 12 + len(n))]] * 2
        for after in (". 12 of us", ", 3rd floor"):
            ((kind, start, end),) = found[n + after]
            assert (kind, start) == (3, 12) and end - 12 - len(n) in (0, 1)  # single tokens keep their punctuation
    assert found["apart"] == [(3, 12, 22)] and found["address"] == [(3, 20, 32)]
    assert all(found[name] == [] for name in ("sold", "few", "part", "gap", "long", "quadratic"))


def test_licences_are_found_in_whole_and_with_small_changes(spark, docs):
    long = licenses.TEMPLATES["MIT"][2]
    rows = [(1, "some words before. Licensed under CC BY-NC 4.0. and after"), (2, "x y z " + long.replace("charge", "cost") + " more"), (3, "the licence of the driver is in the car"), (4, None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "CC-BY-NC-4.0"), (2, "MIT")}
    assert licenses.scan_licenses(docs).count() == 0


def test_short_licence_notices_are_found_wherever_they_stand(spark):
    # Made-up notices of 12 to 15 words, which are 8 to 11 shingles, at the end of a text after 0 to 3 other words.
    notices = {f"{size}-{i}": (" ".join(f"w{size}x{i}x{j}" for j in range(size)),) for size in range(12, 16) for i in range(40)}
    rows = [(f"{name}/{before}", "other " * before + text) for name, (text,) in notices.items() for before in range(4)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), notices).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(d, d.split("/")[0]) for d, _ in rows}
