"""Copies, near duplicates, repeated passages and benchmark passages against brute force.

All texts are random words made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from quire.llm import decontamination, exact_copies, near_duplicates, repeated_passages

ODD = [None, "", " \n", "a b", "A  b", "a b c d e", "a b c d e f", "é" * 3000, None, ""]


def _edited(words, share, rng, pool):
    return " ".join(rng.choice(pool) if rng.random() < share else w for w in words)


def test_exact_copies(docs):
    texts = [*ODD, "x. " * 5000, "x. " * 5000 + "y", "x. " * 5000]
    got = {r.doc_id: r for r in exact_copies.mark_copies(docs(texts)).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    for i, t in enumerate(texts):
        same = groups[t or ""]
        expected = (max(same), len(same), i == max(same), hashlib.sha256((t or "").encode()).hexdigest())
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == expected
    assert exact_copies.mark_copies(docs([])).count() == 0


def test_one_of_repeated_rows_stays(docs):
    twice = docs(["same"]).union(docs(["same"]))
    assert sorted(r.kept for r in exact_copies.mark_copies(twice).collect()) == [False, True]


def test_stages_keep_each_text_once_when_ids_repeat(spark):
    words = [f"w{i}" for i in range(60)]
    near, other = " ".join(words), " ".join(words[::-1])
    rows = [(1, "same"), (1, "same"), (2, "twice"), (2, "mine"), (3, "twice"), (4, near), (5, near + " more"), (5, other)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.drop_exact_copies(spark, table, "")
    assert sorted(map(tuple, single.collect())) == sorted({*rows} - {(2, "twice")})
    left = corpus_pipeline.drop_near_duplicates(spark, single, "")
    assert sorted(map(tuple, left.collect())) == sorted({*rows} - {(2, "twice"), (5, near + " more")})


@pytest.mark.parametrize("crowded", [near_duplicates.CROWDED, 0])
def test_near_duplicate_groups_equal_all_pairs(docs, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    rng, pool = random.Random(5), [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for size, copies in ((7, 4), (30, 6), (80, 25), (200, 3), (60, 1), (120, 60)):
        base = rng.choices(pool, k=size)
        texts += [_edited(base, rng.choice([0, 0.01, 0.03, 0.05]), rng, pool) for _ in range(copies)]

    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_near_duplicates(docs(texts)).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_repeated_passages_are_found_when_edited(docs):
    rng, pool = random.Random(3), [f"w{i}" for i in range(5000)]
    passage = rng.choices(pool, k=90)
    plain = [" ".join(rng.choices(pool, k=150)) for _ in range(12)]
    texts = [p + " " + _edited(passage, 0.03 * (i > 0), rng, pool) if i < 6 else p for i, p in enumerate(plain)]
    found = repeated_passages.repeated_passages(docs([*texts, None, ""])).collect()
    assert {r.doc_id for r in found} | {r.source_id for r in found} == set(range(6))
    assert all(r.end_word - r.start_word >= 40 and r.start_word >= 145 for r in found)


def test_passage_is_found_when_earlier_documents_hold_only_parts_of_it(docs):
    rng, pool = random.Random(6), [f"w{i}" for i in range(5000)]
    texts, expected = [], set()
    for size in (40, 45, 51, 60):
        passage, n = rng.choices(pool, k=size), len(texts)
        for part in (passage[: size // 2 + 5], passage[size // 2 - 5 :], passage, passage):
            texts.append(" ".join(rng.choices(pool, k=70) + part + rng.choices(pool, k=70)))
        expected.add((n + 3, n + 2, 70, 70 + size))
    found = repeated_passages.repeated_passages(docs(texts)).collect()
    assert {(r.doc_id, r.source_id, r.start_word, r.end_word) for r in found} == expected


def test_every_unchanged_run_of_an_earlier_document_is_reported(docs):
    rng, pool = random.Random(9), [f"w{i}" for i in range(5000)]
    passage, words = rng.choices(pool, k=160), []
    for _ in range(30):
        start, size = rng.randrange(110), rng.randrange(30, 110)
        words.append(rng.choices(pool, k=rng.randrange(60)) + passage[start : start + size] + rng.choices(pool, k=30))
    found = repeated_passages.repeated_passages(docs([" ".join(w) for w in words])).collect()
    seen = set()
    for i, w in enumerate(words):
        runs = [tuple(w[s : s + 40]) for s in range(len(w) - 39)]
        for s, run in enumerate(runs):
            assert run not in seen or any(r.doc_id == i and r.start_word <= s and r.end_word >= s + 40 for r in found)
        seen.update(runs)


def test_edited_passage_is_found_when_earlier_documents_hold_its_parts(docs):
    rng, pool = random.Random(12), [f"w{i}" for i in range(5000)]
    passage = rng.choices(pool, k=100)
    edited = [f"edited{i}" if i % 25 == 24 else w for i, w in enumerate(passage)]
    parts = [passage[start : start + 24] for start in range(0, 100, 25)]
    texts = [" ".join(rng.choices(pool, k=70) + part + rng.choices(pool, k=70)) for part in (*parts, passage, edited)]
    found = repeated_passages.repeated_passages(docs(texts)).collect()
    assert {(r.doc_id, r.source_id, r.start_word, r.end_word) for r in found} == {(5, 4, 70, 169)}


def test_edited_copies_of_a_passage_are_not_matched_with_each_other(docs):
    rng, pool = random.Random(13), [f"w{i}" for i in range(5000)]
    passage = rng.choices(pool, k=100)
    parts = [passage[start : start + 24] for start in range(0, 100, 25)]
    copies = [[f"edited{n}" if i % 25 == 24 else w for i, w in enumerate(passage)] for n in range(8)]
    texts = [" ".join(rng.choices(pool, k=70) + part + rng.choices(pool, k=70)) for part in (*parts, passage, *copies)]
    found = repeated_passages.repeated_passages(docs(texts)).collect()
    assert sorted((r.doc_id, r.source_id, r.start_word, r.end_word) for r in found) == [(n, 4, 70, 169) for n in range(5, 13)]


def test_similarity_equals_the_alignment_table():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = rng.integers(0, 6, rng.integers(0, 30)), rng.integers(0, 6, rng.integers(0, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        expected = 2 * table[-1, -1] / max(len(a) + len(b), 1)
        assert repeated_passages.similarity(a, b) == repeated_passages.similarity(a, b, width=7) == expected


def test_benchmark_passages(spark, docs):
    rng, pool = random.Random(2), [f"w{i}" for i in range(2000)]
    items = [rng.choices(pool, k=40) for _ in range(5)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "a b")],
                                      "item_id long, text string")
    around = " ".join(rng.choices(pool, k=100))
    texts = [f"{around} {_edited(t, share, rng, pool)} {around}" for t in items for share in (0, 0.1)]
    got = decontamination.find_benchmark_passages(docs([*texts, around, None, ""]), benchmark)
    leaks = {r.doc_id: [x.item_id for x in r.leaks] for r in got.collect()}
    assert [leaks[i] for i in range(10)] == [[i // 2] for i in range(10)]
    assert leaks[10] == leaks[11] == leaks[12] == [] and "score" in got.columns


def test_long_quotations_of_longer_items_count():
    rng = np.random.default_rng(8)
    item, text = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (300, 400))
    known = np.unique(decontamination.grams(item, decontamination.GRAM))
    items = decontamination.choose_seeds([7], [item], {}, known)

    def found(words):
        quoting = np.concatenate((text[:200], item[100 : 100 + words], text[200:]))
        hit, first = decontamination.lookup(decontamination.grams(quoting, decontamination.GRAM), items.seeds)
        return [(i, start, end) for i, _, start, end in decontamination.matches_in(quoting, hit, first, items)]

    assert found(100) == [(7, 200, 300)] and found(20) == []
