"""Near duplicates, fingerprints and vector search against brute force on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfare.llm import ngram_join, spot_signatures, vector_topk

WORDS = [f"{a}{b}" for a in "ka lo mi nu re so ti va".split() for b in "n r s t x".split()]


def _shingles(text: str | None, k: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def _texts() -> list[tuple]:
    """Chains of edited copies, exact copies in other case, short, empty and missing texts, a repeated id."""
    rng = random.Random(3)
    rows: list[tuple] = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (None, "one two"), (7, "x" * 50_000)]
    for start in range(10, 90, 20):
        words = rng.choices(WORDS, k=rng.choice([12, 60, 200]))
        for i in range(20):
            rows.append((start + i, " ".join(words)))
            if i % 4:
                words[rng.randrange(len(words))] = rng.choice(WORDS)
    return [*rows, (10, "another text with the id ten"), rows[20]]


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, words, percent):
    rows = _texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, set_id string")
    sets = [_shingles(t, words) for _, t in rows]
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = lambda i: min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None), default=None)
    want = sorted((str(r[0]), len(sets[i]), lowest(i), links[i]) for i, r in enumerate(rows))
    found = ngram_join.near_duplicates(docs, words=words, percent=percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id, r.n_links) for r in found) == want


@pytest.mark.parametrize("least,most", [(1000, 1001), (8, 60)])
def test_unrelated_sets_share_no_blocking_key(least, most):
    rng = np.random.default_rng(6)
    sets = (np.unique(rng.integers(0, 2**64, rng.integers(least, most), dtype=np.uint64)) for _ in range(4000))
    keys = np.concatenate([ngram_join.blocking_keys(s, 90) for s in sets])
    assert len(np.unique(keys)) >= len(keys) - 2


def test_similar_sets_always_share_a_blocking_key():
    rng = np.random.default_rng(7)
    for _ in range(3000):
        n = int(rng.integers(8, 300))
        changed = int(rng.integers(1, n * 10 // 190 + 2))  # equal sets meet by their id
        both = rng.integers(0, 2**64, n + changed, dtype=np.uint64)
        one, other = np.sort(both[:n]), np.sort(both[changed:])
        if 100 * (n - changed) >= 90 * (n + changed):
            assert np.intersect1d(ngram_join.blocking_keys(one, 90), ngram_join.blocking_keys(other, 90)).size


def test_one_row_of_each_group_stays(spark):
    text = " ".join(WORDS[:40])
    rows = [(3, text, "a"), (1, text + " end", "b"), (2, None, "c"), (5, "", "d"), (7, " ".join(WORDS[:20]), "e"), (7, " ".join(WORDS[:20]), "e")]
    kept = ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, own_set string")).collect()
    assert sorted((r.doc_id, r.own_set) for r in kept) == [(1, "b"), (2, "c"), (5, "d"), (7, "e")]


def test_no_documents_give_no_components(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_texts_have_equal_fingerprints_and_the_last_is_followed_by_the_first(spark):
    text = "the quick fox of the old wood ran to a small house and saw the red door " * 3
    rows = [(1, text), (2, text), (3, None), (4, "word"), (5, "- !")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in spot_signatures.with_edited(docs).collect()}
    assert found[1].marks == found[2].marks and len(found[1].marks) > 3
    assert found[3].marks == [] and len(found[4].marks) == 1
    assert found[1].next_text == "- !" and found[2].next_text == text
    third = len(text) // 3
    assert found[2].edited == text[: len(text) - third] + text[:third]


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    table = rng.normal(size=(120, 6)).round(1)
    table[40:80] = table[40]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("inf")])]
    data = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", vector_topk.scaled(F.col("v")).alias("vector"))
    found = vector_topk.top_k(data, data.where("vec_id % 10 = 0"), 5).collect()
    whole = np.floor(256 * table).astype(np.int64)
    want = []
    for q in range(0, 120, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(120) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == want


@pytest.mark.parametrize("factor", [1, 2**20])
def test_search_over_many_rings_and_blocks_equals_brute_force(spark, monkeypatch, factor):
    """Most vectors lie near one pivot; large factors need whole-number products."""
    monkeypatch.setattr(vector_topk, "PIVOTS", 4)
    monkeypatch.setattr(vector_topk, "RING_VECTORS", 25)
    monkeypatch.setattr(vector_topk, "RING_QUERIES", 7)
    rng = np.random.default_rng(8)
    table = np.vstack([rng.integers(90, 110, (250, 5)), rng.integers(-100, 100, (50, 5))]) * factor
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, vector array<long>")
    found = vector_topk.top_k(data, data.where("vec_id % 10 = 0"), 5).collect()
    want = []
    for q in range(0, 300, 10):
        best = sorted((-int(table[q] @ table[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == want
