"""Hard negatives, sharding and importance resampling against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfare.llm import hard_negatives, importance, sharding

VECTORS = "vec_id long, label long, vector array<long>, anchor_id string"


def _plain_triples(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    rows = sorted({(i, label, tuple(v)) for i, label, v, _ in rows if None not in (i, label, v)})
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        near = sorted(((-dot(v, w), i, other) for i, other, w in rows if i != a))
        for score, p, _ in [n for n in near if n[2] == label][:5]:
            fit = [n for n in near if n[2] != label and -80 * score <= -100 * n[0] <= -100 * score][:5]
            found += [(a, p, place, n, -score, -s) for place, (s, n, _) in enumerate(fit, 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force_with_ties_copies_and_missing_values(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(4)
    table = rng.integers(-300, 300, (160, 5)) + 100
    table[60:110] = table[60]  # one vector many times, under several labels
    rows = [(i, i % 3, v.tolist(), "x") for i, v in enumerate(table)]
    rows += [(200, None, [1] * 5, "x"), (201, 1, None, "x"), (None, 1, [1] * 5, "x"), (210, 9, [500] * 5, "x"), rows[3], rows[61]]
    data = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine(data, data.where("vec_id % 10 = 0")).collect()
    assert sorted(map(tuple, found)) == _plain_triples(rows, set(range(0, 211, 10)))


def test_no_vectors_give_no_hard_negatives(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine(empty, empty).count() == 0


@pytest.mark.parametrize("width,largest", [(1, 2**29), (3, 10**7), (64, 300), (1500, 2**20)])
def test_float_products_by_residues_are_exact(width, largest):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-largest, largest + 1, (n, width)) for n in (9, 11))
    primes = hard_negatives.moduli(width, width * largest**2)
    assert (hard_negatives.exact_products(a, b, primes) == a @ b.T).all()


def test_scores_beyond_whole_numbers_are_refused():
    with pytest.raises(ValueError, match="scale the vectors down"):
        hard_negatives.moduli(8, 2**62)


def test_drawn_counts_follow_the_hypergeometric_distribution(spark):
    n, long = 20_000, lambda x: F.lit(x).cast("bigint")
    drawn = spark.range(n).select(sharding.hypergeometric(long(30), long(70), long(20), F.col("id")).alias("x")).groupBy("x").count()
    found = dict(map(tuple, drawn.collect()))
    want = {k: n * comb(30, k) * comb(70, 20 - k) / comb(100, 20) for k in range(21)}
    assert sum((found.get(k, 0) - w) ** 2 / w for k, w in want.items() if w > 5) < 40
    assert sum(found.values()) == n and max(found) <= 20


def test_communication_matrix_has_exact_sums(spark):
    sizes = [(0, 100), (1, 0), (2, 1), (3, 5000), (6, 77)]
    found = sharding.communication_matrix(spark.createDataFrame(sizes, "part long, n long"), 7).collect()
    assert {r.part: sum(r.counts) for r in found} == {p: n for p, n in sizes if n}
    assert sorted(map(sum, zip(*(r.counts for r in found)))) == [739] * 2 + [740] * 5


def test_shuffle_keeps_every_row_and_leaves_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SORTED_ROWS", 50)
    rows = [(i, "same" if i < 900 else None if i % 2 else "", "old") for i in range(2000)] + [(5, "same", "old")] * 700
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(9)
    found = sharding.shuffled(docs, 6).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, t) for i, t, _ in rows)
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(6)}
    assert all(slots[s] == list(range(450)) for s in range(6))
    # In a random order neither shards nor slots tell anything about the ids.
    assert abs(np.corrcoef([r.doc_id for r in found], [r.shard for r in found])[0, 1]) < 0.08
    assert abs(np.corrcoef([r.doc_id for r in found], [r.slot for r in found])[0, 1]) < 0.08


def test_shuffle_of_few_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert sorted((r.shard, r.slot) for r in sharding.shuffled(docs, 24).collect()) == [(0, 0), (1, 0)]
    assert sharding.shuffled(docs, 1).where("shard = 0").count() == 2
    assert sharding.shuffled(docs.limit(0), 24).count() == 0


def _runs(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


TEXTS = ["Hello, World again", "", None, "ü Ärger x" * 5, "a" * 70_000 + " b c", "one", "- !", "x y " * 100, "Ünder É É 7up"]


def test_checksums_of_runs_come_from_prefixes():
    found: list[list[int]] = [[] for _ in TEXTS]
    for of, checksums in importance.run_checksums([importance.words_of(t) for t in TEXTS]):
        for text, checksum in zip(of, checksums):
            found[text].append(int(checksum))
    assert found == [_runs(t)[1] for t in TEXTS]
    assert [len(c) for _, c in importance.run_checksums([])] == [0, 0, 0]


def test_resampling_equals_a_plain_version(spark):
    rng = np.random.default_rng(8)
    texts = TEXTS + [" ".join(rng.choice(["sea", "sky", "red", "Tax", "law"], size=rng.integers(5, 60), p=[0.4, 0.3, 0.1, 0.1, 0.1])) for _ in range(300)]
    rows = [(i, t, -1) for i, t in enumerate(texts)] + [(1000, texts[50], -1), (1001, texts[50], -1)]
    target = ["tax law red tax", None, "law law"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    found = importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()

    buckets = lambda t: [c % 10_000 for c in _runs(t)[1]]
    here, there = Counter(b for _, t, _ in rows for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    n_here, n_there = sum(here.values()) + 10_000, sum(there.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((there[b] + 1) * n_here / ((here[b] + 1) * n_there)))
    want = {}
    for i, text, _ in rows:
        point = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(map(gain, buckets(text)))
        want[i] = [len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log(point))), None]
    drawn = sorted((i for i, t, _ in rows if _runs(t)[0] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(drawn[: len(drawn) * 20 // 100], 1):
        want[i][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == want


def test_resampling_of_no_documents_and_of_no_target(spark):
    docs = spark.createDataFrame([(1, "a b " * 20), (None, None)], "doc_id long, text string")
    assert importance.resampled(docs.limit(0), docs).count() == 0
    assert importance.resampled(docs, docs.limit(0)).count() == 2
