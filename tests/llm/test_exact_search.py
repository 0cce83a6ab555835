"""Exact searches against plain versions that score every pair, on small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import bitslices, negatives, ranked

ROWS = "vec_id long, embedding array<double>, label int, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    made = rng.normal(size=(1500, 12)).round(2) * rng.integers(1, 4, (1500, 1))
    made[200:700] = made[200]  # one vector that a third of the rows share
    made[60] = 0
    return made


@pytest.fixture(scope="module")
def table(spark, vectors):
    left_out = [(4000, None, 1, ""), (4050, [float("nan")] * 12, 1, ""), (4100, [None] + [1.0] * 11, 1, ""), (4150, [1.0], 1, ""), (None, [9.0] * 12, 1, "")]
    rows = [(i, v.tolist(), i % 3, "own") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + rows[:100] + left_out, ROWS)


def best_first(scores, own):
    return [int(i) for i in np.lexsort((np.arange(len(scores)), -scores)) if i != own]


def test_highest_products_equal_a_full_search(table, vectors):
    whole = np.floor(vectors * 50).astype(int)
    got = {}
    for r in bitslices.highest_products(table, F.col("vec_id") % 60 == 0, k=7, scale=50, bits=4).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    want = {}
    for q in range(0, 1500, 60):
        scores = whole @ whole[q]
        want[q] = {n + 1: (i, scores[i]) for n, i in enumerate(best_first(scores, q)[:7])}
    assert got == want


def test_bitmap_sums_are_exact_without_lost_bits():
    rng = np.random.default_rng(2)
    values, weights = rng.integers(-60, 60, (500, 9)), rng.integers(-300, 300, 9)
    index = bitslices.BitSlicedIndex(values, 8)
    planes = index.weighted_sum(weights)
    total = sum(np.unpackbits(p.view(np.uint8), bitorder="little")[:500].astype(int) << i for i, p in enumerate(planes))
    exact = values @ weights
    assert index.shift == 0 and len(set((total - exact).tolist())) == 1


def test_hard_negatives_equal_a_full_search(spark, table, vectors):
    whole = np.floor(vectors * 50).astype(int)
    labels = np.arange(1500) % 3
    unlabelled = spark.createDataFrame([(9000, [9.0] * 12, None, "")], ROWS)
    found = negatives.hard_negatives(table.union(unlabelled), F.col("vec_id") % 60 == 0, scale=50, cluster_anchors=5)
    got = sorted(tuple(r) for r in found.collect())
    want = []
    for q in range(0, 1500, 60):
        scores = whole @ whole[q]
        order = best_first(scores, q)
        for p in [i for i in order if labels[i] == labels[q]][:5]:
            fits = [i for i in order if labels[i] != labels[q] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want += [(q, p, n + 1, i, scores[p], scores[i]) for n, i in enumerate(fits[:3])]
    assert got == sorted(want) and len(want) > 100


def test_searches_over_few_or_no_rows(spark, table):
    every = F.lit(True)
    assert bitslices.highest_products(table.limit(0), every).count() == 0
    assert negatives.hard_negatives(table.limit(0), every).count() == 0
    two = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [3.0, -1.0], 0, "")], ROWS)
    assert sorted(tuple(r) for r in bitslices.highest_products(two, every, scale=1).collect()) == [(1, 1, 2, 1), (2, 1, 1, 1)]
    assert negatives.hard_negatives(two, every).count() == 0


def plain_ranking(docs, queries, k):
    """The documented formula, pair by pair."""
    words = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    held = {i: c for i, t in docs if (c := words(t))}
    n, total, df = len(held), sum(c.total() for c in held.values()), Counter(t for c in held.values() for t in c)
    out = []
    for q, text in queries:
        scores = {}
        for i, c in held.items():
            m = 50 + 50 * c.total() * n // total
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words(text) if c[t])
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return sorted(out)


def test_ranking_equals_the_plain_formula(spark, documents, prose, monkeypatch):
    monkeypatch.setattr(ranked, "BUCKET_DOCUMENTS", 16)
    vocabulary = prose(1, 80).split()
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 120))).title() for _ in range(400)]
    texts += [texts[0]] * 150 + [None, "", " .,;", "É" + vocabulary[0], "straße 12-" + vocabulary[1], " ".join(rng.choice(vocabulary, 300_000))]
    queries = [(i, " ".join(rng.choice(vocabulary, 1 + i % 9)) + " unseen") for i in range(20)] + [(30, None), (31, "!"), (32, "É12 12 " + texts[0])]
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = ranked.rank_documents(documents(texts), items, k=12, block_bytes=700)
    assert sorted(tuple(r) for r in found.collect()) == plain_ranking(list(enumerate(texts)), queries, 12)
    assert ranked.rank_documents(documents(texts), items.limit(0)).count() == 0
    assert ranked.rank_documents(documents([None, ""]), items).count() == 0
