"""Neighbours, near duplicates, shards and quality on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from feedlake.llm import neighbours, quality, sharding, simhash
from feedlake.llm.components import connected_components


def test_neighbours_recall_and_left_out_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).round(3)
    vectors[100:900] = vectors[100]  # one vector that very many rows share
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (5000, None), (5050, [0.0] * 16), (5100, [float("nan")] + [1.0] * 15), (5150, [None] + [1.0] * 15), (5200, [1.0]), (None, [1.0] * 16)]
    got = neighbours.nearest(spark.createDataFrame(table, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0,
                             rerank=0.2, cell_rows=800).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for q in range(0, 3000, 50):
        cosine = (unit @ unit[q]).round(12)
        best = [i for i in np.lexsort((np.arange(3000), -cosine)) if i != q][:5]
        own = got[got["query_id"] == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], cosine[own["vec_id"]])
        found += len(set(best) & set(own["vec_id"]))
    assert found / 300 >= 0.9 and set(got["query_id"]) == set(range(0, 3000, 50))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 50), (100, 100)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 100: 50}


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 300)
    flips = [int(b) ^ sum(1 << int(k) for k in rng.choice(62, n % 7, replace=False)) for n, b in enumerate(np.repeat(base, 4))]
    fps = sorted(set(flips))
    for bits, leaf_rows, sample in ((0, 20, 500), (3, 50, 10**6), (4, 2048, 10**6), (4, 20, 10**6), (4, 5, 100)):
        links = simhash.near_links(spark.createDataFrame([(f,) for f in fps], "fingerprint long"), bits, leaf_rows, sample)
        roots = {r.node: r.root for r in connected_components(links).collect()}
        array = np.array(fps)
        least = array.copy()
        near = np.bitwise_count(array[:, None] ^ array[None]) <= bits
        while True:
            new = np.where(near, least[None], 2**63 - 1).min(1)
            if (new == least).all():
                break
            least = new
        assert {f: roots.get(f, f) for f in fps} == dict(zip(fps, least.tolist()))


def test_a_large_group_of_near_copies(spark):
    """Every member is within six bits of any other, so no tree can part them."""
    centre = 0x123456789ABCDEF0
    fps = [centre] + [centre ^ (1 << a | 1 << b | 1 << c) for a in range(62) for b in range(a) for c in range(b)]
    links = simhash.near_links(spark.createDataFrame([(f,) for f in fps], "fingerprint long"), 4)
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert len(got) == len(fps) == 37_821 and set(got.values()) == {min(fps)}


def test_near_duplicate_documents(documents, prose):
    text = prose(1, 600)
    texts = [text, text, text.upper(), text + " end", prose(2, 300), None, "", "one two", "ONE  two"]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(documents(texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7}
    kept = simhash.without_near_duplicates(documents([*texts, prose(3, 50), prose(3, 50), text], [*range(9), None, None, 0]))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "4", "5", "7", "None"]


def test_shards_have_equal_sizes(spark):
    rows = spark.createDataFrame([(i, 1 + i * 37 % 500, 7 if i % 3 else i * 1_000_003) for i in range(5000)], "id long, size long, key long")
    got = sharding.assign_shards(rows, 16).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 5000 and len(sizes) == 16 and sizes.max() - sizes.min() <= 1000
    assert all(sorted(x) == list(range(len(x))) for _, x in got.groupby("shard")["slot"])
    assert sharding.assign_shards(rows.limit(0), 16).count() == 0


def test_quality_learns_from_labels(spark, documents, prose):
    # Made-up junk: separators after each word, or one word repeated.
    good = ["\n".join(prose(i * 10 + k, 25) for k in range(1 + i % 5)) for i in range(120)]
    bad = ["\n".join([prose(i, 8), prose(i, 40).replace(" ", " | ") if i // 2 % 2 else "spam " * 60]) for i in range(60)]
    docs = documents([*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)] + [(1, None), (3, 7), (None, 1)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.with_quality(docs, quality.train(docs, labels)).collect()}
    right = [(scored[i] >= 0.5) == (i < 120) for i in range(1, 180, 2)]
    assert sum(right) / len(right) > 0.95 and all(0 <= s <= 1 for s in scored.values())
    assert quality.train(docs, labels.limit(0)) is None
    assert {r.score for r in quality.with_quality(docs, None).collect()} == {0.5}
