import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from feedlake.plans import similarity as SM


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def _jaccard(a, b):
    sa, sb = set(a), set(b)
    return len(sa & sb) / len(sa | sb)


def test_near_duplicates_recall_and_exactness(spark):
    base = "select a b c from t where x = ? and y = ? group by a order by b limit ?"
    words = base.split()
    # made-up statement shapes: the base, small edits of it, and unrelated texts
    items = [base] + [" ".join(words[:i] + ["z"] + words[i + 1:]) for i in range(0, len(words), 3)]
    items += ["insert into t select * from s", "compute stats db.t", "select ?", "x y"]
    df = spark.createDataFrame([(t,) for t in items], "fp string")
    got = {(r["fp_a"], r["fp_b"]): r["jaccard"] for r in SM.near_duplicate_pairs(df, "fp", 0.7).collect()}
    sh = {t: [r[0] for r in spark.createDataFrame([(t,)], "t string").select(F.explode(SM.shingles(F.col("t")))).collect()] for t in items}
    truth = {}
    for a, b in itertools.combinations(sorted(set(items)), 2):
        truth[(a, b)] = _jaccard(sh[a], sh[b])
    assert all(truth[p] >= 0.7 and abs(truth[p] - j) < 1e-9 for p, j in got.items())
    high = [p for p, j in truth.items() if j >= 0.9]
    assert all(p in got for p in high)


def test_near_duplicates_of_one_large_group(spark, monkeypatch):
    """A group is compared block by block, and each pair is found once whatever bands it shares."""
    monkeypatch.setattr(SM, "BLOCK", 8)
    # made-up statement shapes that differ in one word only
    items = [f"select a, b, c, d from t where a = ? and b > ? and c < ? limit t_{i}" for i in range(70)]
    df = spark.createDataFrame([(t,) for t in [*items, *items[:5], None, "select ?"]], "fp string")
    got = [tuple(r) for r in SM.near_duplicate_pairs(df, "fp", 0.7).collect()]
    shared = len(items[0].split()) - 3
    assert sorted(got) == [(a, b, shared / (shared + 2)) for a, b in itertools.combinations(sorted(items), 2)]
