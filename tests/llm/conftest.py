import pytest
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, with ids from 0 unless given, and a column that clashes with results."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                               T.StructField("n_lines", T.StringType()), T.StructField("Score", T.StringType())])
        return spark.createDataFrame([(i, t, "own", "own") for i, t in zip(ids, texts)], schema)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences: ``prose(seed, n)`` gives n words."""
    import random

    def make(seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))

    return make
