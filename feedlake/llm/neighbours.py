"""Approximate nearest neighbours by cosine, with a permutation index.

A vector is represented by its nearest pivots in order.  Each pivot has an
inverted file with the vectors that rank it and at which place.  A query adds
up the files of its own pivots, which gives the footrule distance between
orderings; the closest vectors are then ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.batches import land, read_table


class PermutationIndex:
    """Pivot inverted files over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self.pivots, self.prefix = pivots, min(prefix, len(pivots))
        self.vectors, self.norms = vectors, np.sqrt((vectors * vectors).sum(1))
        order = self.ordered(vectors)
        rows = np.repeat(np.arange(len(vectors), dtype=np.int32), self.prefix)
        weights = np.tile(np.arange(self.prefix, 0, -1, dtype=np.int32), len(vectors))
        by_pivot = np.argsort(order.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))[:-1]
        self.files = list(zip(np.split(rows[by_pivot], ends), np.split(weights[by_pivot], ends)))

    def ordered(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, :self.prefix]

    def candidates(self, query: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` rows with the smallest footrule distance; pivots outside a prefix share its last place.

        The distance is a constant minus twice the sum, over shared pivots, of
        how far the later of the two places is from the prefix's end.
        """
        if n >= len(self.vectors):
            return np.arange(len(self.vectors))
        shared = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(self.ordered(query[None])[0]):
            rows, weights = self.files[pivot]
            shared[rows] += np.minimum(weights, self.prefix - place)
        return np.argpartition(-shared, n)[:n]

    def cosines(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.vectors[rows] @ query / (self.norms[rows] * np.sqrt((query * query).sum()))


def usable(vector: str) -> F.Column:
    """Whether the vector is there, not zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """(vector, ids): each distinct vector with its ``k`` smallest ids, gathered per task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[tuple, set] = {}
            for vector, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(tuple(vector), set()).add(i)
            yield pa.RecordBatch.from_arrays([pa.array(map(list, held), pa.list_(pa.float64())),
                                              pa.array([sorted(v)[:k] for v in held.values()], pa.list_(pa.int64()))], ["vector", "ids"])

    some = rows.mapInArrow(run, "vector array<double>, ids array<long>")
    return some.groupBy("vector").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k).alias("ids"))


def nearest(rows: DataFrame, queries: F.Column, k: int = 5, vector: str = "embedding", vec_id: str = "vec_id",
            pivots: int = 128, prefix: int = 64, rerank: float = 0.1, least: int = 256, cell_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest cosines found for each row that ``queries`` selects.

    All rows are indexed and searched.  They lie in cells of about
    ``cell_rows`` distinct vectors; in each cell a query ranks the share
    ``rerank`` (at least ``least``) exactly.  The pivots are a hashed sample of
    ``pivots`` vectors.  Equal vectors are searched once, so a vector that very
    many rows share costs no more than another.

    Ties go to the smaller id.  Vectors that are null, zero, hold a null or
    non-finite component or have another length than most take no part, nor do
    rows without an id.  A query never finds its own id.
    """
    spark = rows.sparkSession
    rows = rows.where(usable(vector) & F.col(vec_id).isNotNull())
    length = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size(vector) == (length["n"] if length else 0)).select(
        F.col(vector).cast("array<double>").alias("vector"), F.col(vec_id).cast("long").alias("id"), queries.alias("asked"))
    distinct = land(distinct_vectors(rows, k + 1).withColumn("key", F.xxhash64("vector")), "distinct-vectors")
    asked = land(rows.where("asked").select(F.xxhash64("vector").alias("key"), F.col("id").alias("query_id"), "vector").distinct(), "queries")
    sample = np.array([r.vector for r in distinct.orderBy("key").limit(pivots).collect()] or [[0.0]])
    sample = sample / np.maximum(np.sqrt((sample * sample).sum(1, keepdims=True)), 1e-300)

    cells = max(1, round(distinct.count() / cell_rows))
    stored = distinct.select(F.pmod("key", F.lit(cells)).cast("int").alias("cell"), F.lit(False).alias("query"), "key", "vector", "ids")
    sent = asked.select("key", "vector").distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"), F.lit(True).alias("query"), "key", "vector",
        F.lit(None).cast("array<long>").alias("ids"))
    by_cell = stored.union(sent).repartition(cells, "cell").sortWithinPartitions("cell", "query")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, index, ids = None, [], None, []
        for batch in batches:
            found: tuple[list, list, list] = ([], [], [])
            matrix = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1)
            columns = (batch.column(c).to_pylist() for c in (0, 1, 2, 4))
            for at, is_query, key, own, v in zip(*columns, matrix):
                if at != cell:
                    cell, held, index, ids = at, [], None, []
                if not is_query:
                    held.append(v)
                    ids.append(own)
                    continue
                if not held:
                    continue
                index = index or PermutationIndex(np.array(held), sample, prefix)
                near = index.candidates(v, max(least, int(rerank * len(held))))
                scores = index.cosines(v, near)
                best = np.argsort(-scores, kind="stable")
                cut = scores[best[min(k, len(best) - 1)]]  # every vector that ties with the last place stays
                hits = sorted((-s, i) for s, row in zip(scores.tolist(), near.tolist()) if s >= cut for i in ids[row])[:k + 1]
                found[0].extend([key] * len(hits))
                found[1].extend(i for _, i in hits)
                found[2].extend(-s for s, _ in hits)
            yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
                                              pa.array(found[2], pa.float64())], ["key", "vec_id", "score"])

    best_first = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    hits = by_cell.mapInArrow(search, "key long, vec_id long, score double")
    hits = hits.withColumn("n", F.row_number().over(best_first)).where(F.col("n") <= k + 1)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select("key", "query_id").join(hits, "key").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
