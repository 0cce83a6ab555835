"""Hard negatives by exact inner product, with candidate lists that similar anchors share.

Anchors are clustered by direction.  For a cluster, the candidates of a region
are sorted once by the largest product that any member can have with them: the
candidate's length times the cosine of its angle to the cluster's centre less
the cluster's width.  Each member walks that list until no later candidate can
enter its results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.batches import land, read_table
from feedlake.llm.vectors import integer_vectors, matrix, products, search_regions

STEP = 1024
WALKERS = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors.astype(float) ** 2).sum(1, keepdims=True)), 1e-300)


def directions(sample: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """``n`` unit vectors that the sample's directions gather around."""
    sample = unit(sample)
    centres = sample[:n]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(np.abs(sums).sum(1, keepdims=True) > 0, unit(sums), centres)
    return centres


def with_clusters(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``anchors`` with their nearest centre in front of ``info``, and their angle to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = unit(matrix(batch)) @ centres.T if batch.num_rows else np.zeros((0, 1))
            info = [[int(c), *i] for c, i in zip(cosines.argmax(1), batch.column(2).to_pylist())]
            angles = np.arccos(np.clip(cosines.max(1), -1, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(info, pa.list_(pa.int64())), pa.array(angles)],
                                             ["id", "vector", "info", "angle"])

    return anchors.select("id", "vector", "info").mapInArrow(run, "id long, vector array<int>, info array<long>, angle double")


class Candidates:
    """The rows of a region, with one sorted list for each cluster of anchors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, centres: np.ndarray, widths: dict[int, float]):
        self.ids, self.vectors, self.labels, self.centres, self.widths = ids, vectors, labels, centres, widths
        self.lengths, self.units = np.sqrt((vectors.astype(float) ** 2).sum(1)), unit(vectors)
        self.cluster = None

    def sort_for(self, cluster: int) -> None:
        if cluster != self.cluster:
            angles = np.arccos(np.clip(self.units @ self.centres[cluster], -1, 1))
            bounds = self.lengths * np.cos(np.maximum(0, angles - self.widths[cluster]))
            self.order = np.argsort(-bounds, kind="stable")
            self.cluster, self.bounds = cluster, bounds[self.order]

    def walk(self, anchors: np.ndarray, of: np.ndarray, own: np.ndarray, labels: np.ndarray, same: bool,
             low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(walker, row, score) of each walker's ``k`` highest scores from ``low`` to ``high``.

        Walker w stands for row ``of[w]`` of ``anchors``, whose id is ``own[w]``.
        It takes rows that carry its label, or with ``same`` unset any other one.
        """
        least, best = low.copy(), tuple(np.zeros(0, np.int64) for _ in range(3))
        lengths = np.sqrt((anchors.astype(float) ** 2).sum(1))[of]
        for start in range(0, len(self.order), STEP):
            # A little is added for rounding.
            limit = self.bounds[start] * lengths
            open_ = np.flatnonzero(limit + np.abs(limit) * 1e-7 + 1e-3 >= least)
            if not len(open_):
                break
            rows = self.order[start:start + STEP]
            used, at = np.unique(of[open_], return_inverse=True)
            scores = products(anchors[used], self.vectors[rows])[at]
            fits = (scores >= least[open_, None]) & (scores <= high[open_, None])
            walker, place = np.nonzero(fits)
            score, row, walker = scores[walker, place], rows[place], open_[walker]
            right = ((self.labels[row] == labels[walker]) == same) & (self.ids[row] != own[walker])
            best = tuple(np.concatenate([a, b[right]]) for a, b in zip(best, (walker, row, score)))
            order = np.lexsort((self.ids[best[1]], -best[2], best[0]))
            best = tuple(x[order] for x in best)
            first = np.searchsorted(best[0], best[0])
            rank = np.arange(len(first)) - first
            full = rank == k - 1
            least[best[0][full]] = np.maximum(least[best[0][full]], best[2][full])
            best = tuple(x[rank < k] for x in best)
        return best


def highest(rows: DataFrame, anchors: DataFrame, centres: np.ndarray, k: int, same: bool, low: int, high: int) -> DataFrame:
    """(anchor_id, target, vec_id, score): the best rows for each anchor and target score.

    ``info`` holds an anchor's cluster, its label and its target scores.  A
    row's score lies between ``low`` and ``high`` percent of the target; without
    targets any score fits, and ``target`` is 0.
    """
    widths = {r[0]: r[1] for r in anchors.groupBy(F.col("info")[0]).agg(F.max("angle")).collect()}

    def build(ids, vectors, info):
        held = Candidates(ids, vectors, np.array([i[0] for i in info]), centres, widths)

        def search(anchor_ids, vectors, info):
            walkers = [(i, x[0], x[1], t) for i, x in enumerate(info) for t in (x[2:] if not same else [0])]
            found = [np.zeros((4, 0), np.int64)]
            at = 0
            while at < len(walkers):
                cluster, end = walkers[at][1], at
                while end < min(len(walkers), at + WALKERS) and walkers[end][1] == cluster:
                    end += 1
                of, _, labels, targets = np.array(walkers[at:end], np.int64).T
                least, most = (-(-low * targets // 100), high * targets // 100) if not same else (np.full(len(of), -2**62), np.full(len(of), 2**62))
                held.sort_for(cluster)
                walker, row, score = held.walk(vectors, of, anchor_ids[of], labels, same, least, most, k)
                found.append(np.stack([anchor_ids[of[walker]], targets[walker], held.ids[row], score]))
                at = end
            return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, 1)], ["anchor_id", "target", "vec_id", "score"])

        return search

    hits = search_regions(rows, anchors, build, "anchor_id long, target long, vec_id long, score long")
    best_first = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: F.Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, vector: str = "embedding", vec_id: str = "vec_id", label: str = "label",
                   fit_anchors: int = 8192, cluster_anchors: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    Scores are exact inner products of the components x as floor(``scale`` * x).
    An anchor's positives are its ``positives`` highest other rows with its
    label (an integer).  For each, the ``negatives`` highest rows with another
    label follow whose score is ``low`` to ``high`` percent of the positive's.
    Equal scores go to the smaller id.  A positive without such rows gives
    none, nor does one with a negative score.

    Rows without a label take no part; ``integer_vectors`` says which others.
    Cluster centres are fitted on at most ``fit_anchors`` anchors, one for about
    ``cluster_anchors`` of them; they change the speed only, not the result.
    """
    stored = integer_vectors(rows.where(F.col(label).isNotNull()), scale, vector, vec_id, label=F.col(label).cast("long"),
                             asked=F.coalesce(anchors, F.lit(False))).withColumn("info", F.array("label"))
    asked = stored.where("asked")
    sample = np.array([r.vector for r in asked.orderBy(F.xxhash64("id")).limit(fit_anchors).collect()] or [[0]])
    centres = directions(sample, -(-len(sample) // cluster_anchors))
    near = highest(stored, with_clusters(asked, centres), centres, positives, True, low, high)
    near = land(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    targets = near.groupBy("anchor_id").agg(F.array_sort(F.collect_set("positive_score")).alias("targets"))
    asked = asked.join(targets, asked["id"] == targets["anchor_id"]).select("id", "vector", F.concat("info", "targets").alias("info"))
    far = highest(stored, with_clusters(asked, centres), centres, negatives, False, low, high)
    far = far.select("anchor_id", F.col("target").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"),
                     F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh row first gets the label after its own."""
    rows = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)
