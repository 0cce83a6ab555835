"""The exact highest inner products of integer vectors, with a bit-sliced index.

Each attribute is quantised to a few bits, and each bit becomes a bitmap over
the rows.  A query multiplies and adds attributes with bitmap operations, which
gives the coarse scores of all rows as bitmaps again.  These are read from the
most significant one downwards to find the rows that can be among the best;
only those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.batches import read_table
from feedlake.llm.vectors import integer_vectors, search_regions


def signed_digits(weights: np.ndarray) -> list[np.ndarray]:
    """The weights as sums of powers of two with digits -1, 0 and 1, few of them not 0."""
    digits = []
    while weights.any():
        digits.append((weights & 1) * (2 - (weights & 3)))
        weights = (weights - digits[-1]) >> 1
    return digits


class BitSlicedIndex:
    """Bitmaps of the ``bits`` highest bits of every attribute of a matrix's rows."""

    def __init__(self, vectors: np.ndarray, bits: int):
        self.vectors = vectors
        above = vectors - vectors.min(0)
        self.shift = max(0, int(above.max(initial=0)).bit_length() - bits)
        above >>= self.shift
        rows = np.zeros(-(-len(vectors) // 64) * 64, bool)
        rows[:len(vectors)] = True
        self.rows = np.packbits(rows, bitorder="little").view(np.uint64)
        self.slices = np.zeros((bits, vectors.shape[1], len(self.rows)), np.uint64)
        for bit in range(bits):
            packed = np.packbits(((above >> bit) & 1).astype(bool).T, axis=1, bitorder="little")
            self.slices[bit].view(np.uint8)[:, :packed.shape[1]] = packed

    def weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the sum over all attributes of weight times attribute, plus a constant.

        A negative digit adds the attribute's complement, which only changes the constant.
        """
        digits, total, carried = signed_digits(weights), [], []
        bits = len(self.slices)
        place = 0
        while place < len(digits) + bits - 1 or carried:
            added = carried
            for bit in range(max(0, place - len(digits) + 1), min(bits, place + 1)):
                digit = digits[place - bit]
                added = [*added, self.slices[bit, digit == 1], ~self.slices[bit, digit == -1]]
            left, carried = np.concatenate(added) if added else np.zeros((0, len(self.rows)), np.uint64), []
            while len(left) > 1:
                third = max(1, len(left) // 3)
                a, b, rest = left[:third], left[third:2 * third], left[2 * third:]
                either = a ^ b
                if len(rest):  # three bitmaps become their sum and their carry
                    c, rest = rest[:third], rest[third:]
                    carried.append((a & b) | (either & c))
                    either ^= c
                else:
                    carried.append(a & b)
                left = np.concatenate([either, rest]) if len(rest) else either
            total.append(left[0] if len(left) else np.zeros(len(self.rows), np.uint64))
            place += 1
        return total

    def at_least(self, total: list[np.ndarray], value: int) -> np.ndarray:
        """Bitmap of the rows whose sum is ``value`` or more."""
        if value <= 0:
            return self.rows
        above, tied = np.zeros_like(self.rows), self.rows
        for place in range(len(total) - 1, -1, -1):
            if value >> place & 1:
                tied = tied & total[place]
            else:
                above, tied = above | (tied & total[place]), tied & ~total[place]
        return above | tied

    def nth_largest(self, total: list[np.ndarray], n: int) -> int:
        """The ``n``-th largest sum, bit by bit from the highest."""
        value, tied = 0, self.rows
        for place in range(len(total) - 1, -1, -1):
            ones = tied & total[place]
            many = int(np.bitwise_count(ones).sum())
            if many >= n:
                value, tied = value | 1 << place, ones
            else:
                n, tied = n - many, tied & ~total[place]
        return value

    def candidates(self, weights: np.ndarray, n: int) -> np.ndarray:
        """All rows that can be among the ``n`` highest products with ``weights``, those tied with the last included."""
        if n >= len(self.vectors):
            return np.arange(len(self.vectors))
        total = self.weighted_sum(weights)
        # The bits cut off change a sum, counted in coarse steps, by less than this.
        slack = int(np.abs(weights).sum()) * ((1 << self.shift) - 1) >> self.shift
        found = self.at_least(total, self.nth_largest(total, n) - slack)
        return np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little"))


def highest_products(rows: DataFrame, queries: F.Column, k: int = 10, scale: int = 1024, vector: str = "embedding",
                     vec_id: str = "vec_id", bits: int = 7) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products for each row that ``queries`` selects.

    Components x count as floor(``scale`` * x), and scores are exact integers.
    Equal scores go to the smaller id, and a query never finds its own id.  With
    fewer than ``k`` other rows all are returned.  ``integer_vectors`` says which
    rows take part; an empty table gives an empty result.
    """
    stored = integer_vectors(rows, scale, vector, vec_id, asked=F.coalesce(queries, F.lit(False)))
    stored = stored.withColumn("info", F.array(F.lit(0).cast("long")))

    def build(ids, vectors, _):
        index = BitSlicedIndex(vectors, bits)

        def search(query_ids, weights, _):
            found = []
            for query, w in zip(query_ids, weights):
                near = index.candidates(w, k + 1)
                near = near[ids[near] != query]
                scores = vectors[near] @ w
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query), ids[near[best]], scores[best]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["query_id", "vec_id", "score"])

        return search

    hits = search_regions(stored, stored.where("asked"), build, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding."""
    return highest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
