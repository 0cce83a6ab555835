"""Integer vectors, and searches in which every stated query meets every row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import land

LARGEST = 1 << 26
REGION_ROWS = 16384
REGION_VALUES = 1 << 24

# Takes (ids, vectors, info) of queries and returns what they find.
Search = Callable[[np.ndarray, np.ndarray, list], pa.RecordBatch]


def integer_vectors(rows: DataFrame, scale: int, vector: str = "embedding", vec_id: str = "vec_id", **info: F.Column) -> DataFrame:
    """(id, vector, ...): every component x as floor(scale * x), stored in the shared folder; ``info`` adds columns.

    Rows without an id, and vectors that are null, hold a null or non-finite
    component or have another length than most, are left out.  Ids are meant to
    be unique; of several rows with one id the smallest vector counts.
    Components beyond 2**26 count as that, so products fit in 64 bits.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.col(vec_id).isNotNull() & F.coalesce(finite, F.lit(False)))
    length = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    made = rows.where(F.size(vector) == (length["n"] if length else 0)).select(
        F.col(vec_id).cast("long").alias("id"), F.struct(whole.alias("vector"), *[c.alias(name) for name, c in info.items()]).alias("row"))
    return land(made.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "integer-vectors")


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.schema.names.index("vector"))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two integer matrices; in floating point where that is exact."""
    largest = [np.sqrt((x.astype(np.float64) ** 2).sum(1).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] < 2.0 ** 52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def search_regions(rows: DataFrame, queries: DataFrame, build: Callable[[np.ndarray, np.ndarray, list], Search], schema: str) -> DataFrame:
    """What every query finds in every region of the rows, one region a task.

    Both tables hold id, vector and ``info`` (an array of long).  ``build``
    indexes the rows of a region; the search it returns is called with blocks
    of queries, in the order of their first ``info``.  A region has at most
    about ``REGION_VALUES`` components, so that its index fits in a task.
    """
    spark = rows.sparkSession
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("d")).first()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    regions = max(1, -(-size.n * (size.d or 0) // REGION_VALUES), min(parts, -(-size.n // REGION_ROWS)))
    stored = rows.select(F.pmod(F.xxhash64("id"), F.lit(regions)).cast("int").alias("region"), F.lit(False).alias("asks"), "id", "vector", "info")
    sent = queries.select(F.explode(F.sequence(F.lit(0), F.lit(regions - 1))).alias("region"), F.lit(True).alias("asks"), "id", "vector", "info")
    met = stored.union(sent).repartitionById(regions, "region").sortWithinPartitions("asks", F.col("info")[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, search = [], None
        for batch in batches:
            own = batch.num_rows - batch.column(1).true_count
            if own:
                held.append((batch.column(2).to_numpy()[:own], matrix(batch.slice(0, own)), batch.column(4).slice(0, own).to_pylist()))
            if own < batch.num_rows and held:
                if search is None:
                    search = build(np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held]), [i for x in held for i in x[2]])
                asked = batch.slice(own)
                yield search(asked.column(2).to_numpy(), matrix(asked), asked.column(4).to_pylist())

    return met.mapInArrow(run, schema)
