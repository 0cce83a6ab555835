"""Splitting rows into shards of nearly equal size by sampled splitters.

Splitters are quantiles of a size-weighted key sample.  Ranges that turn out
too full are sampled again and subdivided, so that no task gets an outsized
range.  Running sizes over the ordered ranges then cut the shards exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.batches import land, read_table

SAMPLE_ROWS = 20_000


def splitters(rows: DataFrame, size: str, key: str, ranges: int, total: int) -> np.ndarray:
    """Up to ``ranges`` - 1 keys that cut ``rows`` into parts of similar size.

    A row is drawn with a chance in proportion to its size; one larger than the
    sampling step is always drawn and counts by its size.
    """
    step = max(1, total // SAMPLE_ROWS)
    chance = F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = rows.where(chance * step < F.col(size)).select(key, F.greatest(F.col(size), F.lit(step)).alias("w")).toPandas()
    if not len(drawn):
        return np.empty(0, np.int64)
    drawn = drawn.sort_values(key)
    weight = drawn["w"].to_numpy().cumsum()
    cuts = np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)
    return np.unique(drawn[key].to_numpy()[cuts])


def with_range(rows: DataFrame, key: str, cuts: np.ndarray) -> DataFrame:
    """``rows`` plus ``_range``: how many of ``cuts`` are at most the key."""
    at, schema = rows.columns.index(key), rows.withColumn("_range", F.lit(0).cast("int")).schema

    def run(batches):
        for b in batches:
            found = np.searchsorted(cuts, b.column(at).to_numpy(), "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found)], names=schema.names)

    return rows.mapInArrow(run, schema)


def assign_shards(rows: DataFrame, shards: int, size: str = "size", key: str = "key") -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    ``rows`` must be stored, ``size`` positive and ``key`` a long that spreads
    the rows.  Rows keep the order of their keys across shards, and a shard's
    size differs from the mean by at most one row.  Rows with equal keys are
    ordered by their other columns.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    total, n = rows.agg(F.coalesce(F.sum(size), F.lit(0)), F.count("*")).first()
    ranges = max(4 * shards, int(spark.conf.get("spark.sql.shuffle.partitions")), n // 100_000)
    cuts = splitters(rows, size, key, ranges, total)
    while True:
        ranged = with_range(rows, key, cuts)
        found = ranged.groupBy("_range").agg(F.sum(size).alias("bytes"), F.count("*").alias("n"), F.min(key).alias("lo"),
                                             F.max(key).alias("hi")).toPandas().sort_values("_range")
        overfull = found[(found["bytes"] > 4 * total / ranges) & (found["hi"] > found["lo"]) & (found["n"] > 1000)]
        if not len(overfull):
            break
        for r in overfull.itertuples():
            part = ranged.where(F.col("_range") == int(found.at[r.Index, "_range"]))
            cuts = np.union1d(cuts, [*splitters(part, size, key, 8, int(r.bytes)), r.hi])
    before = found[["bytes", "n"]].cumsum() - found[["bytes", "n"]]
    starts = spark.createDataFrame([(int(r), int(b), int(k)) for r, b, k in zip(found["_range"], before["bytes"], before["n"])],
                                   "_range int, _bytes long, _rows long")
    rest = [c for c in rows.columns if c != key]
    in_order = Window.partitionBy("_range").orderBy(key, *rest)
    at_byte = F.col("_bytes") + F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)
    placed = (ranged.join(starts, "_range")
              .select(*rows.columns, at_byte.alias("_at"), (F.col("_rows") + F.row_number().over(in_order) - 1).alias("_row"))
              .withColumn("shard", F.floor(F.col("_at") * shards / F.lit(max(1, total))).cast("int")))
    placed = land(placed, "shards")
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document with its shard and slot; shards hold nearly equal numbers of text bytes.

    Keys start with a hash of the text, so equal texts stay neighbours, and end
    with a hash of the id, so that a text with very many copies can be divided.
    """
    text, spread = F.coalesce("text", F.lit("")), F.lit((1 << 24) - 1)
    key = F.shiftleft(F.shiftright(F.xxhash64(text), 24), 24).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(spread))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        key.alias("key"))
    return assign_shards(land(rows, "shard-keys"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
