"""Packing tokenized documents into sequences of fixed length by bulk-synchronous best fit.

Documents are ordered by length and sequences by the gap they have left.  One
superstep places all documents of one length, longest first: each goes to the
smallest gap that holds it, documents that want the same gap are told apart by
their rank within the length, and the gaps shrink for the next superstep.

Pieces of equal length are interchangeable, and so are sequences with the same
history, so a superstep works on counts.  There are at most ``capacity``
lengths, whatever the corpus; the ranks, which decide where each piece goes,
are computed by Spark.
"""

from __future__ import annotations

import array
import bisect
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.batches import field, land, read_table, with_text_columns
from feedlake.llm.tokens import Encoded, tokenizer_file

PIECE = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = 1, capacity: int = 4096,
                 text: str = "text") -> DataFrame:
    """``docs`` without the text, one row per piece of at most ``capacity`` tokens.

    A document's tokens are those of its whole text (null: empty), then
    ``end_id``.  Adds ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32``, the checksum of the ids as little-endian 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    width = 4 * capacity

    def make():
        encoded = Encoded(shared.value, lambda ids: array.array("I", ids).tobytes(), "ids")
        end = array.array("I", [end_id]).tobytes()

        def compute(texts, batch):
            parts = [encoded.parts(t) for t in texts]
            held = encoded.learn(set().union(*parts))
            out = []
            for doc in parts:
                ids = b"".join(map(held.__getitem__, doc)) + end
                out.append([{"piece": k, "start": at // 4, "length": min(width, len(ids) - at) // 4,
                             "ids_crc32": zlib.crc32(ids[at:at + width])} for k, at in enumerate(range(0, len(ids), width))])
            return ([None] * len(texts), out)

        return compute

    cut = with_text_columns(docs, make, [field(text, "string"), field("pieces", PIECE)], text).drop(text)
    return cut.select(*[c for c in cut.columns if c != "pieces"], F.inline("pieces"))


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, pieces per sequence, first sequence, offset).

    A row holds for the ranks up to the next row of its length.
    """
    gaps: list[int] = []  # sorted sizes of the gaps that some group of sequences has
    groups: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, number of sequences)
    plan, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if n and gap:
            if gap not in groups:
                bisect.insort(gaps, gap)
            groups.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = groups[gap].pop()
                if not groups[gap]:
                    del groups[gap], gaps[at]
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = gap // length
            full, rest = (n, 0) if left >= n * each else divmod(left, each)
            plan.append((length, rank, each, first, capacity - gap))
            leave(gap - each * length, first, full)
            if full < n:
                leave(gap - rest * length, first + full, 1)
                leave(gap, first + full + 1, n - full - 1)
            rank += full * each + rest
            left -= full * each + rest
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096, length: str = "length", order: tuple = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: no gaps, no overlaps, at most ``capacity`` per sequence.

    ``pieces`` must be stored, since it is read twice.  Pieces of equal length
    are ranked by ``order`` within salted slices; rows that tie in all of it
    get different places.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    sizes = sliced.groupBy(length, "_slice").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(length).orderBy("_slice")) - F.col("_n")
    sizes = land(sizes.select(length, "_slice", "_n", before.alias("_before")), "length-ranks")
    counts = {r[0]: r[1] for r in sizes.groupBy(length).agg(F.sum("_n")).collect()}
    shared = spark.sparkContext.broadcast(best_fit_plan(counts, capacity))
    within = F.row_number().over(Window.partitionBy(length, "_slice").orderBy(*order)) - 1
    ranked = (sliced.withColumn("_within", within).join(sizes.drop("_n"), [length, "_slice"])
              .withColumn("_rank", F.col("_before") + F.col("_within")).select(*pieces.columns, "_rank"))
    at, names = ranked.columns.index(length), [*pieces.columns, "sequence_id", "offset"]

    def place(batches):
        plan = shared.value
        keys = (plan[:, 0] << 44) + plan[:, 1]
        by_key = np.argsort(keys)
        keys = keys[by_key]
        for batch in batches:
            size, rank = batch.column(at).to_numpy(), batch.column(batch.num_columns - 1).to_numpy()
            _, first_rank, each, first, offset = plan[by_key[np.searchsorted(keys, (size << 44) + rank, "right") - 1]].T
            row, column = np.divmod(rank - first_rank, each)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first + row), pa.array(offset + column * size)], names=names)

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Documents tokenized, cut only where longer than ``capacity``, and packed (see ``token_pieces``, ``pack``)."""
    return pack(land(token_pieces(docs.select("doc_id", "text"), tokenizer_json, end_id, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces of at most 4096 tokens, each with its place in a training sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
