"""Dropping lines that many documents share, by probing a sharded minimal perfect hash.

Documents send their distinct line hashes, pre-aggregated per task, to a count.
The hashes found in enough documents are split into shards; each shard becomes
a minimal perfect hash that points into compact arrays of fingerprints and
document counts.  Documents then probe the arrays, so lines are never joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.batches import field, land, read_table, small_batches, text_slices, with_text_columns

SPACE = b" \t\n\v\f\r"
HELD_HASHES = 500_000


def line_hash(line: bytes) -> int:
    """Hash of a line without outer white space and letter case (A-Z); 0 for an empty line."""
    key = line.strip(SPACE).lower()
    return (xxhash.xxh3_64_intdigest(key) or 1) if key else 0


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit values of ``keys``, independent for each level."""
    x = keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n known distinct hashes to 0..n-1 and holds a fingerprint and a count for each.

    Each level is a bit array in which the keys that meet no other key set
    their bit; the others go on to the next level.  A key's slot is the number
    of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray):
        self.levels, self.fingerprints, self.counts = levels, fingerprints, counts
        self.ranks, before = [], 0
        for bits in levels:
            per_byte = np.bitwise_count(bits).astype(np.int64)
            self.ranks.append(before + np.cumsum(per_byte) - per_byte)
            before += int(per_byte.sum())

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = len(left) * 2 // 8 * 8 + 8
            at = (mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[at]]
        made = cls(levels, np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32))
        slots = made.slots(keys)
        made.fingerprints[slots], made.counts[slots] = keys, np.minimum(counts, 2**32 - 1)
        return made

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where no level has its bit."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = (mixed(keys[open_], level) % np.uint64(len(bits) * 8)).astype(np.int64)
            byte, bit = bits[at >> 3], (at & 7).astype(np.uint8)
            found = (byte >> bit) & 1 == 1
            below = np.bitwise_count(byte & ((1 << bit.astype(np.uint16)) - 1).astype(np.uint8))
            out[open_[found]] = (ranks[at >> 3] + below)[found]
            open_ = open_[~found]
        return out

    def count(self, keys: np.ndarray) -> np.ndarray:
        """How many documents hold each key; 0 for keys that aren't indexed."""
        if not len(self.counts):
            return np.zeros(len(keys), np.uint32)
        slots = self.slots(keys)
        return np.where((slots >= 0) & (self.fingerprints[slots] == keys), self.counts[slots], 0)


def line_document_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(line, n_docs): each distinct line hash and the number of documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, int] = {}

        def rows():
            keys = np.fromiter(held.keys(), np.uint64, len(held)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(list(held.values()), pa.int64())], ["line", "n"])

        for _, texts in text_slices(batches, text):
            for t in texts:
                for h in set(map(line_hash, t.split(b"\n"))):
                    held[h] = held.get(h, 0) + 1
            if len(held) >= HELD_HASHES:
                yield rows()
                held.clear()
        yield rows()

    small_batches(docs)
    return docs.select(text).mapInArrow(run, "line long, n long").where("line != 0").groupBy("line").agg(F.sum("n").alias("n_docs"))


def build_index(counts: DataFrame, shard_keys: int = 1 << 20) -> DataFrame:
    """One row per shard of the line index: its hash levels, fingerprints and counts."""
    shards = max(1, -(-counts.count() // shard_keys))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = PerfectHash.build(rows["line"].to_numpy().view(np.uint64), rows["n_docs"].to_numpy())
        return pd.DataFrame({"shard": [int(rows["shard"].iloc[0])], "shards": [shards],
                             "levels": [[x.tobytes() for x in made.levels]],
                             "fingerprints": [made.fingerprints.tobytes()], "counts": [made.counts.tobytes()]})

    return (counts.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int")).groupBy("shard")
            .applyInPandas(build, "shard int, shards int, levels array<binary>, fingerprints binary, counts binary"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, text: str = "text", block_shards: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without outer white space and without the case of A-Z;
    empty lines always stay.  Adds ``n_lines`` (before dropping) and
    ``n_dropped``; the text keeps its other lines in order.  A null text counts
    as one empty line and stays null.  Each row counts as a document.

    The index is probed ``block_shards`` shards at a time, each in its own pass
    over the documents, so its share in a task's memory has a fixed bound.
    """
    spark = docs.sparkSession
    common = land(line_document_counts(docs, text).where(F.col("n_docs") >= min_docs), "common-lines")
    index = land(build_index(common), "line-index")
    shards = (index.agg(F.max("shards")).first()[0]) or 0
    fields = [field(text, "string"), field("n_lines", "long"), field("n_dropped", "long")]
    order = [*docs.columns, *(c for c in ("n_lines", "n_dropped") if c not in docs.columns)]
    for first in range(0, max(1, shards), block_shards):
        rows = index.where(F.col("shard").between(first, first + block_shards - 1)).collect()
        block = {r.shard: ([np.frombuffer(x, np.uint8) for x in r.levels], np.frombuffer(r.fingerprints, np.uint64),
                           np.frombuffer(r.counts, np.uint32)) for r in rows}
        shared, earlier = spark.sparkContext.broadcast(block), first > 0

        def make():
            parts = {k: PerfectHash(*v) for k, v in shared.value.items()}

            def compute(texts, batch):
                lines = [t.split(b"\n") for t in texts]
                keys = np.fromiter((line_hash(x) for doc in lines for x in doc), np.uint64)
                drop = np.zeros(len(keys), bool)
                of = np.mod(keys.view(np.int64), max(1, shards))
                for shard, part in parts.items():
                    mine = np.flatnonzero((of == shard) & (keys != 0))
                    drop[mine] = part.count(keys[mine]) >= min_docs
                ends = np.cumsum([len(x) for x in lines])
                dropped = np.add.reduceat(drop, ends - [len(x) for x in lines], dtype=np.int64)
                kept, at = [], 0
                nulls = batch.column(batch.schema.names.index(text)).is_null().to_pylist()
                for i, doc in enumerate(lines):
                    if dropped[i]:
                        doc_kept = b"\n".join(x for x, gone in zip(doc, drop[at:at + len(doc)]) if not gone)
                    else:
                        doc_kept = texts[i]
                    kept.append(None if nulls[i] else doc_kept)
                    at += len(doc)
                n_lines = np.array([len(x) for x in lines])
                if earlier:
                    gone = batch.column(batch.schema.names.index("n_dropped")).to_numpy()
                    n_lines, dropped = batch.column(batch.schema.names.index("n_lines")).to_numpy(), dropped + gone
                return pa.array(kept, pa.binary()).cast(pa.string()), n_lines.tolist(), dropped.tolist()

            return compute

        docs = with_text_columns(land(docs, "fewer-lines") if earlier else docs, make, fields, text)
    return docs.select(*order)


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them other documents share, and a hash of what stays."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
