"""Finding benchmark passages in documents with Wu-Manber multi-pattern search over words.

Texts are read as lower-case words.  Every run of ``window`` words of a
benchmark item is a pattern.  A shift table over blocks of two words tells how
far the search may jump; only where the shift is zero does it look into the
bucket of patterns ending in that block and compare them word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.batches import field, land, read_table, small_batches, text_slices, with_text_columns
from feedlake.session import fresh_dir

#: Letters, digits and every non-ASCII byte belong to words; A-Z are lowered, the rest separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WuManber:
    """Search for patterns of one length (in words) in a list of words."""

    def __init__(self, patterns: dict[tuple, list]):
        self.length = m = len(next(iter(patterns)))
        self.block = b = min(2, m)
        self.far = m - b + 1
        self.shift: dict = {}
        self.buckets: dict = {}
        for pattern in patterns:
            for end in range(b, m + 1):
                key = pattern[end - b:end]
                self.shift[key] = min(self.shift.get(key, self.far), m - end)
            self.buckets.setdefault(pattern[m - b:], {}).setdefault(pattern[:b], []).append(pattern)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple]]:
        """Every occurrence as (first word, pattern)."""
        m, b, far, shift = self.length, self.block, self.far, self.shift.get
        at, n = m, len(words)
        while at <= n:
            block = tuple(words[at - b:at])
            jump = shift(block, far)
            if jump:
                at += jump
                continue
            start = at - m
            for pattern in self.buckets[block].get(tuple(words[start:start + b]), ()):
                if tuple(words[start:at]) == pattern:
                    yield start, pattern
            at += 1


def item_windows(text: bytes, window: int) -> set[tuple]:
    """All runs of ``window`` words; the whole item if it is shorter; nothing if it has no words."""
    words = words_of(text)
    if not words:
        return set()
    return {tuple(words[i:i + window]) for i in range(max(1, len(words) - window + 1))}


def pattern_blocks(items: DataFrame, item_id: str, text: str, window: int, block_bytes: int) -> Iterator[pa.Table]:
    """The items' windows with the ids that hold them, in stored blocks of about ``block_bytes`` at most."""

    def cut(batches):
        for batch, texts in text_slices(batches, "text"):
            found = [(b" ".join(p), i) for i, t in zip(batch.column(0).to_pylist(), texts) for p in item_windows(t, window)]
            patterns, ids = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.binary()), pa.array(ids, pa.string())], ["pattern", "item"])

    small_batches(items)
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    windows = rows.mapInArrow(cut, "pattern binary, item string")
    size = F.octet_length("pattern") + 50 * window
    n = max(1, -(-(windows.agg(F.sum(size)).first()[0] or 0) // block_bytes))
    path = fresh_dir(items.sparkSession, "windows")
    numbered = windows.distinct().withColumn("block", F.pmod(F.xxhash64("pattern", "item"), F.lit(n)))
    numbered.write.partitionBy("block").parquet(path)
    stored = items.sparkSession.read.schema(numbered.schema).parquet(path)
    for k in range(n):
        yield stored.where(F.col("block") == k).select("pattern", "item").toArrow()


def owners_of(block: pa.Table) -> dict[tuple, list[str]]:
    """The ids of the items that hold each pattern of a block."""
    owners: dict[tuple, list[str]] = {}
    for pattern, item in zip(block["pattern"].to_pylist(), block["item"].to_pylist()):
        owners.setdefault(tuple(pattern.split(b" ")), []).append(item)
    return owners


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching half-open spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def mark_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", block_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` plus ``n_words``, ``hit_spans`` (word spans found in items) and ``hit_items`` (their ids).

    Items are searched for in blocks of about ``block_bytes`` of patterns,
    each in its own pass over the documents, so any number of items fits.
    Null and empty texts have no words and no hits; items without words match
    nothing; an item without an id counts under the empty id.
    """
    fields = [field("n_words", "long"), field("hit_spans", "array<struct<start:int,end:int>>"),
              field("hit_items", "array<string>")]
    context = docs.sparkSession.sparkContext
    passes = 0
    for block in pattern_blocks(items, item_id, item_text, window, block_bytes):
        shared = context.broadcast(block)
        earlier = passes > 0

        def make():
            owners = owners_of(shared.value)
            by_length: dict[int, dict] = {}
            for pattern, ids in owners.items():
                by_length.setdefault(len(pattern), {})[pattern] = ids
            searches = [WuManber(patterns) for patterns in by_length.values()]

            def compute(texts, batch):
                counts, spans, items_hit = [], [], []
                before = batch.to_pydict() if earlier else None
                for i, t in enumerate(texts):
                    words = words_of(t)
                    found = [(s, s + search.length, p) for search in searches for s, p in search.find(words)]
                    hits, ids = [(s, e) for s, e, _ in found], {i for _, _, p in found for i in owners[p]}
                    if earlier:
                        hits += [(x["start"], x["end"]) for x in before["hit_spans"][i]]
                        ids |= set(before["hit_items"][i])
                    counts.append(len(words))
                    spans.append([{"start": s, "end": e} for s, e in merged(hits)])
                    items_hit.append(sorted(ids))
                return counts, spans, items_hit

            return compute

        docs = with_text_columns(land(docs, "passages") if earlier else docs, make, fields, text)
        passes += 1
    return docs


def passage_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages and the items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_passages(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.size("hit_items") > 0).alias("contaminated"))


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    own = docs.columns
    return mark_passages(docs, items, window).where(F.size("hit_spans") == 0).select(*own)
