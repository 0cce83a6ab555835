"""Removing text that repeats an earlier document, by prefix-free parsing.

A rolling hash picks a trigger in every string of ``length`` bytes: the smallest
hash among its short substrings.  Consecutive strings with the same trigger form
a phrase, so documents split into overlapping phrases, every string lies whole
in exactly one of them, and equal text is split alike wherever it stands.

1. The dictionary of distinct phrases, ordered by trigger, tells each phrase's
   first document.  A later copy of a phrase is a repeat in full.
2. Where different phrases share a trigger, their strings are put in order too,
   which finds the repeats that start or end inside a phrase.
3. Each document is cut at the spans found.

Messages between the steps pack many entries into one row, addressed to a
dictionary part or to a part of the documents.  Entries of one trigger go to one
part.  Only where a trigger has very many, as in a line that countless documents
hold in different surroundings, each goes where its own hash says: equal ones
still meet, but no part has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.llm.batches import read_table, small_batches, text_slices

BASE = 0x9E3779B97F4A7C15
TRIGGER = 20  # bytes
SEGMENT = 1 << 20
CROWDED = 10_000  # phrases of one trigger, from which on they are spread
SAMPLE = 0.01  # of the documents, to find such triggers
MESSAGE = "to int, kind int, a binary, b binary, c binary, d binary"
PHRASES, REPEATED, SHARED, STRINGS, SPANS, TEXT = range(6)


def powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Parser:
    """Splits texts into phrases; keeps the powers of the rolling hash."""

    def __init__(self, length: int):
        self.length, self.trigger = length, min(TRIGGER, length)
        self.up = powers(BASE, 2 * SEGMENT + length)
        self.down = powers(pow(BASE, -1, 1 << 64), 2 * SEGMENT + length)

    def blocks(self, ids: Iterable[int], texts: Iterable[bytes]) -> Iterator[Block]:
        """Blocks of about ``SEGMENT`` bytes; a longer text is divided so that each string lies in one part."""
        parts, size = [], 0
        for i, t in zip(ids, texts):
            for at in range(0, max(0, len(t) - self.length + 1), SEGMENT):
                part = t[at:at + SEGMENT + self.length - 1]
                if size + len(part) > 2 * SEGMENT:
                    yield Block(self, parts)
                    parts, size = [], 0
                parts.append((i, at, part))
                size += len(part)
        if parts:
            yield Block(self, parts)


class Block:
    """The phrases of some texts: ``doc``, ``start`` and ``n`` strings each, hashes of trigger and content."""

    def __init__(self, parser: Parser, parts: list[tuple[int, int, bytes]]):
        self.parser, size = parser, parser.length
        data = np.frombuffer(b"".join(p for _, _, p in parts), np.uint8)
        ends = np.cumsum([len(p) for _, _, p in parts])
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * parser.up[:len(data)], out=self.sums[1:])
        least = self.hashes(np.arange(len(data) - parser.trigger + 1), parser.trigger)
        span, wanted = 1, size - parser.trigger + 1
        while span < wanted:  # the smallest hash among ever more neighbours
            step = min(span, wanted - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        first = np.concatenate([[0], ends[:-1]])
        change = np.ones(len(least), bool)
        change[1:] = least[1:] != least[:-1]
        change[first] = True
        inside = np.zeros(len(least) + 1, np.int8)  # whether a string starting here stays in its text
        np.add.at(inside, first, 1)
        np.add.at(inside, ends - size + 1, -1)
        self.at = np.flatnonzero(change & (np.cumsum(inside[:-1]) > 0))
        part = np.searchsorted(ends, self.at, "right")
        self.n = np.minimum(np.append(self.at[1:], len(data)), ends[part] - size + 1) - self.at
        self.doc = np.array([i for i, _, _ in parts], np.int64)[part]
        self.start = self.at - first[part] + np.array([a for _, a, _ in parts])[part]
        self.trigger = least[self.at].astype(np.uint32)
        self.content = self.hashes(self.at, size - 1 + self.n) >> np.uint64(16)

    def hashes(self, at: np.ndarray, length) -> np.ndarray:
        """Hash of the ``length`` bytes from each position."""
        return mixed((self.sums[at + length] - self.sums[at]) * self.parser.down[at])

    def strings(self, phrases: np.ndarray) -> np.ndarray:
        """Hashes of all strings of the given phrases, in order."""
        return self.hashes(ranges(self.at[phrases], self.n[phrases]), self.parser.length)


def short(hashes: np.ndarray) -> np.ndarray:
    """48-bit hashes as rows of 6 bytes; the trigger sent along makes up for the other bits."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def keyed(packed: np.ndarray, trigger: np.ndarray) -> np.ndarray:
    """Keys from 6-byte hashes and the lower half of their triggers."""
    return np.hstack([packed.reshape(-1, 6), trigger.astype("<u2").view(np.uint8).reshape(-1, 2)]).view("<u8").ravel()


def ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``n`` numbers each, joined."""
    return np.repeat(start - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))


def later_copies(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries have their key in a smaller document as well."""
    order = np.lexsort((doc, key))
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    out = np.empty(len(key), bool)
    out[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
    return out


def part_of(values: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(values.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)


def addresses(trigger: np.ndarray, own: np.ndarray, crowded: np.ndarray, parts: int) -> np.ndarray:
    """The dictionary part of each entry: by its trigger, or by its ``own`` hash if the trigger is crowded."""
    return part_of(np.where(found(trigger, crowded), own, trigger), parts)


def messages(kind: int, to: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """One row for each address, with its entries of each column packed."""
    order = np.argsort(to, kind="stable")
    to = to[order]
    starts = np.flatnonzero(np.diff(to, prepend=-1))
    packed = [c[order] for c in columns]
    for lo, hi in zip(starts, [*starts[1:], len(to)]):
        yield (int(to[lo]), kind, *(c[lo:hi].tobytes() for c in packed), *[None] * (4 - len(columns)))


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                      ["to", "kind", "a", "b", "c", "d"])


def unpacked(rows: list[dict], **columns: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(r[name] for r in rows), kind) for name, kind in columns.items()]


def spans_of(doc: np.ndarray, start: np.ndarray, end: np.ndarray, parts: int) -> Iterator[tuple]:
    return messages(SPANS, part_of(doc, parts), doc.astype(np.int64), start.astype(np.int64), end.astype(np.int64))


def runs_of(doc: np.ndarray, at: np.ndarray, length: int, parts: int) -> Iterator[tuple]:
    """The spans of repeated strings; those of neighbours are joined."""
    new = np.ones(len(at), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
    last = np.append(new, True)[1:]
    return spans_of(doc[new], at[new], at[last] + length, parts)


def crowded_triggers(docs: DataFrame, length: int, phrases: int = CROWDED, share: float = SAMPLE) -> np.ndarray:
    """Triggers that have about ``phrases`` phrases or more, in order.

    They are estimated from a ``share`` of the documents, as they only decide
    where the work is done, not what is found.
    """

    def count(batches):
        parser = Parser(length)
        for batch, texts in text_slices(batches, "text"):
            for b in parser.blocks(batch.column(0).to_pylist(), texts):
                trigger, n = np.unique(b.trigger, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(trigger.astype(np.int64)), pa.array(n)], ["trigger", "n"])

    counts = docs.sample(share, seed=0).mapInArrow(count, "trigger long, n long").groupBy("trigger").agg(F.sum("n").alias("n"))
    return np.array(sorted(r.trigger for r in counts.where(F.col("n") >= phrases * share).collect()), np.uint32)


def repeated_spans(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """Messages with the spans of every document that repeat a smaller one (``docs`` holds doc_id and text)."""
    crowded = crowded_triggers(docs, length)

    def parse(batches):
        parser = Parser(length)
        for batch, texts in text_slices(batches, "text"):
            for b in parser.blocks(batch.column(0).to_pylist(), texts):
                later = later_copies(b.content, b.doc)  # settled here, so a phrase costs one entry per block
                once = np.unique(b.content[~later], return_index=True)[1]
                first = np.flatnonzero(~later)[once]
                first.sort()
                to = addresses(b.trigger[first], b.content[first], crowded, parts)
                yield as_batch([
                    *messages(PHRASES, to, b.trigger[first], short(b.content[first]), b.doc[first]),
                    *messages(REPEATED, part_of(b.doc[later], parts), b.doc[later], b.content[later])])

    def order_phrases(batches):
        held = []
        for batch in batches:
            rows = batch.to_pylist()
            held += [r for r in rows if r["kind"] == PHRASES]
            if len(own := [tuple(r.values()) for r in rows if r["kind"] != PHRASES]):
                yield as_batch(own)
        if held:
            trigger, packed, doc = unpacked(held, a=np.uint32, b=np.uint8, c=np.int64)
            key = keyed(packed, trigger)
            content, later = key & np.uint64((1 << 48) - 1), later_copies(key, doc)
            of = trigger[np.unique(key, return_index=True)[1]]  # the trigger of each distinct phrase
            triggers, phrases_of_each = np.unique(of, return_counts=True)
            shared = ~later & (np.isin(trigger, triggers[phrases_of_each > 1]) | found(trigger, crowded))
            for kind, chosen in ((REPEATED, later), (SHARED, shared)):
                yield as_batch(list(messages(kind, part_of(doc[chosen], parts), doc[chosen], content[chosen])))

    def order_strings(batches):
        held = []
        for batch in batches:
            rows = batch.to_pylist()
            held += [r for r in rows if r["kind"] == STRINGS]
            if len(own := [tuple(r.values()) for r in rows if r["kind"] != STRINGS]):
                yield as_batch(own)
        if held:
            packed, doc, start, sizes = unpacked(held, a=np.uint8, b=np.int64, c=np.int64, d=np.uint32)
            n, trigger = sizes[::2].astype(np.int64), sizes[1::2]
            later = later_copies(keyed(packed, np.repeat(trigger, n)), np.repeat(doc, n))
            yield as_batch(list(runs_of(np.repeat(doc, n)[later], ranges(start, n)[later], length, parts)))

    def find_strings(batches):
        parser, facts = Parser(length), Facts()
        for ids, texts in facts.documents(batches):
            repeated, shared = (facts.keys(k) for k in (REPEATED, SHARED))
            for b in parser.blocks(ids, texts):
                key = b.content ^ mixed(b.doc.astype(np.uint64))
                again = found(key, repeated)
                open_ = found(key, shared) & ~again
                spread = open_ & found(b.trigger, crowded)
                open_, spread = np.flatnonzero(open_ & ~spread), np.flatnonzero(spread)
                n, strings = b.n[open_], b.strings(open_)
                end = b.start + b.n
                joins = np.zeros(len(again) + 1, bool)  # whether a phrase continues the repeat before it
                joins[1:-1] = again[1:] & again[:-1] & (b.doc[1:] == b.doc[:-1]) & (b.start[1:] == end[:-1])
                first, last = again & ~joins[:-1], again & ~joins[1:]
                rows = list(spans_of(b.doc[first], b.start[first], end[last] + length - 1, parts))
                to = part_of(b.trigger[open_], parts)
                for part in np.unique(to):
                    mine = to == part
                    sizes = np.column_stack([n, b.trigger[open_]])[mine].astype(np.uint32)
                    rows.append((int(part), STRINGS, short(strings[np.repeat(mine, n)]).tobytes(), b.doc[open_][mine].tobytes(),
                                 b.start[open_][mine].astype(np.int64).tobytes(), sizes.tobytes()))
                yield as_batch(rows + single_strings(b, spread))

    def single_strings(b, phrases):
        n, strings = b.n[phrases], b.strings(phrases)
        doc, at, trigger = np.repeat(b.doc[phrases], n), ranges(b.start[phrases], n), np.repeat(b.trigger[phrases], n)
        later = later_copies(strings, doc)  # settled here, so a common string costs one document's entries per block
        first = ~later
        sizes = np.column_stack([np.ones(first.sum(), np.uint32), trigger[first]])
        to = addresses(trigger[first], strings[first], crowded, parts)
        return [*runs_of(doc[later], at[later], length, parts),
                *messages(STRINGS, to, short(strings[first]), doc[first], at[first].astype(np.int64), sizes)]

    def sent(messages_: DataFrame) -> DataFrame:
        return messages_.repartitionById(parts, "to")

    phrases = sent(docs.mapInArrow(parse, MESSAGE)).mapInArrow(order_phrases, MESSAGE)
    return sent(with_documents(phrases, docs, parts).mapInArrow(find_strings, MESSAGE)).mapInArrow(order_strings, MESSAGE)


def found(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def with_documents(facts: DataFrame, docs: DataFrame, parts: int) -> DataFrame:
    """Messages about documents, followed in each part by the documents themselves (compressed)."""

    def send(batches):
        pack = zstandard.ZstdCompressor(3).compress
        for batch, texts in text_slices(batches, "text"):
            ids = batch.column(0).to_numpy()
            yield as_batch([(to, TEXT, i.tobytes(), pack(t), None, None) for to, i, t in zip(part_of(ids, parts).tolist(), ids, texts)])

    return facts.union(docs.mapInArrow(send, MESSAGE)).repartitionById(parts, "to").sortWithinPartitions("kind")


class Facts:
    """What the messages of one part say about its documents."""

    def __init__(self):
        self.held: dict[int, list[dict]] = {}

    def documents(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
        """The documents, once all messages before them are held."""
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            ids, texts = [], []
            for r in batch.to_pylist():
                if r["kind"] == TEXT:
                    ids.append(int(np.frombuffer(r["a"], np.int64)[0]))
                    texts.append(unpack(r["b"]))
                else:
                    self.held.setdefault(r["kind"], []).append(r)
            if ids:
                yield ids, texts

    def keys(self, kind: int) -> np.ndarray:
        """Sorted keys of (document, phrase) for one kind of message."""
        if not isinstance(self.held.get(kind), np.ndarray):
            doc, content = unpacked(self.held.get(kind, []), a=np.int64, b=np.uint64)
            self.held[kind] = np.sort(content ^ mixed(doc.astype(np.uint64)))
        return self.held[kind]


REMOVED = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
CUT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType()), T.StructField("removed", REMOVED),
                    T.StructField("kept", T.BinaryType())])


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_bytes, removed, kept): each text without the bytes that repeat a document with a smaller id.

    A byte is removed if it lies in a string of ``length`` bytes that also
    occurs whole in a smaller document, judged on the texts as given.
    ``removed`` holds the spans in bytes, ``kept`` the other bytes joined.
    Texts are whole and read as UTF-8; null counts as empty.  Rows with equal
    ids don't count as smaller than each other; rows without an id stay whole
    and take nothing from others.
    """
    small_batches(docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    known = docs.where("doc_id is not null")

    def cut(batches):
        facts, doc = Facts(), None
        for ids, texts in facts.documents(batches):
            if doc is None:
                doc, start, end = unpacked(facts.held.get(SPANS, []), a=np.int64, b=np.int64, c=np.int64)
                order = np.lexsort((start, doc))
                doc, start, end = doc[order], start[order], end[order]
            removed, kept = [], []
            for i, t in zip(ids, texts):
                lo, hi = np.searchsorted(doc, i), np.searchsorted(doc, i, "right")
                spans: list[dict] = []
                for a, b in zip(start[lo:hi].tolist(), end[lo:hi].tolist()):
                    if b > len(t):
                        continue  # of another row with the same id
                    if spans and a <= spans[-1]["end"]:
                        spans[-1]["end"] = max(b, spans[-1]["end"])
                    else:
                        spans.append({"start": a, "end": b})
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(t)]
                removed.append(spans)
                kept.append(b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=CUT.names)

    cut_docs = with_documents(repeated_spans(known, length, parts), known, parts).mapInArrow(cut, CUT)
    whole = docs.where("doc_id is null").select("doc_id", F.octet_length("text").cast("long"),
                                                F.lit(None).cast(REMOVED), F.encode("text", "UTF-8"))
    return cut_docs.union(whole).withColumn("removed", F.coalesce("removed", F.array().cast(REMOVED)))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat smaller documents and in how many runs, and a hash of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
