"""Near-duplicate documents: SimHash fingerprints linked by a forest of vantage-point trees.

Fingerprints that differ in at most r bits differ in at most one bit within one
of r // 2 + 1 segments, so each segment gets its own tree, searched with radius
one.  A tree's node holds a fingerprint of the data as vantage point and splits
the others by their Hamming distance to it.  By the triangle inequality, close
fingerprints part only where one lies on the boundary, so only those are also
sent to the other side.  The leaves are shards that tasks search exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.batches import field, land, read_table, with_text_columns
from feedlake.llm.components import connected_components

BLOCK = 2048


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set, lowest bit first."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    whole = len(bits) // 255 * 255  # sums of 255 bits fit a byte
    return (bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
            + bits[whole:].sum(0, dtype=np.uint8))


def fingerprint(text: bytes, words: int) -> int:
    """64-bit SimHash of the text's word shingles; 0 for a text without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    last = (ends[words - 1:] if len(found) >= words else ends[-1:]) - 1
    first = [0, *ends[:len(last) - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last.tolist())], np.uint64)
    majority = bit_counts(hashes) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, words: int = 4, text: str = "text") -> DataFrame:
    """``docs`` plus ``fingerprint`` (long) of the whole text's lower-case ``words``-word shingles; null counts as empty."""

    def make():
        return lambda texts, batch: ([np.uint64(fingerprint(t, words)).astype(np.int64) for t in texts],)

    return with_text_columns(docs, make, [field("fingerprint", "long")], text)


def segments(max_bits: int) -> list[int]:
    """Bit masks that divide a fingerprint into one segment for each tree."""
    trees = max_bits // 2 + 1
    edges = [64 * i // trees for i in range(trees + 1)]
    return [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]


class VantagePointTree:
    """A tree over one segment of the fingerprints, built on a sample of them.

    A leaf that stands for more than ``leaf_rows`` fingerprints, such as many
    near copies that no distance tells apart, is searched in several blocks.
    """

    def __init__(self, sample: np.ndarray, mask: int, rows: int, leaf_rows: int):
        self.mask = np.uint64(mask)
        self.points, self.radii, self.children, blocks = [], [], [], []  # a child below 0 is leaf ~child
        waiting = [(sample, None)]
        while waiting:
            held, above = waiting.pop()
            expected = len(held) * rows / max(1, len(sample))
            inner = np.zeros(0, bool)
            if expected > leaf_rows:
                point = held[len(held) // 2]
                distance = np.bitwise_count((held ^ point) & self.mask).astype(np.int64)
                radius = int(np.median(distance))
                radius -= radius == distance.max()
                inner = distance <= radius
            if inner.any() and not inner.all():
                number = len(self.points)
                self.points.append(point)
                self.radii.append(radius)
                self.children.append([0, 0])
                waiting += [(held[inner], (number, 0)), (held[~inner], (number, 1))]
            else:
                number = ~len(blocks)
                blocks.append(max(1, math.ceil(expected / leaf_rows)))
            if above:
                self.children[above[0]][above[1]] = number
        self.points, self.radii = np.array(self.points, np.uint64), np.array(self.radii, np.int64)
        self.children = np.array(self.children, np.int64).reshape(-1, 2)
        self.blocks, self.first = np.array(blocks), np.cumsum(blocks) - blocks

    def leaves(self, fps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(leaf block, fingerprint, own): the place of each fingerprint, and those where it is only a query."""
        node, own, done = np.full(len(fps), 0 if len(self.points) else -1), np.ones(len(fps), bool), []
        while True:
            done.append((~node[node < 0], fps[node < 0], own[node < 0]))
            fps, own, node = fps[node >= 0], own[node >= 0], node[node >= 0]
            if not len(node):
                break
            distance, radius = np.bitwise_count((fps ^ self.points[node]) & self.mask), self.radii[node]
            inner, outer = self.children[node].T
            home = distance <= radius
            # The first of two close fingerprints to leave is sent after the other; then it follows both ways.
            into = ~own & (distance == radius + 1)
            out_of = distance == radius
            node = np.concatenate([np.where(home, inner, outer), inner[into], outer[out_of]])
            fps, own = np.concatenate([fps, fps[into], fps[out_of]]), np.concatenate([own, np.zeros(int(into.sum() + out_of.sum()), bool)])
        leaf, fps, own = (np.concatenate(x) for x in zip(*done))
        # In a leaf of several blocks a fingerprint lives in one and is a query to those before it.
        size = self.blocks[leaf]
        block = np.where(own, (fps * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % size, size - 1)
        at = np.repeat(np.arange(len(leaf)), block + 1)
        to = np.arange(len(at)) - np.repeat(np.cumsum(block + 1) - block - 1, block + 1)
        return self.first[leaf[at]] + to, fps[at], own[at] & (to == block[at])


class Groups:
    """Connected groups of sorted distinct fingerprints, joined a block of comparisons at a time."""

    def __init__(self, fps: np.ndarray):
        self.fps, self.parent = fps, np.arange(len(fps))

    def roots(self, at: np.ndarray) -> np.ndarray:
        found = self.parent[at]
        while ((above := self.parent[found]) != found).any():
            self.parent[found] = found = self.parent[above]  # which also halves the way for the next search
        self.parent[at] = found
        return found

    def join(self, a: np.ndarray, b: np.ndarray, max_bits: int) -> None:
        """Join the groups of all members of ``a`` and ``b`` that are close.

        Each pass takes one link for every member and forgets the pairs that it
        has made one group, so near copies cost no step per pair.
        """
        near = np.bitwise_count(self.fps[a][:, None] ^ self.fps[b][None]) <= max_bits
        while near.any():
            near &= self.roots(a)[:, None] != self.roots(b)[None]
            rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            a, b, near = a[rows], b[columns], near[np.ix_(rows, columns)]
            if len(a):
                for x, y in [*zip(a.tolist(), b[near.argmax(1)].tolist()), *zip(a[near.argmax(0)].tolist(), b.tolist())]:
                    x, y = self.root(x), self.root(y)
                    self.parent[max(x, y)] = min(x, y)

    def root(self, x: int) -> int:
        while (up := int(self.parent[x])) != x:
            self.parent[x] = x = int(self.parent[up])
        return x


def near_links(fingerprints: DataFrame, max_bits: int = 4, leaf_rows: int = 2048, sample: int = 1_000_000) -> DataFrame:
    """(a, b): links that connect every two distinct fingerprints at most ``max_bits`` bits apart.

    The trees are built on at most about ``sample`` fingerprints; all are
    searched.  Only links that join separate groups are kept, so a large group
    of near copies gives as many links as it has members, not pairs.
    """
    rows = fingerprints.count()
    some = fingerprints.sample(sample / rows, seed=1) if rows > sample else fingerprints
    held = np.sort(some.toArrow().column(0).to_numpy()).view(np.uint64)
    held = held[np.random.default_rng(1).permutation(len(held))]
    trees = fingerprints.sparkSession.sparkContext.broadcast([VantagePointTree(held, m, rows, leaf_rows) for m in segments(max_bits)])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps, before = batch.column(0).to_numpy().view(np.uint64), 0
            for tree in trees.value:
                leaf, sent, own = tree.leaves(fps)
                yield pa.RecordBatch.from_arrays([pa.array(leaf + before), pa.array(sent.view(np.int64)), pa.array(own)], ["leaf", "fp", "own"])
                before += int(tree.blocks.sum())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(held):
            leaf, fps, own = (np.concatenate([h[k] for h in held]) for k in range(3))
            distinct, at = np.unique(fps, return_inverse=True)
            groups, starts = Groups(distinct), np.flatnonzero(np.diff(leaf, prepend=-1))
            for lo, hi in zip(starts, [*starts[1:], len(leaf)]):
                homes = lo + int(own[lo:hi].sum())
                for i in range(lo, homes, BLOCK):
                    for j in range(i, hi, BLOCK):
                        groups.join(at[i:min(homes, i + BLOCK)], at[j:min(hi, j + BLOCK)], max_bits)
            roots = groups.roots(np.arange(len(distinct)))
            linked = np.flatnonzero(roots != np.arange(len(distinct)))
            return pa.RecordBatch.from_arrays([pa.array(distinct[x].view(np.int64)) for x in (linked, roots[linked])], ["a", "b"])

        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            leaf, fps, own = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            fps = fps.view(np.uint64)
            if size > 200_000 and leaf[-1] != held[-1][0][-1]:  # the leaf held last ends in this batch
                cut = int(np.searchsorted(leaf, held[-1][0][-1], "right"))
                yield result([*held, (leaf[:cut], fps[:cut], own[:cut])])
                held, size, leaf, fps, own = [], 0, leaf[cut:], fps[cut:], own[cut:]
            held.append((leaf, fps, own))
            size += len(leaf)
        if held:
            yield result(held)

    leaves = fingerprints.mapInArrow(send, "leaf long, fp long, own boolean").repartition("leaf")
    return leaves.sortWithinPartitions("leaf", F.desc("own")).mapInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 4, max_bits: int = 4, text: str = "text",
                          doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the text plus ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Fingerprints at most ``max_bits`` bits apart are linked.  Texts without
    words all have fingerprint 0 and are linked like any other.  A group whose
    ids are all null has a null ``component_id``.
    """
    marked = land(with_fingerprints(docs, words, text).drop(text), "fingerprints")
    distinct = land(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("_first")), "distinct-fingerprints")
    links = land(near_links(distinct.select("fingerprint"), max_bits), "fingerprint-links")
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(groups, "fingerprint", "left").withColumn("_group", F.coalesce("root", "fingerprint"))
    firsts = linked.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = linked.join(firsts, "_group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(*marked.columns, "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with its own columns.

    Of rows that repeat an id, one stays.  Rows without an id come after all
    others and are told apart by their texts.
    """
    own = docs.columns
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    named = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    groups = near_duplicate_groups(named.select("_id", "text"), words, max_bits, doc_id="_id")
    kept = groups.where(F.col("_id") == F.col("component_id")).select("_id").distinct()
    return named.join(kept, "_id", "left_semi").dropDuplicates(["_id"]).select(*own)
