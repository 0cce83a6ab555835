"""Ranking documents for many texts at once by the words they share.

Every document becomes a vector with one impact per word of the texts.  The
vectors are range-sorted by length, so that tasks read them in buckets of
similar length, longest first.  A text skips a bucket whose longest vector can't
reach its current last place (Cauchy-Schwarz).  Inside a bucket the largest
impact of each word bounds what a document can still gain, which leaves few
documents to be scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.batches import land, read_table, small_batches, text_slices

# Letters (A-Z lower-cased), digits and everything outside ASCII are kept; other bytes separate terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
PART_BYTES = 1 << 20
BUCKET_DOCUMENTS = 4096
BUCKET_POSTINGS = 4 << 20


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in the whole text, counted in parts."""
    text, counts, start = text.translate(TERM_BYTES), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def query_blocks(queries: DataFrame, query_id: str, text: str, block_bytes: int) -> Iterator[pa.Table]:
    """The queries' distinct terms as (query, term), in stored blocks of about ``block_bytes`` that hold whole queries."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            found = [list(term_counts(t)) for t in texts]
            at = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array([t for x in found for t in x], pa.binary())], ["query", "term"])

    small_batches(queries)
    kind = queries.schema[query_id].dataType.simpleString()
    pairs = queries.select(F.col(query_id).alias("query"), F.col(text).alias("text")).mapInArrow(cut, f"query {kind}, term binary")
    stored = land(pairs.distinct(), "query-terms")
    size = stored.agg(F.sum(F.length("term") + 16)).first()[0] or 0
    n = -(-size // block_bytes)
    for block in range(n):
        yield stored.where(F.pmod(F.xxhash64("query"), F.lit(n)) == block).toArrow()


def count_terms(docs: DataFrame, doc_id: str, text: str, vocabulary) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of terms, and how often it holds those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(vocabulary.value)}
        for batch, texts in text_slices(batches, "text"):
            totals, terms, counts = [], [], []
            for t in texts:
                found = term_counts(t)
                known = found.keys() & number.keys()
                totals.append(found.total())
                terms.append([number[x] for x in known])
                counts.append([found[x] for x in known])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    small_batches(docs)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0")


def holding_documents(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    total = np.zeros(n_terms, np.int64)
    for r in counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow().to_batches():
        total[r.column(0).to_numpy()] = r.column(1).to_numpy()
    return total


def impact_vectors(counted: DataFrame, n_docs: int, n_terms: int, weights) -> DataFrame:
    """(doc_id, terms, impacts, length) of the documents that hold any term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = np.sqrt(weights.value)
        for batch in batches:
            terms, counts = batch.column(2), batch.column(3).flatten().to_numpy()
            sizes = terms.value_lengths().to_numpy()
            m = np.repeat(50 + 50 * batch.column(1).to_numpy() * n_docs // max(1, n_terms), sizes)
            impacts = 1_000_000_000 * counts // (1000 * counts + 20 * m)
            squares = np.bincount(np.repeat(np.arange(len(sizes)), sizes), (roots[terms.flatten().to_numpy()] * impacts) ** 2, len(sizes))
            held = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(impacts, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), terms, held, pa.array(np.sqrt(squares))], ["doc_id", "terms", "impacts", "length"])

    rows = counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return rows.mapInArrow(run, "doc_id long, terms array<int>, impacts array<int>, length double").where("length > 0")


class Bucket:
    """Documents of similar length, with an inverted list for each term."""

    def __init__(self, batches: list[pa.RecordBatch], n_terms: int):
        self.ids, self.lengths = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in (0, 3))
        terms, impacts = (np.concatenate([b.column(c).flatten().to_numpy() for b in batches]) for c in (1, 2))
        sizes = np.concatenate([b.column(1).value_lengths().to_numpy() for b in batches])
        by_term = np.argsort(terms, kind="stable")
        self.docs, self.impacts = np.repeat(np.arange(len(sizes)), sizes)[by_term], impacts[by_term].astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))])
        self.largest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.largest, terms, impacts)

    def best(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of all documents that score at least ``least``, and above 0."""
        gains = weights[terms] * self.largest[terms]
        order = np.argsort(-gains, kind="stable")
        terms, rest = terms[order], gains.sum() - np.cumsum(gains[order])
        # A document without any of the first terms can't gain enough from the others.
        first = int(np.searchsorted(-rest, -least, side="right")) + 1
        scores = np.zeros(len(self.ids), np.int64)
        for t in terms[:first]:
            span = slice(self.starts[t], self.starts[t + 1])
            scores[self.docs[span]] += weights[t] * self.impacts[span]
        near = np.flatnonzero(scores)
        if first < len(terms):
            others = math.sqrt(weights[terms[first:]].sum()) * self.lengths[near] * (1 + 1e-9) + 1
            near = near[scores[near] + np.minimum(others, rest[first - 1]) >= least]
        scores = scores[near]
        for t in terms[first:] if len(near) else ():
            docs = self.docs[self.starts[t]:self.starts[t + 1]]
            if len(docs):
                at = np.minimum(np.searchsorted(docs, near), len(docs) - 1)
                scores += np.where(docs[at] == near, weights[t] * self.impacts[self.starts[t] + at], 0)
        enough = scores >= max(1, least)
        return self.ids[near[enough]], scores[enough]


def buckets(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[Bucket]:
    held, docs, postings = [], 0, 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            docs, postings = docs + batch.num_rows, postings + len(batch.column(1).flatten())
        if docs >= BUCKET_DOCUMENTS or postings >= BUCKET_POSTINGS:
            yield Bucket(held, n_terms)
            held, docs, postings = [], 0, 0
    if held:
        yield Bucket(held, n_terms)


def search(vectors: DataFrame, shared, weights, least: np.ndarray, k: int, kind: str) -> DataFrame:
    """(query, doc_id, score): per query the ``k`` best documents of each task, none below the query's ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, terms), w, least_ = shared.value, weights.value, least.copy()
        lengths = [math.sqrt(w[t].sum()) * (1 + 1e-9) for t in terms]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in terms]
        for bucket in buckets(batches, len(w)):
            longest = bucket.lengths.max()
            for q in np.flatnonzero(np.array(lengths) * longest + 1 >= least_):
                found = bucket.best(terms[q], w, int(least_[q]))
                if len(found[0]):
                    docs, scores = (np.concatenate(x) for x in zip(best[q], found))
                    order = np.lexsort((docs, -scores))[:k]
                    best[q] = docs[order], scores[order]
                    if len(order) == k:
                        least_[q] = max(least_[q], scores[order[-1]])
        at = np.repeat(np.arange(len(best)), [len(x[0]) for x in best])
        columns = [np.concatenate([x[c] for x in best]) if best else np.zeros(0, np.int64) for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)), *map(pa.array, columns)], ["query", "doc_id", "score"])

    hits = vectors.mapInArrow(run, f"query {kind}, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id",
                   query_text: str = "text", block_bytes: int = 64 << 20) -> DataFrame:
    """(``query_id``, rank, ``doc_id``, score): the ``k`` documents that share the most telling terms with each query.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z
    lower-cased.  With N documents that hold any term, df of them a query's
    term, tf its occurrences in a document and m the document's length (50, and
    50 more for the average number of terms), a term adds
    ``floor(1000 ln((2N+2)/(2df+1))) * (10**9 tf div (1000 tf + 20 m))``.

    Equal scores go to the smaller ``doc_id``.  Documents that score 0 are left
    out, so texts without terms find nothing and null texts are never found.
    Documents without an id count in N and df but aren't returned.  Rows with
    one ``query_id`` are one query.  Queries are searched in blocks of about
    ``block_bytes`` of terms, each with its own pass over the documents.
    """
    spark = docs.sparkSession
    kind = queries.schema[query_id].dataType.simpleString()
    found = spark.createDataFrame([], f"query {kind}, rank int, doc_id long, score long")
    for block in query_blocks(queries, query_id, query_text, block_bytes):
        of_query, of_term = (block.column(c).combine_chunks().dictionary_encode("encode") for c in (0, 1))
        vocabulary = spark.sparkContext.broadcast(of_term.dictionary.to_pylist())
        counted = land(count_terms(docs, doc_id, text, vocabulary), "term-counts")
        totals = counted.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
        holding = holding_documents(counted, len(vocabulary.value))
        weight = np.array([math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * df + 1))) if df else 0 for df in holding.tolist()], np.int64)

        number, term = of_query.indices.to_numpy(), of_term.indices.to_numpy()
        order = np.argsort(number, kind="stable")
        terms = np.split(term[order], np.cumsum(np.bincount(number))[:-1])
        shared = spark.sparkContext.broadcast((of_query.dictionary, [t[weight[t] > 0] for t in terms]))
        weights = spark.sparkContext.broadcast(weight)
        vectors = impact_vectors(counted, totals.docs, totals.terms or 0, weights)

        # The k-th best score in a part of the documents is one that the k best of all reach as well.
        reached = search(vectors.sample(1 / 32, seed=1), shared, weights, np.zeros(len(terms), np.int64), k, kind).where(F.col("rank") == k)
        reached = reached.select("query", "score").toArrow()
        least = np.zeros(len(terms), np.int64)
        places = pc.index_in(reached.column(0), of_query.dictionary).to_numpy()
        least[places] = reached.column(1).to_numpy()

        longest_first = vectors.repartitionByRange(F.desc("length"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("length"))
        hits = search(longest_first, shared, weights, least, k, kind)
        found = found.union(land(hits.select("query", "rank", "doc_id", "score"), "ranked-documents"))
    return found.select(F.col("query").alias(query_id), "rank", F.col("doc_id").alias(doc_id), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents closest to each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
