"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features are simple counts of itself and of the
lines before and after it; a transition weight lets neighbours agree.  Forward
and backward messages give each line's probability of being good, and their
mean weighted by line length, calibrated on labelled documents, is the quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.batches import field, read_table, small_batches, text_slices, with_text_columns

UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
OWN_FEATURES = 9


def line_features(line: bytes, before: bytes) -> tuple:
    """Length, shares of symbols, capitals and digits, repetition and word length of one line."""
    n, words = max(1, len(line)), line.split()
    w = max(1, len(words))
    symbols = (len(line) - len(line.translate(None, SYMBOLS))) / n
    repeated = 1 - len(set(words)) / w
    return (np.log1p(n) / 5, symbols, min(1.0, 10 * symbols), (len(line) - len(line.translate(None, UPPER))) / n,
            (len(line) - len(line.translate(None, DIGITS))) / n, repeated, max(0.0, repeated - 0.5) * 2, min(n / w, 50) / 10,
            float(line == before and bool(words)))


@dataclass
class Chains:
    """The lines of many documents, ordered by position so that one step handles all documents at once."""

    features: np.ndarray  # (lines, 3 * OWN_FEATURES + 1)
    document: np.ndarray  # (lines,) which document each line is of
    weight: np.ndarray  # (lines,) length in bytes plus one
    steps: list[tuple[int, int]]  # the lines at each position; shorter documents end earlier

    @classmethod
    def of(cls, own: np.ndarray, weight: np.ndarray, lines: np.ndarray) -> Chains:
        """From own features and lengths of consecutive lines, and the number of lines of each document."""
        starts = np.cumsum(lines) - lines
        position = np.arange(len(own)) - np.repeat(starts, lines)
        document = np.repeat(np.arange(len(lines)), lines)
        has_before, has_after = position > 0, position < np.repeat(lines, lines) - 1
        before, after = np.roll(own, 1, 0) * has_before[:, None], np.roll(own, -1, 0) * has_after[:, None]
        longest_first = np.empty(len(lines), np.int64)
        longest_first[np.argsort(-lines, kind="stable")] = np.arange(len(lines))
        order = np.lexsort((longest_first[document], position))
        ends = np.cumsum(np.bincount(position)) if len(own) else []
        return cls(np.hstack([np.ones((len(own), 1)), own, before, after])[order], document[order], weight[order],
                   list(zip([0, *ends[:-1]], ends)))


@dataclass
class LineField:
    """Weights of the random field, and the line that calibrates a document's share of good text."""

    unary: np.ndarray
    stay: np.ndarray  # log weights of two bad lines and of two good lines in a row
    scale: float = 1.0
    shift: float = 0.0

    def messages(self, chains: Chains) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of good from the line itself, from the line and all before it, and from all after it."""
        own = np.clip(chains.features @ self.unary, -30, 30)
        bad, good = self.stay
        passed = lambda odds: np.logaddexp(odds + good, 0) - np.logaddexp(odds, bad)
        forward, backward = own.copy(), np.zeros_like(own)
        for (a, _), (c, d) in zip(chains.steps, chains.steps[1:]):
            forward[c:d] += passed(forward[a:a + d - c])
        for (a, _), (c, d) in zip(chains.steps[-2::-1], chains.steps[:0:-1]):
            backward[a:a + d - c] = passed(own[c:d] + backward[c:d])
        return own, forward, backward

    def share(self, chains: Chains, documents: int) -> np.ndarray:
        """Each document's share of good text."""
        _, forward, backward = self.messages(chains)
        good = chains.weight / (1 + np.exp(-np.clip(forward + backward, -30, 30)))
        return np.bincount(chains.document, good, documents) / np.bincount(chains.document, chains.weight, documents)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The quality of whole texts.

        Their lines are read in blocks, and each leaves three numbers: what it
        says of itself, of the line after it and of the line before it.  The
        messages then pass along each text as plain odds.
        """
        lines = np.array([t.count(b"\n") + 1 for t in texts])
        ends = np.cumsum(lines)
        weights = self.unary[1:].reshape(3, OWN_FEATURES).T
        own, of_next, of_last = np.concatenate([block @ weights for block in feature_blocks(texts)]).T
        of_next, of_last = np.roll(of_next, 1), np.roll(of_last, -1)
        of_next[ends - lines] = of_last[ends - 1] = 0
        log_odds = np.clip(self.unary[0] + own + of_next + of_last, -30, 30)
        bad, good = np.exp(self.stay).tolist()
        odds = np.exp(log_odds).tolist()
        step = lambda last, line: line * (last * good + 1) / (last + bad)
        shares = []
        for text, a, b in zip(texts, ends - lines, ends):
            forward = np.fromiter(accumulate(odds[a:b], step), float, b - a)
            backward = np.fromiter(accumulate(odds[a:b][::-1], step), float, b - a)[::-1]
            both = np.clip(np.log(forward) + np.log(backward) - log_odds[a:b], -30, 30)
            line_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
            weight = np.diff(line_ends, prepend=-1, append=len(text))
            shares.append((weight / (1 + np.exp(-both))).sum() / weight.sum())
        return 1 / (1 + np.exp(-(self.scale * np.array(shares) + self.shift)))


def fit(chains: Chains, labels: np.ndarray, rounds: int = 3, steps: int = 120, rate: float = 0.1, decay: float = 1e-4) -> LineField:
    """Fit the field by gradient ascent on the likelihood of line labels, then calibrate it on document labels.

    Lines start with their document's label.  After each round the lines of bad
    documents that look good become good, as junk seldom fills a whole text.
    """
    model = LineField(np.zeros(chains.features.shape[1]), np.zeros(2))
    documents, target = len(labels), labels[chains.document].astype(float)
    of_bad = target == 0
    balance = np.where(of_bad, 0.5 / max(1, of_bad.sum()), 0.5 / max(1, (~of_bad).sum()))
    pairs = [np.concatenate([np.arange(x, x + d - c) for (x, _), (c, d) in zip(chains.steps, chains.steps[1:])] or [np.empty(0, int)]),
             np.concatenate([np.arange(c, d) for c, d in chains.steps[1:]] or [np.empty(0, int)])]
    moment, square = np.zeros(len(model.unary) + 2), np.zeros(len(model.unary) + 2)
    for step in range(rounds * steps):
        own, forward, backward = model.messages(chains)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -30, 30)))
        if step and step % steps == 0:
            target = np.where(of_bad & (good > 0.5), 1.0, np.where(of_bad, 0.0, 1.0))
        first, second = pairs
        left, right = forward[first], own[second] + backward[second]
        both_bad, both_good = np.full(len(first), model.stay[0]), model.stay[1] + left + right
        total = np.logaddexp(np.logaddexp(both_bad, both_good), np.logaddexp(left, right))
        seen_good, seen_bad = target[first] * target[second], (1 - target[first]) * (1 - target[second])
        w = balance[second]
        gradient = np.concatenate([chains.features.T @ (balance * (target - good)) - decay * model.unary,
                                   [(w * (seen_bad - np.exp(both_bad - total))).sum(), (w * (seen_good - np.exp(both_good - total))).sum()]])
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        change = rate * moment / (np.sqrt(square) + 1e-8)
        model.unary, model.stay = model.unary + change[:-2], np.clip(model.stay + change[-2:], -5, 5)
    share = model.share(chains, documents)
    weight = np.where(labels == 0, 0.5 / max(1, (labels == 0).sum()), 0.5 / max(1, (labels == 1).sum()))
    inputs, line = np.column_stack([share, np.ones(documents)]), np.zeros(2)
    for _ in range(30):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-inputs @ line))
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-5 * np.eye(2)
        line = line + np.linalg.solve(curve, inputs.T @ (weight * (labels - p)) - 1e-5 * line)
    a, b = line
    model.scale, model.shift = float(a), float(b)
    return model


def own_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and weights of all lines, and the number of lines of each text."""
    lines = [t.split(b"\n") for t in texts]
    rows = [line_features(x, y) for doc in lines for x, y in zip(doc, [b"", *doc])]
    weight = np.array([len(x) + 1.0 for doc in lines for x in doc])
    return np.array(rows, float).reshape(-1, OWN_FEATURES), weight, np.array([len(x) for x in lines])


def feature_blocks(texts: list[bytes], block_lines: int = 50_000) -> Iterator[np.ndarray]:
    """The own features of all lines of the texts, in blocks; lines that repeat in a block are looked at once."""
    rows, number, features = [], {}, []
    for text in texts:
        before = b""
        for line in text.split(b"\n"):
            key = line, line == before
            if key not in number:
                number[key] = len(features)
                features.append(line_features(line, before))
            rows.append(number[key])
            before = line
            if len(rows) == block_lines:
                yield np.array(features)[rows]
                rows, number, features = [], {}, []
    if rows:
        yield np.array(features)[rows]


def middle_lines(text: bytes, n: int) -> bytes:
    """The text, or ``n`` lines from its middle if it has more."""
    lines = text.split(b"\n")
    start = max(0, len(lines) - n) // 2
    return text if len(lines) <= n else b"\n".join(lines[start:start + n])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", doc_id: str = "doc_id",
          sample: int = 3000, sample_lines: int = 1000) -> LineField | None:
    """Fit the field on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Of a document with more than ``sample_lines`` lines only that many, from its middle, are learned from.

    ``labels`` holds ``doc_id`` and ``label`` (1 good, 0 bad); other labels are
    ignored.  Only line features of the sample reach the driver.  Without both
    kinds of label there is nothing to learn and the result is None.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "_text"):
            for t, y in zip(texts, batch.column(0).to_pylist()):
                own, weight, _ = own_features([middle_lines(t, sample_lines)])
                yield pa.RecordBatch.from_arrays([pa.array([y], pa.int32()), pa.array([own.tobytes()]), pa.array([weight.tobytes()])],
                                                 ["label", "own", "weight"])

    small_batches(docs)
    matched = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id").select("_label", "_text")
    rows = matched.mapInArrow(run, "label int, own binary, weight binary").collect()
    y = np.array([r.label for r in rows])
    if len(set(y.tolist())) < 2:
        return None
    weights = [np.frombuffer(r.weight) for r in rows]
    own = np.concatenate([np.frombuffer(r.own) for r in rows]).reshape(-1, OWN_FEATURES)
    return fit(Chains.of(own, np.concatenate(weights), np.array([len(w) for w in weights])), y)


def with_quality(docs: DataFrame, model: LineField | None, text: str = "text") -> DataFrame:
    """``docs`` plus ``score``, from 0 (bad) to 1 (good), of the whole text; null counts as empty.

    Without a model every score is 0.5.  An empty table stays empty.
    """

    def make():
        def compute(texts, batch):
            if model is None:
                return ([0.5] * len(texts),)
            return (model.score(texts).tolist(),)

        return compute

    return with_text_columns(docs, make, [field("score", "double")], text)


def held_out(doc_id: str) -> F.Column:
    """A fixed third of all ids, by checksum, kept away from training; a null id is not held out."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from labelled documents outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return with_quality(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                            (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_bad_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier takes for good, with their own columns."""
    own = docs.columns
    return with_quality(docs, train(docs, labels)).where(F.col("score") >= 0.5).select(*own)
