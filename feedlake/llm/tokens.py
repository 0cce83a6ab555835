"""Tokenizing documents by encoding every distinct pre-token once.

A pre-token boundary always lies before a space that follows a visible
character, so the parts between such boundaries encode independently of each
other.  A task keeps the encoding of the parts it has met and joins it to the
parts of each document.
"""

from __future__ import annotations

import os
import re
import sys
from collections import Counter
from collections.abc import Callable
from functools import reduce
from operator import add
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.batches import field, read_table, with_text_columns

BOUNDARY = re.compile(r"(?<=\S)(?= )")
SPACE_BEFORE_SPACE = re.compile(r"\s ")
#: Inside a part: before a line end, and between a word and a full stop or comma that ends it.
INNER_BOUNDARY = re.compile(r"(?<=\S)(?=\n)|(?<=[^\W\d_])(?=[.,](?:\s|\Z))")
#: The same where white space only separates words: between a word and the marks or symbols after it.  Letters
#: that normalizing may end in a combining mark, which would join what follows, are left out.
PLAIN_INNER_BOUNDARY = re.compile(r'(?<=[^\W\d_])(?<![\u0130\u0590-\U0010ffff])(?=[.,:;!?#$%&*"])')
LINE_BREAKS_AND_TABS = bytes.maketrans(b"\t\n\r", b"   ")
HELD_PARTS = 690_000
#: Longer parts are rare and large, so they aren't held beyond the texts that need them.
HELD_CHARACTERS = 64


def worker_memory(key: object) -> dict:
    """A dictionary that lives in the Python worker, which Spark reuses for later tasks, until another one is asked for."""
    kept = sys.modules.setdefault("_feedlake_worker_memory", ModuleType("_feedlake_worker_memory"))
    if getattr(kept, "key", None) != key:
        kept.key, kept.held = key, {}
    return kept.held


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pre_tokens(text: str) -> list[str]:
    """``text`` cut before each space that follows a visible character."""
    if SPACE_BEFORE_SPACE.search(text):
        return BOUNDARY.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]] if first else [" " + x for x in rest]


class Encoded:
    """What ``keep`` makes of the ids of each pre-token, encoded once while it is held.

    Results of ``keep`` for neighbouring texts must add up to that of the whole.
    """

    def __init__(self, tokenizer_json: str, keep: Callable, name: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.keep = Tokenizer.from_str(tokenizer_json), keep
        self.held = worker_memory(f"{name} {hash(tokenizer_json)}")
        self.model = self.tokenizer.model
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        #: Whether case and white space don't matter, so that a plain word can go straight to the model.
        self.plain = (ids(" Word\twORD\r\nword") == 3 * ids("word") == 3 * [t.id for t in self.model.tokenize("word")]
                      and ids('word.#"') == ids("word") + ids('.#"'))
        self.inner_boundary = PLAIN_INNER_BOUNDARY if self.plain else INNER_BOUNDARY
        self.long: list[str] = []

    def parts(self, text: bytes) -> list[str]:
        """``text`` (UTF-8) in parts that encode independently of each other."""
        return text.translate(LINE_BREAKS_AND_TABS).decode().split(" ") if self.plain else pre_tokens(text.decode())

    def learn(self, parts: set[str]) -> dict:
        """The held results, which cover ``parts`` until the next call."""
        for part in self.long:
            self.held.pop(part, None)
        if len(self.held) > HELD_PARTS:
            self.held.clear()
        held, keep, tokenize = self.held, self.keep, self.model.tokenize
        unknown = parts.difference(held)
        cut = {p: self.inner_boundary.split(p) for p in unknown if not p[1:].isalpha()}
        unknown.difference_update(cut)
        unknown.update(x for pieces in cut.values() for x in pieces if x not in held)
        self.long = [x for new in (unknown, cut) for x in new if len(x) > HELD_CHARACTERS]
        if self.plain:
            words = [x for x in unknown if x.isascii() and x[1:].isalpha() and (x[0] == " " or x[0].isalpha())]
            held.update((x, keep([t.id for t in tokenize(x.lstrip().lower())])) for x in words)
            unknown.difference_update(words)
        unknown = list(unknown)
        encodings = self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)
        held.update(zip(unknown, (keep(e.ids) for e in encodings)))
        for part, pieces in cut.items():
            if len(pieces) > 1:
                held[part] = reduce(add, map(held.__getitem__, pieces))
        return held


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text; null counts as empty.

    The pre-token frequencies of a document are joined to the tokens per
    pre-token and summed; no list of a document's ids is ever built.  The
    tokenizer treats special strings inside texts as it does by default and
    adds no special tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        encoded = Encoded(shared.value, len, "counts")

        def compute(texts, batch):
            frequencies = [Counter(pre_tokens(t.decode())) for t in texts]
            tokens = encoded.learn(set().union(*frequencies))
            totals = [sum(n * tokens[part] for part, n in f.items()) for f in frequencies]
            return [len(t) for t in texts], totals

        return compute

    return with_text_columns(docs, make, [field("n_bytes", "long"), field("n_tokens", "long")], text)


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether they exceed ``limit``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
