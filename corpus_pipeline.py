"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it has written.  All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import decontamination, lines, packing, quality, simhash
from feedlake.llm.batches import land, read_table
from feedlake.llm.tokens import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = read_table(spark, data_dir, "labels").where(~quality.held_out("doc_id"))
    return quality.without_bad_documents(docs, labels)


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the lines that ten or more documents share."""
    kept = lines.drop_common_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold benchmark passages."""
    return decontamination.without_passages(docs, read_table(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences of the documents table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
