"""Reading the raw feed tables: one Parquet data set per feed in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARSE_PARTITIONS = "feedlake.parsePartitions"

FEEDS = (
    "history_responses",
    "history_dumps",
    "query_listings",
    "query_profiles",
    "geo_archives",
    "scan_logs",
    "index_pages",
)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The feed ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_for_parsing(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over more tasks before CPU-heavy parsing, when the session asks for it.

    A feed stored in a few large row groups is read by few tasks, and parsing
    there leaves most cores idle.  Setting ``feedlake.parsePartitions`` to a
    number hashes the rows on their ``keys`` into that many partitions first.
    Unset, each row is parsed by the task that reads it, without a shuffle:
    the right choice for large feeds, which have many row groups.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    if df.isStreaming or not partitions:
        return df
    return df.repartition(int(partitions), *keys)
