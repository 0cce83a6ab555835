"""Streaming loads of profiles and scan logs, and live scan-result counts.

Row-at-a-time parses (one input row gives at most one output row) run as
plain streaming projections into the Parquet file sink, whose commit log
makes each output file visible exactly once, across any stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import scan_time
from feedlake.plans.profiles import METRIC_COLUMNS, profile_metrics
from feedlake.plans.scan_logs import parse_scan_lines
from feedlake.session import fresh_database, fresh_dir, use_utc
from feedlake.sinks import tables as K
from feedlake.streaming.runner import feed_stream, run_available


def _sink_table(spark: SparkSession, stream: DataFrame, warehouse: str, database: str, table: str,
                checkpoint: str) -> str:
    path = f"{warehouse}/{table}"
    run_available(stream.writeStream.format("parquet").option("compression", K.COMPRESSION), checkpoint, path)
    return K.publish_table(spark, database, table, path, spark.read.parquet(path).schema)


def stream_profiles(spark: SparkSession, source: str, warehouse: str, database: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> str:
    """Extract profile timings from newly fetched profiles into ``history_profile``."""
    use_utc(spark)
    rows = profile_metrics(feed_stream(spark, source, max_files_per_trigger)).select(*METRIC_COLUMNS)
    return _sink_table(spark, rows, warehouse, database, "history_profile", checkpoint)


def profile_stream_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile timings extracted continuously as profiles arrive."""
    wh = fresh_dir(spark, "profile-stream")
    db = fresh_database(spark, "feedlake", wh)
    ident = stream_profiles(spark, f"{data_dir.rstrip('/')}/query_profiles.parquet", wh, db, f"{wh}/_checkpoint")
    return spark.table(ident)


def stream_scan_logs(spark: SparkSession, source: str, warehouse: str, database: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> str:
    """Parse newly arriving scan log lines into the ``scan_log`` table."""
    use_utc(spark)
    rows = parse_scan_lines(feed_stream(spark, source, max_files_per_trigger))
    return _sink_table(spark, rows, warehouse, database, "scan_log", checkpoint)


def scan_log_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan log lines parsed continuously as they arrive."""
    wh = fresh_dir(spark, "scan-stream")
    db = fresh_database(spark, "feedlake", wh)
    return spark.table(stream_scan_logs(spark, f"{data_dir.rstrip('/')}/scan_logs.parquet", wh, db, f"{wh}/_checkpoint"))


def scan_result_counts(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> str:
    """Hourly scan-result counts updated after every batch, late lines included.

    No watermark, so no late line is dropped; the window state holds one
    entry per hour and result.  The complete (small) result is rewritten
    after each batch.
    """
    use_utc(spark)
    rows = parse_scan_lines(feed_stream(spark, source, max_files_per_trigger))
    rows = rows.withColumn("t", scan_time(F.col("timestamp"))).where(F.col("t").isNotNull())
    counts = rows.groupBy(F.date_trunc("hour", "t").alias("window_start"), "scan_result").agg(F.count("*").alias("n"))
    path = f"{warehouse}/scan_result_counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        K.write_parquet(batch, path, mode="overwrite")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)
    return path


def scan_verdict_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of scan results from the scan log stream."""
    wh = fresh_dir(spark, "scan-counts")
    path = scan_result_counts(spark, f"{data_dir.rstrip('/')}/scan_logs.parquet", wh, f"{wh}/_checkpoint")
    return spark.read.parquet(path).select("window_start", "scan_result", F.col("n").cast("bigint"))
