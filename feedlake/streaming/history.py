"""Streaming ingest of history API responses into the three history tables.

Each micro-batch is parsed once, inside ``foreachBatch``, and its records are
landed in a folder of the batch, which a replayed batch overwrites.  The days it
touches are then replaced in the tables by all landed records of those days, so
a restart after any failure neither loses nor duplicates rows, and the tables
have the layout of all other loads.  Responses re-fetched for a slice are
dropped by streaming deduplication on (cluster, slice_start), whose state lives
in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas as S
from feedlake.functions import json as J
from feedlake.functions import times as Tm
from feedlake.operators import records as R
from feedlake.operators.sessions import gap_sessions
from feedlake.plans.history_load import replace_history_days
from feedlake.session import fresh_database, fresh_dir, use_utc
from feedlake.sinks import tables as K
from feedlake.streaming.runner import feed_stream, run_available


def usable_responses(stream: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a JSON object, one per cluster and slice."""
    doc = J.parse(F.col("body"))
    ok = stream.where(F.col("http_status") == 200).withColumn("doc", doc).where(J.is_object(F.col("doc")))
    ok = ok.withColumn("queries", J.array_elements(F.col("doc"), "$.queries")).drop("doc", "body")
    return ok.dropDuplicates(["cluster", "slice_start"])


def ingest_history_stream(spark: SparkSession, source: str, warehouse: str, database: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Route every usable response arriving under ``source`` into the three history tables.

    The tables' partitions of the days that responses belong to are the stream's own.
    """
    use_utc(spark)
    resp = usable_responses(feed_stream(spark, source, max_files_per_trigger))
    recs = resp.select(F.to_date("slice_start").alias("load_date"), F.explode("queries").alias("rec")).where(J.is_object(F.col("rec")))
    staged = recs.select("load_date", *R.staged_columns(F.col("rec")))
    landed = f"{warehouse}/history_stream_records"
    replace_history_days(spark, spark.createDataFrame([], staged.schema), warehouse, database)  # creates the tables

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        K.write_parquet(batch, f"{landed}/batch={batch_id}", mode="overwrite")
        records = session.read.schema(batch.schema).parquet(landed)
        days = [r[0] for r in records.where(F.col("batch") == batch_id).select("load_date").distinct().collect()]
        if days:
            replace_history_days(session, records.where(F.col("load_date").isin(days)), warehouse, database)

    run_available(staged.writeStream.foreachBatch(write_batch), checkpoint)


def history_stream_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                          database: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Consume the history responses as a stream; return the rows each table holds."""
    warehouse = warehouse or fresh_dir(spark, "history-stream")
    database = database or fresh_database(spark, "feedlake", warehouse)
    checkpoint = checkpoint or f"{warehouse}/_checkpoint"
    ingest_history_stream(spark, f"{data_dir.rstrip('/')}/history_responses.parquet", warehouse, database, checkpoint)
    parts = [spark.table(K.table_ident(database, t)).agg(F.count("*").alias("n")).select(F.lit(q).alias("query_type"), "n")
             for q, t in S.HISTORY_TABLES.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _stream_records(stream: DataFrame) -> DataFrame:
    ok = stream.where(F.col("http_status") == 200).withColumn("doc", J.parse(F.col("body")))
    ok = ok.where(J.is_object(F.col("doc")))
    recs = ok.select(F.explode(J.array_elements(F.col("doc"), "$.queries")).alias("rec")).where(J.is_object(F.col("rec")))
    rec = F.col("rec")
    out = recs.select(J.get(rec, "$.queryId", "string").alias("query_id"),
                      J.get(rec, "$.queryType", "string").alias("query_type"),
                      J.get(rec, "$.user", "string").alias("user"),
                      Tm.iso_instant(J.get(rec, "$.startTime", "string")).alias("start_time"))
    return out.where(F.col("query_id").isNotNull() & F.col("start_time").isNotNull())


def live_query_counts(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> str:
    """Hourly distinct-query counts per type, kept up to date as responses arrive.

    No watermark: records may arrive any time late and are never dropped, so
    the deduplication and window state cover the whole history (one entry
    per query id and per hour and type).  After each batch the complete,
    small result table is rewritten.
    """
    use_utc(spark)
    recs = _stream_records(feed_stream(spark, source, max_files_per_trigger))
    recs = recs.withColumn("window_start", F.date_trunc("hour", "start_time"))
    distinct = recs.dropDuplicates(["window_start", "query_type", "query_id"])
    counts = distinct.groupBy("window_start", "query_type").agg(F.count("*").alias("n_queries"))
    path = f"{warehouse}/live_query_counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        K.write_parquet(batch, path, mode="overwrite")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)
    return path


def live_query_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of distinct queries per type from the response stream."""
    wh = fresh_dir(spark, "live-counts")
    path = live_query_counts(spark, f"{data_dir.rstrip('/')}/history_responses.parquet", wh, f"{wh}/_checkpoint")
    return spark.read.parquet(path).select("window_start", "query_type", F.col("n_queries").cast("bigint"))


def seen_user_records(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> str:
    """Land each query id's first record (user, start time) once, exactly-once, from the stream."""
    use_utc(spark)
    recs = _stream_records(feed_stream(spark, source, max_files_per_trigger)).where(F.col("user").isNotNull())
    first = recs.dropDuplicates(["query_id"]).select("query_id", "user", "start_time")
    path = f"{warehouse}/live_user_records"
    run_available(first.writeStream.format("parquet").option("compression", K.COMPRESSION), checkpoint, path)
    return path


def live_user_sessions_stream(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """User sessions (30-minute inactivity gap) over the records seen by the stream.

    The stream keeps one record per query id in its checkpointed state and
    lands it once; sessions are then built from the landed records, so late
    records that bridge two sessions merge them.
    """
    wh = fresh_dir(spark, "live-sessions")
    path = seen_user_records(spark, f"{data_dir.rstrip('/')}/history_responses.parquet", wh, f"{wh}/_checkpoint")
    s = gap_sessions(spark.read.parquet(path), ["user"], "start_time", gap_minutes * 60)
    end = F.col("session_end") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    return s.select("user", "session_start", end.alias("session_end"), F.col("n").alias("n_queries"))
