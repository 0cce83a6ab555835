"""Fetching query history past the API's limit of records per request.

A server that holds more records for a time window than one request may return
cuts its answer.  Such windows are asked again in smaller parts, round after
round, until no answer is full or a window is one second long.  The windows of
a round are fetched in parallel; the driver only learns whether any is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.plans.history_load import append_history_tables, read_staging, stage_response_records
from feedlake.plans.remote import Fetch, day_slices, history_answers, land
from feedlake.session import fresh_dir, use_utc
from feedlake.sinks import tables as K
from feedlake.sources.http import fetch_urls, slice_urls

DAY_OFFSET = 1


def seconds(window_end: str = "slice_end", window_start: str = "slice_start") -> Column:
    return F.unix_timestamp(window_end) - F.unix_timestamp(window_start)


def with_counts(answers: DataFrame) -> DataFrame:
    """``answers`` plus ``n_records``, and ``n_cut``, how many more the server has: 0 for a whole answer, null if it doesn't say."""
    doc = J.parse(F.col("body"))
    answered = (F.col("http_status") == 200) & J.is_object(doc)
    counted = answers.select("*", F.when(answered, F.coalesce(F.size(J.array_elements(doc, "$.queries")), F.lit(0))).alias("n_records"),
                             J.integer_value(doc, "$.totalCount").alias("_total"))
    cut = F.when(F.coalesce(F.col("n_records") < F.col("request_limit"), F.lit(True)), 0).when(
        F.col("_total").isNotNull(), F.greatest(F.col("_total") - F.col("n_records"), F.lit(0)))
    return counted.withColumn("n_cut", cut.cast("bigint")).drop("_total")


def smaller_windows(full: DataFrame) -> DataFrame:
    """Each window in equal parts of whole seconds: two, or as many as its records need to fit with room to spare."""
    needed = F.ceil(2 * (F.col("n_records") + F.coalesce("n_cut", F.lit(0))) / F.greatest("request_limit", F.lit(1)))
    parts = F.least(F.greatest(needed, F.lit(2)), F.lit(60), seconds())
    step = F.ceil(seconds() / parts)
    start = F.unix_timestamp("slice_start")
    begins = F.sequence(start, F.unix_timestamp("slice_end") - 1, step)
    cut = full.select("cluster", "request_limit", "slice_end", step.alias("step"), F.explode(begins).alias("begin"))
    end = F.least(F.timestamp_seconds(F.col("begin") + F.col("step")), F.col("slice_end"))
    return cut.select("cluster", "request_limit", F.timestamp_seconds("begin").alias("slice_start"), end.alias("slice_end"))


def fetch_complete(spark: SparkSession, windows: DataFrame, url_template: str, warehouse: str, database: str,
                   fetch: Fetch = fetch_urls) -> DataFrame:
    """Answers that together hold all records of ``windows`` (cluster, request_limit, slice_start, slice_end).

    Every answer is landed in ``history_crawl_answers``, the full ones too that
    were asked again.  Returned are those that weren't, with ``n_records`` and
    ``n_cut``; only windows of one second can still be full.
    """
    whole = []
    while True:
        answers = land(spark, with_counts(history_answers(fetch(slice_urls(windows, url_template)))), warehouse, "history_crawl_answers", database)
        again = (F.coalesce("n_cut", F.lit(1)) > 0) & (seconds() > 1)
        whole.append(answers.where(~again))
        full = answers.where(again)
        if full.isEmpty():
            return reduce(DataFrame.union, whole)
        windows = smaller_windows(full)


def crawl_complete_history(spark: SparkSession, days: DataFrame, url_template: str, warehouse: str, database: str,
                           fetch: Fetch = fetch_urls) -> DataFrame:
    """Load the whole history of each (cluster, day, request_limit) of ``days`` into the three history tables.

    A day is asked for in half hours from one second past midnight, and in
    smaller windows where answers are full.  Returns per cluster and day the
    rows added to each table, the windows without a usable answer (``n_failed``)
    and the records that a full window of one second kept back (``n_lost``, as
    far as the server counts them).
    """
    use_utc(spark)
    answers = fetch_complete(spark, day_slices(days, offset_seconds=DAY_OFFSET), url_template, warehouse, database, fetch)
    stage = fresh_dir(spark, "staging-history")
    stage_response_records(answers, stage, DAY_OFFSET)
    append_history_tables(spark, stage, warehouse, database, many_days=True)
    routes = {"n_query": "QUERY", "n_ddl": "DDL", "n_dml": "DML", "n_failed": "FAILED"}
    added = read_staging(spark, stage).groupBy("cluster", F.col("load_date").alias("day")).agg(
        *[F.count_if(F.col("route") == route).alias(name) for name, route in routes.items()])
    day = F.to_date(F.col("slice_start") - F.make_dt_interval(secs=F.lit(DAY_OFFSET)))
    lost = answers.groupBy("cluster", day.alias("day")).agg(F.sum(F.coalesce("n_cut", F.lit(0))).alias("n_lost"))
    report = lost.join(added, ["cluster", "day"], "left").select(
        "cluster", "day", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in routes], "n_lost")
    report = land(spark, report, warehouse, "history_complete_crawls", database)
    K.remove_own_dir(spark, stage)
    return report
