"""Reports over the latest state of every query (one row per query id).

Each report is a declarative aggregation over ``latest_state``; hot users or
pools are handled by partial (map-side) aggregation, and the few operators
that need ordering use the salted or day-sliced operators of
``feedlake.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.sums import total
from feedlake.functions.text import statement_fingerprint
from feedlake.operators.concurrency import daily_peak_concurrency
from feedlake.operators.overlaps import overlapping_pairs
from feedlake.operators.ranking import top_k_per_group
from feedlake.operators.sessions import gap_sessions
from feedlake.plans.history_state import latest_state
from feedlake.session import fresh_dir
from feedlake.sinks.tables import write_parquet

HISTORY_TYPES = ["QUERY", "DDL", "DML"]


def _state(spark: SparkSession, data_dir: str, state: DataFrame | None) -> DataFrame:
    """The latest state per query: ``state`` when given (the merged history_latest
    table), else derived from the feeds under ``data_dir``."""
    return state if state is not None else latest_state(spark, data_dir)


def _day():
    return F.to_date("start_time").alias("day")


def _digits(col: str):
    """An attribute value as bigint when it is a digit string, else null."""
    c = F.col(f"attrs.{col}")
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def daily_query_volume(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Queries per UTC day, type and state with total run time and distinct users."""
    s = _state(spark, data_dir, state).where(F.col("start_time").isNotNull())
    return s.groupBy(_day(), "query_type", "query_state").agg(
        F.count("*").alias("n"), F.try_sum("duration_ms").cast("bigint").alias("total_duration_ms"),
        F.countDistinct("user").alias("n_users"),
    )


def user_daily_usage(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Per user and day: queries, failures, run time and rows produced, for chargeback."""
    s = _state(spark, data_dir, state).where(F.col("user").isNotNull() & F.col("start_time").isNotNull())
    return s.groupBy("user", _day()).agg(
        F.count("*").alias("n_queries"), F.count_if(F.col("query_state") == "EXCEPTION").alias("n_failed"),
        total("duration_ms").alias("total_duration_ms"), total("rows_produced").alias("total_rows"),
    )


def slowest_queries_daily_top(spark: SparkSession, data_dir: str, k: int = 10, state: DataFrame | None = None) -> DataFrame:
    """The ``k`` longest-running queries of each UTC day."""
    s = _state(spark, data_dir, state).where(F.col("start_time").isNotNull() & F.col("duration_ms").isNotNull())
    s = s.select(_day(), "query_id", "user", "pool", "duration_ms", "statement")
    top = top_k_per_group(s, ["day"], [F.col("duration_ms").desc(), F.col("query_id").asc()], k,
                          salt_key=F.col("query_id"))
    return top.select("day", F.col("rank").cast("int"), "query_id", "user", "pool", "duration_ms", "statement")


def failure_rate_by_user(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Share of each user's finished queries that ended in an exception."""
    s = _state(spark, data_dir, state).where(
        F.col("user").isNotNull() & F.col("query_state").isin("FINISHED", "EXCEPTION"))
    out = s.groupBy("user").agg(F.count("*").alias("n"),
                                F.count_if(F.col("query_state") == "EXCEPTION").alias("n_exception"))
    return out.withColumn("failure_rate", F.col("n_exception") / F.col("n"))


def coordinator_hourly_load(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Queries started and time spent per coordinator and UTC hour."""
    s = _state(spark, data_dir, state).where(F.col("start_time").isNotNull())
    return s.groupBy("coordinator_host", F.date_trunc("hour", "start_time").alias("hour")).agg(
        F.count("*").alias("n_started"), total("duration_ms").alias("total_duration_ms"),
        F.count_if(F.col("end_time").isNull()).alias("n_running_at_end"),
    )


def pool_peak_concurrency(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Per pool and day, the most queries running at one instant, and when first."""
    return daily_peak_concurrency(_state(spark, data_dir, state), "pool", "start_time", "end_time")


def user_query_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30, state: DataFrame | None = None) -> DataFrame:
    """Each user's work sessions, split by more than ``gap_minutes`` idle.

    A total run time beyond a bigint is null.
    """
    s = _state(spark, data_dir, state).where(F.col("user").isNotNull() & F.col("start_time").isNotNull())
    out = gap_sessions(s, ["user"], "start_time", gap_minutes * 60, {"total_duration_ms": F.col("duration_ms").cast("decimal(19,0)")})
    return out.select("user", "session_start", "session_end", F.col("n").alias("n_queries"),
                      F.coalesce("total_duration_ms", F.lit(0)).try_cast("bigint").alias("total_duration_ms"))


def client_session_summary(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Per client connection session: queries, users, failures, time span and type."""
    s = _state(spark, data_dir, state)
    sid = F.col("attrs.session_id")
    s = s.where(sid.isNotNull() & (sid != ""))
    return s.groupBy(sid.alias("session_id")).agg(
        F.count("*").alias("n_queries"), F.countDistinct("user").alias("n_users"),
        F.count_if(F.col("query_state") == "EXCEPTION").alias("n_failed"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
        F.min("attrs.session_type").alias("session_type"),
    )


def new_users_daily(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Per day: active users, first-time users and the queries the newcomers ran.

    Rows are pre-aggregated to (user, day) before the per-user window, so the
    window sees at most one row per user and active day.
    """
    s = _state(spark, data_dir, state).where(F.col("user").isNotNull() & F.col("start_time").isNotNull())
    ud = s.groupBy("user", _day()).agg(F.count("*").alias("n"))
    ud = ud.withColumn("first_day", F.min("day").over(Window.partitionBy("user")))
    new = F.col("day") == F.col("first_day")
    return ud.groupBy("day").agg(
        F.count("*").alias("n_active"), F.count_if(new).alias("n_new"),
        total(F.when(new, F.col("n"))).alias("n_queries_new"),
    )


def oom_and_spill_by_pool(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Per pool: out-of-memory queries, queries that spilled, and bytes spilled."""
    s = _state(spark, data_dir, state)
    spilled = _digits("memory_spilled")
    return s.groupBy("pool").agg(
        F.count("*").alias("n"),
        F.count_if(F.lower(F.trim(F.col("attrs.oom"))) == "true").alias("n_oom"),
        F.count_if(spilled > 0).alias("n_spilled"),
        total(F.when(spilled > 0, spilled)).alias("spilled_bytes"),
    )


def memory_peak_by_pool_daily(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Per pool and day: largest and mean per-node peak memory against estimates."""
    s = _state(spark, data_dir, state).where(F.col("start_time").isNotNull())
    peak, est = _digits("memory_per_node_peak"), _digits("estimated_per_node_peak_memory")
    return s.groupBy("pool", _day()).agg(
        F.count("*").alias("n"), F.count(peak).alias("n_measured"),
        F.max(peak).alias("max_peak_bytes"), F.avg(peak).alias("avg_peak_bytes"),
        F.avg(est).alias("avg_estimate_bytes"),
    )


def hdfs_locality_by_database(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Per database: bytes read and how much came from local, remote and cache."""
    s = _state(spark, data_dir, state)
    read = _digits("hdfs_bytes_read")
    out = s.groupBy("database").agg(
        F.count(read).alias("n_queries"), total(read).alias("bytes_read"),
        total(_digits("hdfs_bytes_read_local")).alias("bytes_local"),
        total(_digits("hdfs_bytes_read_remote")).alias("bytes_remote"),
        total(_digits("hdfs_bytes_read_from_cache")).alias("bytes_cache"),
    )
    return out.withColumn("local_share", F.when(F.col("bytes_read") != 0, F.col("bytes_local") / F.col("bytes_read")))


def fingerprinted(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    s = _state(spark, data_dir, state).where(F.col("statement").isNotNull())
    return s.withColumn("fingerprint", statement_fingerprint(F.col("statement")))


def statement_fingerprints(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Queries grouped by statement shape, literals masked."""
    return fingerprinted(spark, data_dir, state).groupBy("fingerprint").agg(
        F.count("*").alias("n_queries"), F.countDistinct("user").alias("n_users"),
        total("duration_ms").alias("total_duration_ms"), F.min("query_id").alias("example_query_id"),
    )


def database_usage_rollup(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Queries per database and type, with per-database subtotals and a grand total."""
    s = _state(spark, data_dir, state)
    out = s.rollup("database", "query_type").agg(
        F.grouping_id().alias("_g"), F.count("*").alias("n"), total("duration_ms").alias("total_duration_ms"))
    level = F.when(F.col("_g") == 0, "database_type").when(F.col("_g") == 1, "database").otherwise("all")
    return out.select(level.alias("level"), "database", "query_type", "n", "total_duration_ms")


def daily_type_counts_change(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Daily count per query type and its change from the previous calendar day."""
    s = _state(spark, data_dir, state).where(F.col("query_type").isin(*HISTORY_TYPES) & F.col("start_time").isNotNull())
    counts = s.groupBy("query_type", _day()).agg(F.count("*").alias("n"))
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day")).select(
        "day", F.explode(F.array(*[F.lit(t) for t in HISTORY_TYPES])).alias("query_type"))
    full = calendar.join(counts, ["query_type", "day"], "left").select(
        "query_type", "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    prev = F.lag("n").over(Window.partitionBy("query_type").orderBy("day"))
    return full.withColumn("prev_n", prev).withColumn("change", F.col("n") - F.col("prev_n"))


def user_activity_rank(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Users ranked by queries per day (dense rank) with their share of the day."""
    s = _state(spark, data_dir, state).where(F.col("user").isNotNull() & F.col("start_time").isNotNull())
    ud = s.groupBy(_day(), "user").agg(F.count("*").alias("n"))
    w = Window.partitionBy("day")
    return ud.select("day", "user", "n", F.dense_rank().over(w.orderBy(F.col("n").desc())).cast("int").alias("rank"),
                     (F.col("n") / F.sum("n").over(w)).alias("share"))


def dml_rows_inserted_daily(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Per database and day: DML statements, failures, rows and bytes written."""
    s = _state(spark, data_dir, state).where((F.col("query_type") == "DML") & F.col("start_time").isNotNull())
    return s.groupBy("database", _day()).agg(
        F.count("*").alias("n"), F.count_if(F.col("query_state") == "EXCEPTION").alias("n_failed"),
        total(_digits("rows_inserted")).alias("rows_inserted"),
        total(_digits("hdfs_bytes_written")).alias("bytes_written"),
    )


def ddl_activity_by_type(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """DDL statements per kind and database, with failures and time span."""
    s = _state(spark, data_dir, state).where(F.col("query_type") == "DDL")
    return s.groupBy(F.col("attrs.ddl_type").alias("ddl_type"), "database").agg(
        F.count("*").alias("n"), F.count_if(F.col("query_state") == "EXCEPTION").alias("n_failed"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
    )


def admission_queue_by_pool(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Per pool: share of queries that waited for admission and their planning wait."""
    s = _state(spark, data_dir, state)
    out = s.groupBy("pool").agg(
        F.count("*").alias("n"),
        F.count_if(F.lower(F.col("attrs.admission_result")).contains("queued")).alias("n_queued"),
        F.avg(_digits("planning_wait_time")).alias("avg_planning_wait_ms"),
    )
    return out.select("pool", "n", "n_queued", (F.col("n_queued") / F.col("n")).alias("queued_share"),
                      "avg_planning_wait_ms")


def query_duration_anomalies(spark: SparkSession, data_dir: str, min_rows: int = 20,
                             z_limit: float = 3.0, state: DataFrame | None = None) -> DataFrame:
    """Finished queries whose log run time is more than ``z_limit`` deviations above the user's mean."""
    s = _state(spark, data_dir, state).where(
        F.col("user").isNotNull() & (F.col("query_state") == "FINISHED") & (F.col("duration_ms") > 0))
    s = s.select("query_id", "user", "duration_ms", F.log(F.col("duration_ms").cast("double")).alias("x"))
    stats = s.groupBy("user").agg(F.count("*").alias("c"), F.avg("x").alias("m"), F.stddev_pop("x").alias("sd"))
    stats = stats.where((F.col("c") >= min_rows) & (F.col("sd") > 0))
    z = (F.col("x") - F.col("m")) / F.col("sd")
    return s.join(stats, "user").select("query_id", "user", "duration_ms", z.alias("z")).where(F.col("z") > z_limit)


def pool_duration_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000, state: DataFrame | None = None) -> DataFrame:
    """Approximate p50, p95 and p99 run time per pool in one pass (mergeable sketches)."""
    s = _state(spark, data_dir, state).where(F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    out = s.groupBy("pool").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("pool", "n", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def daily_distinct_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01, state: DataFrame | None = None) -> DataFrame:
    """Estimated distinct users per day with HyperLogLog++ (relative error ``rsd``)."""
    s = _state(spark, data_dir, state).where(F.col("user").isNotNull() & F.col("start_time").isNotNull())
    return s.groupBy(_day()).agg(F.count("*").alias("n_queries"),
                                 F.approx_count_distinct("user", rsd).cast("double").alias("n_users_est"))


def pool_admission_wait_daily(spark: SparkSession, data_dir: str, state: DataFrame | None = None,
                              accuracy: int = 10000) -> DataFrame:
    """Per pool and UTC day: queries, queued queries, and approximate p50/p90 planning wait (ms).

    Admission pressure shows up as a growing queued share and a rising
    planning-wait tail; the percentiles come from mergeable sketches, so one
    pass suffices however large a pool's day is.
    """
    s = _state(spark, data_dir, state).where(F.col("start_time").isNotNull())
    wait = _digits("planning_wait_time")
    out = s.groupBy("pool", _day()).agg(
        F.count("*").alias("n"),
        F.count_if(F.lower(F.col("attrs.admission_result")).contains("queued")).alias("n_queued"),
        F.percentile_approx(wait, [0.5, 0.9], accuracy).alias("q"))
    return out.select("pool", "day", "n", "n_queued", F.col("q")[0].alias("wait_p50_ms"), F.col("q")[1].alias("wait_p90_ms"))


def statement_slowdowns(spark: SparkSession, data_dir: str, split: str = "2026-03-16", state: DataFrame | None = None) -> DataFrame:
    """Recurring statements whose median run time has grown since the day ``split`` (UTC), and what that costs.

    Runs are counted per run time first, so a statement that makes up much of
    the history reaches its median as a short list of distinct run times.
    """
    s = _state(spark, data_dir, state).where(
        (F.col("query_state") == "FINISHED") & F.col("start_time").isNotNull() & F.col("duration_ms").isNotNull()
        & F.col("statement").isNotNull())
    is_new = F.col("start_time") >= F.lit(split).cast("timestamp")
    times = s.groupBy(statement_fingerprint(F.col("statement")).alias("fingerprint"), is_new.alias("is_new"), "duration_ms").agg(F.count("*").alias("c"))
    group = Window.partitionBy("fingerprint", "is_new")
    times = times.withColumn("n", F.sum("c").over(group)).withColumn("upto", F.sum("c").over(group.orderBy("duration_ms")))
    middle = [F.min(F.when(F.col("upto") * 2 >= F.col("n") + more, F.col("duration_ms"))).cast("double") for more in (0, 1)]
    medians = times.groupBy("fingerprint", "is_new").agg(F.max("n").alias("n"), ((middle[0] + middle[1]) / 2).alias("median"))
    # With an odd number of runs both middles are the same run; with an even one they are neighbours.
    both = medians.groupBy("fingerprint").agg(*[
        F.max(F.when(F.col("is_new") == new, F.col(value))).alias(name)
        for name, value, new in [("n_old", "n", False), ("n_new", "n", True), ("median_old_ms", "median", False), ("median_new_ms", "median", True)]])
    return both.where(F.col("median_new_ms") > F.col("median_old_ms")).withColumn(
        "extra_ms", (F.col("median_new_ms") - F.col("median_old_ms")) * F.col("n_new"))


LONGEST_WAIT_MS = 400_000_000_000_000  # over 12,000 years: no longer wait changes a result


def queue_blocking_queries(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """Queries that ran while others of their pool waited for admission: how many they held up, whose, and for how long.

    A queued query waits from its start for its planning wait time and runs
    from then on; one that wasn't queued runs from its start.
    """
    s = _state(spark, data_dir, state).where(F.col("start_time").isNotNull())
    waited = F.lower("attrs.admission_result").contains("queued") & F.col("attrs.planning_wait_time").rlike("^[0-9]+$")
    wait_ms = F.least(F.coalesce(F.col("attrs.planning_wait_time").try_cast("bigint"), F.lit(LONGEST_WAIT_MS)), F.lit(LONGEST_WAIT_MS))
    start = F.unix_micros("start_time")
    rows = s.select("query_id", "user", F.col("attrs.pool").alias("pool"), start.alias("start"),
                    (start + F.when(waited, wait_ms * 1000).otherwise(0)).alias("admitted"), F.unix_micros("end_time").alias("end"))
    path = fresh_dir(spark, "admissions")
    write_parquet(rows, path, mode="overwrite")
    rows = spark.read.schema(rows.schema).parquet(path)
    runs = rows.select("query_id", "user", "pool", F.col("admitted").alias("start"), "end")
    waits = rows.select("user", "pool", "start", F.col("admitted").alias("end"))
    pairs = overlapping_pairs(runs, waits, "pool")
    shared = (F.least("l.end", "r.end") - F.greatest("l.start", "r.start")) / 1000
    per_user = pairs.groupBy("l.query_id", "l.user", "l.pool", F.col("r.user").alias("waiting")).agg(F.count("*").alias("n"), F.sum(shared).alias("ms"))
    return per_user.groupBy("query_id", "user", "pool").agg(
        F.sum("n").alias("n_blocked"), F.count("waiting").alias("n_users"), F.sum("ms").alias("blocked_ms"))
