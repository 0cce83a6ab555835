"""Antivirus scan logs: parsing, validation, export and daily security reports.

Lines are parsed by Spark's CSV reader (``from_csv``) inside the scan stage,
so parsing needs no shuffle and no Python worker.  Reports aggregate with
partial (map-side) aggregation, which keeps a hash that occurs in a large
share of all lines from overloading one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake import schemas as S
from feedlake.functions.sums import total
from feedlake.functions.times import SCAN_TIME_PATTERN, scan_time
from feedlake.operators import delimited as D
from feedlake.session import fresh_database, fresh_dir, use_utc
from feedlake.sinks import tables as K
from feedlake.sources.tables import read_feed, spread_for_parsing

SCAN_COLUMNS = ["log_file", "line_no", *S.SCAN_LOG_FIELDS]
RESULTS = ["clean", "infected", "suspicious", "error", "timeout"]


def parse_scan_lines(lines: DataFrame) -> DataFrame:
    """Comma- or tab-delimited lines as six string columns; blank lines give no row."""
    line = D.strip_cr(F.col("line"))
    kept = spread_for_parsing(lines, "log_file", "line_no").select("log_file", "line_no", line.alias("_l")).where(~D.is_blank(F.col("_l")))
    parsed = kept.select("log_file", "line_no", D.delimited_fields(D.comma_tab_line(F.col("_l")), S.SCAN_LOG_FIELDS, "\t").alias("f"))
    return parsed.select("log_file", "line_no", *[F.col(f"f.{n}").alias(n) for n in S.SCAN_LOG_FIELDS])


def parse_space_lines(lines: DataFrame) -> DataFrame:
    """Lines as white-space-delimited fields, where empty fields vanish."""
    kept = spread_for_parsing(lines, "log_file", "line_no").select("log_file", "line_no", D.space_line(F.col("line")).alias("_l")).where(F.col("_l") != "")
    parsed = kept.select("log_file", "line_no", D.delimited_fields(F.col("_l"), S.SCAN_LOG_FIELDS, " ").alias("f"))
    return parsed.select("log_file", "line_no", *[F.col(f"f.{n}").alias(n) for n in S.SCAN_LOG_FIELDS])


def scanner_of(log_file: Column) -> Column:
    """The directory two levels above the file: /data/scanlogs/<scanner>/<date>/scan.log."""
    return F.try_element_at(F.split(log_file, "/"), F.lit(-3))


def log_date_of(log_file: Column) -> Column:
    return F.try_to_date(F.try_element_at(F.split(log_file, "/"), F.lit(-2)), "yyyy-MM-dd")


def scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed scan records with ``md5l`` (lower-cased md5) and ``scan_time``."""
    use_utc(spark)
    p = parse_scan_lines(read_feed(spark, data_dir, "scan_logs"))
    return p.withColumn("md5l", F.lower("md5")).withColumn("scan_time", scan_time(F.col("timestamp")))


def _workspace(spark, warehouse, database, label):
    warehouse = warehouse or fresh_dir(spark, label)
    return warehouse, database or fresh_database(spark, "feedlake", warehouse)


def write_scan_table(spark: SparkSession, rows: DataFrame, warehouse: str, database: str,
                     mode: str = "append", table: str = "scan_log") -> str:
    path = f"{warehouse}/{table}"
    K.write_parquet(rows, path, mode=mode)
    return K.publish_table(spark, database, table, path, rows.schema)


def scan_log_load(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                  database: str | None = None, mode: str = "append") -> DataFrame:
    """Parse every scan log line into the six-column ``scan_log`` table (append or overwrite)."""
    use_utc(spark)
    warehouse, database = _workspace(spark, warehouse, database, "scans")
    rows = parse_scan_lines(read_feed(spark, data_dir, "scan_logs"))
    return spark.table(write_scan_table(spark, rows, warehouse, database, mode))


def scan_log_space_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scan log lines in the alternative white-space-delimited layout."""
    return parse_space_lines(read_feed(spark, data_dir, "scan_logs"))


def line_problems(lines: DataFrame) -> DataFrame:
    """Every line with ``reason``, the first check it fails, null when it is clean."""
    line = D.strip_cr(F.col("line"))
    base = spread_for_parsing(lines, "log_file", "line_no").select("log_file", "line_no", line.alias("line"))
    f = D.delimited_fields(D.comma_tab_line(F.col("line")), S.SCAN_LOG_FIELDS, "\t")
    base = base.withColumn("f", f).withColumn("n", D.field_count(F.col("line")))
    ts = F.col("f.timestamp")
    reason = (
        F.when(D.is_blank(F.col("line")), "blank")
        .when(F.col("n") != 6, "field_count")
        .when(~F.coalesce(F.col("f.md5").rlike("^[0-9a-fA-F]{32}$"), F.lit(False)), "md5")
        .when(~F.coalesce(ts.rlike(SCAN_TIME_PATTERN), F.lit(False)) | scan_time(ts).isNull(), "timestamp")
        .when(~F.coalesce(F.col("f.scan_result").isin(*RESULTS), F.lit(False)), "scan_result")
        .when(~F.coalesce(F.col("f.file_size").rlike("^[0-9]+$"), F.lit(False)), "file_size")
    )
    return base.withColumn("reason", reason)


def scan_log_validation(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                        database: str | None = None) -> DataFrame:
    """Quarantine lines that are not clean six-field records; load the rest.

    Failing lines go to ``scan_log_quarantine`` with their first failing
    check; passing lines are parsed into ``scan_log``.  Returns the quarantine.
    """
    use_utc(spark)
    warehouse, database = _workspace(spark, warehouse, database, "scans")
    lines = read_feed(spark, data_dir, "scan_logs")
    checked = line_problems(lines)
    bad = checked.where(F.col("reason").isNotNull()).select("log_file", "line_no", "reason", "line")
    qpath = f"{warehouse}/scan_log_quarantine"
    K.write_parquet(bad, qpath, mode="append")
    ident = K.publish_table(spark, database, "scan_log_quarantine", qpath, bad.schema)
    good = checked.where(F.col("reason").isNull()).select("log_file", "line_no", "line")
    write_scan_table(spark, parse_scan_lines(good), warehouse, database)
    return spark.table(ident)


def scan_log_file_head(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` lines of every scan log file, exactly as stored."""
    return read_feed(spark, data_dir, "scan_logs").where(F.col("line_no") < n).select("log_file", "line_no", "line")


def scan_verdict_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans per day, result and verdict, with distinct files."""
    s = scans(spark, data_dir).where(F.col("scan_time").isNotNull())
    return s.groupBy(F.to_date("scan_time").alias("day"), "scan_result", "verdict").agg(
        F.count("*").alias("n"), F.countDistinct("md5l").alias("n_files"))


def md5_verdict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose scans disagree on the result."""
    s = scans(spark, data_dir).where(F.col("md5l").isNotNull())
    out = s.groupBy(F.col("md5l").alias("md5")).agg(
        F.count("*").alias("n_scans"), F.sort_array(F.collect_set("scan_result")).alias("results"),
        F.min("scan_time").alias("first_scan"), F.max("scan_time").alias("last_scan"))
    return out.where(F.size("results") >= 2).select("md5", "n_scans", "results", "first_scan", "last_scan")


def file_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file hash: first and last scan, scan count, scanners and any infection."""
    s = scans(spark, data_dir).where(F.col("md5l").isNotNull())
    return s.groupBy(F.col("md5l").alias("md5")).agg(
        F.count("*").alias("n_scans"), F.countDistinct(scanner_of(F.col("log_file"))).alias("n_scanners"),
        F.min("scan_time").alias("first_seen"), F.max("scan_time").alias("last_seen"),
        F.coalesce(F.max(F.col("scan_result") == "infected"), F.lit(False)).alias("ever_infected"))


def file_type_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file type: scans and sizes of the scanned files."""
    s = scans(spark, data_dir)
    size = F.when(F.col("file_size").rlike("^[0-9]+$"), F.col("file_size").try_cast("bigint"))
    return s.groupBy("file_type").agg(
        F.count("*").alias("n"), F.count(size).alias("n_sized"),
        total(size).alias("total_bytes"),
        F.avg(size).alias("avg_bytes"), F.max(size).alias("max_bytes"))


def scanner_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scanner and log date: lines, parsed records, infections and late records."""
    use_utc(spark)
    lines = spread_for_parsing(read_feed(spark, data_dir, "scan_logs"), "log_file", "line_no")
    line = D.strip_cr(F.col("line"))
    parsed = lines.select(
        scanner_of(F.col("log_file")).alias("scanner"), log_date_of(F.col("log_file")).alias("log_date"),
        (~D.is_blank(line)).alias("is_record"), D.delimited_fields(D.comma_tab_line(line), S.SCAN_LOG_FIELDS, "\t").alias("f"))
    return parsed.groupBy("scanner", "log_date").agg(
        F.count("*").alias("n_lines"), F.count_if("is_record").alias("n_records"),
        F.count_if(F.col("is_record") & (F.col("f.scan_result") == "infected")).alias("n_infected"),
        F.count_if(F.col("is_record") & (F.to_date(scan_time(F.col("f.timestamp"))) < F.col("log_date"))).alias("n_late"))


def scan_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated scan records collapsed to one row, with copies and the first copy's place."""
    s = scans(spark, data_dir).withColumn("md5", F.col("md5l"))
    out = s.groupBy(*S.SCAN_LOG_FIELDS).agg(F.count("*").alias("n_copies"),
                                            F.min(F.struct("log_file", "line_no")).alias("first"))
    return out.select(*S.SCAN_LOG_FIELDS, "n_copies", F.col("first.log_file").alias("first_file"),
                      F.col("first.line_no").alias("first_line_no"))


def infection_after_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files first passed as clean and later found infected."""
    return clean_before_infected(scans(spark, data_dir))


def clean_before_infected(records: DataFrame) -> DataFrame:
    """Per md5 with a clean scan before its first infected one: both times, the clean scans between, the scanner.

    Scans are counted per second, then per day, then per file.  A hash that
    fills a large share of the logs so reaches no task with more rows than a
    day has seconds.  Records without md5 or scan time take no part.
    """
    s = records.where(F.col("md5l").isNotNull() & F.col("scan_time").isNotNull() & F.col("scan_result").isin("clean", "infected"))
    infected = F.col("scan_result") == "infected"
    seconds = s.groupBy(F.col("md5l").alias("md5"), "scan_time").agg(
        F.count_if(~infected).alias("n_clean"), F.count_if(infected).alias("n_infected"),
        F.min(F.when(infected, scanner_of(F.col("log_file")))).alias("scanner"))
    at, day = F.col("scan_time"), F.to_date("scan_time").alias("day")
    seconds = seconds.select("*", day).withColumn(
        "first", F.min(F.when(F.col("n_infected") > 0, at)).over(Window.partitionBy("md5", "day")))
    days = seconds.groupBy("md5", "day").agg(
        F.min("first").alias("first"), F.min(F.when(at == F.col("first"), F.col("scanner"))).alias("scanner"),
        F.min(F.when(F.col("n_clean") > 0, at)).alias("first_clean"), F.sum("n_clean").alias("n_clean"),
        F.sum(F.when(at < F.col("first"), F.col("n_clean")).otherwise(0)).alias("n_before"))
    days = days.withColumn("first_infected", F.min("first").over(Window.partitionBy("md5")))
    that_day = F.to_date("first_infected")
    before = F.when(F.col("day") < that_day, F.col("n_clean")).when(F.col("day") == that_day, F.col("n_before"))
    out = days.where(F.col("first_infected").isNotNull()).groupBy("md5", "first_infected").agg(
        F.min("first_clean").alias("first_clean"), F.sum(before).alias("n_clean_before"),
        F.min(F.when(F.col("first") == F.col("first_infected"), F.col("scanner"))).alias("scanner"))
    return out.where(F.col("n_clean_before") > 0).select("md5", "first_clean", "n_clean_before", "first_infected", "scanner")


def scan_log_partitioned_export(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                                database: str | None = None) -> DataFrame:
    """Write parsed scans partitioned by scan date; a rerun replaces only its partitions."""
    use_utc(spark)
    warehouse, database = _workspace(spark, warehouse, database, "scans")
    rows = parse_scan_lines(read_feed(spark, data_dir, "scan_logs"))
    rows = rows.withColumn("scan_date", F.to_date(scan_time(F.col("timestamp"))))
    path = f"{warehouse}/scan_log_by_date"
    # Rows of a date meet in few tasks, and a date too large for one is split, so each date gets few files.
    K.write_parquet(rows.hint("rebalance", F.col("scan_date")), path, mode="overwrite", partition_by=["scan_date"], dynamic_overwrite=True)
    ident = K.publish_table(spark, database, "scan_log_by_date", path, rows.schema, partition_by=["scan_date"])
    return spark.table(ident).groupBy("scan_date").agg(F.count("*").alias("n_rows"))


def distinct_md5_daily_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct files per day with HyperLogLog++."""
    s = scans(spark, data_dir).where(F.col("md5l").isNotNull() & F.col("scan_time").isNotNull())
    return s.groupBy(F.to_date("scan_time").alias("day")).agg(
        F.count("*").alias("n_scans"), F.approx_count_distinct("md5l", rsd).cast("double").alias("n_files_est"))


def top_scanned_files_approx(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most scanned file hashes.

    Counts are exact: a partially aggregated count per hash, then a top-k
    that keeps ``k`` rows per partition before the final merge, so memory
    stays bounded by the number of tasks times ``k``.
    """
    s = scans(spark, data_dir).where(F.col("md5l").isNotNull())
    counts = s.groupBy(F.col("md5l").alias("md5")).agg(F.count("*").alias("n_est"))
    top = counts.orderBy(F.col("n_est").desc(), F.col("md5").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_est").desc(), F.col("md5").asc()))
    return top.select(rank.cast("int").alias("rank"), "md5", "n_est")


def scanner_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scanner and log date: how far scan times lag behind the file's date.

    lag is the whole days from a record's UTC scan date to the log date, for
    records with a readable scan time; a stalled scanner shows a growing
    maximum lag and share of late records.
    """
    s = scans(spark, data_dir).where(F.col("scan_time").isNotNull())
    s = s.select(scanner_of(F.col("log_file")).alias("scanner"), log_date_of(F.col("log_file")).alias("log_date"),
                 F.to_date("scan_time").alias("scan_date"))
    lag = F.datediff(F.col("log_date"), F.col("scan_date"))
    return s.groupBy("scanner", "log_date").agg(
        F.count("*").alias("n_records"), F.count_if(lag > 0).alias("n_late"),
        F.max(lag).cast("bigint").alias("max_lag_days"), F.avg(lag).alias("avg_lag_days"))
