"""Loading folders of raw files: JSON history dumps and antivirus scan logs.

Files are found through a path pattern and read by Spark's text reader, which
splits large files over many tasks.  A line ends at LF, CRLF or CR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans.history_load import append_history_tables, read_staging, stage_dump_records
from feedlake.plans.scan_logs import parse_scan_lines, write_scan_table
from feedlake.session import fresh_dir, use_utc
from feedlake.sinks import tables as K
from feedlake.sources.files import list_files, read_text_lines


def load_history_files(spark: SparkSession, path: str, warehouse: str, database: str) -> DataFrame:
    """Append the records of all dump files that match ``path`` to the three history tables.

    Lines give records as in the backfill from a dump table.  Returns one row
    per file, empty ones included: the rows that it added to each table, and its
    lines that gave no record.
    """
    use_utc(spark)
    stage = fresh_dir(spark, "staging-files")
    stage_dump_records(read_text_lines(spark, path, "dump_file").withColumn("line_no", F.monotonically_increasing_id()), stage)
    append_history_tables(spark, stage, warehouse, database)
    routes = {"n_query": "QUERY", "n_ddl": "DDL", "n_dml": "DML", "n_rejected": "REJECTED"}
    counts = read_staging(spark, stage).groupBy(F.col("dump_file").alias("file")).agg(
        *[F.count_if(F.col("route") == route).alias(name) for name, route in routes.items()])
    report = list_files(spark, path).join(counts, "file", "left").select(
        "file", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in routes])
    run = fresh_dir(spark, "file-loads")
    K.write_parquet(report, run, mode="overwrite")
    K.remove_own_dir(spark, stage)
    return spark.read.schema(report.schema).parquet(run)


def load_scan_files(spark: SparkSession, path: str, warehouse: str, database: str, mode: str = "append") -> DataFrame:
    """Load the lines of all scan log files that match ``path`` into ``scan_log`` and return that table.

    ``mode`` is ``append`` or ``overwrite``.  ``line_no`` is null, as large
    files are read in parts that don't know their place.
    """
    use_utc(spark)
    lines = read_text_lines(spark, path, "log_file").withColumn("line_no", F.lit(None).cast("bigint"))
    return spark.table(write_scan_table(spark, parse_scan_lines(lines), warehouse, database, mode))
