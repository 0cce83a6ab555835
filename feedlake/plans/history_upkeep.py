"""Keeping the history tables in shape: filling gaps from dumps, merging small files, moving them elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas as S
from feedlake.functions import times as Tm
from feedlake.operators import records as R
from feedlake.plans.history_load import append_history_tables
from feedlake.session import fresh_dir, use_utc
from feedlake.sinks import compaction
from feedlake.sinks import tables as K
from feedlake.sources import history as H


def fill_history_gaps(spark: SparkSession, dumps: DataFrame, warehouse: str, database: str) -> DataFrame:
    """Append the dumped records whose queryId none of the three history tables has.

    Records need a queryId and a queryType of exactly QUERY, DDL or DML.  Of
    several with one queryId the last is taken: greatest dump_file, line_no,
    then position in the line.  The tables give only their ids, and only those
    that the dumps hold as well: Spark filters them by the few dumped ids before
    any shuffle.  Returns the rows added per UTC day of startTime and type.  A
    run that stopped between two tables is completed by the next one.
    """
    use_utc(spark)
    parsed = fresh_dir(spark, "staging-gaps")
    dumped = H.dump_records(dumps)
    place = F.struct("dump_file", "line_no", F.coalesce("position", F.lit(0)).alias("position")).alias("place")
    records = dumped.select(place, *R.staged_columns(F.col("rec"))).where(F.col("route").isNotNull() & F.col("queryId").isNotNull())
    K.write_parquet(records, parsed, mode="overwrite")
    records = spark.read.schema(records.schema).parquet(parsed)

    loaded = None
    for table in S.HISTORY_TABLES.values():
        if spark.catalog.tableExists(K.table_ident(database, table)):
            ids = spark.table(K.table_ident(database, table)).select("queryId")
            loaded = ids if loaded is None else loaded.union(ids)
    if loaded is not None:
        known = loaded.join(records.select("queryId"), "queryId", "left_semi").distinct()
        records = records.join(known, "queryId", "left_anti")
    columns = [c for c in records.columns if c != "place"]
    last = records.groupBy(F.col("queryId").alias("_id")).agg(F.max_by(F.struct(*columns), "place").alias("r")).select("r.*")

    stage = fresh_dir(spark, "staging-missing")
    K.write_parquet(last.withColumn("load_date", F.lit(None).cast("date")), stage, mode="overwrite", partition_by=["route"])
    append_history_tables(spark, stage, warehouse, database)
    day = Tm.utc_date(Tm.iso_instant(F.col("startTime"))).alias("day")
    report = spark.read.schema(last.schema).parquet(stage).groupBy(day, F.col("route").alias("query_type")).agg(F.count("*").alias("n"))
    counts = fresh_dir(spark, "filled-gaps")
    K.write_parquet(report, counts, mode="overwrite")
    for folder in (stage, parsed):
        K.remove_own_dir(spark, folder)
    return spark.read.schema(report.schema).parquet(counts)


def compact_history(spark: SparkSession, warehouse: str, database: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Merge the small files that loads leave in the three history tables, without changing a row.

    Returns per table its rows and its number of files before and after.
    """
    rows = []
    for query_type, table in S.HISTORY_TABLES.items():
        files = compaction.compact_table(spark, database, table, f"{warehouse}/{table}", "load_date", target_bytes)
        rows.append((query_type, spark.table(K.table_ident(database, table)).count(), *files))
    return spark.createDataFrame(rows, "query_type string, n bigint, files_before bigint, files_after bigint")


def export_history(spark: SparkSession, database: str, path: str) -> DataFrame:
    """Write all rows of the three history tables to dump files that the backfill loads again.

    Each line is a record as JSON.  The folder ``path`` must not exist; it gets
    one folder ``day=<UTC date of startTime>`` per day, and one for rows without
    a readable startTime.  Days are written by few tasks each, large ones by
    several.  Returns the lines per day and table.
    """
    use_utc(spark)
    day = Tm.utc_date(Tm.iso_instant(F.col("startTime"))).alias("day")
    tables = {t: spark.table(K.table_ident(database, name)) for t, name in S.HISTORY_TABLES.items()}
    lines = [t.select(day, F.to_json(F.struct(*S.history_schema(kind).names)).alias("value")) for kind, t in tables.items()]
    rows = lines[0].unionByName(lines[1]).unionByName(lines[2]).hint("rebalance", "day")
    rows.write.partitionBy("day").option("compression", "gzip").text(path)
    days = [t.select(day, F.lit(kind).alias("kind")) for kind, t in tables.items()]
    return days[0].unionByName(days[1]).unionByName(days[2]).groupBy("day").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind.lower()}") for kind in tables])
