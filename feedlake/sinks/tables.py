"""Writing Parquet folders and publishing them as catalog tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlake.sqltext import quote, sql_string

COMPRESSION = "zstd"


def table_ident(database: str | None, table: str) -> str:
    return f"{quote(database)}.{quote(table)}" if database else quote(table)


def write_parquet(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None,
                  dynamic_overwrite: bool = False) -> None:
    """Write compressed Parquet; ``dynamic_overwrite`` replaces only written partitions."""
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _type_ddl(data_type: T.DataType) -> str:
    if isinstance(data_type, T.StructType):
        return f"struct<{', '.join(f'{quote(f.name)}: {_type_ddl(f.dataType)}' for f in data_type.fields)}>"
    return data_type.simpleString()


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote(f.name)} {_type_ddl(f.dataType)}" for f in schema.fields)


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == [(f.name, f.dataType.simpleString()) for f in b.fields]


def partition_columns(spark: SparkSession, ident: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(ident) if c.isPartition]


def publish_table(spark: SparkSession, database: str | None, table: str, path: str,
                  schema: T.StructType, partition_by: list[str] | None = None) -> str:
    """Make the Parquet folder ``path`` queryable as ``database.table``.

    Creates the external table if absent, re-registers it when its columns
    changed (dropping an external table keeps its files), then refreshes it so
    that newly written files are visible.  A table keeps its partitioning:
    registering it with another one would hide its rows, so that raises
    ``ValueError``.  Returns the table identifier.
    """
    ident = table_ident(database, table)
    exists = spark.catalog.tableExists(ident)
    if exists and partition_columns(spark, ident) != (partition_by or []):
        raise ValueError(f"{ident} is partitioned by {partition_columns(spark, ident)}, not by {partition_by or []}")
    if exists and not _same_columns(spark.table(ident).schema, schema):
        spark.sql(f"DROP TABLE {ident}")
        exists = False
    if not exists:
        parts = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {ident} ({_ddl(schema)}) USING parquet OPTIONS (compression '{COMPRESSION}'){parts} LOCATION {sql_string(path)}")
    if partition_by:
        spark.sql(f"ALTER TABLE {ident} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {ident}")
    return ident


def create_partitioned_table(spark: SparkSession, database: str | None, table: str, path: str,
                             schema: T.StructType, partition_by: list[str]) -> str:
    """Publish a partitioned table whose folder may not exist yet, so that rows can be inserted into it."""
    make_folder(spark, path)
    return publish_table(spark, database, table, path, schema, partition_by)


def point_table(spark: SparkSession, ident: str, path: str, schema: T.StructType) -> None:
    """Let readers of an unpartitioned table find its rows in ``path``; only a change of columns makes it anew."""
    if spark.catalog.tableExists(ident) and _same_columns(spark.table(ident).schema, schema):
        spark.sql(f"ALTER TABLE {ident} SET LOCATION {sql_string(path)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {ident}")
        spark.sql(f"CREATE TABLE {ident} ({_ddl(schema)}) USING parquet OPTIONS (compression '{COMPRESSION}') LOCATION {sql_string(path)}")
    spark.sql(f"REFRESH TABLE {ident}")


def table_location(spark: SparkSession, ident: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").where("col_name = 'Location'").first()["data_type"]


@dataclass
class NewRows:
    """Rows already written to ``folder`` that shall replace a table's rows in its own folder, ``home``.

    ``stored`` names the columns that the files hold, if the table has more.
    """

    folder: str
    home: str
    schema: T.StructType
    stored: T.StructType | None = None


def replace_tables(spark: SparkSession, database: str | None, new: dict[str, NewRows]) -> None:
    """Replace several tables as one change.

    The tables are pointed to their new rows one right after the other, which
    takes no reading or writing.  If that fails for any of them, all are pointed
    back.  Their own folders are rewritten afterwards, while readers use the new
    rows, and become the tables' places again.
    """
    before = {}
    try:
        for table, rows in new.items():
            ident = table_ident(database, table)
            before[ident] = (table_location(spark, ident), spark.table(ident).schema) if spark.catalog.tableExists(ident) else None
            point_table(spark, ident, rows.folder, rows.schema)
    except Exception:
        for ident, old in before.items():
            if old:
                point_table(spark, ident, *old)
            else:
                spark.sql(f"DROP TABLE IF EXISTS {ident}")
        raise
    for table, rows in new.items():
        write_parquet(spark.read.schema(rows.stored or rows.schema).parquet(rows.folder), rows.home, mode="overwrite")
        point_table(spark, table_ident(database, table), rows.home, rows.schema)


def replace_partition(spark: SparkSession, database: str | None, table: str, path: str, column: str, value: str,
                      rows: DataFrame, new_dir: str) -> None:
    """Replace one partition so that readers always find all its old rows or all its new ones.

    The new rows are written to ``new_dir`` and the partition is switched to
    them.  Only then is its folder under ``path`` rewritten and switched back,
    so the folders alone still describe the table.  A run stopped at any point
    leaves a whole partition, and the next run completes the change.
    """
    ident, home = table_ident(database, table), f"{path}/{column}={value}"
    part = f"PARTITION ({quote(column)} = {sql_string(value)})"
    write_parquet(rows, new_dir, mode="overwrite")
    spark.sql(f"ALTER TABLE {ident} ADD IF NOT EXISTS {part} LOCATION {sql_string(new_dir)}")
    spark.sql(f"ALTER TABLE {ident} {part} SET LOCATION {sql_string(new_dir)}")
    spark.sql(f"REFRESH TABLE {ident}")
    write_parquet(spark.read.schema(rows.schema).parquet(new_dir), home, mode="overwrite")
    spark.sql(f"ALTER TABLE {ident} {part} SET LOCATION {sql_string(home)}")
    spark.sql(f"REFRESH TABLE {ident}")
    remove_own_dir(spark, new_dir)


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, unless it exists, so that it can be read before anything is written."""
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (its staging area)."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
