"""Raw files as feeds: log files and JSON dump files read straight from storage."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, path: str, file_col: str = "file") -> DataFrame:
    """One row per line of every file matching ``path``: the file path and the line.

    Files are split by Spark's text reader, so large files are read by many
    tasks.  Line positions are not kept; use a table with line numbers where
    they matter.
    """
    df = spark.read.text(path)
    return df.select(F.col("_metadata.file_path").alias(file_col), F.col("value").alias("line"))


def list_files(spark: SparkSession, path: str, file_col: str = "file") -> DataFrame:
    """One row per file matching ``path``, empty files included, from the listing that Spark makes before it reads."""
    # A path without a host is listed as file:/// but read as file:/.
    files = [re.sub("^([a-z0-9]+):///", r"\1:/", f) for f in spark.read.text(path).inputFiles()]
    return spark.createDataFrame([(f,) for f in files], f"{file_col} string")


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON dump files with a fixed schema, one object or array of objects per line.

    Malformed lines give null fields instead of failing the read (PERMISSIVE);
    filters and column pruning reach the JSON scan.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
