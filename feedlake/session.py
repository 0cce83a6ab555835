"""Session helpers: the time zone every job assumes and where jobs write."""

from __future__ import annotations

from feedlake.sqltext import sql_string

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "feedlake") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All feeds carry UTC instants and every report groups by UTC day or hour.

    JSON objects that repeat a key are read as well, with the key's last value.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never used folder under the work root for one run of a job."""
    return f"{work_root(spark)}/feedlake/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str, location: str) -> str:
    """A new catalog database whose tables live under ``location``."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {sql_string(location)}")
    return name


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder for lineage cuts: the configured one, else a fresh one."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = fresh_dir(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path
