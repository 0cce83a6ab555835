"""Which tables are filled from which others, from the text of the statements that ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans.history_audit import statement_tables
from feedlake.plans.history_state import latest_state
from feedlake.session import fresh_dir
from feedlake.sinks.tables import write_parquet


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "lineage")
    write_parquet(df, path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trace_tables(statements: DataFrame) -> DataFrame:
    """Every table pair where ``source`` reaches ``target`` through ``statements`` (query_id, statement, database).

    ``steps`` is the smallest number of statements in between, and
    ``n_queries`` how many statements fill the target from the source directly.
    A statement that reads the table it writes says nothing about that table.
    Each pass follows all newly found pairs one step further, so there are as
    many passes as the longest shortest way has steps, whatever the cycles.
    """
    filled = statement_tables(statements).select("query_id", F.explode("writes").alias("target"), "reads")
    pairs = filled.select("query_id", "target", F.explode("reads").alias("source")).where(F.col("source") != F.col("target"))
    direct = _stored(pairs.groupBy("source", "target").agg(F.countDistinct("query_id").alias("n_queries")))
    onward = direct.select(F.col("source").alias("target"), F.col("target").alias("next"))
    found = newest = direct.select("source", "target", F.lit(1).alias("steps"))
    while not newest.isEmpty():
        further = newest.join(onward, "target").where(F.col("source") != F.col("next"))
        further = further.select("source", F.col("next").alias("target"), (F.col("steps") + 1).alias("steps")).distinct()
        newest = _stored(further.join(found, ["source", "target"], "left_anti"))
        found = found.unionByName(newest)
    return found.join(direct, ["source", "target"], "left").select(
        "source", "target", "steps", F.coalesce("n_queries", F.lit(0).cast("bigint")).alias("n_queries"))


def table_lineage(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """What a change to a table would affect: all tables filled from it, directly and over several steps.

    Statements that ended in an exception filled nothing and don't count.
    """
    s = state if state is not None else latest_state(spark, data_dir)
    done = s.where(~F.col("query_state").eqNullSafe("EXCEPTION"))
    return trace_tables(done.select("query_id", "statement", "database"))
