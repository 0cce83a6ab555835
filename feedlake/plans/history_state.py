"""One row per query id: the latest known state of every query.

Records come from every usable API response and every dump line.  Per query
id one record wins: one with an endTime first, then the latest source (a
response's fetched_at; dumps are older than any response), then the greatest
output row.  The choice is one hash-partitioned aggregation by query id, so a
query seen many times never meets its copies outside one reducer.
"""

from __future__ import annotations

from feedlake.sqltext import sql_string

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import records as R
from feedlake.session import fresh_database, fresh_dir, use_utc
from feedlake.sinks import tables as K
from feedlake.sources import history as H
from feedlake.sources.tables import read_feed

STATE_COLUMNS = R.FLAT_COLUMNS + ["last_seen"]


def history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every usable response and every dump line, all repeats kept.

    Columns: the flat record, ``has_end``, ``attrs``, ``last_seen`` (fetched_at,
    null for dumps), ``source`` ('response' or 'dump') and ``rec`` (parsed).
    """
    resp = H.response_records(read_feed(spark, data_dir, "history_responses"))
    resp = resp.select(*R.flat_columns(F.col("rec")), F.col("fetched_at").alias("last_seen"),
                       F.lit("response").alias("source"), "rec")
    dumps = H.dump_records(read_feed(spark, data_dir, "history_dumps"))
    dumps = dumps.select(*R.flat_columns(F.col("rec")), F.lit(None).cast("timestamp").alias("last_seen"),
                         F.lit("dump").alias("source"), "rec")
    return resp.unionByName(dumps)


def pick_latest(candidates: DataFrame) -> DataFrame:
    """Reduce candidate rows (state columns, has_end, attrs) to one per query_id."""
    tie = [c for c in STATE_COLUMNS if c not in ("query_id", "last_seen")]
    order = F.struct("has_end", "last_seen", *tie)
    # attrs is taken with max_by, not inside the ordering key, so reports
    # that never read attributes do not pay for extracting them.
    best = (
        candidates.where(F.col("query_id").isNotNull())
        .groupBy("query_id")
        .agg(F.max(order).alias("w"), F.max_by("attrs", order).alias("attrs"))
    )
    return best.select("query_id", *[F.col(f"w.{c}").alias(c) for c in STATE_COLUMNS[1:]],
                       F.col("w.has_end").alias("has_end"), "attrs")


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest state per query id, with the ``attrs`` struct of all attributes."""
    use_utc(spark)
    cols = STATE_COLUMNS + ["has_end", "attrs"]
    return pick_latest(history_records(spark, data_dir).select(*cols))


def merge_latest_state(spark: SparkSession, candidates: DataFrame, database: str, table: str,
                       warehouse: str) -> str:
    """Merge candidate records into the state table keyed by query id.

    The current version and the candidates are reduced together and written
    as a new version folder; the table is then pointed at it in one catalog
    change, so readers see either the old or the new state.  Merging the same
    input again yields the same rows.
    """
    ident = K.table_ident(database, table)
    cols = STATE_COLUMNS + ["has_end", "attrs"]
    if spark.catalog.tableExists(ident):
        candidates = spark.table(ident).select(*cols).unionByName(candidates.select(*cols))
    merged = pick_latest(candidates.select(*cols))
    path = f"{warehouse}/{table}/version={uuid.uuid4().hex[:12]}"
    K.write_parquet(merged, path, mode="overwrite")
    if spark.catalog.tableExists(ident):
        spark.sql(f"ALTER TABLE {ident} SET LOCATION {sql_string(path)}")
        spark.sql(f"REFRESH TABLE {ident}")
    else:
        K.publish_table(spark, database, table, path, spark.read.parquet(path).schema)
    return ident


def history_latest_state(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         database: str | None = None) -> DataFrame:
    """Merge all history records into the ``history_latest`` table and return it."""
    use_utc(spark)
    warehouse = warehouse or fresh_dir(spark, "history-state")
    database = database or fresh_database(spark, "feedlake", warehouse)
    cands = history_records(spark, data_dir).select(*STATE_COLUMNS, "has_end", "attrs")
    ident = merge_latest_state(spark, cands, database, "history_latest", warehouse)
    return spark.table(ident).select(*STATE_COLUMNS)
