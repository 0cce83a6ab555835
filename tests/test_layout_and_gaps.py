"""Loads in any order share the history tables; gaps, fragment skew and country switches on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedlake.session import fresh_database, fresh_dir
from feedlake.sinks import tables as K

RESPONSE = ("response_id bigint, cluster string, slice_start timestamp, slice_end timestamp, request_limit int, "
            "fetched_at timestamp, http_status int, body string")
DAY = dt.datetime(2026, 3, 19, 0, 0, 1)


def response(rid, start, body, limit=1000, status=200, fetched=0):
    return (rid, "c", start, start + dt.timedelta(minutes=30), limit, DAY + dt.timedelta(days=5, seconds=fetched), status, body)


def test_a_table_keeps_its_partitioning(spark):
    wh = fresh_dir(spark, "test-partitioning")
    db = fresh_database(spark, "t", wh)
    rows = spark.range(3).withColumn("day", F.lit("a"))
    K.write_parquet(rows, f"{wh}/t", partition_by=["day"])
    K.publish_table(spark, db, "t", f"{wh}/t", rows.schema, ["day"])
    with pytest.raises(ValueError, match="partitioned"):
        K.publish_table(spark, db, "t", f"{wh}/t", rows.schema)
    assert spark.table(f"{db}.t").count() == 3
