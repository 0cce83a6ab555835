"""Compaction and gap filling of the history tables, on made-up records."""

import json
from collections import Counter

import pytest

from feedlake.plans import history_upkeep
from feedlake.session import fresh_database, fresh_dir

DUMPS = "dump_file string, line_no bigint, line string"


def record(query_id, kind="QUERY", **more):
    return {"queryId": query_id, "queryType": kind, "startTime": "2026-03-01T23:30:00.000Z", "user": "made-up"} | more


@pytest.fixture
def places(spark):
    warehouse = fresh_dir(spark, "test-upkeep")
    return warehouse, fresh_database(spark, "t", warehouse)


def contents(spark, places, kind="query"):
    return Counter(json.dumps(r.asDict(True), default=str) for r in spark.table(f"{places[1]}.history_{kind}").collect())


class Stopped(Exception):
    pass


def test_gaps_of_absent_tables(spark, places):
    dumps = spark.createDataFrame([("a.json", 0, json.dumps(record("x")))], DUMPS)
    assert [tuple(r)[1:] for r in history_upkeep.fill_history_gaps(spark, dumps, *places).collect()] == [("QUERY", 1)]
    assert spark.table(f"{places[1]}.history_query").count() == 1
