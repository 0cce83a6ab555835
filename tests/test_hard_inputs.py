"""Inputs that once stopped a job or lost rows."""

import datetime as dt

from pyspark.sql import functions as F
from feedlake.functions.text import statement_fingerprint
from feedlake.operators.delimited import field_count, strip_cr
from feedlake.plans import history_reports
from feedlake.session import use_utc


def test_long_quoted_text(spark):
    quoted = "a" * 100_000
    row = spark.createDataFrame([(f"select '{quoted}'", f'x,"{quoted},",y')], "s string, l string").select(
        statement_fingerprint(F.col("s")), field_count(F.col("l"))).first()
    assert tuple(row) == ("select ?", 3)


def test_repeated_json_key_keeps_the_record(spark):
    use_utc(spark)
    assert spark.sql("""SELECT try_variant_get(try_parse_json('{"a": 1, "a": 2}'), '$.a', 'int')""").first()[0] == 2


def test_session_times_beyond_a_bigint(spark):
    start = dt.datetime(2026, 3, 1, 12)
    state = spark.createDataFrame([("a", start, 2**62), ("a", start, 2**62), ("b", start, 2**62), ("c", start, None)],
                                  "user string, start_time timestamp, duration_ms long")
    got = {r.user: r.total_duration_ms for r in history_reports.user_query_sessions(spark, "", state=state).collect()}
    assert got == {"a": None, "b": 2**62, "c": 0}
