import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedlake.plans import history_reports as HR
from feedlake.plans import history_state as HS
from feedlake.reference_sql import reference_sql
from feedlake.session import fresh_database, fresh_dir

from oracle import assert_same, duckdb_frame

HIST = ["history_responses", "history_dumps"]


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def test_latest_state_matches_reference_sql(spark, sf):
    got = HS.history_latest_state(spark, sf)
    expected = duckdb_frame(reference_sql("history_latest_state"), sf, HIST)
    assert_same(got, expected, ["query_id"])


def test_latest_state_merge_is_idempotent(spark, sf):
    wh = fresh_dir(spark, "test-state")
    db = fresh_database(spark, "t", wh)
    first = sorted(HS.history_latest_state(spark, sf, wh, db).collect())
    second = sorted(HS.history_latest_state(spark, sf, wh, db).collect())
    assert first == second


def _records_frame(spark, lines):
    rows = [("/dumps/t.json", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "dump_file string, line_no bigint, line string")


def test_top_k_is_exact(spark, sf):
    got = HR.slowest_queries_daily_top(spark, sf).toPandas()
    s = HS.latest_state(spark, sf).where("start_time is not null and duration_ms is not null").toPandas()
    s["day"] = s["start_time"].dt.date
    s = s.sort_values(["day", "duration_ms", "query_id"], ascending=[True, False, True])
    s["rank"] = s.groupby("day").cumcount() + 1
    exp = s[s["rank"] <= 10]
    assert sorted(zip(got["day"], got["rank"], got["query_id"])) == sorted(zip(exp["day"], exp["rank"], exp["query_id"]))


def test_sessions_match_brute_force(spark, sf):
    got = HR.user_query_sessions(spark, sf).toPandas()
    s = HS.latest_state(spark, sf).where("user is not null and start_time is not null").toPandas()
    s = s.sort_values(["user", "start_time"])
    gap = s.groupby("user")["start_time"].diff() > dt.timedelta(minutes=30)
    s["sid"] = (gap | s["user"].ne(s["user"].shift())).cumsum()
    exp = s.groupby("sid").agg(user=("user", "first"), n=("query_id", "size"), start=("start_time", "min"))
    assert sorted(zip(got["user"], got["session_start"], got["n_queries"])) == sorted(zip(exp["user"], exp["start"], exp["n"]))


def test_peak_concurrency_matches_brute_force(spark):
    t = lambda h, m=0: dt.datetime(2026, 3, 1, h, m)
    rows = [("p", t(1), t(3)), ("p", t(2), t(4)), ("p", t(3), t(5)), ("p", t(6), t(6)),
            ("q", t(23), dt.datetime(2026, 3, 2, 1)), ("q", dt.datetime(2026, 3, 2, 0, 30), dt.datetime(2026, 3, 2, 2)),
            (None, t(1), t(2)), ("p", t(5), t(4))]
    df = spark.createDataFrame(rows, "pool string, start_time timestamp, end_time timestamp")
    from feedlake.operators.concurrency import daily_peak_concurrency
    got = {(r["pool"], r["day"]): (r["peak"], r["peak_at"]) for r in daily_peak_concurrency(df, "pool", "start_time", "end_time").collect()}
    assert got[("p", dt.date(2026, 3, 1))] == (2, t(2))
    assert got[("q", dt.date(2026, 3, 1))] == (1, t(23))
    assert got[("q", dt.date(2026, 3, 2))] == (2, dt.datetime(2026, 3, 2, 0, 30))
    assert got[(None, dt.date(2026, 3, 1))] == (1, t(1))
    assert len(got) == 4


def test_fingerprint_masks_literals(spark):
    from feedlake.functions.text import statement_fingerprint
    df = spark.createDataFrame([("SELECT  a FROM t WHERE x IN (1, 2,3) AND s = 'it''s' -- note\n AND y=4.5 /* c */",),
                                ("select a from t where x in (7) and s = 'b' and y = 1",)], "s string")
    fps = [r[0] for r in df.select(statement_fingerprint(F.col("s"))).collect()]
    assert fps[0] == "select a from t where x in (?) and s = ? and y=?"
    assert fps[1] == "select a from t where x in (?) and s = ? and y = ?"


def test_quantiles_are_exact_for_small_groups(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 51)], "d bigint")
    q = df.agg(F.percentile_approx("d", [0.5, 0.95, 0.99], 10000)).collect()[0][0]
    assert q == [25, 48, 50]


def test_reports_read_a_merged_state_table(spark, sf):
    wh = fresh_dir(spark, "test-state-reports")
    db = fresh_database(spark, "t", wh)
    HS.history_latest_state(spark, sf, wh, db)
    table = spark.table(f"{db}.history_latest")
    for report in (HR.oom_and_spill_by_pool, HR.user_daily_usage, HR.statement_fingerprints):
        a = sorted(map(tuple, report(spark, sf).collect()), key=str)
        b = sorted(map(tuple, report(spark, sf, state=table).collect()), key=str)
        assert a == b
