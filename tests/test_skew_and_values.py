"""Values of jobs on small built rows, including keys that hold most rows."""

import datetime as dt

from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.functions.sums import total
from feedlake.operators.delimited import field_count
from feedlake.plans import scan_logs


def _feed(spark, folder, rows):
    """Scan log lines made up for the tests."""
    spark.createDataFrame(rows, "log_file string, line_no bigint, line string").write.parquet(f"{folder}/scan_logs.parquet")
    return str(folder)


def _file(scanner, day):
    return f"/data/scanlogs/{scanner}/{day}/scan.log"


def test_clean_scans_before_the_first_infection(spark, tmp_path):
    a, b, c = "a" * 32, "b" * 32, "c" * 32
    lines = [(_file("s1", "2026-03-01"), f"{a.upper()},2026-03-01T10:00:{s % 60:02d},clean,allow,1,pdf") for s in range(600)]
    lines += [(_file("s2", "2026-03-02"), f"{a},2026-03-02T{t},{r},x,1,pdf") for t, r in
              [("08:00:00", "clean"), ("09:00:00", "infected"), ("09:30:00", "clean"), ("10:00:00", "infected")]]
    lines += [(_file("s1", "2026-03-02"), f"{a},2026-03-02T09:00:00,infected,x,1,pdf"),
              (_file("s1", "2026-03-03"), f"{a},2026-03-03T00:00:00,clean,x,1,pdf"),
              (_file("s1", "2026-03-01"), f"{b},2026-03-01T00:00:00,infected,x,1,pdf"),
              (_file("s1", "2026-03-01"), f"{b},2026-03-01T00:00:00,clean,x,1,pdf"),
              (_file("s1", "2026-03-01"), f"{c},2026-03-01T00:00:00,clean,x,1,pdf"),
              (_file("s1", "2026-03-01"), f"{c},never,infected,x,1,pdf")]
    feed = _feed(spark, tmp_path, [(f, i, line) for i, (f, line) in enumerate(lines)])
    got = [tuple(r) for r in scan_logs.infection_after_clean(spark, feed).collect()]
    assert got == [(a, dt.datetime(2026, 3, 1, 10), 601, dt.datetime(2026, 3, 2, 9), "s1")]


def test_throughput_counts_blank_lines_but_no_records_in_them(spark, tmp_path):
    lines = ["", " \r", "h,2026-03-01T23:59:59,infected,x,1,pdf", "h,2026-03-02T00:00:00,clean,x,1,pdf"]
    feed = _feed(spark, tmp_path, [(_file("s1", "2026-03-02"), i, x) for i, x in enumerate(lines)]
                 + [(_file("s2", "2026-03-02"), 0, "")])
    got = {tuple(r) for r in scan_logs.scanner_daily_throughput(spark, feed).collect()}
    day = dt.date(2026, 3, 2)
    assert got == {("s1", day, 4, 2, 1, 1), ("s2", day, 1, 0, 0, 0)}


def test_export_writes_few_files_per_date(spark, tmp_path):
    lines = [f"h,2026-03-{1 + i % 5:02d}T00:00:00,clean,x,1,pdf" for i in range(400)]
    feed = _feed(spark, tmp_path / "feed", [(_file("s1", "2026-03-02"), i, x) for i, x in enumerate(lines)])
    scan_logs.scan_log_partitioned_export(spark, feed, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("scan_log_by_date/*/*.parquet"))) == 5


def test_sums_never_fail(spark):
    df = spark.createDataFrame([("a", 2**63 - 1), ("a", 1), ("b", None), ("c", 3), ("c", None)], "k string, v bigint")
    assert {tuple(r) for r in df.groupBy("k").agg(total("v")).collect()} == {("a", None), ("b", 0), ("c", 3)}


def test_json_number_types(spark):
    texts = ["5", "5.0", "1e3", "-7", "0.5", "12345678901234567890", "100000000000000000000"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(J.json_type(F.try_parse_json("t"))).collect()]
    assert got == ["integer", "number", "number", "integer", "number", "integer", "integer"]


def test_quotes_count_only_at_the_start_of_a_field(spark):
    lines = ['a"b,c"d', '"a,b",c', '"a","b,c"', 'a,"b""c,d",e', '']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(field_count(F.col("t"))).collect()] == [2, 2, 2, 3, 1]
