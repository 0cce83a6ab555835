from feedlake.plans import scan_logs as L


def _lines(spark, lines):
    """Made-up scan log lines for the tests, in one file."""
    rows = [("/data/scanlogs/s1/2026-03-02/scan.log", i, l) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def test_comma_and_tab_lines_parse_alike(spark):
    lines = ["h,t,ok,clean,10,exe", "h\tt,ok\tclean,10,exe", "h,t,ok,clean,10,exe,extra", "h,t,ok",
             "h,t,,clean,10,exe", 'h,t,ok,"a,b",10,exe', "", "   ", "h,t,ok,clean,10,exe\r",
             'h,t,ok,"block, notify", 12K ,pdf']
    got = {r["line_no"]: tuple(r)[2:] for r in L.parse_scan_lines(_lines(spark, lines)).collect()}
    full = ("h", "t", "ok", "clean", "10", "exe")
    assert got[0] == full and got[1] == full and got[2] == full and got[8] == full
    assert got[3] == ("h", "t", "ok", None, None, None)
    assert got[4][2] is None
    assert got[5][3] == "a\tb"
    assert got[9][3] == "block\t notify" and got[9][4] == " 12K "
    assert 6 not in got and 7 not in got


def test_space_layout_drops_empty_fields(spark):
    lines = ["h   t  ok clean 10 exe", "h,t,,clean,10,exe", "  ", "h\tt\r"]
    got = {r["line_no"]: tuple(r)[2:] for r in L.parse_space_lines(_lines(spark, lines)).collect()}
    assert got[0] == ("h", "t", "ok", "clean", "10", "exe")
    assert got[1] == ("h", "t", "clean", "10", "exe", None)
    assert got[3] == ("h", "t", None, None, None, None)
    assert 2 not in got


def test_validation_reports_first_failure(spark):
    md5 = "5f0c2a9be1d84c7739a6e02f4b1d9c83"
    lines = ["", f"{md5},2026-03-01T00:00:00,clean", f"XYZ,2026-03-01T00:00:00,clean,allow,1,pdf",
             f"{md5},2026-02-30T00:00:00,clean,allow,1,pdf", f"{md5},2026-03-01 00:00:00Z,Clean,allow,1,pdf",
             f"{md5.upper()},2026-03-01T00:00:00,clean,allow,-,pdf", f"{md5},2026-03-01T00:00:00,clean,\"a,b\",1,pdf",
             f"{md5},2026-03-01T00:00:00,clean,allow,1,pdf\r"]
    got = {r["line_no"]: r["reason"] for r in L.line_problems(_lines(spark, lines)).collect()}
    assert got == {0: "blank", 1: "field_count", 2: "md5", 3: "timestamp", 4: "scan_result", 5: "file_size",
                   6: None, 7: None}


def test_raw_log_files_parse_like_the_table(spark, tmp_path):
    from pyspark.sql import functions as F

    from feedlake.sources.files import read_text_lines

    folder = tmp_path / "s1" / "2026-03-02"
    folder.mkdir(parents=True)
    (folder / "scan.log").write_text("h,t,ok,clean,10,exe\n\nh\tt\tok\r\n")
    lines = read_text_lines(spark, str(tmp_path / "*" / "*" / "scan.log"), "log_file")
    lines = lines.withColumn("line_no", F.monotonically_increasing_id())
    got = sorted(tuple(r)[2:5] for r in L.parse_scan_lines(lines).collect())
    assert got == [("h", "t", "ok"), ("h", "t", "ok")]


def test_positional_fields_and_head_lines(spark):
    from pyspark.sql import functions as F

    from feedlake.operators.delimited import head_lines, positional_fields

    df = spark.createDataFrame([("a\tb\tc", "l1\r\nl2\nl3\n")], "line string, body string")
    r = df.select(positional_fields(F.col("line"), 4).alias("f"), head_lines(F.col("body"), 2).alias("h")).first()
    assert tuple(r["f"]) == ("a", "b", "c", None) and r["f"].__fields__ == ["_c0", "_c1", "_c2", "_c3"]
    assert r["h"] == ["l1", "l2"]


def test_partitioned_export_replaces_only_written_dates(spark, tmp_path):
    import datetime as dt

    from feedlake.session import fresh_database, fresh_dir

    md5 = "5f0c2a9be1d84c7739a6e02f4b1d9c83"
    feed = str(tmp_path / "feed")
    first = [f"{md5},2026-03-01T00:00:00,clean,allow,1,pdf", f"{md5},2026-03-02T00:00:00,clean,allow,1,pdf",
             f"{md5},bad-time,clean,allow,1,pdf"]
    _lines(spark, first).write.parquet(f"{feed}/scan_logs.parquet")
    wh = fresh_dir(spark, "test-export")
    db = fresh_database(spark, "t", wh)
    got = {r["scan_date"]: r["n_rows"] for r in L.scan_log_partitioned_export(spark, feed, wh, db).collect()}
    assert got == {dt.date(2026, 3, 1): 1, dt.date(2026, 3, 2): 1, None: 1}
    second = [f"{md5},2026-03-02T01:00:00,clean,allow,1,pdf", f"{md5},2026-03-02T02:00:00,clean,allow,1,pdf"]
    _lines(spark, second).write.mode("overwrite").parquet(f"{feed}/scan_logs.parquet")
    got = {r["scan_date"]: r["n_rows"] for r in L.scan_log_partitioned_export(spark, feed, wh, db).collect()}
    assert got == {dt.date(2026, 3, 1): 1, dt.date(2026, 3, 2): 2, None: 1}
