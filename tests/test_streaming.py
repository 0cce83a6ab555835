import tempfile

import pytest
from pyspark.sql import functions as F
from feedlake.plans import scan_logs as L
from feedlake.session import fresh_database, fresh_dir
from feedlake.sources.tables import read_feed
from feedlake.streaming import feeds as SF
from feedlake.streaming import history as SH


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def _split(spark, df, key, parts, folder):
    """Write ``df`` as ``parts`` groups of files, returned as folder names to release in order."""
    out = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).repartition(2).write.parquet(path)
        out.append(path)
    return out


def _release(spark, parts, source):
    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(source)


def test_scan_log_stream_equals_batch(spark, sf):
    tmp = tempfile.mkdtemp(prefix="scan-stream-", dir="/tmp")
    lines = read_feed(spark, sf, "scan_logs")
    parts = _split(spark, lines, F.col("log_file"), 3, f"{tmp}/parts")
    source, wh, ckpt = f"{tmp}/source", fresh_dir(spark, "test-ss"), f"{tmp}/ckpt"
    db = fresh_database(spark, "t", wh)
    _release(spark, parts[:2], source)
    SF.stream_scan_logs(spark, source, wh, db, ckpt, max_files_per_trigger=1)
    _release(spark, parts[2:], source)
    ident = SF.stream_scan_logs(spark, source, wh, db, ckpt)
    got = spark.table(ident)
    expected = L.parse_scan_lines(lines)
    assert got.count() == expected.count()
    assert got.select("log_file", "line_no").distinct().count() == got.count()
    assert got.exceptAll(expected).count() == 0


def test_live_counts_match_batch(spark, sf):
    tmp = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    resp = read_feed(spark, sf, "history_responses")
    parts = _split(spark, resp, F.col("response_id"), 2, f"{tmp}/parts")
    source, wh, ckpt = f"{tmp}/source", fresh_dir(spark, "test-lc"), f"{tmp}/ckpt"
    for p in parts:
        _release(spark, [p], source)
        path = SH.live_query_counts(spark, source, wh, ckpt)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    got = sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=key)
    recs = SH._stream_records(resp).withColumn("window_start", F.date_trunc("hour", "start_time"))
    exp = recs.groupBy("window_start", "query_type").agg(F.countDistinct("query_id").alias("n"))
    assert got == sorted((tuple(r) for r in exp.collect()), key=key)


def test_live_sessions_match_batch_sessions(spark, sf):
    from feedlake.operators.sessions import gap_sessions

    tmp = tempfile.mkdtemp(prefix="live-s-", dir="/tmp")
    resp = read_feed(spark, sf, "history_responses")
    parts = _split(spark, resp, F.col("response_id"), 2, f"{tmp}/parts")
    source, wh, ckpt = f"{tmp}/source", fresh_dir(spark, "test-ls"), f"{tmp}/ckpt"
    for p in parts:
        _release(spark, [p], source)
        path = SH.seen_user_records(spark, source, wh, ckpt)
    seen = spark.read.parquet(path)
    assert seen.count() == seen.select("query_id").distinct().count()
    recs = SH._stream_records(resp).where("user is not null")
    assert seen.select("query_id").distinct().count() == recs.select("query_id").distinct().count()
    got = sorted(tuple(r) for r in gap_sessions(seen, ["user"], "start_time", 1800).select("user", "session_start", "n").collect())
    firsts = recs.dropDuplicates(["query_id"])
    if firsts.count() == recs.select("query_id", "user", "start_time").distinct().count():
        exp = sorted(tuple(r) for r in gap_sessions(firsts, ["user"], "start_time", 1800).select("user", "session_start", "n").collect())
        assert got == exp
