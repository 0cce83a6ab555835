"""Folders of raw files; their lines are made up, some deliberately broken."""

import gzip

import pytest

from feedlake.plans import raw_files
from feedlake.session import fresh_database, fresh_dir


@pytest.fixture
def places(spark):
    warehouse = fresh_dir(spark, "test-files")
    return warehouse, fresh_database(spark, "t", warehouse)


def test_history_files_with_all_line_ends(spark, tmp_path, places):
    query, ddl, two = '{"queryType":"QUERY","queryId":"é"}', '{"queryType":"DDL"}', '[{"queryType":"DML"},{"queryType":"QUERY"}]'
    files = {
        "lf.json": f"{query}\n{ddl}\n{{bad\n", "crlf.json": f"{query}\r\n\r\n{two}\r\n", "cr.json": f"{two}\r{two}\r{ddl}",
        "mixed.json": f"{query}\r{query}\r\n{query}\n{query}", "empty.json": "", "a b%20é.json": f"{ddl}\n7\n",
        "other.txt": query,
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "zip.json.gz").write_bytes(gzip.compress(f"{two}\n{query}".encode()))
    report = raw_files.load_history_files(spark, f"{tmp_path}/*.json*", *places)
    got = sorted(tuple(r)[1:] for r in report.collect())
    assert got == sorted([(1, 1, 0, 1), (2, 0, 1, 1), (2, 1, 2, 0), (4, 0, 0, 0), (0, 0, 0, 0), (0, 1, 0, 1), (2, 0, 1, 0)])
    table = lambda name: spark.table(f"{places[1]}.history_{name}")
    assert [table(x).count() for x in ("query", "ddl", "dml")] == [11, 3, 4]
    assert table("query").where("queryId = 'é'").count() == 7
    raw_files.load_history_files(spark, f"{tmp_path}/lf.json", *places)
    assert table("ddl").count() == 4


def test_scan_files_append_and_replace(spark, tmp_path, places):
    (tmp_path / "a.log").write_bytes(b'm1,2026-03-01T00:00:00,clean,allow,12,pdf\r\n \t \r\nm2\t\tinfected\t"block, notify"\t-\tzip\textra\r')
    (tmp_path / "b.log").write_bytes(b"M3, x ,\r\n\n")
    (tmp_path / "empty.log").write_bytes(b"")
    load = lambda pattern, mode: sorted(tuple(r)[2:] for r in raw_files.load_scan_files(spark, f"{tmp_path}/{pattern}", *places, mode).collect())
    first = [("m1", "2026-03-01T00:00:00", "clean", "allow", "12", "pdf"), ("m2", None, "infected", "block\t notify", "-", "zip")]
    third = ("M3", " x ", None, None, None, None)
    assert load("*.log", "append") == [third, *first]
    assert load("b.log", "append") == [third, third, *first]
    assert load("a.log", "overwrite") == first
