"""Table lineage over made-up statements."""

from feedlake.plans.lineage import table_lineage, trace_tables

STATE = "query_id string, query_state string, statement string, database string"


def test_lineage(spark):
    rows = [
        ("1", "FINISHED", "INSERT INTO b SELECT * FROM a JOIN other.x ON 1 = 1", "d"),
        ("2", "FINISHED", "insert overwrite table d.B select * from D.a -- from nowhere", "e"),
        ("3", "CREATED", "create table c as with t as (select * from b) select * from t", "d"),
        ("4", None, "insert into d.a select * from c", "d"),  # closes a cycle
        ("5", "EXCEPTION", "insert into d.z select * from c", "d"),
        ("6", "FINISHED", "insert into c select * from c", "d"),
        ("7", "FINISHED", "select * from c", "d"), ("8", "FINISHED", None, "d"), ("9", "FINISHED", "drop table c", None),
        ("10", "FINISHED", "upsert into far select * from d.c", None),
    ]
    got = {tuple(r) for r in table_lineage(spark, "", spark.createDataFrame(rows, STATE)).collect()}
    assert got == {
        ("d.a", "d.b", 1, 2), ("other.x", "d.b", 1, 1), ("d.b", "d.c", 1, 1), ("d.c", "d.a", 1, 1), ("d.c", ".far", 1, 1),
        ("d.a", "d.c", 2, 0), ("other.x", "d.c", 2, 0), ("d.b", "d.a", 2, 0), ("d.b", ".far", 2, 0), ("d.c", "d.b", 2, 0),
        ("other.x", "d.a", 3, 0), ("other.x", ".far", 3, 0), ("d.a", ".far", 3, 0),
    }
    assert trace_tables(spark.createDataFrame([], "query_id string, statement string, database string")).count() == 0
