import base64
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.delimited import collapse_whitespace, normalize_delimiters
from feedlake.sources.files import read_json_records


def test_json_dump_files_read_with_a_fixed_schema(spark, tmp_path):
    path = tmp_path / "d.json"
    # made-up dump records for the test; the last line is deliberately broken
    path.write_text("\n".join([json.dumps({"queryId": "a", "queryType": "QUERY", "extra": 1}),
                               json.dumps([{"queryId": "b"}, {"queryId": "c", "queryType": "DDL"}]), "{bad"]))
    schema = T.StructType([T.StructField("queryId", T.StringType()), T.StructField("queryType", T.StringType())])
    rows = {tuple(r) for r in read_json_records(spark, str(path), schema).collect()}
    assert ("a", "QUERY") in rows and ("b", None) in rows and ("c", "DDL") in rows


def test_delimiter_helpers(spark):
    df = spark.createDataFrame([("a,b\t c,,d",)], "l string")
    r = df.select(normalize_delimiters(F.col("l")).alias("t"), collapse_whitespace(F.col("l")).alias("s")).first()
    assert r["t"] == "a\tb\t c\t\td" and r["s"] == "a b c d"
