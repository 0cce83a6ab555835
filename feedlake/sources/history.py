"""History feeds: API responses and JSON dump lines, turned into records.

An API response body is ``{"queries": [record, ...], ...}``; a dump line holds
one record object or an array of records.  Each body or line is parsed once
into a VARIANT, and each JSON object found becomes one record row whose
``rec`` column keeps the parsed object for typed extraction later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.sources.tables import spread_for_parsing

RESPONSE_KEYS = ["response_id", "cluster", "slice_start", "slice_end", "request_limit", "fetched_at", "http_status"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``doc`` (parsed body) and ``queries`` (its array, or null).

    ``queries`` is null unless the status is 200 and the body is a JSON object
    holding a ``queries`` array.
    """
    doc = J.parse(F.col("body"))
    out = spread_for_parsing(responses, "response_id").select(*RESPONSE_KEYS, doc.alias("doc"))
    usable = (F.col("http_status") == 200) & J.is_object(F.col("doc"))
    return out.withColumn("queries", F.when(usable, J.array_elements(F.col("doc"), "$.queries")))


def response_records(responses: DataFrame, objects_only: bool = True) -> DataFrame:
    """One row per element of the queries array of every usable response.

    Columns: the response keys, ``position`` (0-based) and ``rec``.  With
    ``objects_only`` elements that are not JSON objects are left out.
    """
    parsed = parse_responses(responses).where(F.col("queries").isNotNull())
    out = parsed.select(*RESPONSE_KEYS, F.posexplode("queries").alias("position", "rec"))
    if objects_only:
        out = out.where(J.is_object(F.col("rec")))
    return out


def parse_dump_lines(dumps: DataFrame) -> DataFrame:
    """Dump lines with ``doc`` and ``elements``: the line's records as an array.

    An object line gives a one-element array, an array line its elements; any
    other line (blank, malformed, scalar) gives null.
    """
    doc = J.parse(F.col("line"))
    out = spread_for_parsing(dumps, "dump_file", "line_no").select("dump_file", "line_no", "line", doc.alias("doc"))
    elements = (
        F.when(J.is_object(F.col("doc")), F.array(F.col("doc")))
        .otherwise(J.array_elements(F.col("doc")))
    )
    return out.withColumn("is_array", ~J.is_object(F.col("doc"))).withColumn("elements", elements)


def dump_records(dumps: DataFrame, objects_only: bool = True) -> DataFrame:
    """One row per record of every dump line: dump_file, line_no, position, rec.

    ``position`` is the element's index for array lines and null for a line
    holding a single object.
    """
    parsed = parse_dump_lines(dumps).where(F.col("elements").isNotNull())
    out = parsed.select(
        "dump_file", "line_no", "is_array", F.posexplode("elements").alias("position", "rec")
    ).select(
        "dump_file", "line_no",
        F.when(F.col("is_array"), F.col("position")).alias("position"),
        "rec",
    )
    if objects_only:
        out = out.where(J.is_object(F.col("rec")))
    return out
