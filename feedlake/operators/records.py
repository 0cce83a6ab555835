"""Typed views of history records: the table shape and the flat record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake import schemas as S
from feedlake.functions import json as J
from feedlake.functions import times as Tm


def query_type(rec: Column) -> Column:
    return J.get(rec, "$.queryType", "string")


def history_columns(rec: Column, qtype: str) -> list[Column]:
    """The 13 top-level columns of the history table for ``qtype``.

    Unknown attributes are dropped and missing fields are null; rowsProduced
    stays text for DDL and is a bigint from a number or digit string otherwise.
    """
    attrs = S.attributes_type(S.ATTRIBUTES_BY_TYPE[qtype]).simpleString()
    rows = (
        J.get(rec, "$.rowsProduced", "string") if qtype == "DDL"
        else J.integer_value(rec, "$.rowsProduced")
    )
    return [
        J.get(rec, "$.attributes", attrs).alias("attributes"),
        J.get(rec, "$.coordinator", "struct<hostId:string>").alias("coordinator"),
        J.get(rec, "$.database", "string").alias("database"),
        J.get(rec, "$.detailsAvailable", "boolean").alias("detailsAvailable"),
        J.get(rec, "$.durationMillis", "bigint").alias("durationMillis"),
        J.get(rec, "$.endTime", "string").alias("endTime"),
        J.get(rec, "$.queryId", "string").alias("queryId"),
        J.get(rec, "$.queryState", "string").alias("queryState"),
        J.get(rec, "$.queryType", "string").alias("queryType"),
        rows.alias("rowsProduced"),
        J.get(rec, "$.startTime", "string").alias("startTime"),
        J.get(rec, "$.statement", "string").alias("statement"),
        J.get(rec, "$.user", "string").alias("user"),
    ]


def staged_columns(rec: Column) -> list[Column]:
    """A superset row from which every history table's row can be selected.

    ``route`` is the queryType when it is exactly QUERY, DDL or DML, else null.
    """
    qt = query_type(rec)
    route = F.when(qt.isin(*S.HISTORY_TABLES), qt)
    all_attrs = S.attributes_type(S.ALL_ATTRIBUTES).simpleString()
    cols = history_columns(rec, "QUERY")
    cols[0] = J.get(rec, "$.attributes", all_attrs).alias("attributes")
    return [route.alias("route"), *cols, J.get(rec, "$.rowsProduced", "string").alias("rowsProducedText")]


def select_history_table(staged: DataFrame, qtype: str, keep: list[str] | None = None) -> DataFrame:
    """Rows of one history table, in its schema, from staged superset rows; ``keep`` adds staged columns."""
    schema = S.history_schema(qtype)
    names = S.ATTRIBUTES_BY_TYPE[qtype]
    attrs = F.when(
        F.col("attributes").isNotNull(),
        F.struct(*[F.col(f"attributes.{n}").alias(n) for n in names]),
    ).alias("attributes")
    cols = [attrs]
    for field in schema.fields[1:]:
        if field.name == "rowsProduced" and qtype == "DDL":
            cols.append(F.col("rowsProducedText").alias("rowsProduced"))
        else:
            cols.append(F.col(field.name))
    return staged.where(F.col("route") == qtype).select(*cols, *(keep or []))


# Columns of the flat, typed record used by the history reports.
FLAT_COLUMNS = [
    "query_id", "query_type", "query_state", "user", "database", "coordinator_host", "pool",
    "start_time", "end_time", "duration_ms", "rows_produced", "statement", "network_address",
]


def flat_columns(rec: Column) -> list[Column]:
    """Typed top-level facts of a record, plus every known attribute in ``attrs``."""
    all_attrs = S.attributes_type(S.ALL_ATTRIBUTES).simpleString()
    return [
        J.get(rec, "$.queryId", "string").alias("query_id"),
        J.get(rec, "$.queryType", "string").alias("query_type"),
        J.get(rec, "$.queryState", "string").alias("query_state"),
        J.get(rec, "$.user", "string").alias("user"),
        J.get(rec, "$.database", "string").alias("database"),
        J.get(rec, "$.coordinator.hostId", "string").alias("coordinator_host"),
        J.get(rec, "$.attributes.pool", "string").alias("pool"),
        Tm.iso_instant(J.get(rec, "$.startTime", "string")).alias("start_time"),
        Tm.iso_instant(J.get(rec, "$.endTime", "string")).alias("end_time"),
        J.get(rec, "$.durationMillis", "bigint").alias("duration_ms"),
        J.integer_value(rec, "$.rowsProduced").alias("rows_produced"),
        J.get(rec, "$.statement", "string").alias("statement"),
        J.get(rec, "$.attributes.network_address", "string").alias("network_address"),
        J.get(rec, "$.endTime", "string").isNotNull().alias("has_end"),
        J.get(rec, "$.attributes", all_attrs).alias("attrs"),
    ]
