"""Column functions over parsed JSON (Spark VARIANT values).

Feeds are parsed once with ``try_parse_json``; invalid or truncated JSON
becomes null instead of failing the job.  Fields are then read by path with
``try_variant_get``, which matches keys case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def get(value: Column, path: str, type_: str) -> Column:
    """Read ``path`` of a VARIANT as ``type_``; null when absent or not castable."""
    return F.try_variant_get(value, path, type_)


def is_object(value: Column) -> Column:
    """True for a JSON object, false for any other JSON value, null for null."""
    return F.when(value.isNull(), F.lit(None)).otherwise(
        F.try_variant_get(value, "$", "struct<>").isNotNull()
    )


def array_elements(value: Column, path: str = "$") -> Column:
    """The elements of the JSON array at ``path`` as ``array<variant>``, else null."""
    return F.try_variant_get(value, path, "array<variant>")


def json_type(value: Column) -> Column:
    """The JSON type of a value: array, boolean, integer, null, number, object or string."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        # Integers up to 18 digits are BIGINT, so a shorter decimal was written with a fraction, as in 5.0.
        .when(schema.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$"), F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def integer_text_value(text: Column) -> Column:
    """A bigint from text holding an optionally signed run of digits, else null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def integer_value(value: Column, path: str) -> Column:
    """A bigint from a JSON integer or a digit string at ``path``, else null."""
    return integer_text_value(get(value, path, "string"))
