"""Sums that no input value can turn into an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """The sum as bigint: 0 without values, null when it exceeds a bigint."""
    return F.when(F.count(value) > 0, F.try_sum(value)).otherwise(0).cast("bigint")
