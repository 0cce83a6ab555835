"""Top-k per group that stays balanced when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64, salt_key: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with a gap-free 1..k rank.

    Rows are first ranked inside (group, salt) slices, keeping at most ``k``
    each, then the survivors of a group are ranked together, so a hot group
    is sorted by many tasks and its final sort sees at most ``salt_buckets * k``
    rows.  ``order`` must be a total order for a deterministic result.
    """
    salt = F.pmod(F.xxhash64(salt_key if salt_key is not None else F.monotonically_increasing_id()), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    cand = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k).drop("_salt", "_r")
