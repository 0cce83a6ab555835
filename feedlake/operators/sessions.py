"""Gap-based sessions (a new session after more than ``gap`` of inactivity).

Sessions are built in two passes so a hot key is not sorted by one task:
first within (key, UTC day) slices, then the per-slice sessions, far fewer
than rows, are stitched across day boundaries per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: int,
                 sums: dict[str, Column] | None = None) -> DataFrame:
    """One row per key and session: keys, session_start, session_end (last ts), n, sums.

    A row starts a new session when its time is more than ``gap_seconds``
    after the previous row of the same key; exactly ``gap_seconds`` stays.
    ``sums`` maps output names to columns summed per session (nulls ignored).
    """
    sums = sums or {}
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    base = df.select(*keys, F.col(ts).alias("_ts"), *[c.alias(n) for n, c in sums.items()])
    base = base.withColumn("_day", F.to_date("_ts"))
    w = Window.partitionBy(*keys, "_day").orderBy("_ts")
    prev = F.lag("_ts").over(w)
    flagged = base.withColumn("_new", F.when(prev.isNull() | (F.col("_ts") > prev + gap), 1).otherwise(0))
    flagged = flagged.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = flagged.groupBy(*keys, "_day", "_local").agg(
        F.min("_ts").alias("_first"), F.max("_ts").alias("_last"), F.count("*").alias("_n"),
        *[F.sum(n).alias(n) for n in sums],
    )
    w2 = Window.partitionBy(*keys).orderBy("_first")
    prev_last = F.lag("_last").over(w2)
    stitched = local.withColumn("_new", F.when(prev_last.isNull() | (F.col("_first") > prev_last + gap), 1).otherwise(0))
    stitched = stitched.withColumn("_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy(*keys, "_sid").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").alias("n"), *[F.sum(n).alias(n) for n in sums],
    ).drop("_sid")
