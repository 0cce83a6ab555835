"""Peak concurrency of half-open intervals per group and UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peak_concurrency(df: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Per group and day: the most intervals running at one instant and its earliest instant.

    Intervals are [start, end); empty ones run at no instant.  Each interval is
    cut at midnights, and a sweep over +1/-1 events (pre-summed per instant)
    gives the running count after each instant of the day.  A null group is
    a group of its own.
    """
    iv = df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start)))
    iv = iv.select(F.col(group).alias("g"), F.col(start).alias("s"), F.col(end).alias("e"))
    days = F.sequence(F.to_date("s"), F.to_date(F.col("e") - F.expr("INTERVAL 1 MICROSECOND")))
    pieces = iv.select("g", "s", "e", F.explode(days).alias("day"))
    day_start = F.to_timestamp(F.col("day"))
    day_end = F.to_timestamp(F.date_add(F.col("day"), 1))
    pieces = pieces.select("g", "day", F.greatest("s", day_start).alias("s"), F.least("e", day_end).alias("e"), day_end.alias("de"))
    events = pieces.select("g", "day", F.col("s").alias("t"), F.lit(1).alias("d")).unionByName(
        pieces.where(F.col("e") < F.col("de")).select("g", "day", F.col("e").alias("t"), F.lit(-1).alias("d"))
    )
    per_instant = events.groupBy("g", "day", "t").agg(F.sum("d").alias("d")).withColumn("h", F.date_trunc("hour", "t"))
    # Two-level prefix sum: hour totals give each hour's starting count, so
    # the per-instant running sum only sorts one hour of one group per task.
    hours = per_instant.groupBy("g", "day", "h").agg(F.sum("d").alias("hd"))
    before = Window.partitionBy("g", "day").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("g", "day", "h", F.coalesce(F.sum("hd").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("g", "day", "h").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.withColumnRenamed("g", "hg").withColumnRenamed("day", "hday").withColumnRenamed("h", "hh")
    same = (F.col("g").eqNullSafe(F.col("hg"))) & (F.col("day") == F.col("hday")) & (F.col("h") == F.col("hh"))
    running = per_instant.join(hours, same).withColumn("c", F.col("start") + F.sum("d").over(within))
    best = running.groupBy("g", "day").agg(F.max(F.struct("c", F.negative(F.unix_micros("t")).alias("nt"))).alias("b"))
    return best.select(
        F.col("g").alias(group), "day", F.col("b.c").cast("bigint").alias("peak"),
        F.timestamp_micros(F.negative(F.col("b.nt"))).alias("peak_at"),
    )
