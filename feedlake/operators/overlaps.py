"""Pairs of overlapping intervals of two tables, found by equality joins.

Time is divided into slices of several widths, each 8 times the one before.  An
interval belongs to the smallest width that isn't shorter than itself, so it
touches at most two of those slices.  Two intervals meet in the slices of the
longer one's width.  There, intervals are compared only with ones that last at
least an eighth of a slice, so most comparisons give a pair, however long single
intervals are and however many share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = [2**bits for bits in range(26, 63, 3)]  # microseconds: from about a minute


def _level(start: Column, end: Column) -> Column:
    return F.size(F.filter(F.array(*[F.lit(w) for w in WIDTHS[:-1]]), lambda w: w < end - start))


def _in_slices(df: DataFrame, levels: list[int], other_levels: list[int]) -> DataFrame:
    """Each interval in the slices of its own width and of all greater ones that the other table uses."""
    at = [F.when((F.col("level") == k) | (F.lit(k in other_levels) & (F.col("level") < k)),
                 F.transform(F.sequence(F.floor(F.col("start") / F.lit(WIDTHS[k])), F.floor((F.col("end") - 1) / F.lit(WIDTHS[k]))),
                             lambda s: F.struct(F.lit(k).alias("width"), s.alias("slice"))))
          for k in sorted({*levels, *other_levels})]
    return df.select("*", F.inline(F.flatten(F.array_compact(F.array(*at)))))


def overlapping_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every pair of a left and a right row with equal ``key`` (null equals null) whose intervals overlap, once.

    Both tables are read twice and have ``start`` and ``end`` in microseconds,
    the end excluded; empty intervals overlap nothing.  Gives the columns ``l``
    and ``r``, the two rows.
    """
    sides = [df.where(F.col("start") < F.col("end")).withColumn("level", _level(F.col("start"), F.col("end"))) for df in (left, right)]
    levels = [[row[0] for row in s.select("level").distinct().collect()] for s in sides]
    if not all(levels):
        return left.limit(0).select(F.struct("*").alias("l")).crossJoin(right.limit(0).select(F.struct("*").alias("r")))
    l, r = (_in_slices(s, own, other).select(F.struct(*df.columns).alias(name), F.col("level").alias(f"{name}_level"), "width", "slice")
            for s, own, other, df, name in zip(sides, levels, reversed(levels), (left, right), "lr"))
    r = r.withColumnsRenamed({"width": "r_width", "slice": "r_slice"})
    begin = F.greatest("l.start", "r.start")
    width = F.element_at(F.array(*[F.lit(w) for w in WIDTHS]), F.col("width") + 1)
    meet = ((F.col("width") == F.col("r_width")) & (F.col("slice") == F.col("r_slice")) & F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}"))
            & (F.col("width") == F.greatest("l_level", "r_level")) & (begin < F.least("l.end", "r.end"))
            & (F.floor(begin / width) == F.col("slice")))
    return l.join(r, meet).select("l", "r")
