"""Looking up IPv4 addresses in CIDR blocks and in ranges with equi-joins.

Instead of a range join, each distinct address is expanded to one key per
prefix length that occurs among the blocks (at most 33), and joined with
the blocks on (prefix length, network bits).  The longest matching prefix
then wins per address.  Work grows with distinct addresses times prefix
lengths, never with address-block pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.net import cidr_address, cidr_prefix


def longest_prefix_match(addresses: DataFrame, addr: str, blocks: DataFrame, network: str,
                         payload: list[str], order: str = "line_no") -> DataFrame:
    """For each distinct address (bigint column ``addr``) the payload of its best block.

    Among blocks with the same network the one first in ``order`` wins.
    Addresses without a block are left out.
    """
    b = blocks.select(cidr_prefix(F.col(network)).alias("_plen"), cidr_address(F.col(network)).alias("_base"),
                      F.col(order).alias("_ord"), *payload)
    b = b.where(F.col("_plen").isNotNull() & F.col("_base").isNotNull())
    b = b.withColumn("_key", F.expr("shiftright(_base, 32 - _plen)"))
    lengths = sorted(r[0] for r in b.select("_plen").distinct().collect())
    if not lengths:
        return addresses.select(addr).limit(0).select(addr, *[F.lit(None).cast("string").alias(p) for p in payload])
    a = addresses.select(addr).where(F.col(addr).isNotNull()).distinct()
    a = a.select(addr, F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_plen"))
    a = a.withColumn("_key", F.expr(f"shiftright(`{addr}`, 32 - _plen)"))
    m = a.join(b, ["_plen", "_key"])
    best = m.groupBy(addr).agg(F.max(F.struct("_plen", F.negative("_ord").alias("_o"), *payload)).alias("w"))
    return best.select(addr, *[F.col(f"w.{p}").alias(p) for p in payload])


SLICE_BITS = 20  # the address space is swept in 4096 slices


def range_blocks(first: str = "first", last: str = "last") -> Column:
    """The fewest aligned blocks that make up the address range, as structs (bits, block) of 2^bits addresses.

    Of each size only the outermost blocks of the range can be needed: all
    others are part of the next larger size.
    """
    def low(bits: str) -> str:
        return f"shiftright({first} + shiftleft(1L, {bits}) - 1, {bits})"

    def high(bits: str) -> str:
        return f"shiftright({last} + 1, {bits})"

    outermost = f"transform(array_distinct(array({low('k')}, {high('k')} - 1)), c -> struct(k AS bits, c AS block))"
    larger_low, larger_high = low("(x.bits + 1)"), high("(x.bits + 1)")
    in_larger = f"{larger_low} < {larger_high} AND x.block >= 2 * {larger_low} AND x.block < 2 * {larger_high}"
    return F.expr(f"filter(flatten(transform(sequence(0, 32), k -> {outermost})), "
                  f"x -> {low('x.bits')} < {high('x.bits')} AND NOT ({in_larger}))")


def innermost_values(ranges: DataFrame, sources: list[str]) -> DataFrame:
    """For all addresses in ``ranges`` (source, first, last, place, value): how many have which value in each source.

    An address takes the value of the shortest range that holds it, of equally
    long ones that of the smallest ``place``.  Between two neighbouring range
    bounds nothing changes, so only bounds are looked up.  Gives a struct
    (value) per source, null where the source has no range, and ``n_addresses``.
    """
    width = 2**SLICE_BITS
    bounds = ranges.select(F.explode(F.array("first", F.col("last") + 1)).alias("at")).where(F.col("at") < 2**32)
    bounds = bounds.union(ranges.sparkSession.range(2**32 // width).select(F.col("id") * width)).distinct()
    slice_ = F.floor(F.col("at") / width)
    following = F.lead("at").over(Window.partitionBy(slice_).orderBy("at"))
    bounds = bounds.select("at", (F.coalesce(following, (slice_ + 1) * width) - F.col("at")).alias("n"))
    bounds = bounds.select("at", "n", F.explode(F.sequence(F.lit(0), F.lit(SLICE_BITS))).alias("bits")).withColumn("block", F.expr("shiftright(at, bits)"))

    best = F.struct((F.col("last") - F.col("first")).alias("size"), "place", "value").alias("best")
    # Blocks wider than a slice are cut at slices, or all bounds would look up the same few.
    slices = F.expr(f"shiftleft(1L, greatest(bits - {SLICE_BITS}, 0))")
    blocks = ranges.select("source", best, F.inline(range_blocks())).select(
        "source", "best", F.least("bits", F.lit(SLICE_BITS)).alias("bits"),
        F.explode(F.sequence(F.col("block") * slices, (F.col("block") + 1) * slices - 1)).alias("block"))
    blocks = blocks.groupBy("bits", "block").agg(
        *[F.min(F.when(F.col("source") == s, F.col("best"))).alias(s) for s in sources])
    found = bounds.join(blocks, ["bits", "block"]).groupBy("at", "n").agg(*[F.min(s).alias(s) for s in sources])
    values = [F.when(F.col(s).isNotNull(), F.struct(F.col(s)["value"].alias("value"))).alias(s) for s in sources]
    return found.groupBy(*values).agg(F.sum("n").alias("n_addresses"))
