"""Countries of two geolocation sources compared, on made-up networks and ranges."""

import ipaddress
import random


from feedlake.operators.geo import range_blocks


def test_ranges_are_cut_into_the_fewest_blocks(spark):
    rng = random.Random(2)
    ranges = [(0, 2**32 - 1), (1, 2**32 - 2), (5, 5), (0, 0), (2**32 - 1, 2**32 - 1), (7, 8), (6, 9)]
    ranges += [tuple(sorted(rng.randrange(2**rng.randrange(1, 33)) for _ in "ab")) for _ in range(200)]
    got = spark.createDataFrame(ranges, "first bigint, last bigint").select("first", "last", range_blocks().alias("b")).collect()
    for first, last, blocks in got:
        nets = ipaddress.summarize_address_range(ipaddress.IPv4Address(first), ipaddress.IPv4Address(last))
        assert sorted((b.block << b.bits, b.bits) for b in blocks) == [(int(n.network_address), 32 - n.prefixlen) for n in nets]
