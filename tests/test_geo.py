import io
import ipaddress
import random
import zipfile

from pyspark.sql import functions as F

from feedlake.operators.geo import longest_prefix_match


def _zip(members: dict[str, bytes]) -> bytes:
    """A made-up ZIP archive for the tests."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_longest_prefix_matches_brute_force(spark):
    rnd = random.Random(7)
    blocks = []
    for i in range(300):
        plen = rnd.choice([8, 12, 16, 20, 24, 26, 28, 32])
        base = rnd.randrange(0, 2**32) & ~((1 << (32 - plen)) - 1) if plen < 32 else rnd.randrange(0, 2**32)
        blocks.append((f"{ipaddress.IPv4Address(base)}/{plen}", i, f"g{i}"))
    addrs = [rnd.randrange(0, 2**32) for _ in range(400)] + [int(ipaddress.IPv4Network(b[0]).network_address) for b in blocks[:50]]
    bdf = spark.createDataFrame(blocks, "network string, line_no bigint, gid string")
    adf = spark.createDataFrame([(a,) for a in addrs], "addr bigint")
    got = {r["addr"]: r["gid"] for r in longest_prefix_match(adf, "addr", bdf, "network", ["gid"]).collect()}
    nets = [(ipaddress.IPv4Network(n), i, g) for n, i, g in blocks]
    for a in set(addrs):
        ip = ipaddress.IPv4Address(a)
        cands = [(net.prefixlen, -i, g) for net, i, g in nets if ip in net]
        assert got.get(a) == (max(cands)[2] if cands else None)


def _archive_feed(spark, folder, rows):
    """Write a geo_archives feed of (archive_id, edition, fetched_at, members) rows to ``folder``."""
    import datetime as dt

    data = [(a, e, f"http://mirror.example/{a}.zip", dt.datetime(2026, 3, d), _zip(m)) for a, e, d, m in rows]
    spark.createDataFrame(data, "archive_id bigint, edition string, url string, fetched_at timestamp, content binary") \
        .write.mode("overwrite").parquet(f"{folder}/geo_archives.parquet")


def test_client_address_and_cidr_parsing(spark):
    from feedlake.functions.net import cidr_address, cidr_prefix, client_address, ipv4_to_long

    addrs = ["100.80.33.236:43675", "[fd00::1]:123", "1.2.3.4", "256.1.1.1:80", "a:b:10.0.0.1:9", None]
    df = spark.createDataFrame([(a,) for a in addrs], "a string")
    got = [tuple(r) for r in df.select(client_address(F.col("a")), ipv4_to_long(client_address(F.col("a")))).collect()]
    assert got == [("100.80.33.236", 100 * 2**24 + 80 * 2**16 + 33 * 256 + 236), (None, None), (None, None),
                   ("256.1.1.1", None), (None, None), (None, None)]
    nets = spark.createDataFrame([("10.0.0.0/8",), ("10.0.0.0/33",), ("10.0.0.0",), ("x/8",)], "n string")
    got = [tuple(r) for r in nets.select(cidr_prefix(F.col("n")), cidr_address(F.col("n"))).collect()]
    assert got == [(8, 10 * 2**24), (None, 10 * 2**24), (None, 10 * 2**24), (8, None)]
