"""IPv4 addresses and CIDR networks as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def ipv4_to_long(text: Column) -> Column:
    """A dotted IPv4 address as a number, null unless four octets of 0..255."""
    octets = [F.regexp_extract(text, IPV4, i).try_cast("bigint") for i in range(1, 5)]
    ok = text.rlike(IPV4) & (F.greatest(*octets) <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ok, value)


def cidr_address(network: Column) -> Column:
    return ipv4_to_long(F.substring_index(network, "/", 1))


def cidr_prefix(network: Column) -> Column:
    """The prefix length of ``a.b.c.d/len``, null unless 0..32."""
    p = F.when(network.rlike(r"/[0-9]{1,2}$"), F.substring_index(network, "/", -1).try_cast("int"))
    return F.when(p <= 32, p)


def client_address(network_address: Column) -> Column:
    """The host part of ``host:port`` when it is a dotted IPv4 address."""
    host = F.regexp_extract(network_address, r"^(.*):[^:]*$", 1)
    return F.when(network_address.contains(":") & host.rlike(IPV4), host)
