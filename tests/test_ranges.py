"""Network ranges against Python's own way of joining networks."""

from __future__ import annotations

import ipaddress
import random

from botsieve.operators.ranges import fewest_ranges
from botsieve.plans import stores
from botsieve.sources import tables


def _expected(texts):
    found = []
    for kind in (ipaddress.IPv4Address, ipaddress.IPv6Address):
        addresses = {a for a in map(ipaddress.ip_address, texts) if isinstance(a, kind)}
        found += [(n.exploded, n.num_addresses) for n in ipaddress.collapse_addresses(addresses)]
    return sorted(found)


def test_ranges_hold_exactly_the_addresses(spark):
    pick = random.Random(7)
    low = int(ipaddress.ip_address("10.0.255.0"))
    texts = [str(ipaddress.ip_address(low + pick.randrange(600))) for _ in range(1500)]
    texts += [f"2001:db8::{n:x}" for n in pick.sample(range(300), 250)] + ["0.0.0.0", "255.255.255.255", "::ffff:1.2.3.4"]
    odd = [" 10.0.255.7 ", "2001:DB8:0:0::1", "10.0.0.01", "10.0.0", "fe80::1%eth0", "", "host", None]
    rows = spark.createDataFrame([(t,) for t in texts + odd], "ip string")
    expected = _expected(texts + ["10.0.255.7", "2001:db8::1"])
    assert sorted(tuple(r) for r in fewest_ranges(rows).collect()) == expected


def test_full_groups_join_across_levels(spark):
    addresses = spark.range(3 * 65536).selectExpr("concat('10.', 2 + id div 65536, '.', id div 256 % 256, '.', id % 256) as ip")
    assert sorted(tuple(r) for r in fewest_ranges(addresses).collect()) == [("10.2.0.0/15", 131072), ("10.4.0.0/16", 65536)]
    assert fewest_ranges(addresses.limit(0)).count() == 0


def test_ranges_of_the_stored_blocklist(spark, sf001):
    texts = []
    for row in tables.blocklist_entries(spark, sf001).select("ip").distinct().collect():
        try:
            texts.append(str(ipaddress.ip_address(row.ip.strip())))
        except ValueError:
            pass
    assert sorted(tuple(r) for r in stores.firewall_ranges(spark, sf001).collect()) == _expected(texts)
