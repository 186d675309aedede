"""Heavy networks against a plain search through all networks of each window."""

import ipaddress
from collections import Counter

import pytest

from floodscope.functions.addresses import address_bits
from floodscope.plans import networks, windows
from tests.conftest import duck, rows_of_duck, rows_of_spark, sf_dir
from tests.test_defence import _address


def expected(counts, share):
    out = []
    for window in {w for w, _, _ in counts}:
        rows = [(_address(ip), n) for w, ip, n in counts if w == window]
        lines = sum(n for _, n in rows)
        total, own = Counter(), Counter()
        for address, n in rows:
            if address is not None:
                own[address] += n
        for version, shortest in ((4, 8), (6, 32)):
            left = {int(a): n for a, n in own.items() if a.version == version}
            whole, bits = dict(left), 32 if version == 4 else 128
            for length in range(bits, shortest - 1, -1):
                sums, total = Counter(), Counter()
                for a, n in left.items():
                    sums[a >> bits - length] += n
                for a, n in whole.items():
                    total[a >> bits - length] += n
                for net, n in sums.items():
                    if n > share * lines:
                        first = (ipaddress.IPv4Address if version == 4 else ipaddress.IPv6Address)(net << bits - length)
                        out.append((window, f"{first.exploded}/{length}", n, total[net], lines))
                        left = {a: m for a, m in left.items() if a >> bits - length != net}
    return sorted(out)


def test_networks_of_both_versions(spark):
    counts = [(1, f"10.1.2.{n}", 3) for n in range(40)] + [(1, "10.1.9.9", 200), (1, "010.001.009.009", 5), (1, "example.org", 90)]
    counts += [(1, f"2001:db8::{n:x}", 2) for n in range(60)] + [(1, "2001:DB8:0::1", 70), (1, f"{'a' * 3}.b", 1)]
    counts += [(1, f"{n}.7.7.7", 4) for n in range(1, 90)] + [(2, "10.1.2.3", 1)]
    table = spark.createDataFrame(counts, "window_start int, ip string, hits bigint")
    for share in (0.02, 0.05, 0.2):
        got = sorted(rows_of_spark(networks.heavy_networks(table, share)))
        assert got == expected(counts, share) and len({r[0] for r in got}) == 2


@pytest.mark.parametrize("folder,least", [("sf0.1", 300), ("odd", 20)])
def test_busy_windows_of_stored_records(spark, folder, least):
    counts = rows_of_duck(duck(sf_dir(folder)), windows.event_windows_sql(networks.WINDOW, least, 0))
    got = sorted(rows_of_spark(networks.hierarchical_heavy_networks(spark, sf_dir(folder), min_records=least)))
    assert got == expected(counts, networks.SHARE) and got


def test_reading_an_address_takes_few_steps(spark):
    plan = spark.createDataFrame([("::1",)], "ip string").select(address_bits("ip"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") < 50
