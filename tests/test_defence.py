"""Incident report, block list, reputation and slow clients."""

import ipaddress
from collections import defaultdict

import pytest

from floodscope.functions.addresses import ipv4_number
from floodscope.plans import alerts as a
from floodscope.plans import defence as d
from floodscope.plans import windows as w
from tests.conftest import assert_same_rows, compare_with_sql, duck, rows_of_duck, rows_of_spark, sf_dir

LOW = dict(min_records=100, max_hits=10)


def _address(text):
    """An address by the standard library, which rejects leading zeros."""
    if text.count(".") == 3 and ":" not in text and all(p.isascii() and p.isdigit() and len(p) <= 3 for p in text.split(".")):
        text = ".".join(str(int(p)) for p in text.split("."))
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def _network(cidr):
    text, slash, length = cidr.partition("/")
    address = _address(text)
    if address is None or "%" in text or slash and not (length.isascii() and length.isdigit() and int(length) <= address.max_prefixlen):
        return None
    return ipaddress.ip_network((address, int(length) if slash else address.max_prefixlen), strict=False)


@pytest.mark.parametrize("folder,params", [("odd", LOW), ("sf0.1", LOW), ("sf0.01", {})])
def test_incident_report_equals_reference_sql(spark, folder, params):
    got = compare_with_sql(spark, d.attack_incident_report, d.attack_incident_sql(**params), sf_dir(folder), **params)
    assert got or folder != "sf0.1"


@pytest.mark.parametrize("folder,max_open", [("odd", 2), ("sf0.01", 50), ("sf0.01", 3)])
def test_slow_clients_equal_reference_sql(spark, folder, max_open):
    got = compare_with_sql(spark, d.slow_client_detection, d.slow_client_sql(max_open=max_open), sf_dir(folder), max_open=max_open)
    assert got


def test_block_list_covers_exactly_the_flagged_clients(spark):
    flagged = rows_of_duck(duck(sf_dir("sf0.1")), w.event_windows_sql(d.WINDOW, **LOW))
    last = defaultdict(list)
    for start, ip, _ in flagged:
        last[_address(ip) if "." in ip and _address(ip) else ip].append(start)
    v4 = [x for x in last if isinstance(x, ipaddress.IPv4Address)]
    want = [(x, 1, max(last[x])) for x in last if isinstance(x, str)]
    want += [(str(n), n.num_addresses, max(max(last[x]) for x in v4 if x in n)) for n in ipaddress.collapse_addresses(v4)]
    assert any(n > 1 for _, n, _ in want)
    assert_same_rows(rows_of_spark(d.firewall_block_list(spark, sf_dir("sf0.1"), **LOW)), want)


def test_blocks_merge_up_to_whole_networks(spark):
    numbers = [*range(3 * 256, 5 * 256), 7, 8, 9, 2**32 - 1]
    rows = spark.createDataFrame([(n,) for n in numbers], "address bigint").selectExpr("address", "timestamp'2024-01-01' AS last_flagged")
    got = {r.target for r in d.covering_blocks(rows).collect()}
    assert got == {str(n) for n in ipaddress.collapse_addresses(map(ipaddress.IPv4Address, numbers))}


CLIENTS = ["10.1.2.3", "010.001.002.003", "10.1.2.256", "host.example", "2001:DB8::1", "2001:db8:0:0:0:0:0:1", "::ffff:1.2.3.4", "::",
           "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8", "1::2::3", ":::", "1:2", "192.0.2.1", "fe80::12345", ""]
RANGES = ["10.0.0.0/8", "10.1.0.0/16", "10.1.9.9/16", "10.1.2.3/33", "10.1.2.0/24 ", "10.1.2.4", "2001:db8::/32", "2001:0DB8::1", "::/0",
          "::ffff:0102:0304/128", "1:2:3:4:5:6:7:0/127", "192.0.2.1", "192.0.2.1/", "192.0.2.1/x", "nonsense", "1.2.3/8"]


def _expected(clients, ranges):
    networks = [(_network(r[0]), r) for r in ranges]
    for client in clients:
        address = _address(client[0])
        held = [(n.prefixlen, r) for n, r in networks if address is not None and n is not None and n.version == address.version and address in n]
        longest = max((length for length, _ in held), default=None)
        yield from [client + r for length, r in held if length == longest] or [client + (None, None, None)]


def test_narrowest_ranges_equal_the_standard_library(spark):
    clients, ranges = [(c, i) for i, c in enumerate(CLIENTS)], [(r, None, "bot") for r in RANGES]
    got = d.narrowest_ranges(spark.createDataFrame(clients, "ip string, hits bigint"),
                             spark.createDataFrame(ranges, "cidr string, owner string, kind string"))
    assert_same_rows(rows_of_spark(got), list(_expected(clients, ranges)))


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_reputation_of_flagged_clients(spark, folder):
    con = duck(sf_dir(folder))
    flagged = rows_of_duck(con, f"SELECT ip, sum(hits) FROM ({w.event_windows_sql(86400, **LOW)}) GROUP BY ip")
    assert flagged
    got = rows_of_spark(d.ip_reputation_join(spark, sf_dir(folder), **LOW))
    assert_same_rows(got, list(_expected(flagged, rows_of_duck(con, "SELECT cidr, owner, kind FROM ip_reputation"))))


def test_backtest_equals_reference_sql(spark):
    settings = dict(intervals=(20, 60, 300), gates=(100, 300), thresholds=(5, 20))
    got = compare_with_sql(spark, a.flood_rule_backtest, a.flood_rule_backtest_sql(**settings), sf_dir("sf0.1"), **settings)
    assert len(got) == 12 and all(r[3] for r in got if r[1] == 100)


def test_only_dotted_quads_have_a_number(spark):
    texts = ["1.2.3.4", "001.2.3.4", "1.2.3", "1.2.3.4.5", "256.1.1.1", "a.b.c.d", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(ipv4_number("t")).collect()
    assert [r[0] for r in rows] == [16909060, 16909060, None, None, None, None, None]


def test_an_address_ends_where_its_text_does(spark):
    rows = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\u2028",), ("1.2.3.4\n",)], "ip string")
    assert [r[0] for r in rows.select(ipv4_number("ip")).collect()] == [16909060, None, None]
