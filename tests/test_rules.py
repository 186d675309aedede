"""The grammar, the gate and the flood rule on small rows built here, odd ones included.

All lines, addresses and user names below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodscope.functions import access_log as al
from floodscope.functions.times import parse_log_time
from floodscope.functions.topics import in_family, topic_of_path
from floodscope.operators import detection as det
from floodscope.plans import batches as b

BASE = '192.0.2.7 - ana [05/Mar/2024:17:08:09 +0000] "GET /cart?id=3 HTTP/1.1" 200 512'

ACCEPTED = [
    (BASE, "192.0.2.7", 200, 512),
    ('192.0.2.7 - ana [05/Mar/2024:7:08:09 +0000] "GET /cart?id=3 HTTP/1.1" 200 512', "192.0.2.7", 200, 512),
    (BASE.replace("192.0.2.7", "2001:db8::1"), "2001:db8::1", 200, 512),
    (BASE.replace("192.0.2.7", "host.example.org"), "host.example.org", 200, 512),
    (BASE + ' "-" "agent/1.0"', "192.0.2.7", 200, 512),
    (BASE.replace(" 512", " 512abc"), "192.0.2.7", 200, 512),
    (BASE.replace(" 512", " 00512"), "192.0.2.7", 200, 512),
    (BASE.replace(" 512", " 9223372036854775807"), "192.0.2.7", 200, 9223372036854775807),
    (BASE.replace(" 200 ", " 007 "), "192.0.2.7", 7, 512),
    (BASE.replace("05/Mar/2024:17:08:09", "soon"), "192.0.2.7", 200, 512),
]

REJECTED = [
    (BASE.replace(" 512", " -"), "no_match"),
    (BASE.replace(" 512", " -1"), "no_match"),
    (BASE.replace(" 200 ", " 20 "), "no_match"),
    (BASE.replace(" 200 ", " 2000 "), "no_match"),
    ('192.0.2.7 - ana [05/Mar/2024:17:08:09 +0000] "-" 200 512', "no_match"),
    ('192.0.2.7 - ana [05/Mar/2024:17:08:09 +0000] "GET /" 200 512', "no_match"),
    ('192.0.2.7 - ana [05/Mar/2024:17:08:09 +0000] "GET /a b HTTP/1.1" 200 512', "no_match"),
    (BASE.replace(" +0000", ""), "no_match"),
    (BASE.replace("+0000", "+00:00"), "no_match"),
    (" " + BASE, "no_match"),
    (BASE.replace("192.0.2.7 ", "192.0.2.7  "), "no_match"),
    ("", "no_match"),
    (BASE.replace(" 512", " 9223372036854775808"), "size_overflow"),
    (None, "null_line"),
]


def test_grammar_accepts(spark):
    df = spark.createDataFrame([(x[0],) for x in ACCEPTED], "line string")
    rows = df.select(al.is_valid("line").alias("ok"), al.field("line", "ip").alias("ip"),
                     al.status("line").alias("s"), al.content_size("line").alias("z")).collect()
    for (line, ip, status, size), r in zip(ACCEPTED, rows):
        assert r["ok"] and (r["ip"], r["s"], r["z"]) == (ip, status, size), line


def test_splitting_a_line_gives_the_fields_read_one_by_one(spark):
    df = spark.createDataFrame([(x[0],) for x in ACCEPTED], "line string")
    assert df.select(*al.typed_parts(al.split_fields("line"))).collect() == df.select(*al.typed_fields("line")).collect()


def test_grammar_rejects_with_reason(spark):
    df = spark.createDataFrame([(x[0],) for x in REJECTED], "line string")
    rows = df.select(al.is_valid("line").alias("ok"), al.reject_reason("line").alias("why")).collect()
    for (line, reason), r in zip(REJECTED, rows):
        assert not r["ok"] and r["why"] == reason, line


def test_format_round_trip(spark):
    df = spark.createDataFrame([(BASE,), (BASE + ' "-" "agent/1.0"',), (BASE.replace(" 512", " 00512"),)], "line string")
    out = df.select(al.format_line(*[al.typed_field("line", n) for n in al.FIELDS]).alias("v"))
    again = out.select(*[al.typed_field("v", n) for n in al.FIELDS]).collect()
    first = df.select(*[al.typed_field("line", n) for n in al.FIELDS]).collect()
    assert again == first
    assert out.first()["v"] == BASE


def test_log_time(spark):
    cases = [("05/Mar/2024:17:08:09 +0000", dt.datetime(2024, 3, 5, 17, 8, 9)),
             ("17/Feb/2023:6:41:03 -0700", dt.datetime(2023, 2, 17, 13, 41, 3)),
             ("5/Mar/2024:7:08:09 +0530", dt.datetime(2024, 3, 5, 1, 38, 9)),
             ("31/Jun/2024:10:00:00 +0000", None), ("soon +0000", None),
             ("05/mar/2024:17:08:09 +0000", None), ("05/Mar/2024:24:00:00 +0000", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [r[0] for r in df.select(parse_log_time("t")).collect()]
    assert got == [c[1] for c in cases]


def test_topic_family_and_routing(spark):
    topics = ["web-1", "web-99", "web-007", "web-", "web", "web-1a", "web-1-2", "myweb-1", "WEB-1", "api-1",
              "web-1\n"]
    df = spark.createDataFrame([(t,) for t in topics], "t string")
    got = [r[0] for r in df.select(in_family("t", "web")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False]
    paths = ["/logs/web-1/a.log", "/logs/eu/web-1/a.log", "/logs/top.log", "a.log", "/logs/web-1/"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r[0] for r in df.select(topic_of_path("p")).collect()] == ["web-1", "web-1", "logs", None, None]


def _batch(spark, batch, counts, bad=0, topic="web-1"):
    """Records of one batch: counts maps a client to its hits; ``bad`` malformed lines."""
    rows = []
    for ip, n in counts.items():
        line = BASE.replace("192.0.2.7", ip)
        rows += [(batch, topic, line)] * n
    rows += [(batch, topic, "not a log line")] * bad
    return rows


def _detect(spark, rows, min_records=1500, max_hits=50):
    df = spark.createDataFrame(rows, "batch bigint, topic string, value string")
    recs = df.select("batch", *det.client_and_validity(F.col("value")))
    return sorted((r["batch"], r["ip"]) for r in det.detect(recs, ["batch"], min_records, max_hits).collect())


def _fill(n, prefix):
    return {f"{prefix}{i}": 1 for i in range(n)}


@pytest.mark.parametrize("rows,expected", [
    ([], []),
    (_batch(None, 1, {"203.0.113.1": 1499}), []),
    (_batch(None, 1, {"A": 51, "B": 50, **_fill(1399, "c")}), [(1, "A")]),
    (_batch(None, 1, {f"c{i}": 50 for i in range(30)}), []),
    (_batch(None, 1, {"A": 1500}), [(1, "A")]),
    (_batch(None, 1, {"A": 26, **_fill(724, "x")}, topic="web-1")
     + _batch(None, 1, {"A": 25, **_fill(725, "y")}, topic="web-2"), [(1, "A")]),
    (_batch(None, 1, {"A": 50, **_fill(1450, "x")}) + _batch(None, 2, {"A": 50, **_fill(1450, "y")}), []),
    (_batch(None, 1, {"A": 1000}) + _batch(None, 2, {"A": 1000}), []),
    (_batch(None, 1, {"A": 51, **_fill(1449, "x")}) + _batch(None, 2, {"A": 51, **_fill(1449, "y")}),
     [(1, "A"), (2, "A")]),
    (_batch(None, 1, _fill(1498, "x"), bad=1), []),
    (_batch(None, 1, {"A": 51, **_fill(1448, "x")}, bad=1), [(1, "A")]),
], ids=["empty", "below_gate", "both_boundaries", "busy_benign", "duplicates", "topics_pooled",
        "no_carry_hits", "no_carry_volume", "repeat_offender", "bad_line_quiet", "bad_line_busy"])
def test_detector_boundaries(spark, rows, expected):
    assert _detect(spark, rows) == expected


def test_rejects_count_toward_the_gate_only(spark):
    rows = _batch(spark, 1, {"A": 51, **_fill(1448, "x")}, bad=1)
    df = spark.createDataFrame(rows, "batch bigint, topic string, value string")
    recs = df.select("batch", F.col("value").alias("line"))
    q = det.quarantine(recs, ["batch"], 1500).collect()
    assert [(r["value"], r["reason"]) for r in q] == [("not a log line", "no_match")]


def test_strict_mode_fails_only_on_busy_batches(spark, tmp_path):
    stamp = dt.datetime(2024, 6, 1, 0, 0, 1)
    quiet = [(b"not a log line", "web-1", 0, i, stamp) for i in range(3)]
    busy_time = dt.datetime(2024, 6, 1, 0, 1, 1)
    busy = [(BASE.encode(), "web-1", 0, 100 + i, busy_time) for i in range(4)]
    bad = [(b"", "web-1", 0, 200, busy_time)]
    schema = "value binary, topic string, partition int, offset bigint, timestamp timestamp"

    def write(rows, name):
        folder = tmp_path / name
        folder.mkdir()
        spark.createDataFrame(rows, schema).withColumn("key", F.lit(None).cast("binary")) \
            .withColumn("timestampType", F.lit(0)).write.parquet(str(folder / "topic_messages.parquet"))
        return str(folder)

    ok_root = write(quiet + busy, "ok")
    out = b.detect_floods_strict(spark, ok_root, min_records=4, max_hits=3).collect()
    assert [(r["ip"], r["hits"]) for r in out] == [("192.0.2.7", 4)]
    bad_root = write(quiet + busy + bad, "bad")
    with pytest.raises(b.InvalidLineInBusyBatch):
        b.detect_floods_strict(spark, bad_root, min_records=4, max_hits=3)
