"""What to do about an attack: an incident report, a block list, the reputation of the
flagged clients, and clients that hold connections open instead of sending many requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodscope.functions import access_log as al
from floodscope.functions.addresses import address_bits, ipv4_number, ipv4_text, range_bits
from floodscope.functions.times import DAY_SECONDS
from floodscope.operators.records import line
from floodscope.operators.sessions import gap_groups
from floodscope.operators.windows import tumbling_start
from floodscope.plans import sql_fragments as q
from floodscope.plans import windows
from floodscope.session import checkpointed
from floodscope.sources.tables import read_table

WINDOW = 300
MIN_RECORDS = windows.MIN_RECORDS
MAX_HITS = windows.MAX_HITS


def attack_incident_report(spark: SparkSession, root: str, window_seconds: int = WINDOW,
                           min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> DataFrame:
    """One row per attack: its time, its clients, what they requested and how others fared.

    An incident is a run of successive windows that each hold an alert.  Every client
    with an alert in one of them is an attacker throughout the incident.
    """
    lines = windows.timed_family_records(
        spark, root, windows.FAMILY, al.endpoint_path(al.field(line(), "endpoint")).alias("path"),
        al.status(line()).between(500, 599).alias("failed"))
    counts = checkpointed(
        lines.groupBy(tumbling_start("event_time", window_seconds).alias("window_start"), "ip", "path")
        .agg(F.count("*").alias("n"), F.count_if("failed").alias("n_failed")))
    clients = counts.groupBy("window_start", "ip").agg(F.sum("n").alias("hits"))
    busy = clients.groupBy("window_start").agg(F.sum("hits").alias("n")).where(F.col("n") >= min_records)
    alerts = checkpointed(clients.where(F.col("hits") > max_hits).join(busy, "window_start", "left_semi"))

    # One row per alerting window, whatever the traffic, so they are put in order as a whole.
    runs = gap_groups(alerts.select("window_start").distinct(), [], "window_start", window_seconds) \
        .select(F.col("group_start").alias("incident_start"), F.col("group_end").alias("last_window"))
    steps = F.sequence("incident_start", "last_window", F.make_dt_interval(secs=F.lit(window_seconds)))
    incidents = runs.withColumn("window_start", F.explode(steps))
    attackers = alerts.join(incidents, "window_start").select("incident_start", "ip").distinct()
    rows = counts.join(incidents, "window_start") \
        .join(attackers.withColumn("attacks", F.lit(True)), ["incident_start", "ip"], "left")
    other = F.col("attacks").isNull()
    paths = rows.groupBy("incident_start", "last_window", "path").agg(
        F.sum(F.when(other, 0).otherwise(F.col("n"))).alias("attack"), F.sum(F.when(other, F.col("n")).otherwise(0)).alias("other"),
        F.sum(F.when(other, F.col("n_failed")).otherwise(0)).alias("failed"))
    totals = paths.groupBy("incident_start", "last_window").agg(
        F.sum("attack").alias("attack_requests"), F.sum("other").alias("other_requests"), F.sum("failed").alias("other_failed"),
        F.min_by("path", F.struct(-F.col("attack"), "path")).alias("top_path"))
    return totals.join(attackers.groupBy("incident_start").agg(F.count("*").alias("n_attackers")), "incident_start").select(
        "incident_start", (F.col("last_window") + F.make_dt_interval(secs=F.lit(window_seconds))).alias("incident_end"),
        "n_attackers", "attack_requests", "other_requests", "other_failed", "top_path")


def covering_blocks(addresses: DataFrame) -> DataFrame:
    """The fewest CIDR blocks that hold exactly the given IPv4 addresses.

    ``addresses`` has distinct numbers in ``address`` and a time in ``last_flagged``.  Every
    address counts towards its enclosing block of each size; a block is full when it
    counts as many addresses as it has, and is kept unless the next larger one is full.
    """
    sized = addresses.select("address", "last_flagged", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("host_bits"))
    full = sized.groupBy("host_bits", F.expr("shiftright(address, host_bits)").alias("block")) \
        .agg(F.count("*").alias("n_addresses"), F.max("last_flagged").alias("last_flagged")) \
        .where("n_addresses = shiftleft(1L, host_bits)")
    larger = full.select((F.col("host_bits") - 1).alias("host_bits"), F.col("block").alias("parent"))
    return full.withColumn("parent", F.shiftright("block", 1)).join(larger, ["host_bits", "parent"], "left_anti").select(
        F.concat(ipv4_text(F.expr("shiftleft(block, host_bits)")), F.lit("/"), 32 - F.col("host_bits")).alias("target"),
        "n_addresses", "last_flagged")


def firewall_block_list(spark: SparkSession, root: str, window_seconds: int = WINDOW,
                        min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> DataFrame:
    """The shortest list of address blocks that denies every flagged client and nobody else.

    Clients that are no IPv4 address keep a row of their own.
    """
    alerts = windows.detect_floods_event_windows(spark, root, window_seconds=window_seconds, min_records=min_records,
                                                 max_hits=max_hits)
    flagged = checkpointed(alerts.groupBy("ip").agg(F.max("window_start").alias("last_flagged"))
                           .withColumn("address", ipv4_number("ip")))
    addresses = flagged.where("address is not null").groupBy("address").agg(F.max("last_flagged").alias("last_flagged"))
    others = flagged.where("address is null").select(F.col("ip").alias("target"), F.lit(1).cast("bigint").alias("n_addresses"),
                                                     "last_flagged")
    return covering_blocks(addresses).unionByName(others)


def narrowest_ranges(clients: DataFrame, ranges: DataFrame) -> DataFrame:
    """``clients`` (with a column ``ip``) beside the narrowest of the ``ranges`` that hold them.

    ``ranges`` has the columns cidr, owner and kind.  Equal ranges under several spellings
    all count; a client outside every range gets one row with nulls.
    """
    bits, length = range_bits("cidr")
    ranges = ranges.select("cidr", "owner", "kind", bits.alias("bits"), length.alias("length")) \
        .where("length <= length(bits)") \
        .select("cidr", "owner", "kind", F.length("bits").alias("version"), F.left("bits", F.col("length")).alias("prefix"))
    # At most 33 + 129 rows, whatever the number of ranges.
    lengths = F.broadcast(ranges.select("version", F.length("prefix").alias("length")).distinct())
    known = ranges.select("version", "prefix").distinct().withColumn("known", F.lit(True))
    tried = clients.withColumn("bits", address_bits("ip")).withColumn("version", F.length("bits")) \
        .join(lengths, "version", "left").withColumn("prefix", F.left("bits", F.col("length")))
    # Prefixes of one address sort by length, so the greatest is the longest.
    best = tried.join(known, ["version", "prefix"], "left").groupBy(*clients.columns, "version") \
        .agg(F.max(F.when(F.col("known"), F.col("prefix"))).alias("prefix"))
    return best.join(ranges, ["version", "prefix"], "left").select(*clients.columns, "cidr", "owner", "kind")


def ip_reputation_join(spark: SparkSession, root: str, window_seconds: int = DAY_SECONDS,
                       min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> DataFrame:
    """What a reputation feed says about each flagged client, to tell proxies and crawlers from bots."""
    alerts = windows.detect_floods_event_windows(spark, root, window_seconds=window_seconds, min_records=min_records,
                                                 max_hits=max_hits)
    return narrowest_ranges(alerts.groupBy("ip").agg(F.sum("hits").alias("hits")), read_table(spark, root, "ip_reputation"))


def slow_client_detection(spark: SparkSession, root: str, min_duration: int = 30, max_bytes: int = 1000,
                          max_open: int = 50) -> DataFrame:
    """Clients that hold more than ``max_open`` long requests with tiny responses open at once.

    Openings and closings are summed per client and instant, then run up within each
    minute; a small table of minutes carries the number still open from one to the next,
    so a client with very many requests is spread over its minutes.
    """
    slow = read_table(spark, root, "request_timings") \
        .where((F.col("duration_ms") >= min_duration * 1000) & (F.col("bytes_sent") <= max_bytes)) \
        .select("request_id", "ip", F.unix_micros("started_at").alias("start"), "duration_ms").distinct()
    changes = slow.select("ip", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("opened")),
        F.struct((F.col("start") + F.col("duration_ms") * 1000).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("opened")))))
    instants = changes.groupBy("ip", F.floor(F.col("at") / 60_000_000).alias("minute"), "at") \
        .agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    within = Window.partitionBy("ip", "minute").orderBy("at")
    minutes = instants.withColumn("open", F.sum("change").over(within)).groupBy("ip", "minute").agg(
        F.max("open").alias("peak"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("at"),
        F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    before = Window.partitionBy("ip").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    peaks = minutes.withColumn("peak", F.col("peak") + F.coalesce(F.sum("change").over(before), F.lit(0)))
    return peaks.groupBy("ip").agg(F.max("peak").alias("peak_open"),
                                   F.timestamp_micros(F.min_by("at", F.struct(-F.col("peak"), "at"))).alias("peak_at"),
                                   F.sum("opened").alias("n_slow")).where(F.col("peak_open") > max_open)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return.
# ---------------------------------------------------------------------------

def attack_incident_sql(min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS, size: int = WINDOW) -> str:
    return f"""
WITH l AS (SELECT ip, split_part(endpoint, '?', 1) AS path, status, epoch_us({q.log_time_sql('time_text')}) // {size * 1_000_000} AS w
           FROM ({q.parsed_records_sql(q.family_sql('topic', windows.FAMILY))}) WHERE {q.log_time_sql('time_text')} IS NOT NULL),
a AS (SELECT w, ip FROM l WHERE w IN (SELECT w FROM l GROUP BY w HAVING count(*) >= {min_records})
      GROUP BY w, ip HAVING count(*) > {max_hits}),
i AS (SELECT w, min(w) OVER (PARTITION BY run) AS s
      FROM (SELECT w, w - row_number() OVER (ORDER BY w) AS run FROM (SELECT DISTINCT w FROM a))),
k AS (SELECT DISTINCT s, ip, true AS attacks FROM a JOIN i USING (w)),
r AS (SELECT s, w, path, status, coalesce(attacks, false) AS attacks FROM l JOIN i USING (w) LEFT JOIN k USING (s, ip)),
p AS (SELECT s, path, row_number() OVER (PARTITION BY s ORDER BY count(*) DESC, path) AS place FROM r WHERE attacks GROUP BY s, path)
SELECT make_timestamptz(s * {size * 1_000_000}) AS incident_start, make_timestamptz((max(w) + 1) * {size * 1_000_000}) AS incident_end,
       (SELECT count(*) FROM k WHERE k.s = r.s) AS n_attackers, count(*) FILTER (attacks) AS attack_requests,
       count(*) FILTER (NOT attacks) AS other_requests, count(*) FILTER (NOT attacks AND status BETWEEN 500 AND 599) AS other_failed,
       (SELECT path FROM p WHERE p.s = r.s AND place = 1) AS top_path
FROM r GROUP BY s"""


def slow_client_sql(min_duration: int = 30, max_bytes: int = 1000, max_open: int = 50) -> str:
    return f"""
WITH r AS (SELECT DISTINCT request_id, ip, epoch_us(started_at) AS a, epoch_us(started_at) + duration_ms * 1000 AS z
           FROM request_timings WHERE duration_ms >= {min_duration * 1000} AND bytes_sent <= {max_bytes}),
o AS (SELECT x.ip, x.a, count(*) AS n FROM (SELECT DISTINCT ip, a FROM r) x JOIN r y ON x.ip = y.ip AND y.a <= x.a AND x.a < y.z
      GROUP BY x.ip, x.a),
m AS (SELECT ip, max(n) AS n FROM o GROUP BY ip HAVING max(n) > {max_open})
SELECT ip, any_value(n) AS peak_open, make_timestamptz(min(a)) AS peak_at, (SELECT count(*) FROM r WHERE r.ip = m.ip) AS n_slow
FROM m JOIN o USING (ip, n) GROUP BY ip"""


ATTACK_INCIDENT_REPORT_SQL = attack_incident_sql()
SLOW_CLIENT_DETECTION_SQL = slow_client_sql()
