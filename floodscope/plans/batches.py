"""Arrival batches of a topic family: volume, gate, hits, flags and the flood detector.

A batch is the set of family records whose arrival timestamp falls in one
``interval``-second bucket since the epoch: the stored-table form of a streaming
micro-batch.  All topics of the family are pooled, as one subscription would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.functions import access_log as al
from floodscope.functions.addresses import IPV4_PATTERN
from floodscope.functions.times import floor_to
from floodscope.functions.topics import in_family
from floodscope.operators import detection as det
from floodscope.operators.records import IDENTITY, distinct_records, line
from floodscope.plans import sql_fragments as q
from floodscope.session import checkpointed, work_dir
from floodscope.sinks.alerts import read_alert_dirs, write_alert_dirs
from floodscope.sources.tables import topic_messages

FAMILY = "web"
INTERVAL = 20          # seconds per batch, the detector's trigger interval
MIN_RECORDS = 1500     # fewest records that make a batch worth analysing
MAX_HITS = 50          # most requests a client may send in one batch unflagged
BY = ["batch_start"]


def family_messages(spark: SparkSession, root: str, family: str = FAMILY) -> DataFrame:
    """Stored rows of the family's topics; the topic prefix reaches the Parquet scan."""
    return topic_messages(spark, root).where(in_family("topic", family))


def batch_records(spark: SparkSession, root: str, family: str = FAMILY,
                  interval: int = INTERVAL) -> DataFrame:
    """One row per family record: batch_start, ip (null if rejected) and valid."""
    return distinct_records(family_messages(spark, root, family),
                            floor_to("timestamp", interval).alias("batch_start"),
                            *det.client_and_validity(line()))


def batch_volume(spark: SparkSession, root: str, family: str = FAMILY,
                 interval: int = INTERVAL) -> DataFrame:
    """Raw records per batch, before parsing."""
    recs = distinct_records(family_messages(spark, root, family),
                            floor_to("timestamp", interval).alias("batch_start"))
    return det.batch_volume(recs, BY)


def gate_on_volume(spark: SparkSession, root: str, family: str = FAMILY,
                   interval: int = INTERVAL, min_records: int = MIN_RECORDS) -> DataFrame:
    """Records of batches holding at least ``min_records`` records, with decoded lines."""
    start = floor_to("timestamp", interval).alias("batch_start")
    busy = batch_volume(spark, root, family, interval).where(F.col("n_records") >= F.lit(min_records))
    lines = family_messages(spark, root, family).select(*IDENTITY, start, line().alias("value"))
    # Lines of quiet batches are gone before the rest is de-duplicated.
    return lines.join(busy, BY, "left_semi").distinct().select("batch_start", *IDENTITY, "value")


def valid_batch_records(spark: SparkSession, root: str, family: str = FAMILY,
                        interval: int = INTERVAL, extra=()) -> DataFrame:
    text = line()
    msgs = family_messages(spark, root, family).where(al.is_valid(text))
    return distinct_records(msgs, floor_to("timestamp", interval).alias("batch_start"),
                            al.field(text, "ip").alias("ip"), *extra)


def hits_per_ip(spark: SparkSession, root: str, family: str = FAMILY,
                interval: int = INTERVAL) -> DataFrame:
    """Valid requests per client in each batch, without the gate."""
    return det.hits_per_ip(valid_batch_records(spark, root, family, interval), BY)


def flag_heavy_hitters(spark: SparkSession, root: str, family: str = FAMILY,
                       interval: int = INTERVAL, max_hits: int = MAX_HITS) -> DataFrame:
    """Clients with more than ``max_hits`` requests in a batch, without the gate."""
    return det.flag_heavy_hitters(hits_per_ip(spark, root, family, interval), BY, max_hits)


def flood_alerts(spark: SparkSession, root: str, family: str = FAMILY,
                 interval: int = INTERVAL, min_records: int = MIN_RECORDS,
                 max_hits: int = MAX_HITS) -> DataFrame:
    """The flood rule as a lazy DataFrame: (batch_start, ip, hits)."""
    return det.detect(batch_records(spark, root, family, interval), BY, min_records, max_hits)


def quarantined_lines(spark: SparkSession, root: str, family: str = FAMILY,
                      interval: int = INTERVAL, min_records: int = MIN_RECORDS) -> DataFrame:
    """Rejected lines of batches that pass the gate: (batch_start, topic, partition,
    offset, value, reason)."""
    reason = al.reject_reason(line())
    # Only rejected lines travel as text; all others are counted without it.
    recs = distinct_records(family_messages(spark, root, family), floor_to("timestamp", interval).alias("batch_start"),
                            F.when(reason.isNotNull(), line()).alias("value"), reason.alias("reason"))
    busy = det.batch_volume(recs, BY).where(F.col("n_records") >= F.lit(min_records))
    rejected = recs.where(F.col("reason").isNotNull()).select("batch_start", *IDENTITY, "value", "reason")
    return rejected.join(busy.select(*BY), on=BY, how="left_semi")


def detect_floods_per_batch(spark: SparkSession, root: str, family: str = FAMILY,
                            interval: int = INTERVAL, min_records: int = MIN_RECORDS,
                            max_hits: int = MAX_HITS, out_dir: str | None = None) -> DataFrame:
    """The flood detector over stored records, with its side outputs.

    Gates every batch on its raw record count before validation, counts valid lines
    per exact client string and flags clients above ``max_hits``.  Rejected lines of
    passing batches go to ``<out_dir>/quarantine``; each alerting batch gets one
    folder under ``<out_dir>/alerts``.  Returns (batch_start, ip, hits).
    """
    out_dir = out_dir or work_dir(spark, "flood-detector")
    alerts = checkpointed(flood_alerts(spark, root, family, interval, min_records, max_hits))
    # Only the days in this input are replaced; rejects of earlier runs stay.
    quarantined_lines(spark, root, family, interval, min_records).withColumn("day", F.to_date("batch_start")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day") \
        .parquet(f"{out_dir}/quarantine")
    write_alert_dirs(alerts, f"{out_dir}/alerts", interval)
    return alerts


class InvalidLineInBusyBatch(RuntimeError):
    """A batch that passes the gate holds a line the grammar rejects."""


def detect_floods_strict(spark: SparkSession, root: str, family: str = FAMILY,
                         interval: int = INTERVAL, min_records: int = MIN_RECORDS,
                         max_hits: int = MAX_HITS) -> DataFrame:
    """The detector in strict mode: any rejected line in a passing batch fails the run.

    The check runs before any alert is computed, over the small per-batch totals, so
    an invalid line in a quiet batch never fails the job and a failing batch never
    publishes an alert.
    """
    recs = batch_records(spark, root, family, interval)
    bad = det.invalid_in_passing_batches(recs, BY, min_records).limit(1).collect()
    if bad:
        raise InvalidLineInBusyBatch(
            f"batch starting {bad[0]['batch_start']} passes the gate and holds "
            f"{bad[0]['n_invalid']} line(s) that do not parse")
    return det.detect(recs, BY, min_records, max_hits)


def count_flagged_ips(spark: SparkSession, root: str, family: str = FAMILY,
                      interval: int = INTERVAL, min_records: int = MIN_RECORDS,
                      max_hits: int = MAX_HITS) -> DataFrame:
    """Number of clients each alerting batch flagged."""
    alerts = flood_alerts(spark, root, family, interval, min_records, max_hits)
    return det.flagged_count(alerts, BY)


def write_alert_directories(spark: SparkSession, root: str, family: str = FAMILY,
                            interval: int = INTERVAL, min_records: int = MIN_RECORDS,
                            max_hits: int = MAX_HITS, out_dir: str | None = None) -> DataFrame:
    """Write each alerting batch's clients to its own folder; return the written lines."""
    out_dir = out_dir or work_dir(spark, "alert-dirs")
    alerts = flood_alerts(spark, root, family, interval, min_records, max_hits)
    write_alert_dirs(alerts, out_dir, interval)
    return read_alert_dirs(spark, out_dir)


def distinct_clients_per_batch(spark: SparkSession, root: str, family: str = FAMILY,
                               interval: int = INTERVAL) -> DataFrame:
    """Distinct exact client strings among valid lines of each batch."""
    recs = valid_batch_records(spark, root, family, interval)
    # Two-level distinct count: (batch, ip) pairs first, so a hot batch is spread
    # over many tasks, then a partial count per batch.
    return (recs.select("batch_start", "ip").distinct()
            .groupBy("batch_start").agg(F.count(F.lit(1)).alias("n_clients")))


def status_mix_per_batch(spark: SparkSession, root: str, family: str = FAMILY,
                         interval: int = INTERVAL) -> DataFrame:
    """Valid responses per status class in each batch."""
    text = line()
    recs = distinct_records(
        family_messages(spark, root, family).where(al.is_valid(text)),
        floor_to("timestamp", interval).alias("batch_start"), al.status(text).alias("status"))
    s = F.col("status")
    return recs.groupBy("batch_start").agg(
        F.count_if(s.between(200, 299)).alias("n_2xx"),
        F.count_if(s.between(300, 399)).alias("n_3xx"),
        F.count_if(s.between(400, 499)).alias("n_4xx"),
        F.count_if(s.between(500, 599)).alias("n_5xx"),
        F.count_if((s < 200) | (s > 599)).alias("n_other"),
    )


def reject_reasons_per_batch(spark: SparkSession, root: str, family: str = FAMILY,
                             interval: int = INTERVAL) -> DataFrame:
    """Rejected lines per reason in each batch, beside the batch's total records."""
    text = line()
    recs = distinct_records(family_messages(spark, root, family),
                            floor_to("timestamp", interval).alias("batch_start"),
                            al.reject_reason(text).alias("reason"))
    per_reason = recs.groupBy("batch_start", "reason").agg(F.count(F.lit(1)).alias("n"))
    totals = per_reason.groupBy("batch_start").agg(F.sum("n").alias("n_records"))
    return (per_reason.where(F.col("reason").isNotNull())
            .join(totals, "batch_start")
            .select("batch_start", "reason", F.col("n").alias("n_rejects"), "n_records"))


def attack_share_per_batch(spark: SparkSession, root: str, family: str = FAMILY,
                           interval: int = INTERVAL, min_records: int = MIN_RECORDS,
                           max_hits: int = MAX_HITS) -> DataFrame:
    """For each passing batch, the share of its valid lines sent by flagged clients."""
    counts = det.batch_client_counts(batch_records(spark, root, family, interval), BY)
    totals = det.batch_totals(counts, BY).where(F.col("n_records") >= F.lit(min_records))
    flagged = (counts.where(F.col("ip").isNotNull() & (F.col("hits") > F.lit(max_hits)))
               .groupBy(*BY).agg(F.count(F.lit(1)).alias("n_flagged"),
                                 F.sum("hits").alias("flagged_hits")))
    out = totals.join(flagged, BY, "left")
    return out.select(
        "batch_start", "n_records", "n_valid",
        F.coalesce("n_flagged", F.lit(0)).cast("bigint").alias("n_flagged"),
        F.coalesce("flagged_hits", F.lit(0)).cast("bigint").alias("flagged_hits"),
        F.when(F.col("n_valid") > 0,
               F.coalesce("flagged_hits", F.lit(0)) / F.col("n_valid")).alias("flagged_share"),
    )


def ipv4_subnet24(ip) -> F.Column:
    """'a.b.c.0/24' for a dotted-quad IPv4 client with numbers 0-255, else null."""
    c = F.col(ip) if isinstance(ip, str) else ip
    parts = [F.regexp_extract(c, IPV4_PATTERN, i).try_cast("int") for i in (1, 2, 3, 4)]
    ok = c.rlike(IPV4_PATTERN)
    for p in parts:
        ok = ok & (p <= 255)
    return F.when(ok, F.concat_ws(".", *[p.cast("string") for p in parts[:3]], F.lit("0/24")))


def subnet_floods(spark: SparkSession, root: str, family: str = FAMILY,
                  interval: int = INTERVAL, min_records: int = MIN_RECORDS,
                  max_subnet_hits: int = 200) -> DataFrame:
    """IPv4 /24 networks whose clients together exceed ``max_subnet_hits`` in a passing
    batch: (batch_start, subnet, hits, n_clients)."""
    counts = det.batch_client_counts(batch_records(spark, root, family, interval), BY)
    passing = (det.batch_totals(counts, BY)
               .where(F.col("n_records") >= F.lit(min_records)).select(*BY))
    per_client = (counts.where(F.col("ip").isNotNull() & (F.col("hits") > 0))
                  .withColumn("subnet", ipv4_subnet24("ip"))
                  .where(F.col("subnet").isNotNull()))
    nets = per_client.groupBy("batch_start", "subnet").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("n_clients"))
    return (nets.where(F.col("hits") > F.lit(max_subnet_hits))
            .join(passing, BY, "left_semi")
            .select("batch_start", "subnet", "hits", "n_clients"))


def endpoint_flood_per_batch(spark: SparkSession, root: str, family: str = FAMILY, interval: int = INTERVAL,
                             min_records: int = MIN_RECORDS, max_endpoint_hits: int = 200) -> DataFrame:
    """Paths with more than ``max_endpoint_hits`` requests in a passing batch, from however
    many clients: (batch_start, path, hits, n_clients).  A path ends before the first '?'."""
    valid = al.is_valid(line())
    recs = distinct_records(family_messages(spark, root, family), floor_to("timestamp", interval).alias("batch_start"),
                            F.when(valid, al.field(line(), "ip")).alias("ip"),
                            F.when(valid, F.substring_index(al.field(line(), "endpoint"), "?", 1)).alias("path"))
    # One row per client and path serves the gate and both counts.
    counts = recs.groupBy("batch_start", "path", "ip").agg(F.count("*").alias("n"))
    busy = counts.groupBy("batch_start").agg(F.sum("n").alias("n_records")).where(F.col("n_records") >= min_records)
    paths = counts.where(F.col("path").isNotNull()).groupBy("batch_start", "path") \
        .agg(F.sum("n").alias("hits"), F.count("*").alias("n_clients"))
    return paths.where(F.col("hits") > max_endpoint_hits).join(busy, BY, "left_semi") \
        .select("batch_start", "path", "hits", "n_clients")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the default-parameter jobs return.
# ---------------------------------------------------------------------------

FAMILY_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", {q.floor_ts_sql('"timestamp"', INTERVAL)} AS batch_start, line,
       {q.valid_sql('line')} AS valid, {q.field_sql('line', 1)} AS ip,
       TRY_CAST({q.field_sql('line', 8)} AS INTEGER) AS status, {q.reason_sql('line')} AS reason
FROM (SELECT topic, "partition", "offset", "timestamp", {q.utf8_sql('value')} AS line
      FROM ({q.RECORDS}) WHERE {q.family_sql('topic', FAMILY)})"""

BATCH_VOLUME_SQL = f"""
SELECT batch_start, count(*) AS n_records FROM ({FAMILY_RECORDS_SQL}) GROUP BY 1"""

GATE_ON_VOLUME_SQL = f"""
WITH r AS ({FAMILY_RECORDS_SQL}),
busy AS (SELECT batch_start FROM r GROUP BY 1 HAVING count(*) >= {MIN_RECORDS})
SELECT batch_start, topic, "partition", "offset", line AS value FROM r
WHERE batch_start IN (SELECT batch_start FROM busy)"""

HITS_PER_IP_SQL = f"""
SELECT batch_start, ip, count(*) AS hits FROM ({FAMILY_RECORDS_SQL}) WHERE valid GROUP BY 1, 2"""

FLAG_HEAVY_HITTERS_SQL = f"""
SELECT batch_start, ip FROM ({HITS_PER_IP_SQL}) WHERE hits > {MAX_HITS}"""

def flood_alerts_sql(min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> str:
    return f"""
WITH r AS ({FAMILY_RECORDS_SQL}),
busy AS (SELECT batch_start FROM r GROUP BY 1 HAVING count(*) >= {min_records})
SELECT batch_start, ip, count(*) AS hits FROM r
WHERE valid AND batch_start IN (SELECT batch_start FROM busy)
GROUP BY 1, 2 HAVING count(*) > {max_hits}"""


FLOOD_ALERTS_SQL = flood_alerts_sql()

COUNT_FLAGGED_IPS_SQL = f"""
SELECT batch_start, count(DISTINCT ip) AS n_flagged FROM ({FLOOD_ALERTS_SQL}) GROUP BY 1"""

DISTINCT_CLIENTS_PER_BATCH_SQL = f"""
SELECT batch_start, count(DISTINCT ip) AS n_clients FROM ({FAMILY_RECORDS_SQL}) WHERE valid GROUP BY 1"""

STATUS_MIX_PER_BATCH_SQL = f"""
SELECT batch_start,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS n_2xx,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS n_3xx,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx,
       count(*) FILTER (WHERE status < 200 OR status > 599) AS n_other
FROM ({FAMILY_RECORDS_SQL}) WHERE valid GROUP BY 1"""

REJECT_REASONS_PER_BATCH_SQL = f"""
WITH r AS ({FAMILY_RECORDS_SQL}),
t AS (SELECT batch_start, count(*) AS n_records FROM r GROUP BY 1)
SELECT r.batch_start, reason, count(*) AS n_rejects, any_value(t.n_records) AS n_records
FROM r JOIN t USING (batch_start) WHERE reason IS NOT NULL GROUP BY 1, 2"""

def attack_share_sql(min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> str:
    return f"""
WITH r AS ({FAMILY_RECORDS_SQL}),
t AS (SELECT batch_start, count(*) AS n_records, count(*) FILTER (WHERE valid) AS n_valid
      FROM r GROUP BY 1 HAVING count(*) >= {min_records}),
f AS (SELECT batch_start, count(*) AS n_flagged, sum(hits) AS flagged_hits
      FROM (SELECT batch_start, ip, count(*) AS hits FROM r WHERE valid GROUP BY 1, 2 HAVING count(*) > {max_hits})
      GROUP BY 1)
SELECT t.batch_start, n_records, n_valid, coalesce(n_flagged, 0) AS n_flagged,
       CAST(coalesce(flagged_hits, 0) AS BIGINT) AS flagged_hits,
       CASE WHEN n_valid > 0 THEN coalesce(flagged_hits, 0) / n_valid END AS flagged_share
FROM t LEFT JOIN f USING (batch_start)"""


ATTACK_SHARE_PER_BATCH_SQL = attack_share_sql()

def subnet_floods_sql(min_records: int = MIN_RECORDS, max_subnet_hits: int = 200) -> str:
    return f"""
WITH r AS ({FAMILY_RECORDS_SQL}),
busy AS (SELECT batch_start FROM r GROUP BY 1 HAVING count(*) >= {min_records}),
v AS (SELECT batch_start, ip, regexp_extract(ip, '{IPV4_PATTERN}', ['a', 'b', 'c', 'd']) AS p FROM r
      WHERE valid AND regexp_full_match(ip, '{IPV4_PATTERN}')),
n AS (SELECT batch_start, ip, CAST(p.a AS INT) AS a, CAST(p.b AS INT) AS b, CAST(p.c AS INT) AS c, CAST(p.d AS INT) AS d FROM v)
SELECT batch_start, a || '.' || b || '.' || c || '.0/24' AS subnet, count(*) AS hits, count(DISTINCT ip) AS n_clients
FROM n WHERE a <= 255 AND b <= 255 AND c <= 255 AND d <= 255 AND batch_start IN (SELECT batch_start FROM busy)
GROUP BY 1, 2 HAVING count(*) > {max_subnet_hits}"""


SUBNET_FLOODS_SQL = subnet_floods_sql()


def endpoint_flood_sql(min_records: int = MIN_RECORDS, max_endpoint_hits: int = 200) -> str:
    return f"""
WITH r AS ({FAMILY_RECORDS_SQL})
SELECT batch_start, split_part({q.field_sql('line', 6)}, '?', 1) AS path, count(*) AS hits, count(DISTINCT ip) AS n_clients
FROM r WHERE valid AND batch_start IN (SELECT batch_start FROM r GROUP BY 1 HAVING count(*) >= {min_records})
GROUP BY 1, 2 HAVING count(*) > {max_endpoint_hits}"""


ENDPOINT_FLOOD_PER_BATCH_SQL = endpoint_flood_sql()
