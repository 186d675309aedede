"""Reports built on the detector's alerts: repeat offenders, episodes, a registry of
flagged clients, botnets and agreement with analyst labels."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.functions.times import utc_day
from floodscope.operators import detection as det
from floodscope.operators.graph import connected_components
from floodscope.operators.sessions import gap_groups
from floodscope.plans import batches
from floodscope.plans import sql_fragments as q
from floodscope.plans.labels import LABEL_LATEST_PER_CLIENT_SQL, latest_labels
from floodscope.session import checkpointed, work_dir
from floodscope.sinks.upsert import add_missing_rows

INTERVAL = batches.INTERVAL


MIN_RECORDS = batches.MIN_RECORDS
MAX_HITS = batches.MAX_HITS


def repeat_offenders(spark: SparkSession, root: str, k: int = 2, min_records: int = MIN_RECORDS,
                     max_hits: int = MAX_HITS) -> DataFrame:
    """Clients flagged in at least ``k`` distinct batches."""
    alerts = batches.flood_alerts(spark, root, min_records=min_records, max_hits=max_hits)
    return (alerts.groupBy("ip").agg(
        F.count_distinct("batch_start").alias("n_batches"),
        F.min("batch_start").alias("first_flagged"), F.max("batch_start").alias("last_flagged"),
        F.max("hits").alias("max_hits"))
        .where(F.col("n_batches") >= F.lit(k)))


def flood_episodes(spark: SparkSession, root: str, interval: int = INTERVAL,
                   min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> DataFrame:
    """Each client's alerts in consecutive batches merged into one episode."""
    alerts = batches.flood_alerts(spark, root, interval=interval, min_records=min_records,
                                  max_hits=max_hits)
    episodes = gap_groups(alerts, ["ip"], "batch_start", interval, sums={"n_batches": F.lit(1), "total_hits": "hits"})
    return episodes.select("ip", F.col("group_start").alias("episode_start"),
                           (F.col("group_end") + F.make_interval(secs=F.lit(interval))).alias("episode_end"),
                           "n_batches", "total_hits")


def merge_flagged(spark: SparkSession, alerts: DataFrame, table: str) -> DataFrame:
    """Add alerts to the registry at ``table``, in any order and any number of times; return
    each flagged client's first and last alerting batch and their number."""
    flagged = add_missing_rows(spark, alerts.select("ip", "batch_start"), table, ["ip", "batch_start"], "batch_start",
                               "ip string, batch_start timestamp")
    return flagged.groupBy("ip").agg(F.min("batch_start").alias("first_flagged"), F.max("batch_start").alias("last_flagged"),
                                     F.count("*").alias("n_batches"))


def flagged_client_registry_upsert(spark: SparkSession, root: str, out_dir: str | None = None, min_records: int = MIN_RECORDS,
                                   max_hits: int = MAX_HITS) -> DataFrame:
    """A registry of every client ever flagged, to which each run adds its alerts."""
    alerts = batches.flood_alerts(spark, root, min_records=min_records, max_hits=max_hits)
    return merge_flagged(spark, alerts, f"{out_dir or work_dir(spark, 'flagged-registry')}/registry")


def botnet_groups(spark: SparkSession, root: str, max_hits: int = 20,
                  min_records: int = MIN_RECORDS) -> DataFrame:
    """Flagged clients grouped into botnets linked by shared alerting batches."""
    alerts = checkpointed(batches.flood_alerts(spark, root, min_records=min_records, max_hits=max_hits)
                          .select("ip", "batch_start"))
    # One link per client to the smallest client of its batch, not one per pair.
    first = alerts.groupBy("batch_start").agg(F.min("ip").alias("first_ip"))
    groups = connected_components(alerts.join(first, "batch_start"), "ip", "first_ip")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("ip"), F.col("component").alias("group_id"),
                                                  "group_size")


def alert_precision_against_labels(spark: SparkSession, root: str, min_records: int = MIN_RECORDS,
                                   max_hits: int = MAX_HITS) -> DataFrame:
    """How many flagged clients are labelled bots, and how many labelled bots were missed."""
    flagged = (batches.flood_alerts(spark, root, min_records=min_records, max_hits=max_hits)
               .select("ip").distinct().withColumn("flagged", F.lit(True)))
    labels = latest_labels(spark, root).select("ip", "label")
    both = flagged.join(labels, "ip", "full")
    out = both.agg(
        F.count_if(F.col("flagged")).alias("n_flagged"),
        F.count_if(F.col("flagged") & F.col("label").isNotNull()).alias("n_flagged_labelled"),
        F.count_if(F.col("flagged") & (F.col("label") == 1)).alias("n_flagged_bots"),
        F.count_if(F.col("flagged").isNull() & (F.col("label") == 1)).alias("n_missed_bots"))
    return out.select("n_flagged", "n_flagged_labelled", "n_flagged_bots",
                      F.when(F.col("n_flagged_labelled") > 0,
                             F.col("n_flagged_bots") / F.col("n_flagged_labelled")).alias("precision"),
                      "n_missed_bots")


def flood_rule_backtest(spark: SparkSession, root: str, intervals: tuple[int, ...] = (20, 60, 300),
                        gates: tuple[int, ...] = (500, 1500), thresholds: tuple[int, ...] = (20, 50, 100)) -> DataFrame:
    """What the flood rule would have flagged under each combination of settings.

    Records are counted once, per client and the longest slice of time that all
    ``intervals`` are made of; every setting works on these counts.
    """
    counts = det.batch_client_counts(batches.batch_records(spark, root, interval=math.gcd(*intervals)), batches.BY)

    def each(name: str, values: tuple[int, ...]) -> Column:
        return F.explode(F.array(*map(F.lit, values))).alias(name)

    setting, batch = ["interval_seconds", "min_records", "max_hits"], ["interval_seconds", "batch"]
    counts = checkpointed(
        counts.select(each("interval_seconds", intervals), "*")
        .groupBy("interval_seconds", F.floor(F.unix_seconds("batch_start") / F.col("interval_seconds")).alias("batch"), "ip")
        .agg(F.sum("n_records").alias("n_records"), F.sum("hits").alias("hits")))
    passing = counts.groupBy(*batch).agg(F.sum("n_records").alias("n_records")) \
        .select(*batch, "n_records", each("min_records", gates)).where("n_records >= min_records").drop("n_records")
    alerts = counts.where(F.col("hits") > min(thresholds)).select(*batch, "ip", "hits", each("max_hits", thresholds)) \
        .where("hits > max_hits").join(passing, batch)
    clients = alerts.groupBy(*setting, "ip").agg(F.count("*").alias("n")) \
        .join(latest_labels(spark, root).select("ip", "label"), "ip", "left")
    found = clients.groupBy(*setting).agg(
        F.sum("n").alias("n_alerts"), F.count("*").alias("n_clients"),
        F.count_if(F.col("label") == 1).alias("n_bots"), F.count_if(F.col("label") == 0).alias("n_benign"))
    settings = spark.range(1).select(each("interval_seconds", intervals)).select("*", each("min_records", gates)) \
        .select("*", each("max_hits", thresholds))
    n_passing = passing.groupBy("interval_seconds", "min_records").agg(F.count("*").alias("n_passing"))
    return settings.join(n_passing, ["interval_seconds", "min_records"], "left").join(found, setting, "left") \
        .select(*setting, "n_passing", "n_alerts", "n_clients", "n_bots", "n_benign").fillna(0)


def busiest_batches_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The arrival batch(es) with the most records on each UTC day, ties kept."""
    vol = batches.batch_volume(spark, root).withColumn("day", utc_day("batch_start"))
    best = vol.groupBy("day").agg(F.max("n_records").alias("n_records"))
    return vol.join(best, ["day", "n_records"]).select("day", "batch_start", "n_records")


def volume_anomaly_batches(spark: SparkSession, root: str, k: float = 3.0, min_records: int = 100,
                           baseline_slots: int = 180, interval: int = INTERVAL) -> DataFrame:
    """Batches whose volume jumps far above the preceding hour of interval slots.

    Empty slots count as zero.  Each non-empty batch hands its volume to the
    ``baseline_slots`` slots after it (an explode over a sequence), and a hash
    aggregate per slot sums them, so the baseline is built in parallel over the small
    per-batch table rather than by one window over all batches in one task.
    """
    vol = batches.batch_volume(spark, root, interval=interval).withColumn(
        "slot", F.floor(F.unix_seconds("batch_start") / F.lit(interval)).cast("bigint"))
    n = F.col("n_records").cast("double")
    spread = vol.select(F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + baseline_slots)).alias("slot"),
                        n.alias("n"))
    base = spread.groupBy("slot").agg(F.sum("n").alias("s1"), F.sum(F.col("n") * F.col("n")).alias("s2"))
    slots = float(baseline_slots)
    mean = F.coalesce(F.col("s1"), F.lit(0.0)) / F.lit(slots)
    var = F.coalesce(F.col("s2"), F.lit(0.0)) / F.lit(slots) - mean * mean
    out = vol.join(base, "slot", "left").select(
        "batch_start", "n_records", mean.alias("baseline_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_sd"))
    return out.where((F.col("n_records") >= F.lit(min_records))
                     & (F.col("n_records") > F.col("baseline_mean") + F.lit(k) * F.col("baseline_sd")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, as functions of the thresholds.
# ---------------------------------------------------------------------------

def repeat_offenders_sql(min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS, k: int = 2) -> str:
    return f"""
SELECT ip, count(DISTINCT batch_start) AS n_batches, min(batch_start) AS first_flagged,
       max(batch_start) AS last_flagged, max(hits) AS max_hits
FROM ({batches.flood_alerts_sql(min_records, max_hits)}) GROUP BY ip HAVING count(DISTINCT batch_start) >= {k}"""


def flood_episodes_sql(min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> str:
    return f"""
WITH a AS ({batches.flood_alerts_sql(min_records, max_hits)}),
o AS (SELECT *, lag(batch_start) OVER (PARTITION BY ip ORDER BY batch_start) AS prev FROM a),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(batch_start) - epoch_us(prev) > {INTERVAL * 1_000_000} THEN 1 ELSE 0 END)
          OVER (PARTITION BY ip ORDER BY batch_start ROWS UNBOUNDED PRECEDING) AS e FROM o)
SELECT ip, min(batch_start) AS episode_start, max(batch_start) + INTERVAL {INTERVAL} SECOND AS episode_end,
       count(*) AS n_batches, CAST(sum(hits) AS BIGINT) AS total_hits
FROM g GROUP BY ip, e"""


def flagged_client_registry_sql(min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> str:
    return f"""
SELECT ip, min(batch_start) AS first_flagged, max(batch_start) AS last_flagged, count(DISTINCT batch_start) AS n_batches
FROM ({batches.flood_alerts_sql(min_records, max_hits)}) GROUP BY ip"""


def alert_precision_sql(min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> str:
    return f"""
WITH f AS (SELECT DISTINCT ip FROM ({batches.flood_alerts_sql(min_records, max_hits)})),
l AS ({LABEL_LATEST_PER_CLIENT_SQL})
SELECT (SELECT count(*) FROM f) AS n_flagged,
       (SELECT count(*) FROM f JOIN l USING (ip)) AS n_flagged_labelled,
       (SELECT count(*) FROM f JOIN l USING (ip) WHERE label = 1) AS n_flagged_bots,
       CASE WHEN (SELECT count(*) FROM f JOIN l USING (ip)) > 0
            THEN (SELECT count(*) FROM f JOIN l USING (ip) WHERE label = 1) / (SELECT count(*) FROM f JOIN l USING (ip)) END AS precision,
       (SELECT count(*) FROM l WHERE label = 1 AND ip NOT IN (SELECT ip FROM f)) AS n_missed_bots"""


def flood_rule_backtest_sql(intervals: tuple[int, ...] = (20, 60, 300), gates: tuple[int, ...] = (500, 1500),
                            thresholds: tuple[int, ...] = (20, 50, 100)) -> str:
    return f"""
WITH s AS (SELECT unnest({[*intervals]}) AS i), g AS (SELECT unnest({[*gates]}) AS g), t AS (SELECT unnest({[*thresholds]}) AS t),
r AS (SELECT i, epoch_us(batch_start) // (i * 1000000) AS b, ip, valid FROM ({batches.FAMILY_RECORDS_SQL}), s),
p AS (SELECT i, g, b FROM (SELECT i, b, count(*) AS n FROM r GROUP BY i, b), g WHERE n >= g),
a AS (SELECT i, g, t, b, ip FROM (SELECT i, b, ip, count(*) AS n FROM r WHERE valid GROUP BY i, b, ip) JOIN p USING (i, b), t WHERE n > t),
l AS ({LABEL_LATEST_PER_CLIENT_SQL})
SELECT i, g, t, (SELECT count(*) FROM p WHERE p.i = s.i AND p.g = g.g), count(b), count(DISTINCT ip),
       count(DISTINCT ip) FILTER (label = 1), count(DISTINCT ip) FILTER (label = 0)
FROM s CROSS JOIN g CROSS JOIN t LEFT JOIN a USING (i, g, t) LEFT JOIN l USING (ip) GROUP BY s.i, g.g, t.t, i, g, t"""


FLOOD_RULE_BACKTEST_SQL = flood_rule_backtest_sql()
REPEAT_OFFENDERS_SQL = repeat_offenders_sql()
FLOOD_EPISODES_SQL = flood_episodes_sql()
FLAGGED_CLIENT_REGISTRY_UPSERT_SQL = flagged_client_registry_sql()
ALERT_PRECISION_AGAINST_LABELS_SQL = alert_precision_sql()

BUSIEST_BATCHES_PER_DAY_SQL = f"""
WITH v AS ({batches.BATCH_VOLUME_SQL}),
d AS (SELECT {q.day_sql('batch_start')} AS day, batch_start, n_records FROM v)
SELECT day, batch_start, n_records FROM d WHERE n_records = (SELECT max(n_records) FROM d d2 WHERE d2.day = d.day)"""

VOLUME_ANOMALY_BATCHES_SQL = f"""
WITH v AS (SELECT batch_start, n_records, CAST(epoch(batch_start) / {INTERVAL} AS BIGINT) AS slot FROM ({batches.BATCH_VOLUME_SQL})),
b AS (SELECT v.slot, coalesce(sum(p.n_records), 0) / 180.0 AS m, coalesce(sum(p.n_records * p.n_records), 0) / 180.0 AS m2
      FROM v LEFT JOIN v p ON p.slot BETWEEN v.slot - 180 AND v.slot - 1 GROUP BY v.slot)
SELECT batch_start, n_records, m AS baseline_mean, sqrt(greatest(m2 - m * m, 0)) AS baseline_sd
FROM v JOIN b USING (slot) WHERE n_records >= 100 AND n_records > m + 3 * sqrt(greatest(m2 - m * m, 0))"""
