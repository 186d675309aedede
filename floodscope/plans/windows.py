"""Flood detection over windows of logged request time.

Arrival batches depend on when records reached the bus; windows of the logged time
give the same answer however and whenever the records are replayed.  Only valid lines
whose logged time parses take part, also in the gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.functions import access_log as al
from floodscope.functions.times import parse_log_time
from floodscope.functions.topics import in_family
from floodscope.operators import detection as det
from floodscope.operators import records as rec
from floodscope.operators.windows import tumbling_start, window_starts
from floodscope.plans import sql_fragments as q
from floodscope.plans.log_tree import SHIP_LOG_TREE_SQL, shipped_lines
from floodscope.sources.tables import topic_messages

FAMILY = "web"
WINDOW = 3600
MIN_RECORDS = 1500
MAX_HITS = 50


def timed_family_records(spark: SparkSession, root: str, family: str = FAMILY, *extra: Column) -> DataFrame:
    """Distinct valid family records with ip, event_time (null times removed) and any ``extra`` columns."""
    text = rec.line()
    msgs = topic_messages(spark, root).where(in_family("topic", family) & al.is_valid(text))
    recs = rec.distinct_records(msgs, al.field(text, "ip").alias("ip"),
                                parse_log_time(al.field(text, "time_text")).alias("event_time"), *extra)
    return recs.where(F.col("event_time").isNotNull())


def detect_in_windows(timed: DataFrame, size: int, slide: int | None, min_records: int,
                      max_hits: int) -> DataFrame:
    """(window_start, ip, hits) over rows with ip and event_time, all of them valid."""
    if slide is None or slide == size:
        rows = timed.select(tumbling_start("event_time", size).alias("window_start"), "ip",
                            F.lit(True).alias("valid"))
    else:
        rows = timed.select(F.explode(window_starts("event_time", size, slide)).alias("window_start"),
                            "ip", F.lit(True).alias("valid"))
    return det.detect(rows, ["window_start"], min_records, max_hits)


def detect_floods_event_windows(spark: SparkSession, root: str, family: str = FAMILY,
                                window_seconds: int = WINDOW, min_records: int = MIN_RECORDS,
                                max_hits: int = MAX_HITS) -> DataFrame:
    """Flagged clients per tumbling window of logged time."""
    return detect_in_windows(timed_family_records(spark, root, family), window_seconds, None,
                             min_records, max_hits)


def detect_floods_sliding_windows(spark: SparkSession, root: str, family: str = FAMILY,
                                  size_seconds: int = 60, slide_seconds: int = 20,
                                  min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> DataFrame:
    """Flagged clients per overlapping window of logged time, with its end."""
    out = detect_in_windows(timed_family_records(spark, root, family), size_seconds, slide_seconds,
                            min_records, max_hits)
    return out.select("window_start",
                      (F.col("window_start") + F.make_interval(secs=F.lit(size_seconds))).alias("window_end"),
                      "ip", "hits")


def detect_floods_in_log_tree(spark: SparkSession, root: str, family: str = FAMILY,
                              window_seconds: int = WINDOW, min_records: int = MIN_RECORDS,
                              max_hits: int = MAX_HITS) -> DataFrame:
    """Event-time flood detection straight on the log tree's readable files."""
    lines = shipped_lines(spark, root).where(in_family("topic", family) & al.is_valid("value"))
    timed = (lines.select(al.field("value", "ip").alias("ip"),
                          parse_log_time(al.field("value", "time_text")).alias("event_time"))
             .where(F.col("event_time").isNotNull()))
    return detect_in_windows(timed, window_seconds, None, min_records, max_hits)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return.
# ---------------------------------------------------------------------------

_TIMED = f"""
SELECT ip, {q.log_time_sql('time_text')} AS event_time FROM ({q.parsed_records_sql(q.family_sql('topic', FAMILY))})"""


def _event_windows_sql(size: int, min_records: int, max_hits: int) -> str:
    return f"""
WITH t AS (SELECT {q.floor_ts_sql('event_time', size)} AS window_start, ip FROM ({_TIMED}) WHERE event_time IS NOT NULL),
busy AS (SELECT window_start FROM t GROUP BY 1 HAVING count(*) >= {min_records})
SELECT window_start, ip, count(*) AS hits FROM t WHERE window_start IN (SELECT window_start FROM busy)
GROUP BY 1, 2 HAVING count(*) > {max_hits}"""


def _sliding_windows_sql(size: int, slide: int, min_records: int, max_hits: int) -> str:
    return f"""
WITH e AS (SELECT ip, epoch_us(event_time) AS us FROM ({_TIMED}) WHERE event_time IS NOT NULL),
t AS (SELECT ip, s AS start_us FROM e,
      LATERAL (SELECT unnest(generate_series(us - (us % {slide * 1_000_000}) - {(size // slide - 1) * slide * 1_000_000},
                                             us - (us % {slide * 1_000_000}), {slide * 1_000_000})) AS s)
      WHERE s + {size * 1_000_000} > us),
busy AS (SELECT start_us FROM t GROUP BY 1 HAVING count(*) >= {min_records})
SELECT make_timestamptz(start_us) AS window_start, make_timestamptz(start_us + {size * 1_000_000}) AS window_end,
       ip, count(*) AS hits
FROM t WHERE start_us IN (SELECT start_us FROM busy) GROUP BY start_us, ip HAVING count(*) > {max_hits}"""


DETECT_FLOODS_EVENT_WINDOWS_SQL = _event_windows_sql(WINDOW, MIN_RECORDS, MAX_HITS)
DETECT_FLOODS_SLIDING_WINDOWS_SQL = _sliding_windows_sql(60, 20, MIN_RECORDS, MAX_HITS)

def log_tree_windows_sql(size: int = WINDOW, min_records: int = MIN_RECORDS, max_hits: int = MAX_HITS) -> str:
    return f"""
WITH l AS (SELECT value FROM ({SHIP_LOG_TREE_SQL})
           WHERE {q.family_sql('topic', FAMILY)} AND {q.valid_sql('value')}),
t AS (SELECT {q.floor_ts_sql('event_time', size)} AS window_start, ip FROM (
        SELECT {q.field_sql('value', 1)} AS ip, {q.log_time_sql(q.field_sql('value', 4))} AS event_time FROM l)
      WHERE event_time IS NOT NULL),
busy AS (SELECT window_start FROM t GROUP BY 1 HAVING count(*) >= {min_records})
SELECT window_start, ip, count(*) AS hits FROM t WHERE window_start IN (SELECT window_start FROM busy)
GROUP BY 1, 2 HAVING count(*) > {max_hits}"""


event_windows_sql = _event_windows_sql
sliding_windows_sql = _sliding_windows_sql
DETECT_FLOODS_IN_LOG_TREE_SQL = log_tree_windows_sql()
