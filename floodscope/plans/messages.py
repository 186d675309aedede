"""Message-level jobs: decoding, de-duplication, parsing, rejection and formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.functions import access_log as al
from floodscope.functions.topics import in_family
from floodscope.operators import records as rec
from floodscope.operators.sessions import gap_groups
from floodscope.plans import sql_fragments as q
from floodscope.session import work_dir
from floodscope.sources.tables import read_table, topic_messages

FAMILY = "web"


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row with key and value decoded as UTF-8 (repeats kept)."""
    return rec.decode_messages(topic_messages(spark, root))


def dedupe_redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """One stored row per record identity; producer retries under new offsets stay."""
    return rec.dedupe_messages(topic_messages(spark, root))


def filter_topic_family(spark: SparkSession, root: str, family: str = FAMILY) -> DataFrame:
    """Stored rows of the family's topics, repeats kept."""
    return (topic_messages(spark, root).where(in_family("topic", family))
            .select("topic", "partition", "offset", "timestamp", "value"))


def topic_family_membership(spark: SparkSession, root: str, family: str = FAMILY) -> DataFrame:
    """Which catalogued topics a family subscription selects."""
    return read_table(spark, root, "topics").select(
        "topic", in_family("topic", family).alias("in_family"), "partitions")


def parse_access_logs(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid record with the nine typed access-log fields."""
    return rec.parse_records(topic_messages(spark, root))


def reject_malformed_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Records whose line the grammar rejects, with the reason, written as a quarantine table."""
    table = f"{out_dir or work_dir(spark, 'rejects')}/quarantine"
    rec.reject_records(topic_messages(spark, root)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def format_access_logs(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records rendered back to Common Log Format lines."""
    parsed = parse_access_logs(spark, root)
    return parsed.select("topic", "partition", "offset",
                         al.format_line(*[F.col(c) for c in al.FIELDS]).alias("value"))


def parse_combined_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Referrer and user agent of Combined Log Format lines (nulls otherwise)."""
    text = rec.line()
    msgs = topic_messages(spark, root).where(al.is_valid(text))
    referrer, agent = al.referrer_and_agent(text)
    return rec.distinct_records(msgs, referrer.alias("referrer"), agent.alias("agent"))


def parse_log_time(spark: SparkSession, root: str) -> DataFrame:
    """Logged time of each valid record as a UTC instant, and the delivery lag."""
    parsed = rec.valid_records(topic_messages(spark, root), fields=("time_text",))
    return rec.with_log_time(parsed).select(
        "topic", "partition", "offset", "time_text", "event_time", "lag_seconds")


def collapse_producer_retries(spark: SparkSession, root: str, gap_seconds: float = 2.0) -> DataFrame:
    """Collapse records written again by a retrying producer under new offsets.

    Within one (topic, partition, key, value), records ordered by time form one group
    while each follows the previous by at most ``gap_seconds``.  One row per group: the
    record with the smallest offset and the number of copies.
    """
    # Digests stand for key and value, so no line travels as text; a null has a null digest.
    recs = rec.distinct_records(topic_messages(spark, root), "timestamp", F.sha2("key", 256).alias("key"),
                                F.sha2("value", 256).alias("value"))
    runs = gap_groups(recs, ["topic", "partition", "key", "value"], "timestamp", gap_seconds,
                      sums={"n_copies": F.lit(1)}, least={"first": F.struct("offset", "timestamp")})
    return runs.select("topic", "partition", "first.offset", "first.timestamp", "n_copies")


def offset_gaps_and_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: stored rows, distinct offsets, repeats and missing offsets."""
    msgs = topic_messages(spark, root).select("topic", "partition", "offset")
    # Rows per offset first (a partial aggregate keyed by record identity), then a
    # second aggregate per partition over the much smaller per-offset table.
    per_offset = msgs.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
            .select("topic", "partition", "n_rows", "n_records",
                    (F.col("n_rows") - F.col("n_records")).alias("n_repeats"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return.
# ---------------------------------------------------------------------------

DECODE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", {q.utf8_sql('key')} AS key, {q.utf8_sql('value')} AS value
FROM topic_messages"""

DEDUPE_REDELIVERED_MESSAGES_SQL = f"SELECT * FROM ({q.RECORDS})"

FILTER_TOPIC_FAMILY_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", value FROM topic_messages WHERE {q.family_sql('topic', FAMILY)}"""

TOPIC_FAMILY_MEMBERSHIP_SQL = f"""
SELECT topic, {q.family_sql('topic', FAMILY)} AS in_family, partitions FROM topics"""

PARSE_ACCESS_LOGS_SQL = f"""
SELECT topic, "partition", "offset", ip, identd, auth_user, time_text, method, endpoint, protocol, status, content_size
FROM ({q.parsed_records_sql()})"""

REJECT_MALFORMED_LINES_SQL = f"""
SELECT topic, "partition", "offset", line AS value, {q.reason_sql('line')} AS reason
FROM (SELECT topic, "partition", "offset", {q.utf8_sql('value')} AS line FROM ({q.RECORDS}))
WHERE NOT {q.valid_sql('line')}"""

FORMAT_ACCESS_LOGS_SQL = f"""
SELECT topic, "partition", "offset",
       ip || ' ' || identd || ' ' || auth_user || ' [' || time_text || '] "' || method || ' ' || endpoint || ' '
       || protocol || '" ' || status || ' ' || content_size AS value
FROM ({q.parsed_records_sql()})"""

PARSE_COMBINED_SUFFIX_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN regexp_matches(rest, '{q.SUFFIX_RE}') THEN regexp_extract(rest, '{q.SUFFIX_RE}', 1) END AS referrer,
       CASE WHEN regexp_matches(rest, '{q.SUFFIX_RE}') THEN regexp_extract(rest, '{q.SUFFIX_RE}', 2) END AS agent
FROM (SELECT topic, "partition", "offset",
             substr(line, length(regexp_extract(line, '{q.LINE_RE}', 0)) + 1) AS rest
      FROM ({q.parsed_records_sql()}))"""

PARSE_LOG_TIME_SQL = f"""
SELECT topic, "partition", "offset", time_text, event_time,
       CAST(floor((epoch_us("timestamp") - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT *, {q.log_time_sql('time_text')} AS event_time FROM ({q.parsed_records_sql()}))"""

COLLAPSE_PRODUCER_RETRIES_SQL = f"""
WITH r AS ({q.RECORDS}),
o AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition", key, value ORDER BY "timestamp", "offset") AS prev FROM r),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 2000000 THEN 1 ELSE 0 END)
          OVER (PARTITION BY topic, "partition", key, value ORDER BY "timestamp", "offset" ROWS UNBOUNDED PRECEDING) AS grp FROM o)
SELECT topic, "partition", min("offset") AS "offset", arg_min("timestamp", "offset") AS "timestamp", count(*) AS n_copies
FROM g GROUP BY topic, "partition", key, value, grp"""

OFFSET_GAPS_AND_REPEATS_SQL = """
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_records,
       count(*) - count(DISTINCT "offset") AS n_repeats, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing
FROM topic_messages GROUP BY 1, 2"""
