"""Compacted and incrementally maintained copies of the topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.functions.times import utc_day
from floodscope.operators import records as rec
from floodscope.plans import sql_fragments as q
from floodscope.session import checkpointed, work_dir
from floodscope.sinks.upsert import add_missing_rows
from floodscope.sources.tables import read_stored, topic_messages

ARCHIVE_SCHEMA = ("partition int, offset bigint, timestamp timestamp, key binary, value binary, "
                  "topic string, day date")


# Records that one task de-duplicates, so that its memory doesn't grow with the input.
RECORDS_PER_TASK = 500_000


def write_archive(spark: SparkSession, messages: DataFrame, archive: str) -> None:
    """De-duplicate records and write them partitioned by topic and UTC day.

    The (topic, day) partitions the input touches are rebuilt as the incoming records and
    what they already hold besides them, then replaced with dynamic partition
    overwrite; all other partitions stay as they are.  Rerunning on the same, a
    partial or an overlapping input therefore leaves every record exactly once.  What is
    kept is checkpointed before the overwrite because Spark cannot overwrite files it
    is still reading.  The ``rebalance`` hint clusters rows by (topic, day) so each
    partition gets few files, and lets adaptive execution split a (topic, day) that
    holds a large share of the records over several tasks instead of one.
    """
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), messages.count() // RECORDS_PER_TASK + 1)
    incoming = checkpointed(rec.dedupe_messages(messages.repartition(tasks, *rec.IDENTITY))
                            .select("partition", "offset", "timestamp", "key", "value", "topic",
                                    utc_day("timestamp").alias("day")))
    touched = incoming.select("topic", "day").distinct()
    stored = read_stored(spark, archive, ARCHIVE_SCHEMA).join(touched, ["topic", "day"], "left_semi")
    new = incoming.select(*[F.col(c).alias(f"new_{c}") for c in [*rec.IDENTITY, "day"]])
    same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in [*rec.IDENTITY, "day"]]
    kept = checkpointed(stored.join(new, same, "left_anti").select(*incoming.columns))
    (incoming.unionByName(kept).hint("rebalance", "topic", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "day").parquet(archive))


def archive_messages_by_day(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Compact the topic records into a de-duplicated archive by topic and day."""
    archive = f"{out_dir or work_dir(spark, 'archive')}/messages"
    write_archive(spark, topic_messages(spark, root), archive)
    return (spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
            .select("topic", "day", "partition", "offset", "timestamp", "key", "value"))


PARSED_SCHEMA = ("topic string, partition int, offset bigint, ip string, time_text string, "
                 "method string, endpoint string, status int, content_size bigint")


def merge_parsed(spark: SparkSession, messages: DataFrame, table: str) -> DataFrame:
    """Parse the messages and add the valid records that ``table`` lacks; return the table."""
    parsed = rec.valid_records(messages, fields=("ip", "time_text", "method", "endpoint", "status", "content_size"), extra=())
    return add_missing_rows(spark, parsed, table, rec.IDENTITY, "offset", PARSED_SCHEMA)


def merge_parsed_logs_incremental(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep a parsed access-record table up to date; repeated and late deliveries add nothing twice."""
    return merge_parsed(spark, topic_messages(spark, root), f"{out_dir or work_dir(spark, 'parsed-logs')}/parsed")


ARCHIVE_MESSAGES_BY_DAY_SQL = f"""
SELECT topic, {q.day_sql('"timestamp"')} AS day, "partition", "offset", "timestamp", key, value FROM ({q.RECORDS})"""

MERGE_PARSED_LOGS_INCREMENTAL_SQL = f"""
SELECT topic, "partition", "offset", ip, time_text, method, endpoint, status, content_size FROM ({q.parsed_records_sql()})"""
