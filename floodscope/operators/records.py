"""Message records: identity, decoding, parsing and rejection.

A record is identified by (topic, partition, offset); stored rows sharing it are
repeated deliveries of the same record.  Jobs compute the few columns they need from
each row first and only then drop repeats, so the shuffle that removes repeats carries
narrow rows instead of whole log lines.  The shuffle key is the record identity, which
spreads evenly however skewed clients or topics are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodscope.functions import access_log as al
from floodscope.functions.text import utf8
from floodscope.functions.times import parse_log_time, seconds_between

IDENTITY = ["topic", "partition", "offset"]
# Cutting a whole line into its fields pays when more than this many are wanted.
SPLIT_ABOVE = 4


def line(df: DataFrame | None = None) -> Column:
    """The log line of a message record: its value decoded as UTF-8 with replacement."""
    return utf8("value")


def distinct_records(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """One row per record identity, with the given (possibly derived) columns.

    Stored rows sharing an identity are identical copies, so every column derived from
    them is equal too and a plain ``distinct`` over identity plus derived columns keeps
    exactly one row per record.  It plans as a hash aggregate with a map-side partial
    step, unlike ``dropDuplicates`` on a subset, whose ``first()`` buffers force a
    sort-based aggregate.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return messages.select(*IDENTITY, *cols).distinct()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every stored row with key and value decoded to strings (repeats kept)."""
    return messages.select("topic", "partition", "offset", "timestamp",
                           utf8("key").alias("key"), utf8("value").alias("value"))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Remove repeated deliveries: one stored row per record identity."""
    return messages.dropDuplicates(IDENTITY)


def valid_records(messages: DataFrame, fields: tuple[str, ...] = ("ip",),
                  extra: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Distinct records whose line is valid, with the requested typed fields.

    Invalid rows are dropped before the de-duplicating shuffle.
    """
    text = line()
    valid = messages.where(al.is_valid(text))
    if len(fields) > SPLIT_ABOVE:
        parts = valid.select(*IDENTITY, *extra, al.split_fields(text).alias("parts"))
        return parts.select(*IDENTITY, *extra, *al.typed_parts("parts", fields)).distinct()
    return valid.select(*IDENTITY, *extra, *al.typed_fields(text, fields)).distinct()


def parse_records(messages: DataFrame) -> DataFrame:
    """One row per valid record with the nine typed access-log fields."""
    return valid_records(messages, fields=al.FIELDS, extra=())


def reject_records(messages: DataFrame) -> DataFrame:
    """One row per record whose line is rejected, with the decoded line and the reason."""
    text = line()
    return (messages.select(*IDENTITY, text.alias("value"))
            .select(*IDENTITY, "value", al.reject_reason("value").alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def with_log_time(parsed: DataFrame, timestamp: str = "timestamp") -> DataFrame:
    """Add event_time (logged time in UTC) and lag_seconds (arrival minus logged time)."""
    return (parsed.withColumn("event_time", parse_log_time("time_text"))
            .withColumn("lag_seconds", seconds_between(timestamp, "event_time")))
