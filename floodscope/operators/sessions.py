"""Gap-based grouping: sessions, flood episodes, runs of producer retries.

Rows of one key, ordered by time, form a group while each follows the previous one by
at most the gap.  Rows in one time bucket as long as the gap always share a group, so
they are first summed up to one row per key and bucket, with a map-side partial step.
Only these few rows, bounded by the time span divided by the gap, pass through a window
per key, however many rows a busy key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def gap_groups(df: DataFrame, keys: list[str], ts: str, gap_seconds: float, sums: dict[str, Column | str] | None = None,
               least: dict[str, Column | str] | None = None) -> DataFrame:
    """One row per group: the keys, group_start, group_end (its first and last time), and
    the named ``sums`` and ``least`` values over its rows.  Null keys are keys like others."""
    gap = round(gap_seconds * MICROS)
    sums, least = sums or {}, least or {}
    buckets = df.groupBy(*keys, F.floor(F.unix_micros(ts) / max(gap, 1)).alias("__bucket")).agg(
        F.min(ts).alias("group_start"), F.max(ts).alias("group_end"),
        *[F.sum(value).alias(name) for name, value in sums.items()], *[F.min(value).alias(name) for name, value in least.items()])
    in_order = Window.partitionBy(*keys).orderBy("__bucket")
    previous = F.unix_micros(F.lag("group_end").over(in_order))
    starts = F.coalesce(F.unix_micros("group_start") - previous > gap, F.lit(True))
    numbered = buckets.withColumn("__starts", starts.cast("int")).withColumn("__group", F.sum("__starts").over(in_order))
    return numbered.groupBy(*keys, "__group").agg(
        F.min("group_start").alias("group_start"), F.max("group_end").alias("group_end"),
        *[F.sum(name).alias(name) for name in sums], *[F.min(name).alias(name) for name in least]).drop("__group")
