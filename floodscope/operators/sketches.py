"""Bounded-memory summaries: heavy hitters of groups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, group: str, item: str, share: float, error: float) -> DataFrame:
    """Items holding more than ``share`` of their group's rows: (group, item, est_hits).

    Every item above ``share`` is reported, none below ``share - error``, and each
    estimate is within ``error`` times the group's size of the true count.  One aggregate
    keeps a frequent-items sketch per group, whose size depends on ``error`` alone: its
    estimates are off by at most 3.5 / (tracked items) of the group.
    """
    tracked = math.ceil(8 / error)
    most = math.ceil(1 / (share - error))  # no more items can hold such a share
    top = df.groupBy(group).agg(F.count("*").alias("n"), F.expr(f"approx_top_k({item}, {most}, {tracked})").alias("top"))
    found = top.select(group, "n", F.explode("top").alias("t"))
    return found.where(F.col("t.count") > F.lit(share - error / 2) * F.col("n")) \
        .select(group, F.col("t.item").alias(item), F.col("t.count").cast("double").alias("est_hits"))
