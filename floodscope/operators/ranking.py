"""Top-k per group with ties kept, without sending a whole group to one task.

rank = 1 + number of rows of the group with a strictly larger value.  Rows are first
ranked inside (group, bucket) slices, where the bucket is a hash of the row key; a row
whose global rank is at most k has at most k - 1 larger rows in its own slice, so it
survives the local cut.  Only the survivors, at most about k rows per slice plus ties,
are ranked again over the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: list[str], key: list[str], value: str, k: int,
                    buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` (descending) within ``group`` is at most ``k``."""
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets))
    local = Window.partitionBy(*group, "__bucket").orderBy(F.col(value).desc())
    survivors = (df.withColumn("__bucket", bucket)
                 .withColumn("__local_rank", F.rank().over(local))
                 .where(F.col("__local_rank") <= F.lit(k))
                 .drop("__bucket", "__local_rank"))
    whole = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (survivors.withColumn(rank_col, F.rank().over(whole))
            .where(F.col(rank_col) <= F.lit(k)))
