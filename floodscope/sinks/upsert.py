"""Tables that gain the rows they lack: histories of labels, alerts and parsed records.

A merge only appends.  Stored files never change, so an interrupted merge loses nothing,
and running it again adds what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.session import checkpointed
from floodscope.sources.tables import read_stored


def add_missing_rows(spark: SparkSession, incoming: DataFrame, table: str, keys: list[str], within: str, schema: str) -> DataFrame:
    """Append the ``incoming`` rows whose ``keys`` the table lacks; return the table.

    Rows with equal keys are copies of each other.  ``within`` is a key column that rises
    as data arrives: only stored rows in the range of the incoming ones are searched.
    Merges into one table must not run at the same time.
    """
    rows = checkpointed(incoming.dropDuplicates(keys))
    first, last = rows.agg(F.min(within), F.max(within)).first()
    if first is not None:
        stored = read_stored(spark, table, schema).where(F.col(within).between(F.lit(first), F.lit(last)))
        rows.join(stored.select(*keys), keys, "left_anti").write.mode("append").parquet(table)
    return read_stored(spark, table, schema)
