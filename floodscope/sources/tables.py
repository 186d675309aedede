"""Stored tables: one Parquet file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables this library reads, with the columns jobs rely on.
TABLE_NAMES = ("topics", "topic_messages", "log_files", "log_lines", "ingest_ledger",
               "consumer_commits", "client_labels", "ip_reputation", "request_timings", "events")

TOPIC_MESSAGES_SCHEMA = ("key binary, value binary, topic string, partition int, "
                         "offset bigint, timestamp timestamp, timestampType int")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``; projection and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message records in the source schema of Spark's Kafka reader."""
    return read_table(spark, root, "topic_messages")


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an output folder that may not exist yet; only a missing folder counts as empty.

    Any other failure to read is raised: taking it for an empty table would make the next
    write replace or repeat what is stored.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
