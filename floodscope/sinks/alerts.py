"""Alert folders: one folder per alerting batch, one text file of clients in each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.functions.times import bucket_number

# Folder-name stamp of a batch, as year.month.day.hour.minute.second in UTC.
STAMP_FORMAT = "yyyy.MM.dd.HH.mm.ss"


def utc_stamp(ts: Column | str) -> Column:
    """A timestamp as year.month.day.hour.minute.second of its UTC wall-clock time."""
    t = F.col(ts) if isinstance(ts, str) else ts
    # date_format follows the session zone, so format the UTC wall-clock time instead.
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), t.cast("timestamp_ntz"))
    return F.date_format(utc_wall, STAMP_FORMAT)


def alert_dir_name(batch_start: Column | str, interval_seconds: int) -> Column:
    """``<stamp>-<batch number>``: the batch's UTC start and its epoch interval index."""
    ts = F.col(batch_start) if isinstance(batch_start, str) else batch_start
    return F.concat(utc_stamp(ts), F.lit("-"), bucket_number(ts, interval_seconds).cast("string"))


def write_alert_dirs(alerts: DataFrame, out_root: str, interval_seconds: int) -> None:
    """Write each alerting batch's clients, one per line, into its own folder.

    Rows of one batch are hashed to one task, so each folder holds exactly one data
    file.  Dynamic partition overwrite replaces the folders of the batches written and
    leaves all others alone, so replaying a batch never adds a second folder.  Batches
    without alerts have no rows and therefore no folder.
    """
    (alerts.select("ip", alert_dir_name("batch_start", interval_seconds).alias("dir_name"))
     .repartition("dir_name")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("dir_name")
     .text(out_root))


def read_alert_dirs(spark: SparkSession, out_root: str) -> DataFrame:
    """The written alert lines as (dir_name, ip)."""
    written = spark.read.text(out_root)
    if "dir_name" not in written.columns:
        # No batch alerted, so no folder was written.
        return spark.createDataFrame([], "dir_name string, ip string")
    return written.select(F.col("dir_name").cast("string"), F.col("value").alias("ip"))
