"""Watch whether log files are shipped in time, since attacks logged in the others go unseen.

Files and ledger entries may arrive in any order and at any age, so a watermark would lose some.
Instead, both streams only store what they bring, under the day of the file's modification or of
the shipment.  A regular check then reports the files whose time has run out.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floodscope.functions.topics import is_readable, topic_of_path
from floodscope.session import checkpointed
from floodscope.sources.tables import read_stored
from floodscope.streaming.sources import by_batch_id

FILES_SCHEMA = "path string, modified_at timestamp, batch_id bigint, day date"
SENT_SCHEMA = "path string, sent_at timestamp, batch_id bigint, day date"
OVERDUE_SCHEMA = "path string, topic string, modified_at timestamp, deadline timestamp, batch_id bigint, day date"


def _by_day(rows: DataFrame, at: str, path: str, batch_id: int) -> None:
    by_batch_id(rows, batch_id).withColumn("day", F.to_date(at)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)


def _start(rows: DataFrame, at: str, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return rows.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "20 seconds"})) \
        .foreachBatch(lambda batch, batch_id: _by_day(batch, at, path, batch_id)).start()


def start_file_record(files: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Remember the readable files of a stream with path and modified_at."""
    rows = files.where(is_readable("path")).select("path", "modified_at")
    return _start(rows, "modified_at", f"{out_dir}/files", checkpoint, trigger)


def start_ledger_record(ledger: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Remember the successful shipments of a stream with path, sent_at and status."""
    rows = ledger.where("status = 'sent'").select("path", "sent_at")
    return _start(rows, "sent_at", f"{out_dir}/sent", checkpoint, trigger)


def overdue_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """(path, topic, modified_at, deadline) of all files reported so far."""
    return read_stored(spark, f"{out_dir}/overdue", OVERDUE_SCHEMA).drop("batch_id", "day")


def report_overdue(spark: SparkSession, out_dir: str, limit_minutes: float = 5, since=None, until=None) -> DataFrame:
    """Report the files that no shipment reached within the limit, each path once across all calls.

    A check looks at files modified from day ``since`` on whose deadline is before the timestamp
    ``until``; leave some time for the ledger to arrive.  Only the stored days from ``since`` on are
    read.  Without these two, all files count, as at the end of the input.  Returns all reports.
    """
    stored = {name: read_stored(spark, f"{out_dir}/{name}", schema) for name, schema in
              (("files", FILES_SCHEMA), ("sent", SENT_SCHEMA), ("overdue", OVERDUE_SCHEMA))}
    if since is not None:
        stored = {name: table.where(F.col("day") >= F.lit(since)) for name, table in stored.items()}
    files = stored["files"].groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    files = files.withColumn("deadline", F.col("modified_at") + F.make_dt_interval(secs=F.lit(limit_minutes * 60)))
    if until is not None:
        files = files.where(F.col("deadline") < F.lit(until))
    sent = stored["sent"].select(F.col("path").alias("sent_path"), "sent_at")
    in_time = (F.col("path") == F.col("sent_path")) & F.col("sent_at").between(F.col("modified_at"), F.col("deadline"))
    late = files.join(sent, in_time, "left_anti").join(stored["overdue"].select("path"), "path", "left_anti")
    late = checkpointed(late.select("path", topic_of_path("path").alias("topic"), "modified_at", "deadline"))
    if not late.isEmpty():
        _by_day(late, "modified_at", f"{out_dir}/overdue", time.time_ns() // 1000)
    return overdue_files(spark, out_dir)
