"""Client sessions on a stream: emitted once, when no further request can join them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floodscope.functions import access_log as al
from floodscope.functions.text import utf8
from floodscope.operators.records import IDENTITY
from floodscope.streaming.jobs import write_batch

SESSIONS_SCHEMA = "ip string, session_start timestamp, session_end timestamp, n_requests bigint"


def start_client_sessions(messages: DataFrame, out_dir: str, checkpoint: str, gap_minutes: float = 30,
                          watermark: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Split each client's requests at idle gaps and append closed sessions to ``<out>/sessions``.

    A session closes once the latest record time seen is ``watermark`` past the moment until
    which it could go on.  Until then it lives in the state store, one row per open session,
    and repeated deliveries are recognised; records that come later than that are dropped.
    """
    text = utf8("value")
    gap = f"{round(gap_minutes * 60_000_000)} microseconds"  # requests exactly this far apart still share a session
    requests = (messages.where(al.is_valid(text)).select(*IDENTITY, "timestamp", al.field(text, "ip").alias("ip"))
                .withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(IDENTITY))
    sessions = requests.groupBy("ip", F.session_window("timestamp", gap).alias("w")) \
        .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count("*").alias("n_requests")) \
        .select("ip", "session_start", "session_end", "n_requests")
    return (sessions.writeStream.queryName("client-sessions").outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "20 seconds"}))
            .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out_dir}/sessions", batch_id)).start())
