"""Message-level jobs against their reference SQL."""

import pytest

from floodscope.plans import messages as m
from floodscope.plans import storage
from floodscope.sources.tables import topic_messages
from tests.conftest import compare_with_sql, sf_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (m.decode_messages, m.DECODE_MESSAGES_SQL, ["topic", "partition", "offset", "timestamp", "key", "value"]),
    (m.dedupe_redelivered_messages, m.DEDUPE_REDELIVERED_MESSAGES_SQL,
     ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]),
    (m.filter_topic_family, m.FILTER_TOPIC_FAMILY_SQL, ["topic", "partition", "offset", "timestamp", "value"]),
    (m.topic_family_membership, m.TOPIC_FAMILY_MEMBERSHIP_SQL, ["topic", "in_family", "partitions"]),
    (m.parse_access_logs, m.PARSE_ACCESS_LOGS_SQL,
     ["topic", "partition", "offset", "ip", "identd", "auth_user", "time_text", "method", "endpoint",
      "protocol", "status", "content_size"]),
    (m.reject_malformed_lines, m.REJECT_MALFORMED_LINES_SQL, ["topic", "partition", "offset", "value", "reason"]),
    (m.format_access_logs, m.FORMAT_ACCESS_LOGS_SQL, ["topic", "partition", "offset", "value"]),
    (m.parse_combined_suffix, m.PARSE_COMBINED_SUFFIX_SQL, ["topic", "partition", "offset", "referrer", "agent"]),
    (m.parse_log_time, m.PARSE_LOG_TIME_SQL,
     ["topic", "partition", "offset", "time_text", "event_time", "lag_seconds"]),
    (m.collapse_producer_retries, m.COLLAPSE_PRODUCER_RETRIES_SQL,
     ["topic", "partition", "offset", "timestamp", "n_copies"]),
    (m.offset_gaps_and_repeats, m.OFFSET_GAPS_AND_REPEATS_SQL,
     ["topic", "partition", "n_rows", "n_records", "n_repeats", "min_offset", "max_offset", "n_missing"]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, cols, folder):
    compare_with_sql(spark, job, sql, sf_dir(folder), cols)


def test_archive_takes_more_tasks_for_more_records(spark, scratch, monkeypatch):
    tasks, dedupe = [], storage.rec.dedupe_messages
    monkeypatch.setattr(storage, "RECORDS_PER_TASK", 50)
    monkeypatch.setattr(storage.rec, "dedupe_messages", lambda m: tasks.append(m.rdd.getNumPartitions()) or dedupe(m))
    messages = topic_messages(spark, sf_dir("sf0.001"))
    storage.write_archive(spark, messages, f"{scratch}/archive")
    storage.write_archive(spark, messages.limit(100), f"{scratch}/archive")
    assert tasks[0] > 20
    assert spark.read.parquet(f"{scratch}/archive").count() == messages.select("topic", "partition", "offset").distinct().count()
