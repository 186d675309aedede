"""Alert-derived reports, consumer positions, labels and stored copies."""

import os

import pytest
from pyspark.sql import functions as F

from floodscope.plans import alerts as a
from floodscope.plans import batches as b
from floodscope.plans import storage as st
from floodscope.sources.tables import topic_messages
from tests.conftest import assert_same_rows, compare_with_sql, duck, rows_of_duck, rows_of_spark, sf_dir

FOLDERS = ["sf0.01", "odd"]


# Lower thresholds make the sf0.1 batches alert, so the alert-derived reports have rows.
LOW = dict(min_records=300, max_hits=20)


def test_alerts_with_low_thresholds(spark):
    folder = sf_dir("sf0.1")
    got = compare_with_sql(spark, b.flood_alerts, b.flood_alerts_sql(**LOW), folder, **LOW)
    assert len(got) > 0


@pytest.mark.parametrize("job,sql", [
    (a.repeat_offenders, a.repeat_offenders_sql(**LOW)),
    (a.flood_episodes, a.flood_episodes_sql(**LOW)),
    (a.flagged_client_registry_upsert, a.flagged_client_registry_sql(**LOW)),
    (a.alert_precision_against_labels, a.alert_precision_sql(**LOW)),
], ids=["repeat_offenders", "flood_episodes", "registry", "precision"])
def test_alert_reports_with_low_thresholds(spark, job, sql):
    got = compare_with_sql(spark, job, sql, sf_dir("sf0.1"), **LOW)
    assert len(got) > 0


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_batch = {}
    for ip, batch in pairs:
        find(ip)
        by_batch.setdefault(batch, []).append(ip)
    for ips in by_batch.values():
        for other in ips[1:]:
            ra, rb = find(ips[0]), find(other)
            if ra != rb:
                parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    groups = {}
    for ip in parent:
        groups.setdefault(find(ip), []).append(ip)
    out = []
    for members in groups.values():
        gid = min(members, key=lambda s: s.encode())
        out += [(ip, gid, len(members)) for ip in members]
    return out


def test_botnet_groups_equal_brute_force_components(spark):
    folder = sf_dir("sf0.1")
    got = rows_of_spark(a.botnet_groups(spark, folder, max_hits=20, min_records=300))
    pairs = rows_of_duck(duck(folder), f"SELECT ip, batch_start FROM ({b.flood_alerts_sql(300, 20)})")
    assert len(got) > 0
    assert_same_rows(got, _components(pairs))


def test_archive_keeps_every_record_once_over_overlapping_runs(spark, scratch):
    root = sf_dir("odd")
    msgs = topic_messages(spark, root)
    archive = f"{scratch}/archive"
    # Two overlapping slices of arrival time, then a slice cut in the middle of a day.
    st.write_archive(spark, msgs.where(F.col("timestamp") < F.lit("2024-06-05 12:00:00")), archive)
    st.write_archive(spark, msgs.where(F.col("timestamp") >= F.lit("2024-06-03 06:00:00")), archive)
    st.write_archive(spark, msgs.where(F.col("timestamp").between("2024-06-04 08:00:00", "2024-06-04 09:00:00")),
                     archive)
    got = rows_of_spark(spark.read.parquet(archive).select("topic", "day", "partition", "offset", "timestamp",
                                                           "key", "value"))
    assert_same_rows(got, rows_of_duck(duck(root), st.ARCHIVE_MESSAGES_BY_DAY_SQL))


def test_merges_in_overlapping_slices_add_every_row_once(spark, scratch):
    root = sf_dir("odd")
    msgs = topic_messages(spark, root)
    cut = F.lit("2024-06-04 12:00:00")
    # Newest first, then everything, then a part again.
    for part in (msgs.where(F.col("timestamp") >= cut), msgs, msgs.where(F.col("timestamp") < cut), msgs.limit(0)):
        before = set(os.listdir(f"{scratch}/parsed")) if os.path.exists(f"{scratch}/parsed") else set()
        parsed = st.merge_parsed(spark, part, f"{scratch}/parsed")
        assert before - {"_SUCCESS", "._SUCCESS.crc"} <= set(os.listdir(f"{scratch}/parsed"))  # stored files stay
    assert_same_rows(rows_of_spark(parsed), rows_of_duck(duck(root), st.MERGE_PARSED_LOGS_INCREMENTAL_SQL))

    low = dict(min_records=20, max_hits=3)
    found = b.flood_alerts(spark, sf_dir("sf0.01"), **low)
    for part in (found.where(F.col("batch_start") >= cut), found, found.where(F.col("batch_start") < cut)):
        registry = a.merge_flagged(spark, part, f"{scratch}/registry")
    want = rows_of_duck(duck(sf_dir("sf0.01")), a.flagged_client_registry_sql(**low))
    assert want
    assert_same_rows(rows_of_spark(registry), want)
