"""Arrival-batch jobs against their reference SQL, on the small and the odd tables."""

import pytest

from floodscope.plans import batches as b
from tests.conftest import compare_with_sql, sf_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (b.batch_volume, b.BATCH_VOLUME_SQL, ["batch_start", "n_records"]),
    (b.gate_on_volume, b.GATE_ON_VOLUME_SQL, ["batch_start", "topic", "partition", "offset", "value"]),
    (b.hits_per_ip, b.HITS_PER_IP_SQL, ["batch_start", "ip", "hits"]),
    (b.flag_heavy_hitters, b.FLAG_HEAVY_HITTERS_SQL, ["batch_start", "ip"]),
    (b.count_flagged_ips, b.COUNT_FLAGGED_IPS_SQL, ["batch_start", "n_flagged"]),
    (b.distinct_clients_per_batch, b.DISTINCT_CLIENTS_PER_BATCH_SQL, ["batch_start", "n_clients"]),
    (b.status_mix_per_batch, b.STATUS_MIX_PER_BATCH_SQL,
     ["batch_start", "n_2xx", "n_3xx", "n_4xx", "n_5xx", "n_other"]),
    (b.reject_reasons_per_batch, b.REJECT_REASONS_PER_BATCH_SQL,
     ["batch_start", "reason", "n_rejects", "n_records"]),
    (b.attack_share_per_batch, b.ATTACK_SHARE_PER_BATCH_SQL,
     ["batch_start", "n_records", "n_valid", "n_flagged", "flagged_hits", "flagged_share"]),
    (b.subnet_floods, b.SUBNET_FLOODS_SQL, ["batch_start", "subnet", "hits", "n_clients"]),
    (b.flood_alerts, b.FLOOD_ALERTS_SQL, ["batch_start", "ip", "hits"]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, cols, folder):
    compare_with_sql(spark, job, sql, sf_dir(folder), cols)


def test_alert_folders_one_file_each_and_replay_safe(spark, scratch):
    import os

    from floodscope.sinks.alerts import read_alert_dirs, write_alert_dirs

    root = sf_dir("sf0.1")
    alerts = b.flood_alerts(spark, root, min_records=300, max_hits=20)
    write_alert_dirs(alerts, scratch, b.INTERVAL)
    write_alert_dirs(alerts, scratch, b.INTERVAL)
    folders = [d for d in os.listdir(scratch) if d.startswith("dir_name=")]
    batches_alerting = alerts.select("batch_start").distinct().count()
    assert len(folders) == batches_alerting > 0
    for d in folders:
        data = [f for f in os.listdir(os.path.join(scratch, d)) if not f.startswith((".", "_"))]
        assert len(data) == 1
    got = read_alert_dirs(spark, scratch)
    assert got.count() == alerts.count()


def test_alert_folders_empty_when_nothing_alerts(spark, scratch):
    df = b.write_alert_directories(spark, sf_dir("sf0.01"), out_dir=scratch)
    assert df.count() == 0


# Lower thresholds make sf0.1 batches pass, so these reports have rows to compare.
def test_attack_share_with_low_thresholds(spark):
    got = compare_with_sql(spark, b.attack_share_per_batch, b.attack_share_sql(300, 20), sf_dir("sf0.1"),
                           min_records=300, max_hits=20)
    assert any(r[3] > 0 for r in got)


def test_subnet_floods_with_low_thresholds(spark):
    got = compare_with_sql(spark, b.subnet_floods, b.subnet_floods_sql(300, 40), sf_dir("sf0.1"),
                           min_records=300, max_subnet_hits=40)
    assert got


def test_endpoint_floods_with_low_thresholds(spark):
    got = compare_with_sql(spark, b.endpoint_flood_per_batch, b.endpoint_flood_sql(300, 20), sf_dir("sf0.1"),
                           min_records=300, max_endpoint_hits=20)
    assert got
