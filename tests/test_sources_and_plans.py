"""Real log trees read in several splits, and plan shapes that matter at scale.

The log lines written here are made up for the test.
"""

import gzip
import os

from floodscope.plans import batches, messages
from tests.conftest import sf_dir


def _write(path, lines, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(f"{x}\n" for x in lines).encode()
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if gz else data)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_plan_is_jvm_only_with_pushdown_and_partial_aggregates(spark):
    plan = _plan(batches.flood_alerts(spark, sf_dir("sf0.01")))
    assert "Python" not in plan
    assert "StringStartsWith(topic,web-)" in plan
    assert "partial_count" in plan
    assert "SortAggregate" not in plan


def test_parse_reads_only_needed_columns(spark):
    plan = _plan(messages.parse_access_logs(spark, sf_dir("sf0.01")))
    assert "Python" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "key" not in scan.split("ReadSchema:")[1] and "timestampType" not in scan.split("ReadSchema:")[1]
