"""Log-tree jobs against their reference SQL, and shipping reruns."""

import pytest
from floodscope.plans import windows as w
from tests.conftest import assert_same_rows, compare_with_sql, rows_of_spark, sf_dir

FOLDERS = ["sf0.01", "odd"]


# Lower thresholds make windows of the sf0.1 tables pass the gate, so rows come out.
def test_event_windows_with_low_thresholds(spark):
    got = compare_with_sql(spark, w.detect_floods_event_windows, w.event_windows_sql(3600, 300, 20),
                           sf_dir("sf0.1"), min_records=300, max_hits=20)
    assert got


def test_sliding_windows_with_low_thresholds(spark):
    got = compare_with_sql(spark, w.detect_floods_sliding_windows, w.sliding_windows_sql(60, 20, 60, 8),
                           sf_dir("sf0.1"), min_records=60, max_hits=8)
    assert got


def test_sliding_equals_tumbling_when_slide_is_size(spark):
    root = sf_dir("sf0.1")
    slid = w.detect_floods_sliding_windows(spark, root, size_seconds=3600, slide_seconds=3600,
                                           min_records=300, max_hits=20).drop("window_end")
    tumbling = w.detect_floods_event_windows(spark, root, min_records=300, max_hits=20)
    assert_same_rows(rows_of_spark(slid), rows_of_spark(tumbling))


def test_log_tree_windows_with_low_thresholds(spark):
    got = compare_with_sql(spark, w.detect_floods_in_log_tree, w.log_tree_windows_sql(3600, 100, 10),
                           sf_dir("sf0.1"), min_records=100, max_hits=10)
    assert got
