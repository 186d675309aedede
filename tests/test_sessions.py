"""Gap grouping over time buckets equals a plain per-key scan."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from floodscope.operators.sessions import gap_groups
from tests.conftest import assert_same_rows, rows_of_spark


def _brute(rows, gap):
    groups = []
    for key in {k for k, _ in rows}:
        previous = None
        for t in sorted(t for k, t in rows if k == key):
            if previous is None or (t - previous).total_seconds() > gap:
                groups.append([key, t, t, 0])
            groups[-1][2:] = [t, groups[-1][3] + 1]
            previous = t
    return [tuple(g) for g in groups]


@pytest.mark.parametrize("gap", [0, 0.5, 3, 10, 60])
def test_gap_groups_match_brute_force(spark, gap):
    rng = random.Random(gap)
    base = dt.datetime(2024, 6, 1)
    rows = []
    for key in ["hot", "a", "b", None]:
        t = 0.0
        for _ in range(400 if key == "hot" else 40):
            t += rng.choice([0.0, 0.5, 3.0, 10.0, 10.000001, 25.0, 90.0])
            rows.append((key, base + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = gap_groups(df, ["k"], "ts", gap, sums={"n": F.lit(1)}, least={"again": "ts"})
    assert got.where("again != group_start").isEmpty()
    assert_same_rows(rows_of_spark(got.drop("again")), _brute(rows, gap))
