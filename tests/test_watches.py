"""Sessions and shipping checks on streams, and labels as of a request."""

import datetime as dt

import pytest
from floodscope.streaming import shipping_watch


def test_files_are_reported_once_and_only_after_their_deadline(spark, scratch):
    at = dt.datetime(2024, 6, 1, 23, 58)

    def arrive(name, rows, schema, batch_id):
        column = schema.split(", ")[1].split()[0]
        shipping_watch._by_day(spark.createDataFrame(rows, schema), column, f"{scratch}/{name}", batch_id)

    def reported(until):
        return sorted(r.path for r in shipping_watch.report_overdue(spark, scratch, since=dt.date(2024, 6, 1), until=until).collect())

    arrive("sent", [("/logs/web-1/early", at + dt.timedelta(minutes=5))], "path string, sent_at timestamp", 0)
    files = [("/logs/web-1/early", at), ("/logs/web-1/late", at), ("/logs/web-1/never", at + dt.timedelta(minutes=9))]
    arrive("files", files, "path string, modified_at timestamp", 0)
    arrive("sent", [("/logs/web-1/late", at + dt.timedelta(minutes=6))], "path string, sent_at timestamp", 1)
    assert reported(at) == []
    assert reported(at + dt.timedelta(minutes=7)) == ["/logs/web-1/late"]
    assert reported(at + dt.timedelta(hours=1)) == reported(None) == ["/logs/web-1/late", "/logs/web-1/never"]
