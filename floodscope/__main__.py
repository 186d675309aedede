"""Run one job from the command line and write its result as Parquet.

    python -m floodscope batches.detect_floods_per_batch --root /data/tables \\
        --out /data/reports/floods --param min_records=1500 --param max_hits=50

The job is ``floodscope.plans.<module>.<function>``; ``--param`` values are parsed as
int, float or text.  The session comes from ``spark-submit`` or is built locally.

These jobs run until they are stopped, and resume from ``<out>/_checkpoint``:

    python -m floodscope ship --root /logs --out /data/topics
    python -m floodscope watch --root /data/topics --out /data/floods --param family=web
    python -m floodscope detect --root /data/topics/records --out /data/live --param family=web

With ``--brokers host:9092`` they use Kafka: ship sends there, watch and detect read from there
and need no ``--root``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from floodscope.session import build_session
from floodscope.streaming import jobs
from floodscope.streaming.sources import kafka_messages, parquet_messages, stored_messages


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def ship(spark: SparkSession, root: str, out: str, **params) -> StreamingQuery:
    """Turn log files into topic records as they appear."""
    return jobs.start_tree_to_topics(spark, root, out, f"{out}/_checkpoint", **params)


def detect(spark: SparkSession, root: str | None, out: str, family: str = "web", brokers: str | None = None, **params) -> StreamingQuery:
    """Report the clients that flood the topics of a family."""
    messages = kafka_messages(spark, brokers, family) if brokers else parquet_messages(spark, root)
    return jobs.start_live_detector(messages, family, out, f"{out}/_checkpoint", **params)


def watch(spark: SparkSession, root: str | None, out: str, family: str = "web", brokers: str | None = None, **params) -> StreamingQuery:
    """Report the clients that flood the shipped topics, in batches of the records' own time."""
    messages = kafka_messages(spark, brokers, family) if brokers else stored_messages(spark, root)
    return jobs.start_record_time_detector(messages, family, out, f"{out}/_checkpoint", **params)


SERVICES = {"ship": ship, "detect": detect, "watch": watch}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="floodscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function below floodscope.plans, e.g. traffic.top_clients_per_day; ship, watch or detect")
    parser.add_argument("--root", help="folder holding the input tables, log files or topic records")
    parser.add_argument("--brokers", help="Kafka brokers that ship sends to, and watch and detect read from")
    parser.add_argument("--out", required=True, help="folder for the result (Parquet, overwritten)")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)
    if args.brokers and args.job not in SERVICES:
        parser.error("only ship, watch and detect use --brokers")
    if not args.root and not (args.brokers and args.job != "ship"):
        parser.error("--root is required")

    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}
    spark = build_session(args.master)
    if args.job in SERVICES:
        if args.brokers:
            params["brokers"] = args.brokers
        SERVICES[args.job](spark, args.root, args.out, **params).awaitTermination()
        return
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"floodscope.plans.{module_name}"), func_name)
    result = job(spark, args.root, **params)
    result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
