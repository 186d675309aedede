"""The flood rule: gate busy batches on raw volume, count hits per client, flag.

``by`` names the columns that identify a batch: an arrival-time bucket on stored
tables, a window on logged time, or a micro-batch id inside ``foreachBatch``.  The same
functions therefore serve stored tables and streams.

Scale notes.  Counting is one hash aggregate keyed by (batch, ip) with a partial
aggregate before the shuffle, which absorbs clients that send a large share of all
requests.  The gate needs each batch's total volume; it is derived from the same
(batch, ip) aggregate rather than from a second pass over the records, and the shuffle
that produces that aggregate is reused by both branches of the plan.  The per-batch
table has one row per batch, bounded by the time span divided by the interval;
adaptive execution measures it at run time and broadcasts it when it is small,
otherwise it falls back to a sort-merge join whose skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodscope.functions import access_log as al


def batch_volume(records: DataFrame, by: list[str]) -> DataFrame:
    """Raw records per batch, valid or not: (by..., n_records)."""
    return records.groupBy(*by).agg(F.count(F.lit(1)).alias("n_records"))


def gate(records: DataFrame, by: list[str], min_records: int) -> DataFrame:
    """Keep the records of batches holding at least ``min_records`` records."""
    busy = batch_volume(records, by).where(F.col("n_records") >= F.lit(min_records))
    return records.join(busy.select(*by), on=by, how="left_semi")


def hits_per_ip(valid: DataFrame, by: list[str]) -> DataFrame:
    """Requests per client per batch over valid records: (by..., ip, hits)."""
    return valid.groupBy(*by, "ip").agg(F.count(F.lit(1)).alias("hits"))


def flag_heavy_hitters(hits: DataFrame, by: list[str], max_hits: int) -> DataFrame:
    """Clients with strictly more than ``max_hits`` hits in a batch, without counts."""
    return hits.where(F.col("hits") > F.lit(max_hits)).select(*by, "ip")


def flagged_count(alerts: DataFrame, by: list[str]) -> DataFrame:
    """Number of distinct flagged clients per alerting batch."""
    return alerts.groupBy(*by).agg(F.count_distinct("ip").alias("n_flagged"))


def client_and_validity(line: Column) -> list[Column]:
    """``ip`` (null for a rejected line) and ``valid`` for each record."""
    valid = al.is_valid(line)
    return [F.when(valid, al.field(line, "ip")).alias("ip"), valid.alias("valid")]


def batch_client_counts(records: DataFrame, by: list[str]) -> DataFrame:
    """One aggregate feeding both the gate and the flood rule.

    ``records`` has the batch columns, ``ip`` (null for rejected lines) and ``valid``.
    Output: (by..., ip, n_records, hits), with one row per batch holding the rejected
    lines under a null ip.
    """
    return records.groupBy(*by, "ip").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("valid")).alias("hits"),
    )


def batch_totals(counts: DataFrame, by: list[str]) -> DataFrame:
    """Per batch: n_records (all records), n_valid and n_invalid."""
    return counts.groupBy(*by).agg(
        F.sum("n_records").alias("n_records"),
        F.sum("hits").alias("n_valid"),
        F.sum(F.col("n_records") - F.col("hits")).alias("n_invalid"),
    )


def detect(records: DataFrame, by: list[str], min_records: int, max_hits: int) -> DataFrame:
    """Flagged clients of batches that pass the volume gate: (by..., ip, hits).

    Rejected lines count toward the gate but never as hits.  Batches carry nothing
    over: each is judged only on its own records.
    """
    return flag_counts(batch_client_counts(records, by), by, min_records, max_hits)


def flag_counts(counts: DataFrame, by: list[str], min_records: int, max_hits: int) -> DataFrame:
    """The flood rule on the counts of ``batch_client_counts``."""
    passing = (batch_totals(counts, by)
               .where(F.col("n_records") >= F.lit(min_records))
               .select(*by))
    # Both conditions are written on aggregate results so that neither is pushed below
    # the aggregate and neither aggregate column is pruned: the two branches then share
    # one scan and one shuffle (a reused exchange).  hits > 0 implies a valid line and
    # so a non-null client; n_records >= hits always holds.
    flagged = counts.where((F.col("hits") > F.lit(max_hits)) & (F.col("hits") > 0)
                           & (F.col("n_records") >= F.col("hits")))
    return flagged.join(passing, on=by, how="left_semi").select(*by, "ip", "hits")


def invalid_in_passing_batches(records: DataFrame, by: list[str], min_records: int) -> DataFrame:
    """Batches that pass the gate yet hold rejected lines: (by..., n_invalid)."""
    totals = batch_totals(batch_client_counts(records, by), by)
    return (totals.where((F.col("n_records") >= F.lit(min_records)) & (F.col("n_invalid") > 0))
            .select(*by, "n_invalid"))


def quarantine(records: DataFrame, by: list[str], min_records: int) -> DataFrame:
    """Rejected lines of batches that pass the gate, as (by..., value, reason).

    ``records`` needs the batch columns and the decoded ``line``.
    """
    busy = (batch_volume(records, by)
            .where(F.col("n_records") >= F.lit(min_records)).select(*by))
    rejected = (records.select(*by, F.col("line").alias("value"),
                               al.reject_reason("line").alias("reason"))
                .where(F.col("reason").isNotNull()))
    return rejected.join(busy, on=by, how="left_semi")
