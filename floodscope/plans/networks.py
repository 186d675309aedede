"""Networks that send too much, at whatever prefix length the traffic comes together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.functions.addresses import address_bits, bound, ipv4_text
from floodscope.operators.windows import tumbling_start
from floodscope.plans.windows import FAMILY, MIN_RECORDS, timed_family_records
from floodscope.session import checkpointed

WINDOW = 300
SHARE = 0.05
# Shortest prefix and the distance between the lengths that are looked at first.
IPV4, IPV6 = (8, 8), (32, 16)


def network_text(prefix: Column | str) -> Column:
    """The first address of a network and its length, from the prefix as a text of bits."""
    bits = F.col(prefix) if isinstance(prefix, str) else prefix
    # Prefixes of IPv6 addresses carry a mark in front, because their length cannot tell.
    v6, own = bits.startswith("v"), F.ltrim(bits, F.lit("v"))
    groups = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda g: F.lpad(F.lower(F.conv(
        F.substr(F.rpad(own, 128, "0"), g * 16 + 1, F.lit(16)), 2, 16)), 4, "0"))
    first = F.when(v6, F.array_join(groups, ":")).otherwise(ipv4_text(F.conv(F.rpad(own, 32, "0"), 2, 10).cast("bigint")))
    return F.concat(first, F.lit("/"), F.length(own).cast("string"))


def _totals(hits: DataFrame, length: Column) -> DataFrame:
    """(window_start, prefix, total_hits) of the networks above their window's ``limit``, at the given lengths."""
    prefixes = hits.select("window_start", "limit", "n_lines", "hits", F.explode(length).alias("length"), "bits") \
        .withColumn("prefix", F.left("bits", F.col("length")))
    return prefixes.groupBy("window_start", "limit", "n_lines", "prefix").agg(F.sum("hits").alias("total_hits")) \
        .where("total_hits > limit")


def heavy_networks(counts: DataFrame, share: float = SHARE) -> DataFrame:
    """(window_start, network, own_hits, total_hits, n_lines) of the hierarchical heavy hitters.

    ``counts`` has window_start, ip and hits; clients that are no address count in n_lines only.
    A network's own hits are those that no reported narrower network explains, and it is
    reported if they exceed ``share`` of the window's lines.

    Only networks whose total exceeds that share can be reported: at each length fewer than
    1 / share in a window.  Addresses are first summed up at a few lengths, and only those in a
    network that is heavy there are looked at in more detail.  What remains of a window is a
    short list, which is settled from the longest prefix to the shortest.
    """
    lines = counts.groupBy("window_start").agg(F.sum("hits").alias("n_lines"))
    marked = bound(address_bits("ip"), lambda bits: F.when(F.length(bits) == 128, F.concat(F.lit("v"), bits)).otherwise(bits))
    hits = counts.withColumn("bits", marked).where("bits is not null").groupBy("window_start", "bits").agg(F.sum("hits").alias("hits"))
    hits = checkpointed(hits.join(lines, "window_start").withColumn("limit", F.col("n_lines") * F.lit(share)))
    v6 = F.col("bits").startswith("v")

    def lengths(first: Column | int, last: Column | int, step: int) -> Column:
        return F.sequence(F.lit(first), F.lit(last), F.lit(step))

    # A mark in front makes prefixes of IPv6 addresses longer by one.
    coarse = _totals(hits, F.when(v6, lengths(IPV6[0] + 1, 129, IPV6[1])).otherwise(lengths(IPV4[0], 32, IPV4[1])))
    known = coarse.select("window_start", F.col("prefix").alias("known"), F.length("prefix").alias("length"))
    tried = hits.withColumn("length", F.explode(F.when(v6, lengths(IPV6[0] + 1, 129, IPV6[1])).otherwise(lengths(IPV4[0], 32, IPV4[1])))) \
        .withColumn("known", F.left("bits", F.col("length")))
    deepest = tried.join(known, ["window_start", "known", "length"], "left_semi") \
        .groupBy("window_start", "bits", "hits", "n_lines", "limit").agg(F.max("length").alias("deepest"))
    fine = _totals(deepest, F.when(v6, lengths(IPV6[0] + 1, F.least(F.col("deepest") + IPV6[1] - 1, F.lit(129)), 1))
                   .otherwise(lengths(IPV4[0], F.least(F.col("deepest") + IPV4[1] - 1, F.lit(32)), 1)))

    entry = F.struct((-F.length("prefix")).alias("order"), "prefix", "total_hits")
    listed = fine.groupBy("window_start", "n_lines", "limit").agg(F.array_sort(F.collect_list(entry)).alias("networks"))
    none = F.array().cast("array<struct<prefix:string,own_hits:bigint,total_hits:bigint>>")

    def settle(done: Column, network: Column) -> Column:
        inside = F.filter(done, lambda d: d["prefix"].startswith(network["prefix"]))
        own = network["total_hits"] - F.aggregate(inside, F.lit(0).cast("bigint"), lambda total, d: total + d["own_hits"])
        found = F.struct(network["prefix"].alias("prefix"), own.alias("own_hits"), network["total_hits"].alias("total_hits"))
        return F.when(own > F.col("limit"), F.concat(done, F.array(found))).otherwise(done)

    reported = listed.select("window_start", "n_lines", F.explode(F.aggregate("networks", none, settle)).alias("r"))
    return reported.select("window_start", network_text("r.prefix").alias("network"), "r.own_hits", "r.total_hits", "n_lines")


def hierarchical_heavy_networks(spark: SparkSession, root: str, family: str = FAMILY, window_seconds: int = WINDOW,
                                min_records: int = MIN_RECORDS, share: float = SHARE) -> DataFrame:
    """Networks of any size that send more than ``share`` of a busy window's requests, each blamed only for its own part."""
    timed = timed_family_records(spark, root, family)
    # Stored once: the gate, the totals and the addresses below all read these counts, and addresses are read once a client.
    counts = checkpointed(timed.groupBy(tumbling_start("event_time", window_seconds).alias("window_start"), "ip")
                          .agg(F.count("*").alias("hits")))
    busy = counts.groupBy("window_start").agg(F.sum("hits").alias("n")).where(F.col("n") >= min_records)
    return heavy_networks(counts.join(busy, "window_start", "left_semi"), share)
