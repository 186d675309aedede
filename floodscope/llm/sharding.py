"""Shards of near-equal size through fixed virtual slots.

Every record hashes by its id into one of a fixed number of virtual slots.  The bytes
of each slot are summed, and a versioned table maps slots to shards.  Moving data
between shards edits that small table; the hash of a record never changes.  Only the
slot table, whose size is the fixed number of slots, reaches the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodscope.llm.text import text_or_empty
from floodscope.session import work_dir
from floodscope.sources.tables import read_table

SLOTS = 8192
ROW_OVERHEAD = 16
MAP_SCHEMA = "vslot int, shard int"


def with_virtual_slot(rows: DataFrame, id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    return rows.withColumn("vslot", F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int"))


def balance(slot_bytes: dict[int, int], shards: int, previous: dict[int, int] | None = None,
            tolerance: float = 0.01) -> dict[int, int]:
    """Slot-to-shard map with near-equal bytes per shard.

    Without ``previous``, slots go largest first to the lightest shard.  With it, slots
    stay where they are and only as many move, from the heaviest to the lightest shard,
    as it takes to bring every shard within ``tolerance`` of the mean or until no single
    move helps.  Shards beyond those in ``previous`` start empty, so growing the number
    of shards moves rows without reshuffling the rest.
    """
    if previous is None:
        heap = [(0, s) for s in range(shards)]
        placed = {}
        for slot, size in sorted(slot_bytes.items(), key=lambda x: (-x[1], x[0])):
            load, shard = heapq.heappop(heap)
            placed[slot] = shard
            heapq.heappush(heap, (load + size, shard))
        return placed
    placed = {slot: previous[slot] for slot in slot_bytes if slot in previous and previous[slot] < shards}
    held = {s: {} for s in range(shards)}
    for slot, shard in placed.items():
        held[shard][slot] = slot_bytes[slot]
    load = {s: sum(held[s].values()) for s in held}
    for slot in sorted(slot_bytes.keys() - placed.keys(), key=lambda s: (-slot_bytes[s], s)):
        shard = min(load, key=lambda s: (load[s], s))
        held[shard][slot] = slot_bytes[slot]
        load[shard] += slot_bytes[slot]
    mean = sum(load.values()) / shards
    for _ in range(len(slot_bytes)):
        high, low = max(load, key=lambda s: (load[s], -s)), min(load, key=lambda s: (load[s], s))
        gap = load[high] - load[low]
        movable = [(size, slot) for slot, size in held[high].items() if 0 < size < gap]
        if not movable or load[high] <= mean * (1 + tolerance) and load[low] >= mean * (1 - tolerance):
            break
        size, slot = min(movable, key=lambda x: (abs(x[0] - gap / 2), x[1]))
        held[low][slot] = held[high].pop(slot)
        load[high] -= size
        load[low] += size
    return {slot: shard for shard, own in held.items() for slot in own}


def shard_rows(rows: DataFrame, shards: int, map_dir: str, version: int = 1, id_col: str = "doc_id",
               size_col: str = "size", slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's gapless place in its shard.

    Writes the slot map as ``<map_dir>/version=<version>``.  Version 1 is built from the
    data; a later version edits the one before it.  Rows without an id share one virtual
    slot; an empty table gives an empty result and an empty map.  Existing columns named
    vslot, shard or slot are replaced.
    """
    spark = rows.sparkSession
    placed = with_virtual_slot(rows.drop("shard", "slot"), id_col, slots)
    stats = {r.vslot: (r.n, r.bytes) for r in placed.groupBy("vslot")
             .agg(F.count("*").alias("n"), F.sum(size_col).alias("bytes")).collect()}
    previous = None
    if version > 1:
        previous = {r.vslot: r.shard for r in spark.read.parquet(f"{map_dir}/version={version - 1}").collect()}
    slot_map = balance({v: b or 0 for v, (_, b) in stats.items()}, shards, previous)
    spark.createDataFrame(sorted(slot_map.items()), MAP_SCHEMA).coalesce(1).write.parquet(f"{map_dir}/version={version}")
    starts, filled = [], [0] * shards
    for vslot, shard in sorted(slot_map.items()):
        starts.append((vslot, shard, filled[shard]))
        filled[shard] += stats[vslot][0]
    lookup = F.broadcast(spark.createDataFrame(starts, "vslot int, shard int, __start bigint"))  # one row per slot
    place = F.row_number().over(Window.partitionBy("vslot").orderBy(id_col))
    return placed.withColumn("__place", place).join(lookup, "vslot") \
        .withColumn("slot", F.col("__start") + F.col("__place") - 1).drop("__place", "__start")


def shard_documents(spark: SparkSession, root: str, shards: int = 40, map_dir: str | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    A document's size is the UTF-8 length of its text plus a fixed overhead per row.
    """
    text = F.col("text")
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"))
    out = shard_rows(rows, shards, map_dir or work_dir(spark, "slot-map"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "vslot")
