"""Prefix tree of conversations: which ones begin alike, and what sharing their beginnings saves.

Conversations that are equal from the first to the last turn collapse into one sequence with a
weight and a list of the conversations that end there.  Sequences that another one continues
drop out by an anti-join; the rest are the leaves.  Everything else about a node is a sum over
the weighted sequences that pass through it.

A node is named by a digest chained over its turns, so texts never leave the task that reads
them.  Every sum is combined in each task before it is shuffled, so a beginning that all
conversations share stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodscope.llm.text import text_or_empty
from floodscope.session import checkpointed

ROOT = b""
# Parents with at least this share of all nodes as children: at most 1 / BUSY_SHARE, few enough to broadcast.
BUSY_SHARE = 1e-4
IDS_PER_CHUNK = 4096


def _walks(turns: DataFrame) -> DataFrame:
    """(conv, depth, node, parent, chars): the nodes that each conversation of (conv, turn, said, chars) visits.

    Turns stream through in order; a row without ``said`` only makes its conversation known.
    """
    names = ["conv", "depth", "node", "parent", "chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, node, depth = None, ROOT, 0
        for batch in batches:
            found: list[tuple] = []
            for own, said, chars in zip(*(batch.column(c).to_pylist() for c in ("conv", "said", "chars"))):
                if own != conv:
                    conv, node, depth = own, ROOT, 0
                    found.append((conv, depth, node, None, 0))
                if said is not None:
                    parent, node, depth = node, hashlib.md5(node + said).digest(), depth + 1
                    found.append((conv, depth, node, parent, chars))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
            columns = zip(*found) if found else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    ordered = turns.repartition("conv").sortWithinPartitions("conv", "turn", "said")
    return ordered.mapInArrow(run, "conv bigint, depth bigint, node binary, parent binary, chars bigint")


def _end_lists(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ascending, comma-joined ids of the conversations ending at each node.

    Sorted ids are first joined into chunks, wherever they lie; then one task per node reads its
    chunks in order.  Neither step holds more than a chunk.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []

        def joined() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([ids[0]], pa.int64()),
                                               pa.array([",".join(map(str, ids))])], ["node", "least", "ids"])

        for batch in batches:
            for own, conv in zip(batch.column("node").to_pylist(), batch.column("conv").to_pylist()):
                if ids and (own != node or len(ids) == IDS_PER_CHUNK):
                    yield joined()
                    ids = []
                node = own
                ids.append(conv)
        if ids:
            yield joined()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

        for batch in batches:
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if digest and own == node:
                    digest.update(b",")
                else:
                    if digest:
                        yield done()
                    node, digest = own, hashlib.sha256()
                digest.update(ids.encode())
        if digest:
            yield done()

    listed = ends.select("node", "conv").repartitionByRange("node", "conv").sortWithinPartitions("node", "conv") \
        .mapInArrow(chunks, "node binary, least bigint, ids string")
    return listed.repartition("node").sortWithinPartitions("node", "least").mapInArrow(digests, "node binary, ends_sha256 string")


def _parent_ids(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """(node, parent_conv_id); parents with very many children are looked up without a shuffle."""
    ids = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    busy = children.where(F.col("n_children") >= nodes.count() * BUSY_SHARE).select(F.col("node").alias("parent"))
    busy = F.broadcast(checkpointed(ids.join(busy, "parent")))
    below = nodes.where("parent is not null").select("node", "parent")
    return below.join(busy, "parent").unionByName(below.join(busy, "parent", "left_anti").join(ids, "parent")).drop("parent")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the root without turns on.

    ``turns`` has conv_id, turn, role and text.  Turns count in the order of ``turn``, nulls first
    and ties in a fixed order of their own; a null role or text counts as empty, rows without a
    conv_id are ignored, and repeated rows are turns of their own.  ``conversations`` may name
    further ids, of conversations without turns, which end at the root.  Without any conversation
    there is no root either.

    Columns: conv_id, the smallest id that begins so; depth in turns; parent_conv_id (null at the
    root); n_convs that begin so; n_children; n_leaves of the subtree; saved_tokens, the characters
    that need no second copy in the subtree when equal beginnings are stored once; ends_sha256, a
    digest of the ids that end here.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    said = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv"), "turn", said.alias("said"),
                        F.char_length(text).cast("bigint").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv")), allowMissingColumns=True)
    walks = checkpointed(_walks(rows.where("conv is not null")))

    ends = checkpointed(walks.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv", "end.node"))
    sequences = ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv").alias("conv"))
    continued = walks.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv", F.lit(1).alias("leaf"))
    sequences = sequences.drop("node").join(leaves, "conv", "left").fillna(0, "leaf")

    prefixes = checkpointed(walks.join(sequences, "conv"))
    nodes = checkpointed(prefixes.groupBy("node", "depth", "parent", "chars").agg(
        F.min("conv").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves")))
    # Each node's savings count once, in the sequence with the smallest id, for all nodes above it there.
    gains = nodes.select(F.col("conv_id").alias("conv"), "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("gain"))
    upward = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = prefixes.select("conv", "depth", "node").join(gains, ["conv", "depth"], "left") \
        .select("node", F.coalesce(F.sum("gain").over(upward), F.lit(0)).alias("gain")) \
        .groupBy("node").agg(F.sum("gain").alias("saved_tokens"))

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    whole = nodes.join(saved, "node").join(children, "node", "left").join(_end_lists(ends), "node", "left") \
        .join(_parent_ids(nodes, children), "node", "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
