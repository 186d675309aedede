"""Connected components by alternating star contraction.

Each round replaces a node's links by links to the smallest neighbour: first towards
all larger neighbours (large star), then among the smaller ones (small star).  Long
chains halve instead of shrinking by one step, so a chain of thousands of nodes needs
about as many rounds as its length has binary digits.  A node with very many
neighbours is one partial aggregate per task and a join that adaptive execution can
split.  Every round is checkpointed to cut the lineage, and the loop ends only when no
link changes: the result is the unique fixed point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodscope.session import checkpointed


def _fingerprint(edges: DataFrame) -> tuple:
    """Order-free digest of a set of links, to see whether a round changed anything."""
    h = F.xxhash64("u", "v")
    low, high = h.bitwiseAND(0xFFFFFFFF), F.shiftright(h, 32)
    row = edges.agg(F.count("*"), F.sum(low), F.sum(high)).first()
    return tuple(row)


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest node.

    ``src`` and ``dst`` hold nodes of one orderable type.  Links count in both
    directions, may repeat, and links with a null end are ignored.  A node linked only
    to itself is its own component.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    e = checkpointed(e.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    loops = e.where("u = v").select(F.col("u").alias("node"))
    links = e.where("u != v")
    before = _fingerprint(links)
    while before[0]:
        # Large star: larger neighbours of u move to the smallest of u and its neighbours.
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: u and its smaller neighbours all move to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct()
        links = checkpointed(small)
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    # At the fixed point every link is (node, root).
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = found.select(F.col("component").alias("node")).unionByName(loops.join(found, "node", "left_anti")) \
        .distinct().withColumn("component", F.col("node"))
    return found.unionByName(roots)
