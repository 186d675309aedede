"""Merkle manifest: digests that prove what a data set held.

Rows are the leaves of one tree per group; the roots of the groups are the leaves of a last
tree, whose root stands for the whole data set.  The trees are built by time-forward
processing.  A node's label is (tree, level, place), and a digest travels as a message
addressed to its parent's label.  The shuffle is the external queue: it stores the messages of
one level and hands them over by label, so no task ever holds more than the few digests of one
node.  The reversed sweep sends each node's proof down to its children, which put their own
siblings in front.  A tree over n rows takes log(n) steps, each ``FANOUT`` times smaller than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodscope.session import checkpointed

FANOUT = 8
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of several values; null, empty and shifted values give different digests."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their gapless number from 0 in the order of these columns, nulls first.

    Every partition of a range sort counts its own rows and adds those of the partitions before it.
    """
    at = F.monotonically_increasing_id()  # partition number in the upper bits, row number in the lower 33
    rows = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", at))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    parts = rows.groupBy(F.shiftright("at", 33).alias("part")).agg(F.count("*").alias("own")) \
        .select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"))
    return rows.withColumn("part", F.shiftright("at", 33)).join(F.broadcast(parts), "part") \
        .withColumn("place", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("part", "before", "at")


def _sweep_up(nodes: DataFrame) -> list[DataFrame]:
    """The parents of every level, lowest first: (tree, place, n, kids, digest).

    ``nodes`` holds (tree, place, n, kid): n nodes of each tree, kid with their digest.  A tree
    that has one node left passes it on unchanged until the largest tree is done.
    """
    levels = []
    while True:
        parent = F.floor(F.col("place") / FANOUT).alias("place")
        kids = F.transform(F.array_sort(F.collect_list(F.struct("place", "kid"))), lambda k: k["kid"])
        joined = F.array_join(F.transform("kids", lambda k: k["digest"]), "")
        runs = checkpointed(nodes.groupBy("tree", parent, "n").agg(kids.alias("kids")).withColumn(
            "digest", F.when(F.col("n") == 1, joined).otherwise(F.sha2(joined, 256))))
        levels.append(runs)
        if (runs.agg(F.max("n")).first()[0] or 0) <= FANOUT:
            return levels
        nodes = runs.select("tree", "place", F.ceil(F.col("n") / FANOUT).alias("n"), F.struct("digest").alias("kid"))


def _sweep_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, place, kid, path) of the lowest nodes, from the (tree, path) of every tree's top."""
    paths = tops.withColumn("place", F.lit(0).cast("bigint"))
    for runs in reversed(levels):
        digests = F.transform("kids", lambda k: k["digest"])

        def with_siblings(kid: Column, nth: Column) -> Column:
            step = F.struct(F.array_join(F.slice(digests, F.lit(1), nth), "").alias("left"),
                            F.array_join(F.slice(digests, nth + 2, F.lit(FANOUT)), "").alias("right"))
            own = F.when(F.col("n") > 1, F.array(step)).otherwise(F.array().cast(PATH))
            return F.struct((F.col("place") * FANOUT + nth).alias("place"), kid.alias("kid"), F.concat(own, "path").alias("path"))

        paths = runs.join(paths.select("tree", "place", "path"), ["tree", "place"]) \
            .select("tree", F.explode(F.transform("kids", with_siblings)).alias("k")).select("tree", "k.*")
    return paths


def merkle_proofs(rows: DataFrame, digest: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``.

    Each value of ``group``, null included, has a tree over its rows in ascending ``order``
    (nulls first, ties by digest), and ``subroot`` is its root.  ``root`` covers the subroots in
    the order of their groups.  ``path`` holds, from the leaf to the root, the digests left and
    right of the way.  Existing columns of these three names are replaced, all others kept;
    repeated rows are leaves of their own, and an empty table gives an empty result.
    """
    kept = rows.drop("subroot", "root", "path")
    leaves = kept.select(F.col(group).alias("grp"), F.col(order).alias("nth"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    leaves = numbered(leaves, "grp", "nth", "digest")
    # A tree is named by the number of its first leaf.
    trees = leaves.groupBy("grp").agg(F.min("place").alias("tree"), F.count("*").alias("n"))
    placed = leaves.join(trees, leaves.grp.eqNullSafe(trees.grp)) \
        .select("tree", (F.col("place") - F.col("tree")).alias("place"), "n", F.struct("digest", "row").alias("kid"))
    levels = _sweep_up(placed)
    subroots = numbered(levels[-1].select("tree", "digest"), "tree")
    top = _sweep_up(subroots.select(F.lit(0).alias("tree"), "place", F.lit(subroots.count()).alias("n"),
                                    F.struct("digest", F.col("tree").alias("subtree")).alias("kid")))
    root = top[-1].select("tree", "digest", F.array().cast(PATH).alias("path"))
    tops = _sweep_down(top, root).join(root.select("tree", F.col("digest").alias("root")), "tree") \
        .select(F.col("kid.subtree").alias("tree"), F.col("kid.digest").alias("subroot"), "root", "path")
    return _sweep_down(levels, tops).join(tops.drop("path"), "tree").select("kid.row.*", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One SHA-256 over all sibling digests of a proof."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs from the true one if the row was changed."""
    return F.aggregate(path, leaf, lambda done, p: F.sha2(F.concat(p["left"], done, p["right"]), 256))
