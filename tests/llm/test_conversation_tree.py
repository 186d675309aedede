"""The conversation tree against brute force; all turns are made up."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from floodscope.llm import conversation_tree as tree

SCHEMA = "conv_id bigint, turn int, role string, text string"


def expected(rows, more=()):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in more:
        convs.setdefault(conv, [])
    walks = {c: [t[2:] for t in sorted(ts)] for c, ts in convs.items()}
    members = defaultdict(set)
    for conv, said in walks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].add(conv)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        ends = sorted(c for c in own if len(walks[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_tree_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tree, "IDS_PER_CHUNK", 3)
    monkeypatch.setattr(tree, "BUSY_SHARE", 0.05)
    rng = random.Random(3)
    words = ["hi", "", "é😀", "why?", None]
    rows = [(c, t, rng.choice(["user", None]), rng.choice(words)) for c in range(60) for t in range(rng.randrange(6))]
    rows += [(c, t, "user", f"same {t}") for c in range(100, 140) for t in range(3)]  # one large group of equal conversations
    rows += [(7, None, "user", "first"), (None, 1, "user", "lost"), (200, 1, "user", "twice"), (200, 1, "user", "twice")]
    rows += [(201, t, "user", "x" * t) for t in range(300)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumns({c: F.lit("taken") for c in ("conv", "said", "node", "chars")})
    got = tree.conversation_tree(table, spark.createDataFrame([(500,), (501,)], "conv_id bigint"))
    assert rows_of(got) == expected(rows, [500, 501])


def test_no_conversation_has_no_root(spark):
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    assert rows_of(tree.conversation_tree(spark.createDataFrame([(1, 1, "a", "b")], SCHEMA))) == expected([(1, 1, "a", "b")])


def test_role_and_text_are_told_apart(spark):
    rows = [(1, 1, "ab", "c"), (2, 1, "a", "bc")]
    assert tree.conversation_tree(spark.createDataFrame(rows, SCHEMA)).count() == 3
