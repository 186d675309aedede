"""Connected components against union-find, on graphs that are hard for label passing."""

import random

from floodscope.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _components(spark, edges, kind="bigint"):
    df = spark.createDataFrame(edges, f"a {kind}, b {kind}")
    return {r.node: r.component for r in connected_components(df, "a", "b").collect()}


def test_chain_of_over_a_thousand_nodes(spark):
    order = list(range(1500))
    random.Random(3).shuffle(order)
    assert _components(spark, list(zip(order, order[1:]))) == dict.fromkeys(range(1500), 0)


def test_random_graph_hub_and_self_link(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    edges += [(1000, n) for n in range(1001, 1200)] + [(5000, 5000), (1000, 1001)]
    assert _components(spark, edges) == _union_find(edges)


def test_text_nodes_nulls_and_empty_input(spark):
    assert _components(spark, [("b", "a"), ("c", "b"), (None, "z"), ("y", None)], "string") \
        == {"a": "a", "b": "a", "c": "a"}
    assert _components(spark, []) == {}
