"""Merkle proofs against brute force."""

import hashlib
import random

from pyspark.sql import functions as F

from floodscope.llm import manifest

SCHEMA = "doc_id bigint, lang string, text string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """(root, proof of every leaf) of one tree."""
    nodes, paths, above = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            first = at - at % 8
            paths[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 8])))
        nodes, above = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)], [a // 8 for a in above]
    return nodes[0], paths


def expected(rows):
    def by_name(lang):
        return lang is not None, (lang or "").encode()

    langs = sorted({r[1] for r in rows}, key=by_name)
    own = {lang: sorted((r[0] is not None, r[0] or 0, digest_of(*r[:3])) for r in rows if r[1] == lang) for lang in langs}
    trees = {lang: tree([d for _, _, d in own[lang]]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    proven = [(number if known else None, digest, trees[lang][0], root, [*path, *top])
              for lang, top in zip(langs, tops) for (known, number, digest), path in zip(own[lang], trees[lang][1])]
    return sorted(proven, key=str), root


def proofs(spark, rows):
    table = spark.createDataFrame([(*r, "taken") for r in rows], SCHEMA).repartition(3)
    return manifest.merkle_proofs(table.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))))


def test_proofs_equal_brute_force(spark):
    rng = random.Random(5)
    sizes = {"en": 600, "de": 65, "fr": 64, "é": 8, "": 9, "x": 1, None: 2, **{f"l{n}": 1 for n in range(5)}}
    ids = rng.sample(range(-900, 9000), sum(sizes.values()))
    rows = [(ids.pop(), lang, rng.choice(["A", "", None, "b" * 9])) for lang, n in sizes.items() for _ in range(n)]
    found = proofs(spark, rows)
    assert found.columns == ["doc_id", "lang", "text", "leaf", "subroot", "root", "path"]
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in found.collect()), key=str)
    assert got == expected(rows)[0]
    assert found.where(manifest.folded_root(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert found.where(manifest.folded_root(F.sha2("leaf", 256), F.col("path")) == F.col("root")).count() == 0


def test_single_repeated_and_missing_rows(spark):
    (only,) = proofs(spark, [(1, None, "a")]).collect()
    assert only.leaf == only.subroot == only.root and only.path == []
    rows = [(None, "en", "a"), (None, "en", "a"), (None, "en", None), (4, "en", "a")]
    assert {r.root for r in proofs(spark, rows).collect()} == {expected(rows)[1]}
    assert proofs(spark, rows).count() == 4
    assert proofs(spark, []).collect() == []


def test_digest_tells_shifted_and_missing_values_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("-", "abc")]
    table = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in table.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest_of(*r) for r in rows]
