"""The shingle join against brute force; all texts are made up."""

import random

from pyspark.sql import functions as F

from floodscope.llm import shingle_join

SCHEMA = "doc_id bigint, text string"


def expected(rows, percent=90, words=3):
    sets = []
    for _, text in rows:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, own in enumerate(sets):
        for b in range(a):
            if own and 100 * len(own & sets[b]) >= percent * len(own | sets[b]):
                root[find(a)] = find(b)
    least = {}
    for k, (doc, _) in enumerate(rows):
        least[find(k)] = min(least.get(find(k), doc), doc)
    return sorted((doc, len(own), least[find(k)]) for k, ((doc, _), own) in enumerate(zip(rows, sets)))


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def family_rows(rng):
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    line = " this line stands in very many documents and links none of them"
    texts = [edited(rng, base, rng.randrange(7)) for _ in range(150)]
    texts += [" ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 40))) + line for _ in range(80)]
    texts += [edited(rng, base[:n], 0) for n in range(90, 120)]
    chain = [f"c{n}" for n in range(200)]
    texts += [" ".join(chain[n:n + 100]) for n in range(0, 100, 3)]  # each is linked only to the next few
    texts += [" ".join(f"s{k}" for k in range(n)) for n in range(1, 16)]
    texts += [None, "", " \t", "one", "One", "one two", texts[0].upper(), texts[0], "long " * 3000 + "end"]
    ids = rng.sample(range(-1000, 5000), len(texts))
    return list(zip(ids, texts))


def test_components_equal_brute_force(spark, monkeypatch):
    rows = family_rows(random.Random(4))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    docs = docs.withColumns({c: F.lit("taken") for c in ("key", "n", "body", "name", "component", "shingle")})
    want = expected(rows)
    assert len({c for _, _, c in want}) < 0.8 * len(want)
    for share in (shingle_join.COMMON_SHARE, 0.002, 0.9):  # whatever counts as common, the result is the same
        monkeypatch.setattr(shingle_join, "COMMON_SHARE", share)
        assert sorted(map(tuple, shingle_join.similar_documents(docs).collect())) == want


def test_another_threshold_and_missing_ids(spark):
    rows = family_rows(random.Random(9))[:120]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA), percent=75, words=2)
    assert sorted(map(tuple, got.collect())) == expected(rows, 75, 2)
    text = " ".join(f"w{n}" for n in range(30))
    rows = [(None, text), (3, text + " x"), (None, None), (2, text)]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 28, 2), (3, 29, 2), (None, 0, None), (2, 28, 2)], key=str)


def test_no_documents(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_related_texts_that_are_not_linked_form_few_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{n}" for n in range(400)]
    rows = [(n, edited(rng, base, 10)) for n in range(60)] + [(100 + n, edited(rng, base, n)) for n in range(3)]
    met, find = [], shingle_join._open_pairs
    monkeypatch.setattr(shingle_join, "_open_pairs", lambda *args: met.append(find(*args)) or met[-1])
    for direct in (shingle_join.DIRECT, 3):  # small groups, then groups that are sorted out by size
        monkeypatch.setattr(shingle_join, "DIRECT", direct)
        assert sorted(map(tuple, shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect())) == expected(rows)
        assert met[-1].distinct().count() < 60


def test_longer_texts_equal_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"w{rng.randrange(10**6)}" for _ in range(460)]
    texts = [" ".join(base[:n]) for n in range(110, 460, 9)]  # neighbours are linked, across all size classes
    texts += [edited(rng, base[n:n + 200], rng.randrange(8)) for n in (0, 230) for _ in range(40)]
    texts += [edited(rng, [f"{k}v{n}" for n in range(size)], edits) for k, size in enumerate(range(120, 330, 6)) for edits in (0, 1 + size // 60)]
    rows = list(enumerate(texts))
    want = expected(rows)
    assert 40 < len({c for _, _, c in want}) < 0.8 * len(want)
    for share in (shingle_join.COMMON_SHARE, 0.001):
        monkeypatch.setattr(shingle_join, "COMMON_SHARE", share)
        assert sorted(map(tuple, shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect())) == want


def test_texts_that_share_single_phrases_do_not_meet(spark, monkeypatch):
    rng = random.Random(7)
    phrases = [" ".join(f"p{n}x{k}" for k in range(4)) for n in range(900)]
    rows = [(n, " ".join(rng.sample(phrases, 90))) for n in range(100)]
    listed, find = [], shingle_join._open_pairs
    monkeypatch.setattr(shingle_join, "COMMON_SHARE", 0.002)
    monkeypatch.setattr(shingle_join, "_open_pairs", lambda *args: listed.append(args[0].count()) or find(*args))
    assert sorted(map(tuple, shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect())) == expected(rows)
    assert listed[0] < 200


def test_only_long_texts_that_are_nearly_linked_are_compared_in_full(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{n}" for n in range(5000)]
    rows = [(n, edited(rng, base, 150)) for n in range(12)]
    rows.append((12, edited(rng, rows[0][1].split(), 20)))
    compared, find = [], shingle_join._with_sets
    monkeypatch.setattr(shingle_join, "COMMON_SHARE", 0.9)  # no shingle counts as common
    monkeypatch.setattr(shingle_join, "_with_sets", lambda pairs, sets: compared.append((pairs.count(), sets)) or find(pairs, sets))
    assert sorted(map(tuple, shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect())) == expected(rows)
    in_full = [pairs for pairs, sets in compared if sets.where(F.size(F.col("value")[0]) > 4000).count()]
    assert 1 <= sum(in_full) <= 2
