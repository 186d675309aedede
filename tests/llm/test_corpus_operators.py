"""Corpus operators against brute force on small tables with odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

import bisect
import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from floodscope.llm import (decontamination, exact_dedup, language_id, packing, personal_data, quality, sharding,
                            simhash, substring_dedup)

RNG = random.Random(11)
WORDS = "tree River stone cloud Ärger école light moon sand door 42 x9".split()


def _text(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


PASSAGE = _text(60)
TEXTS = [_text(RNG.randrange(1, 90)) for _ in range(40)]
TEXTS += [PASSAGE, PASSAGE.upper(), PASSAGE + " end", "begin " + PASSAGE, _text(20) + " " + PASSAGE[40:260], None, "", " ",
          "...", "a" * 700, "ab " * 400, _text(5000), PASSAGE]
ROWS = list(enumerate(TEXTS))


@pytest.fixture(scope="module")
def docs(spark):
    # Further columns have the names that the operators use inside.
    extra = {c: F.lit("taken") for c in ("body", "h", "w", "fp", "size", "spans", "gram", "kept", "n", "lang_pred")}
    return spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3).withColumns(extra)


def _fold(text):
    return (text or "").encode().lower().decode()


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, item_id bigint, quality int, lang string, size bigint")
    for found in (exact_dedup.exact_duplicates(none), decontamination.contamination(none, none), simhash.near_duplicates(none),
                  substring_dedup.without_repeats(none), personal_data.personal_data(none),
                  packing.pack_texts(none), quality.score_quality(none, none, "lang", "lang"),
                  language_id.identify(none, language_id.learn_profiles(none))):
        assert found.collect() == []


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[_fold(t)].append(i)
    want = [(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids]
    assert _rows(exact_dedup.exact_duplicates(docs)) == sorted(want)


def test_contamination(spark, docs):
    items = [(1, PASSAGE[:200]), (2, "stone, cloud!"), (3, None), (4, "--"), (10, PASSAGE[100:300])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    grams = defaultdict(set)
    for item, text in items:
        w = word.findall(_fold(text))
        for k in range(max(0, len(w) - 10) + 1 if w else 0):
            grams[tuple(w[k:k + 10])].add(str(item))
    want = []
    for i, text in ROWS:
        w, hit, found = word.findall(_fold(text)), set(), set()
        for n in {len(g) for g in grams}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in grams:
                    hit.update(range(k, k + n))
                    found |= grams[tuple(w[k:k + n])]
        want.append((i, len(w), len(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    assert _rows(decontamination.contamination(docs, table)) == want
    by_block = decontamination.contaminated_words(docs, table, block_rows=7)
    assert _rows(by_block) == _rows(decontamination.contaminated_words(docs, table))


def test_contamination_of_documents_without_an_id(spark):
    item = " ".join(f"w{n}" for n in range(12))
    table = spark.createDataFrame([(None, f"so {item} so"), (2, "clean")], "doc_id bigint, text string")
    found = decontamination.contamination(table, spark.createDataFrame([("i", item)], "item_id string, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == [(2, 1, 0, []), (None, 14, 12, ["i"])]


def _simhash(text):
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", _fold(text)) if x]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = {i: _simhash(t) for i, t in ROWS}
    parent = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    parent[a] = parent[b] = min(parent[a], parent[b])
    assert _rows(simhash.near_duplicates(docs)) == [(i, f"{p:016x}", parent[i]) for i, p in prints.items()]


def test_links_within_a_dense_cluster_when_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 5_000)
    own = np.unique(np.array([RNG.getrandbits(40) & RNG.getrandbits(40) & RNG.getrandbits(40) for _ in range(300)], dtype=np.int64))
    found = []
    simhash._link(own, own.view(np.uint64), np.full(len(own), 2), 40, found)
    parent = {int(x): int(x) for x in own}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for fps, near in found:
        for a, b in zip(fps.tolist(), near.tolist()):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= 4:
                assert root(a) == root(b)


def _without_repeats(rows):
    seen, want = set(), []
    for i, text in rows:
        b = (text or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - 99):
            if b[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(b[p:p + 100])
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want.append((i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    return want


def test_repeated_strings(docs):
    assert [(*r[:4], bytes(r[4])) for r in _rows(substring_dedup.without_repeats(docs))] == _without_repeats(ROWS)


@pytest.mark.parametrize("common_runs", [5, 10**6])
def test_passage_quoted_in_many_surroundings(spark, monkeypatch, common_runs):
    monkeypatch.setattr(substring_dedup, "COMMON_PARTS", 1)
    monkeypatch.setattr(substring_dedup, "COMMON_RUNS", common_runs)
    monkeypatch.setattr(substring_dedup, "RUNS_PER_GROUP", 10)
    monkeypatch.setattr(substring_dedup, "CROWDED_RUNS", 10)
    rows = [*ROWS, *((100 + k, f"{_text(12)} {PASSAGE} {_text(12)}") for k in range(60))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert [(*r[:4], bytes(r[4])) for r in _rows(substring_dedup.without_repeats(docs))] == _without_repeats(rows)


def test_blind_tries_tell_long_prefixes_apart():
    base = RNG.randbytes(104)
    strings = [base, base, base[:90] + RNG.randbytes(14), base[:40] + RNG.randbytes(64), base[:90] + b"\0" * 14, base] * 3
    group = np.array([0, 0, 0, 0, 0, 1] * 3)
    kind = substring_dedup.equal_strings(np.frombuffer(b"".join(strings), ">u8").reshape(-1, 13).astype(np.uint64), group)
    same = {(a, b) for a in range(18) for b in range(18) if kind[a] == kind[b]}
    assert same == {(a, b) for a in range(18) for b in range(18) if strings[a] == strings[b] and group[a] == group[b]}


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in ROWS}
    rows = packing.pack_texts(docs, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, n in lengths.items():
        own = sorted(pieces[i])
        assert [s for s, _ in own] == [sum(x for _, x in own[:k]) for k in range(len(own))]
        assert sum(x for _, x in own) == n and all(x == 256 for _, x in own[1:])
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(x for _, x in own[:k]) for k in range(len(own))]
        assert sum(x for _, x in own) <= 256


def test_tokens_equal_the_full_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.encoder(os.path.join(folder, packing.VOCABULARY)).encode_to_numpy
    for text in [*filter(None, TEXTS), "a  b\n\n c ", "<|endoftext|> 'll 😀é", "\x1c\x85 x"]:
        assert encode(text, allowed_special="all").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer

    text = "begin" + " " * 1_200_000 + "end"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_texts(spark.createDataFrame([(1, text), (2, "short")], "doc_id bigint, text string")).collect()
    assert sum(r.length for r in rows if r.doc_id == 1) == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    assert {r.doc_id for r in rows} == {1, 2}


def test_best_fit_needs_no_more_than_plain_best_fit_decreasing():
    counts = {RNG.randrange(1, 101): RNG.randrange(1, 60) for _ in range(50)}
    places, gaps = sorted(packing.best_fit(counts, 100)), []
    used = set()
    for length, many in counts.items():
        own = [p for p in places if p[0] == length]
        for (_, since, per, first, _), until in zip(own, [*(p[1] for p in own[1:]), many]):
            used.update(range(first, first - (since - until) // per))
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        at = bisect.bisect_left(gaps, length)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else 100) - length)
    assert len(used) <= len(gaps)


def test_shards_are_even_and_places_gapless(spark, scratch):
    rows = spark.createDataFrame([(i, 16 + RNG.randrange(2000)) for i in range(3000)] + [(None, 16)], "doc_id bigint, size bigint")
    rows = rows.withColumns({c: F.lit("taken") for c in ("start", "place", "shard")})
    out = sharding.shard_rows(rows, 10, scratch).collect()
    assert {(r.start, r.place) for r in out} == {("taken", "taken")}
    load, places = Counter(), defaultdict(list)
    for r in out:
        load[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert max(load.values()) - min(load.values()) < 0.01 * max(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    grown = {r.doc_id: r.shard for r in sharding.shard_rows(rows, 11, scratch, version=2).collect()}
    moved = sum(grown[r.doc_id] != r.shard for r in out)
    assert 0 < moved < 0.15 * len(out)  # only the new shard's part moves


def test_personal_data_spans(spark):
    texts = ["mail a@b.c_d@e.f x@y now", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255", "😀 +1 (988) 555-0185, 4111 1111 1111 1111",
             "9" * 30_000, "a" * 100_000 + "@", None, ""]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    base = [[(s.start, personal_data.KINDS[s.kind], s.end) for s in r.base] for r in found.orderBy("doc_id").collect()]
    assert base == [[(5, "email", 10), (10, "email", 16)], [(0, "ip", 7), (8, "ip", 15), (26, "ip", 38)],
                    [(2, "phone", 19), (21, "card", 40)], [], [], [], []]


def test_shortened_addresses_are_candidates(spark):
    texts = ["at 2001:db8::1, ::1 or fe80::", "std::array x::y 12:30 :: 1:2:3:4::5:6:7:8", "1:2:3:4:5:6:7:8"]
    found = personal_data.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    spans = {r.doc_id: [texts[r.doc_id][c.start:c.end] for c in r.candidates] for r in found.collect()}
    assert spans == {0: ["2001:db8::1", "::1", "fe80::"], 1: [], 2: ["1:2:3:4:5:6:7:8"]}


def test_labelers_that_agree_are_trusted():
    belief = personal_data.estimate({(1, 1, 1): 40, (1, 1, 0): 5, (0, 0, 0): 50, (1, 0, 0): 4, (0, 0, 1): 3})
    assert belief[1, 1, 1] > 0.9 and belief[1, 1, 0] > 0.5 > belief[0, 0, 1] and belief[0, 0, 0] < 0.1


def test_languages_of_held_out_texts(spark):
    stock = {"en": "the and of with that this from there which", "de": "der die und nicht mit ein auf werden ich schon",
             "es": "el los que para con una por como pero más"}
    rows = [(n, lang, " ".join(RNG.choices(words.split(), k=12))) for n, (lang, words) in enumerate(list(stock.items()) * 40)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    found = language_id.identify(table, language_id.learn_profiles(table.where("doc_id < 60"))).collect()
    assert all(r.lang_pred == rows[r.doc_id][1] and 0 <= r.score <= 1 for r in found)
    assert language_id.classify("12 !", {"en": np.array([1])}) == ("und", 0.0) == language_id.classify(None, {})


def test_quality_follows_labels_and_shrinks_small_hosts(spark):
    rows = [(n, _text(30) if n % 3 else _text(30).upper() + "!!##" * 9, f"h{n % 4}" if n else None) for n in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, host string")
    labels = table.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality")).where("doc_id % 2 = 0")
    found = quality.score_quality(table, labels, "host", "host").collect()
    assert len(found) == 300
    assert all((r.quality > 0.5) == (r.doc_id % 3 > 0) for r in found)


def _added(spark, texts):
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    return {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.added] for r in found.collect()}


def test_order_numbers_are_no_phone_numbers(spark):
    orders = [f"order 1{n:02}-555-{n:04}" for n in range(80)] + [f"invoice 415-555-{n:04} sent" for n in range(40)]
    assert not any(_added(spark, orders).values())  # also when a corpus holds nothing else
    phones = [f"phone 415-555-{n:04} now" for n in range(60)]
    found = _added(spark, orders + phones)
    assert [found[n] for n in range(len(orders))] == [[]] * len(orders)
    assert all(found[len(orders) + n] == [f"415-555-{n:04}"] for n in range(60))


def test_long_tables_of_figures_and_addresses(spark):
    figures = ", ".join(str(RNG.randrange(10**5)) for _ in range(200_000))
    mails = " ".join(f"é{n} a{n}@b.cd" for n in range(20_000))
    start = time.time()
    found = personal_data.find_spans(spark.createDataFrame([(1, figures), (2, mails)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert time.time() - start < 120
    assert found[0].base == []
    assert [(s.start, s.end) for s in found[1].base] == [m.span() for m in re.finditer(r"a\d+@b\.cd", mails)]


def test_base_spans_equal_the_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    # Made-up texts of the characters that the patterns look at.
    texts = ["".join(RNG.choice("0123456789 -.+()@aé,") for _ in range(400)) for _ in range(60)]
    texts += ["".join(RNG.choice("4111 -") for _ in range(300)) for _ in range(60)]

    def valid(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in text.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = personal_data.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.base] for r in found.collect()}
    want = {n: sorted((m.start(), k, m.end()) for k, kind in enumerate(personal_data.KINDS)
                      for m in re.finditer(plain[kind], text) if valid(kind, m.group())) for n, text in enumerate(texts)}
    assert got == want and sum(map(len, want.values())) > 50
