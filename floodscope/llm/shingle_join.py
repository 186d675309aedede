"""Documents whose word shingles overlap almost entirely: an exact Jaccard join.

Each set is cut into parts of about five shingles, at places that sets of similar size have in common.
Two sets that overlap so far differ in fewer shingles than they have parts, so some parts are equal, and
the sets meet there.  Sets that only share phrases rarely have a whole part in common: the number of
meetings grows with the near copies, not with the square of the corpus.  Small sets meet under single
shingles.  Parity marks then drop most pairs that cannot be linked, and the others are compared in full.

Parts of common shingles alone come last, so a line that a third of all documents quote brings
nobody together.  Common shingles are found by exact local counts: what is common in the corpus
is common in some piece of it.  A large family of near copies still meets under the parts of its
common text.  There, each member is first compared with one central member, the one with the
fewest shingles of its own.  Afterwards only sets that are not yet linked meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodscope.operators.graph import connected_components
from floodscope.session import work_dir
from floodscope.sources.tables import read_table

SHINGLE_WORDS = 3
PERCENT = 90
# Shingles with this share of all count as common; at most 2 / COMMON_SHARE do, few enough to hand to every task.
COMMON_SHARE = 2e-6
# Rows of a few numbers that are handed to every task at most.
BROADCAST_ROWS = 1_000_000
# Sets from this many shingles on meet under parts of several shingles, if they must share at least PARTED_PERCENT.
PARTED, PARTED_PERCENT = 128, 85
# The largest sets of a size class have this many times the shingles of the smallest.
CLASS_RATIO = 1.5
# Places for parts, as a multiple of the parts needed.  Too few filled places are less likely than two shingles with one hash.
SPARE_PARTS = 1.4
# Numbers of 64 bits that mark for each bit whether an odd number of a set's shingles fall on it.
MARKS = 8
# Sets under one part that are compared directly; larger groups are first sorted out by size.
DIRECT = 200
# Bytes of a text that are hashed at a time.
PART_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)  # multipliers that spread bits
_POWERS = np.cumprod(np.full(64, _ODD[0]))
_LETTERS = np.random.default_rng(1).integers(1, 2**64, 256, dtype=np.uint64)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]
_LETTERS[list(SPACES)] = 0


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial over random numbers that stand for its letters."""
    space = _LETTERS[data] == 0
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    if not len(starts):
        return np.empty(0, np.uint64)
    data = data[starts[0]:]
    starts -= starts[0]
    lengths = np.diff(np.append(starts, len(data)))
    powers = _POWERS if lengths.max() <= len(_POWERS) else np.cumprod(np.full(lengths.max(), _ODD[0]))
    within = np.arange(len(data)) - np.repeat(starts, lengths)
    return np.add.reduceat(_LETTERS[data] * powers[within], starts)


def _mixed(h: np.ndarray, order: int) -> np.ndarray:
    """Another order of 64-bit numbers; no two of them map to one."""
    h = h * _ODD[order]
    return h ^ h >> np.uint64(31)


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of ``text``.

    Words are separated by ASCII white space and A-Z is lower-cased.  Fewer words than a shingle
    form one shingle; without words there is none.  Long texts are read in parts.
    """
    raw, parts, at = (text or "").encode(), [np.empty(0, np.uint64)], 0
    while at < len(raw):
        end = min(at + PART_BYTES, len(raw))
        while end < len(raw) and raw[end] not in SPACES:
            end += 1
        parts.append(_word_hashes(np.frombuffer(raw, np.uint8, end - at, at)))
        at = end
    found = np.concatenate(parts)
    words = min(words, len(found))
    if not words:
        return found
    joined = np.zeros(len(found) - words + 1, np.uint64)
    for k in range(words):
        joined = _mixed(joined + found[k:k + len(joined)], k % len(_ODD))
    joined.sort()
    return joined[np.append(True, joined[1:] != joined[:-1])]


def _key(tokens: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(tokens.tobytes())


def _head(key: bytes) -> int:
    """A 64-bit name of a set for the places where sets meet, equal to Spark's xxhash64."""
    return xxhash.xxh64_intdigest(key, 42)


def _marks(tokens: np.ndarray, numbers: int = MARKS) -> np.ndarray:
    odd = np.bincount((tokens >> np.uint64(20)).astype(np.int64) % (64 * numbers), minlength=64 * numbers) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _full_marks(tokens: np.ndarray) -> np.ndarray:
    """Marks with a bit or two for every shingle; their count is a power of two."""
    return _marks(tokens, 1 << (max(0, len(tokens) - 1) // 64).bit_length())


def first_shingles(tokens: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set; any set that overlaps far enough shares one of them."""
    many = len(tokens) - -(-percent * len(tokens) // 100) + 1
    own = tokens[~common]
    first = own[np.argsort(_mixed(own, 0))[:many]]
    if len(first) < many:
        rest = tokens[common]
        first = np.append(first, rest[np.argsort(_mixed(rest, 0))[:many - len(first)]])
    return first


def _set_facts(docs: DataFrame, words: int) -> DataFrame:
    """For each row of (doc_id, text, body) its set's size, key and marks; for each batch the shingles common in it."""
    names = ["doc_id", "body", "n", "key", "marks", "shingle", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch.column("text").to_pylist()]
            sizes = [len(s) for s in sets]
            found, times = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
            often = times >= max(2, sum(sizes) * COMMON_SHARE / 2)
            found, times, none = found[often], times[often], [None] * len(sets)
            blank = [None] * len(found)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column("doc_id"), pa.array(blank, batch.column("doc_id").type)]),
                pa.concat_arrays([batch.column("body"), pa.array(blank, pa.int64())]),
                pa.array([*sizes, *blank], pa.int64()), pa.array([*map(_key, sets), *blank], pa.binary()),
                pa.array([*map(_marks, sets), *blank], pa.list_(pa.int64())),
                pa.concat_arrays([pa.array(none, pa.int64()), pa.array(found.view(np.int64))]),
                pa.concat_arrays([pa.array(none, pa.int64()), pa.array(times, pa.int64())])], names)

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, body bigint, n bigint, key binary, marks array<bigint>, "
                                "shingle bigint, times bigint")


def _is_common(tokens: np.ndarray, common: np.ndarray) -> np.ndarray:
    return common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens if len(common) else np.zeros(len(tokens), bool)


def _classes(n: int, percent: int) -> set[int]:
    """The size classes of a set of ``n`` shingles; sets that may be linked have one in common.

    Class 0 has the small sets.  With a low ``percent`` there is no other, as parts would then hold too little.
    """
    if percent < PARTED_PERCENT:
        return {0}
    return {max(0, 1 + math.floor(math.log(size / PARTED, CLASS_RATIO))) for size in (n, -(-n * percent // 100))}


def first_parts(tokens: np.ndarray, common: np.ndarray, percent: int, size_class: int) -> tuple[np.ndarray, np.ndarray]:
    """The first parts of a set, as numbers, and how many shingles of each are not common.

    Sets of a class are cut at the same places of the order of all shingles.  A shingle that only one of two sets has
    spoils one part, so more parts than such shingles are allowed must include an equal one.  That holds for any
    order of parts that looks at their content alone; here the fullest come first, and common shingles do not count.
    """
    largest = PARTED * CLASS_RATIO ** size_class * 100 / percent
    cuts = np.uint64(SPARE_PARTS * (largest * (100 - percent) / percent + 1))
    place = (tokens >> np.uint64(32)) * cuts >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    parts = _mixed(np.add.reduceat(_mixed(tokens, 1), starts) + cuts, 2)
    own = np.add.reduceat((~common).astype(np.int64), starts)
    first = np.lexsort((parts, -own))[:len(tokens) * (100 - percent) // percent + 1]
    return parts[first], own[first]


def _listings(docs: DataFrame, words: int, percent: int, common: np.ndarray, under_common: bool) -> DataFrame:
    """(part, head, n, most, own): every set under its first parts, those of common shingles only or the others.

    A part of a small set is one shingle.  ``most`` bounds what the set shares with others that it
    meets there first: for small sets, this shingle and those behind it.  ``own`` counts the set's shingles that are not common.
    """
    least = -(-percent // (100 - percent))  # smaller sets can only be equal

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_key(s): s for s in (shingles(text, words) for text in batch.column("text").to_pylist()) if len(s) >= least}
            parts, heads, facts = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty((0, 3), np.int32)]
            for key, tokens in sets.items():
                often, n = _is_common(tokens, common), len(tokens)
                for size_class in _classes(n, percent):
                    if size_class:
                        first, own = first_parts(tokens, often, percent, size_class)
                        most = np.full(len(first), n)
                    else:
                        first = first_shingles(tokens, often, percent)
                        own, most = ~_is_common(first, common), n - np.arange(len(first))
                    at = np.flatnonzero((own == 0) == under_common)
                    parts.append(first[at])
                    heads.append(np.full(len(at), _head(key), np.uint64))
                    facts.append(np.stack([np.full(len(at), n), most[at], np.full(len(at), n - often.sum())], 1).astype(np.int32))
            n, most, own = np.concatenate(facts).T
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.concatenate(heads).view(np.int64)),
                                              pa.array(n), pa.array(most), pa.array(own)], ["part", "head", "n", "most", "own"])

    return docs.select("text").mapInArrow(run, "part bigint, head bigint, n int, most int, own int")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder, where columns take far less room than in a checkpoint."""
    path = work_dir(df.sparkSession, "shingle-join")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sets(docs: DataFrame, words: int, value: Callable[[np.ndarray], list[np.ndarray]]) -> DataFrame:
    """(name, key, value): what is wanted of the set of every row of (name, text), as lists of shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch.column("text").to_pylist()]
            values = [[part.view(np.int64) for part in value(s)] for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(map(_key, sets), pa.binary()),
                                              pa.array(values, pa.list_(pa.list_(pa.int64())))], ["name", "key", "value"])

    return docs.mapInArrow(run, f"name {docs.schema['name'].dataType.simpleString()}, key binary, value array<array<bigint>>")


def _enough(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return shared * 100 >= (n_a + n_b - shared) * percent


def _few(differing: Column, percent: int) -> Column:
    """Whether sets a and b may be linked although at least so many shingles are in one of them only."""
    return differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def _alike(percent: int) -> Column:
    """Whether the marks of sets a and b allow a link: each differing mark takes a shingle that only one of them has."""
    return _few(sum(F.bit_count(F.col("marks_a")[k].bitwiseXOR(F.col("marks_b")[k])) for k in range(MARKS)), percent)


def _fully_alike(a: Column, b: Column, percent: int) -> Column:
    """The same for full marks.  Where one set has twice as many, its halves are laid on each other."""
    def cut(own: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(own) > half, F.zip_with(F.slice(own, 1, half), F.slice(own, half + 1, half), Column.bitwiseXOR)).otherwise(own)

    differing = F.zip_with(cut(a, b), cut(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return _few(F.aggregate(differing, F.lit(0), lambda x, y: x + y), percent)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the name and value of both sets."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("key").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("name", "value")]), side)
    return pairs


def _open_pairs(listed: DataFrame, percent: int) -> DataFrame:
    """(a, b), the heads of sets of different components that meet under a part and may overlap far enough.

    Sets of equal size and bound act as one when it is decided who may meet whom, so a large
    family whose members are linked already forms no pairs.
    """
    groups = listed.groupBy("part").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    listed = _stored(listed.join(groups.where("low != high").select("part", "size"), "part"))

    def sides(rows: DataFrame) -> list[DataFrame]:
        return [rows.select("part", F.col("head").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("n", "most", "component", "marks")])
                for s in "ab"]

    enough = _enough(F.least("most_a", "most_b"), F.col("n_a"), F.col("n_b"), percent)
    a, b = sides(listed.where(F.col("size") <= DIRECT))
    direct = a.join(b, "part").where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b")) & enough & _alike(percent))

    large = listed.where(F.col("size") > DIRECT)
    kinds = large.groupBy("part", "n", "most").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    one, other = (kinds.select("part", *[F.col(c).alias(f"{c}_{s}") for c in ("n", "most", "low", "high")]) for s in "ab")
    settled = (F.col("low_a") == F.col("high_a")) & (F.col("low_b") == F.col("high_b")) & (F.col("low_a") == F.col("low_b"))
    may = one.join(other, "part").where(~settled & (F.struct("n_a", "most_a") <= F.struct("n_b", "most_b")) & enough) \
        .select("part", "n_a", "most_a", "n_b", "most_b")
    a, b = sides(large)
    met = a.join(may, ["part", "n_a", "most_a"]).join(b, ["part", "n_b", "most_b"]) \
        .where((F.col("component_a") != F.col("component_b")) & _alike(percent))
    return direct.select("a", "b").unionByName(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per input row.

    Two documents are linked if their sets of distinct shingles share at least ``percent`` of
    their union (50 to 99).  ``component_id`` is the smallest id reachable through links.
    Documents without words are linked with nothing.  Rows without an id join the component
    of equal sets but link no others; rows that share an id share a component.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("body", F.xxhash64("text"))
    found = _stored(_set_facts(rows, words))
    facts = found.where("key is not null")
    total = facts.agg(F.sum("n")).first()[0] or 0
    often = found.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times")) \
        .where(F.col("times") >= total * COMMON_SHARE / 2).select("shingle").toArrow()
    common = np.sort(often.column("shingle").to_numpy().view(np.uint64))

    # Rare parts stand in few sets, so each of their groups fits one task; the members of
    # common ones stay where they are and learn their central member.
    under, central = Window.partitionBy("part"), F.struct("own", "head", "n", "most")
    rare = _listings(rows, words, percent, common, False) \
        .withColumns({"hub": F.min(central).over(under), "last": F.max("head").over(under), "first": F.min("head").over(under)}) \
        .where("first != last").drop("first", "last")
    shared = _listings(rows, words, percent, common, True)
    hubs = _stored(shared.groupBy("part").agg(F.min(central).alias("hub"), F.count("*").alias("size")).where("size > 1").drop("size"))
    shared = shared.join(F.broadcast(hubs) if hubs.count() <= BROADCAST_ROWS else hubs, "part")
    hub = F.when(_enough(F.least("most", "hub.most"), F.col("n"), F.col("hub.n"), percent), F.col("hub.head"))
    met = _stored(rare.unionByName(shared).withColumn("hub", hub).drop("own"))

    named = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "body")).alias("least")
    names = _stored(facts.where("n > 0").groupBy("key").agg(named, F.min("n").alias("n"), F.min("marks").alias("marks"))
                    .select("key", F.xxhash64("key").alias("head"), F.col("least.doc_id").alias("name"), "least.body", "n", "marks"))

    def sets_of(pairs: DataFrame, value: Callable[[np.ndarray], list[np.ndarray]]) -> DataFrame:
        wanted = names.join(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "key", "left_semi").select("name", "body")
        wanted = _stored(wanted)
        if wanted.count() <= BROADCAST_ROWS:  # texts stay where they are; more rows than this meet them in a shuffle
            wanted = F.broadcast(wanted)
        texts = rows.join(wanted, rows.doc_id.eqNullSafe(wanted.name) & (rows.body == wanted.body)).select("name", "text")
        return _with_sets(pairs, _stored(_sets(texts, words, value)))

    def links(pairs: DataFrame) -> DataFrame:
        """(a, b, name_a, name_b) of those of the ``pairs`` of heads that overlap far enough."""
        pairs = pairs.distinct()
        for side in "ab":
            pairs = pairs.join(names.select(F.col("head").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("key", "n", "marks")]), side)
        pairs = _stored(pairs.where(_alike(percent)).select(F.col("key_a").alias("a"), F.col("key_b").alias("b"), "n_a", "n_b"))
        met = sets_of(pairs, lambda s: [_full_marks(s)]).where(_fully_alike(F.col("value_a")[0], F.col("value_b")[0], percent))
        whole = sets_of(_stored(met.select("a", "b").distinct()), lambda s: [s])
        one, other = F.col("value_a")[0], F.col("value_b")[0]
        near = _enough(F.size(F.array_intersect(one, other)), F.size(one), F.size(other), percent)
        return _stored(whole.where(near).select("a", "b", "name_a", "name_b"))

    stars = links(met.where("head != hub").select(F.col("head").alias("a"), F.col("hub").alias("b")))
    joined = connected_components(stars, "a", "b")
    placed = names.join(joined, names.key == joined.node, "left").select("head", F.coalesce("component", "key").alias("component"), "marks")
    more = links(_open_pairs(met.drop("hub").join(placed, "head"), percent))

    classes = connected_components(stars.unionByName(more), "name_a", "name_b")
    classes = names.join(classes, F.col("name") == F.col("node"), "left").select("key", F.coalesce("component", "name").alias("component_id"))
    whole = facts.where("n > 0").join(classes, "key").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return whole.unionByName(facts.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def similar_document_report(spark: SparkSession, root: str) -> DataFrame:
    """Group all ``documents`` that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, root, "documents"))
