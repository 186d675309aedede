"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle matching.

Two 64-bit fingerprints that differ in at most 2r bits have a common neighbour within r
bits of each.  So every fingerprint stands for all its variants within r bits, and two
fingerprints are linked exactly when they share a variant.

Shipping each variant as a row would multiply the data two-thousandfold for r = 2.
Instead the leading bits of the variants choose the group to which a fingerprint is
sent, once per distinct prefix; its variants in the remaining bits are generated inside
the group.  Every variant is still compared, but a fingerprint travels a few dozen times.
Within a group, fingerprints that share variants collapse to one link each, so a large
family of near copies yields as many links as members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.operators.graph import connected_components
from floodscope.session import checkpointed
from floodscope.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Variants held at a time inside a group: 8 bytes each, several arrays.
VARIANTS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 if it has no words.

    Words are separated by ASCII white space and A-Z is lower-cased.  Repeated shingles
    count each time; fewer words than a shingle form one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[min(shingle, len(words)) - 1:])],
                      dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fp): the fingerprint of every row as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, rows.select("doc_id").withColumn("fp", F.lit(0).cast("bigint")).schema)


def _masks(bits: int, radius: int) -> list[tuple[int, int]]:
    """(mask, number of bits set) of every way to flip up to ``radius`` of ``bits`` bits."""
    return [(sum(1 << b for b in c), r) for r in range(radius + 1) for c in combinations(range(bits), r)]


def _shared(values: np.ndarray, left: np.ndarray, bits: int, root: np.ndarray) -> np.ndarray:
    """Lower ``root`` of every fingerprint to the smallest one it is linked to.

    ``values`` holds the low ``bits`` bits of each fingerprint, ``left`` how many of them
    may still be flipped.
    """
    parts = [(np.flatnonzero(left >= r), mask) for mask, r in _masks(bits, int(left.max()))]
    variants = np.concatenate([values[own] ^ np.uint64(mask) for own, mask in parts])
    ordered = np.sort(variants)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return root
    owner = np.concatenate([own for own, _ in parts])
    at = np.minimum(np.searchsorted(twice, variants), len(twice) - 1)
    hit = twice[at] == variants
    at, owner = at[hit], owner[hit]
    while True:
        least = np.full(len(twice), np.iinfo(np.int64).max)
        np.minimum.at(least, at, root[owner])
        lower = root.copy()
        np.minimum.at(lower, owner, least[at])
        if (lower == root).all():
            return root
        root = lower


def _link(fps: np.ndarray, values: np.ndarray, left: np.ndarray, bits: int, found: list) -> None:
    """Collect (fingerprint, smaller linked fingerprint) rows, splitting on the next bit while too large."""
    if len(fps) < 2:
        return
    ball = len(_masks(bits, int(left.max())))
    if len(fps) * ball <= VARIANTS_AT_ONCE or bits <= 1:
        root = _shared(values, left, bits, fps.copy())
        own = root != fps
        found.append((fps[own], root[own]))
        return
    top = np.uint64(1 << (bits - 1))
    for side in (np.uint64(0), top):
        flip = (values & top) != side
        keep = ~flip | (left > 0)
        _link(fps[keep], values[keep] & ~top, (left - flip)[keep], bits - 1, found)


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fp, near): links that connect all fingerprints within ``max_bits`` of each other.

    ``fps`` holds distinct fingerprints in column fp.  Both ends of a link are reachable
    from each other through steps of at most ``max_bits`` bits, and every such step is
    covered.  ``max_bits`` must be even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side flips half of the bits")
    radius = max_bits // 2
    prefix = min(28, max(8, fps.count().bit_length() - 8))
    flips = F.array(*[F.struct(F.lit(mask).alias("mask"), F.lit(radius - r).alias("left"))
                      for mask, r in _masks(prefix, radius)])
    dealt = fps.select("fp", F.explode(flips).alias("flip")).select(
        F.shiftrightunsigned("fp", 64 - prefix).bitwiseXOR(F.col("flip.mask")).alias("bucket"), "fp", "flip.left")

    def run(group: pa.Table) -> pa.Table:
        own = group.column("fp").to_numpy()
        low = own.view(np.uint64) & np.uint64((1 << (64 - prefix)) - 1)
        found: list = []
        _link(own, low, group.column("left").to_numpy(), 64 - prefix, found)
        pairs = np.unique(np.concatenate([np.stack(p, axis=1) for p in found]), axis=0) if found else np.empty((0, 2), "i8")
        return pa.table({"fp": pairs[:, 0], "near": pairs[:, 1]})

    return dealt.groupBy("bucket").applyInArrow(run, "fp bigint, near bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per input row.

    ``component_id`` is the smallest id reachable through links of at most ``max_bits``
    differing bits.  Documents without words have fingerprint zero and are linked like
    any other.  Rows without an id keep their place but never name a component.
    """
    rows = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    fps = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    linked = connected_components(near_links(fps.select("fp"), max_bits), "fp", "near")
    rooted = fps.join(linked, fps.fp == linked.node, "left") \
        .select("fp", "first", F.coalesce("component", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Group all ``documents`` whose fingerprints are within four bits of each other."""
    return near_duplicates(read_table(spark, root, "documents"))
