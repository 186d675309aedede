"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents are tokenised once, in parallel.  Packing then works in synchronous rounds
from the longest pieces to the shortest: all pieces of one length are matched at once
against the open gaps, each taking the smallest gap that still holds it; pieces that
want the same gap are told apart by their rank; the gaps shrink and the next round
begins.  Pieces of equal length are interchangeable, so a round needs only their number,
not their rows: the tables of lengths and of gaps have at most as many rows as a sequence
has tokens, whatever the size of the corpus.  The rows find their place by their rank.
"""

from __future__ import annotations

import base64
import bisect
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from floodscope.session import checkpointed
from floodscope.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern and the special token that belong to this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# Ranks are counted in slices of each length, then shifted by the slices before: at least
# so many slices, and more once all pieces together would fill them with this many each.
RANK_SLICES = 256
PIECES_PER_SLICE = 1_000_000


@lru_cache(maxsize=4)
def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file; a worker process keeps it between tasks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=4)
def full_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of the same vocabulary in the .json file beside a rank file."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(text: str, path: str) -> np.ndarray:
    """The token ids of ``text``.

    The fast encoder backtracks over white space and refuses runs of about a million such
    characters; the full tokenizer takes these texts and gives the same ids.
    """
    try:
        return encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(full_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's tokens, cut only if longer than a sequence.

    A document ends with one end-of-document id; a null text counts as empty.  When a
    document is cut, its first piece takes the remainder and all others are full.
    """
    names = ["doc_id", "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for at, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(token_ids(text or "", vocabulary), END_OF_DOCUMENT).astype("<u4")
                n = len(ids)
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(at, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            own, piece, start, length, ids = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own, pa.int64())), pa.array(piece, pa.int32()),
                                              pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                              pa.array(ids, pa.binary())], names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, piece int, start bigint, "
                                "length bigint, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, in sequences of ``capacity``.

    Each entry (length, rank, per, sequence, offset) says: from this rank on, pieces of
    this length fill the sequences from ``sequence`` on, ``per`` to each, starting at
    ``offset``.  An entry ends where the next one of its length begins.
    """
    places, gaps, open_at, used = [], [], {}, 0  # open_at: gap -> [(first sequence, how many)]
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, many = open_at[gap].pop()
            else:
                gap, first = capacity, used
                many = -(-left // (capacity // length))
                used += many
            per = gap // length
            full = min(many, left // per)
            if full:
                places.append((length, rank, per, first, capacity - gap))
                closed = [(gap - per * length, first, full)]
                rank, left = rank + full * per, left - full * per
            else:
                places.append((length, rank, per, first, capacity - gap))
                closed, full, left = [(gap - left * length, first, 1)], 1, 0
            for rest, start, n in [*closed, (gap, first + full, many - full)]:
                if rest and n:
                    if rest not in open_at:
                        open_at[rest] = []
                        bisect.insort(gaps, rest)
                    open_at[rest].append((start, n))
            if gap in open_at and not open_at[gap]:
                del open_at[gap]
                gaps.remove(gap)
    return places


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place there, gapless from 0.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``) and is read more than
    once, so pass a stored table.  Rows repeated in full get places of their own.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slices = max(RANK_SLICES, sum(counts.values()) // PIECES_PER_SLICE)
    places = best_fit(counts, capacity)
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.int64(1) << 50
        keys = table[:, 0] * top + table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            _, since, per, first, offset = table[np.searchsorted(keys, length * top + rank, side="right") - 1].T
            nth = rank - since
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(first + nth // per),
                                              pa.array(offset + nth % per * length)], [*kept, "sequence_id", "offset"])

    sliced = pieces.drop("sequence_id", "offset", "rank", "slice") \
        .withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shift = sliced.groupBy("length", "slice").agg(F.count("*").alias("n")) \
        .select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece"))
    ranked = sliced.withColumn("within", within).join(shift, ["length", "slice"]) \
        .withColumn("rank", F.col("shift") + F.col("within") - 1).drop("within", "shift", "slice")
    schema = ranked.drop("rank").withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    return ranked.mapInArrow(run, schema)


def pack_texts(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every document.

    ``vocabulary`` is the path of a token rank file that every executor can read, with the
    tokenizer's .json file of the same name beside it; without it, the byte-level vocabulary
    in the folder named by TOKENIZER_DIR is used.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = token_pieces(docs, path, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(checkpointed(pieces), capacity)


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Pack all ``documents`` into as few sequences of 2,048 tokens as best fit finds."""
    return pack_texts(read_table(spark, root, "documents"))
