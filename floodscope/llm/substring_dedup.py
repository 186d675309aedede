"""Removal of long byte strings that already occurred earlier in the corpus.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts earlier: in a
document with a smaller id, or earlier in the same document.

Sorting every suffix of a corpus would multiply it many times over.  Two rules keep the
work small and exact.  First, every string of ``LENGTH`` bytes is represented by the gram
inside it with the smallest hash, so equal strings meet under the same gram, and
neighbouring strings that share their gram travel as one run of about 35.  A run whose
whole text occurred before goes at once; a run whose gram is unique stays.  Second, only
runs that share a gram but not their whole text are compared string by string, by
deep-shallow suffix sorting: a multikey sort by the first words of each string, then blind
tries for groups with a longer common prefix, which look only at the first word where a
string leaves its group's representative.

A passage that many documents quote in different surroundings puts one gram into very many
runs.  Such grams are recognised and their runs dealt out by string instead, so that no
task receives all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodscope.session import checkpointed
from floodscope.sources.tables import read_table

LENGTH = 100
GRAM = 32
# Runs compared in one group on average: each holds about 35 strings, so a group takes some 50 MB.
RUNS_PER_GROUP = 4_000
# A gram with more runs than this is dealt out by string, because one group could not hold it.
CROWDED_RUNS = 8_000
# Words of 8 bytes sorted before the tries take over.
SHALLOW_WORDS = 4
# Among one of COMMON_PARTS parts of the documents, a gram is common if it has at least COMMON_RUNS runs and
# COMMON_SHARE of the runs of all such grams.  So at most 1 / COMMON_SHARE are, few enough to broadcast.
COMMON_SHARE = 1e-5
COMMON_PARTS = 64
COMMON_RUNS = 200
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]  # multipliers that spread bits


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * _ODD[0] + b
    h ^= h >> np.uint64(29)
    h *= _ODD[1]
    return h ^ h >> np.uint64(32)


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the gram at every place, and of the string of ``LENGTH`` bytes at every place."""
    h, width, grams = data.astype(np.uint64) + np.uint64(1), 1, None
    while width < 64:
        h = _mix(h[:-width], h[width:])
        width *= 2
        if width == GRAM:
            grams = h
    return grams, _mix(h[:len(h) - (LENGTH - 64)], h[LENGTH - 64:])


def runs(data: bytes) -> tuple[np.ndarray, ...]:
    """(gram, text hash, start, count, loops) of the runs of consecutive strings that share a gram.

    ``loops`` marks runs that hold the same string twice, as text with a short period does.
    """
    if len(data) < LENGTH:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2 + (np.empty(0, bool),)
    grams, strings = _hashes(np.frombuffer(data, np.uint8))
    least, span, width = grams, LENGTH - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    # Repetitive text can hold one gram for long; a run may not outgrow the two strings that identify it.
    change = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    counts = np.diff(np.append(change, len(least)))
    pieces = -(-counts // span)
    start = np.repeat(change, pieces) + span * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    count = np.diff(np.append(start, len(least)))
    text = _mix(_mix(strings[start], strings[start + count - 1]), count.astype(np.uint64))
    loops = np.zeros(len(start), bool)
    ordered = np.sort(strings)
    if (ordered[1:] == ordered[:-1]).any():
        run = np.repeat(np.arange(len(start)), count)
        order = np.lexsort((strings, run))
        same = (strings[order][1:] == strings[order][:-1]) & (run[order][1:] == run[order][:-1])
        loops[run[order][1:][same]] = True
    return least[start], text, start, count, loops


def _all_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, gram, text, start, count, loops, again) for all runs of (doc_id, body).

    ``again`` marks runs whose text occurred earlier among the same few thousand rows.
    They need no further comparison, so a passage that a third of all documents share
    reaches its gram's group once per batch of rows, not once per document.
    """
    names = ["doc_id", "gram", "text", "start", "count", "loops", "again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(body) for body in batch.column(1).to_pylist()]
            own = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            gram, text, start, count, loops = (np.concatenate(c) for c in zip(*found)) if found else runs(b"")
            ids = batch.column(0).take(pa.array(own))
            doc = ids.fill_null(-2**63).to_numpy(zero_copy_only=False)
            order = np.lexsort((start, doc, text, gram))
            g, t, d, s = gram[order], text[order], doc[order], start[order]
            new = np.append(True, (g[1:] != g[:-1]) | (t[1:] != t[:-1]))[:len(g)]
            first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(g) else order
            again = np.empty(len(g), bool)
            again[order] = (d != d[first]) | (s != s[first])
            yield pa.RecordBatch.from_arrays([ids, pa.array(gram.view(np.int64)), pa.array(text.view(np.int64)),
                                              pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                                              pa.array(loops), pa.array(again)], names)

    return docs.mapInArrow(run, "doc_id bigint, gram bigint, text bigint, start int, count int, loops boolean, again boolean")


def equal_strings(strings: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Class number of each string; two strings of one group share it exactly when equal.

    ``strings`` holds one string of 8-byte words per row.
    """
    kind = np.unique(group, return_inverse=True)[1].astype(np.int64)
    rows = np.arange(len(strings))
    # Shallow: split the groups on one word after the other and set aside strings left alone.
    for word in range(min(SHALLOW_WORDS, strings.shape[1])):
        value, key = strings[rows, word], kind[rows]
        order = np.lexsort((value, key))
        new = np.append(True, (value[order][1:] != value[order][:-1]) | (key[order][1:] != key[order][:-1]))[:len(rows)]
        number = np.cumsum(new) - 1
        kind[rows[order]] = number + kind.max(initial=0) + 1
        rows = rows[order][np.bincount(number)[number] > 1] if len(rows) else rows
    # Deep: one level of all blind tries at a time.
    while len(rows):
        rows = rows[np.argsort(kind[rows], kind="stable")]
        key = kind[rows]
        head = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        pivot = rows[np.repeat(head, np.diff(np.append(head, len(rows))))]
        differs = strings[rows] != strings[pivot]
        away = differs.any(axis=1)
        rows, key, at = rows[away], key[away], differs[away].argmax(axis=1)
        if not len(rows):
            break
        branch = np.stack([key, at, strings[rows, at].view(np.int64)], axis=1)
        kind[rows] = np.unique(branch, axis=0, return_inverse=True)[1].reshape(-1) + kind.max() + 1
    return kind


def _repeated(table: pa.Table) -> pa.Table:
    """Spans of the strings in these runs that also start earlier, in another run."""
    doc = table.column("doc_id").fill_null(-2**63).to_numpy()
    start, count = (table.column(c).to_numpy().astype(np.int64) for c in ("start", "count"))
    bodies = table.column("body").to_pylist()
    own = np.repeat(np.arange(len(bodies)), count)
    nth = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
    ends = np.cumsum([0, *map(len, bodies)])
    data = np.frombuffer(b"".join(bodies) + bytes(8), np.uint8)
    padded = -(-LENGTH // 8) * 8
    strings = np.zeros((len(own), padded), np.uint8)
    if len(own):
        strings[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[ends[own] + nth]
    kind = equal_strings(strings.view(np.uint64), table.column("gram").to_numpy()[own])
    order = np.lexsort((start[own] + nth, doc[own], kind))
    new = np.append(True, kind[order][1:] != kind[order][:-1])[:len(order)]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else order
    later = np.zeros(len(own) + 1, bool)
    later[order] = (doc[own[order]] != doc[own[first]]) | ((start[own] + nth)[order] != (start[own] + nth)[first])
    # Neighbouring strings of one run form one span.
    begins = np.flatnonzero(later[:-1] & ~(np.append(False, later[:-2]) & (nth > 0))) if len(own) else order
    stops = np.flatnonzero(later[:-1] & ~(later[1:] & np.append(nth[1:] > 0, False))) if len(own) else order
    return pa.table({"doc_id": table.column("doc_id").take(pa.array(own[begins])),
                     "start": pa.array((start[own] + nth)[begins].astype(np.int32)),
                     "end": pa.array(((start[own] + nth)[stops] + LENGTH).astype(np.int32))})


def _common_grams(docs: DataFrame) -> DataFrame:
    """(common): grams found in very many runs, judged by a fixed part of the documents.

    The list decides only how runs are dealt to tasks; results are the same without it.
    """
    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(COMMON_PARTS)) == 0)
    counts = checkpointed(_all_runs(part).where("not again").groupBy(F.col("gram").alias("common")).agg(F.count("*").alias("n"))
                          .where(F.col("n") >= COMMON_RUNS))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= total * COMMON_SHARE).select("common")


def _repeated_strings(cut: DataFrame) -> DataFrame:
    """What ``_repeated`` finds, for runs of grams too common for one group: equal strings meet by a 128-bit hash."""
    strings = cut.select("doc_id", "start", "body", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("nth")).select(
        F.unhex(F.md5(F.substring("body", F.col("nth") + 1, LENGTH))).alias("string"),
        F.struct("doc_id", (F.col("start") + F.col("nth")).alias("start")).alias("place"))
    # Aggregated in each task before the shuffle, so a string that all runs hold stays small.
    first = checkpointed(strings.groupBy("string").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"))
    return strings.join(first, "string").where("place != first").select(
        "place.doc_id", "place.start", (F.col("place.start") + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): byte spans of (doc_id, body) that earlier strings cover; they may overlap."""
    found = _all_runs(docs).join(F.broadcast(_common_grams(docs)), F.col("gram") == F.col("common"), "left") \
        .withColumn("common", F.col("common").isNotNull())
    # Runs already known to repeat need no gram; a random one spreads them.  Runs of a common gram
    # meet by their whole text; their strings are compared in any case.
    found = found.withColumn("gram", F.when(F.col("again"), F.xxhash64("doc_id", "start"))
                             .when(F.col("common"), F.xxhash64("gram", "text")).otherwise(F.col("gram"))) \
        .withColumn("text", F.when(~F.col("again"), F.col("text")))
    place = F.struct("doc_id", "start")
    same_gram, same_text = Window.partitionBy("gram"), Window.partitionBy("gram", "text")
    differ = F.min("text").over(same_gram) != F.max("text").over(same_gram)
    found = found.withColumn("mixed", F.col("loops") | F.col("common") | differ) \
        .withColumn("again", F.col("again") | (place != F.min(place).over(same_text)))
    open_runs = checkpointed(found.where("again or mixed").select("doc_id", "gram", "start", "count", "common", "again"))
    whole = open_runs.where("again").select("doc_id", "start", (F.col("start") + F.col("count") + LENGTH - 1).alias("end"))

    mixed = open_runs.where("not again")
    groups = mixed.count() // RUNS_PER_GROUP + 1
    # Grams that the part of the documents did not show as common, but that one group could not hold.
    crowded = mixed.where("not common").groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED_RUNS)
    wanted = mixed.join(crowded, "gram", "left").groupBy("doc_id").agg(F.collect_list(
        F.struct("gram", "start", "count", (F.col("common") | F.col("n").isNotNull()).alias("crowded"))).alias("runs"))
    cut = docs.join(wanted, docs.doc_id.eqNullSafe(wanted.doc_id)).select(docs.doc_id, "body", F.explode("runs").alias("r"))
    cut = checkpointed(cut.select("doc_id", "r.gram", "r.start", "r.count", "r.crowded", F.substring(
        "body", F.col("r.start") + 1, F.col("r.count") + LENGTH - 1).alias("body")))
    partly = cut.where("not crowded").drop("crowded").groupBy(F.pmod("gram", F.lit(groups)).alias("part")) \
        .applyInArrow(_repeated, "doc_id bigint, start int, end int")
    return whole.unionByName(partly).unionByName(_repeated_strings(cut.where("crowded")))


def _without(body: bytes, spans: list[dict] | None) -> tuple[int, int, bytes]:
    """(bytes removed, maximal spans removed, remaining bytes)."""
    removed, count, kept, at = 0, 0, [], 0
    for span in sorted(spans or [], key=lambda s: s["start"]):
        if span["start"] > at or not count:
            kept.append(body[at:span["start"]])
            count += 1
            at = span["start"]
        removed += max(0, span["end"] - at)
        at = max(at, span["end"])
    return removed, count, b"".join(kept) + body[at:]


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row; ``kept`` holds the remaining bytes.

    A null text counts as empty.  Ids are whole numbers; rows without one count as
    earlier than all others.  Rows repeated with the same id and text are one document.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    spans = repeated_spans(rows).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = rows.join(spans, rows.doc_id.eqNullSafe(spans.doc_id), "left").select(rows.doc_id, "body", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(1).to_pylist()
            out = [_without(body, spans) for body, spans in zip(bodies, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(b) for b in bodies], pa.int64()), pa.array([o[0] for o in out], pa.int64()),
                 pa.array([o[1] for o in out], pa.int64()), pa.array([o[2] for o in out], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_text_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    found = without_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
