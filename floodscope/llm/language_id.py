"""Language identification by rank-order n-gram profiles.

The most frequent letter n-grams of a language, in order, form its profile.  A text is
ranked the same way and gets the language whose profile is the least out of place: each
n-gram of the text costs the difference of its two ranks, or the profile's length if the
profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodscope.sources.tables import read_table

ORDERS = (1, 2, 3)
PROFILE = 500
# Labelled texts of each language from which its profile is counted.
SAMPLE_PER_LANGUAGE = 4_000
UNDETERMINED = "und"
Profiles = dict[str, np.ndarray]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, dtype=np.int64)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(codes, counts) of the letter n-grams of ``text``; runs of other characters are one gap."""
    points = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype="<u4")]
    points = np.concatenate([[0], points, [0]])
    points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]
    codes = []
    for order in ORDERS:
        part = np.zeros(max(0, len(points) - order + 1), dtype=np.int64)
        for k in range(order):
            part = (part << 21) | points[k:k + len(part)]
        codes.append(part[part != 0])
    return np.unique(np.concatenate(codes), return_counts=True)


def _ranked(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE, per_language: int = SAMPLE_PER_LANGUAGE,
                   lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> Profiles:
    """The profile of every language among ``labelled``, from a bounded sample of its texts.

    The sample keeps ids whose hash falls below a share that yields about
    ``per_language`` texts of each language, or all if there are fewer.  Rows without a
    language are ignored.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)).alias("place"))
    shares = rows.groupBy("lang").agg((per_language / F.count("*")).alias("share"))
    chosen = rows.join(F.broadcast(shares), "lang").where("place < share").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                codes, counts = ngrams(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes),
                                                  pa.array(counts)], ["lang", "code", "n"])

    totals = chosen.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list] = {}
    for r in top.orderBy("lang", "rank").collect():  # ``size`` rows for each language
        profiles.setdefault(r.lang, []).append(r.code)
    return {lang: np.array(codes, dtype=np.int64) for lang, codes in profiles.items()}


def classify(text: str | None, profiles: Profiles) -> tuple[str | None, float]:
    """(language, score): the score is how far the winner is ahead, from 0 to 1.

    Without profiles the language of a text with letters is unknown: null, not ``und``.
    """
    codes, counts = ngrams(text)
    if not len(codes):
        return UNDETERMINED, 0.0
    if not profiles:
        return None, 0.0
    own = _ranked(codes, counts)
    ranks = np.arange(len(own))
    costs = []
    for lang in sorted(profiles):
        profile = profiles[lang]
        order = np.argsort(profile)
        at = order[np.minimum(np.searchsorted(profile, own, sorter=order), len(profile) - 1)]
        cost = np.where(profile[at] == own, np.minimum(np.abs(at - ranks), PROFILE), PROFILE).sum()
        costs.append((int(cost), lang))
    costs.sort()
    return costs[0][1], 1.0 - costs[0][0] / (PROFILE * len(own))


def identify(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row; texts without a letter are ``und`` with score 0.

    ``lang_pred`` is null for texts with letters when there are no profiles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(t, profiles) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")


def language_of(text: Column, profiles: Profiles) -> Column:
    """The language of ``text`` as a column, so that documents can be judged where they lie; values as in ``identify``."""
    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([classify(t, profiles)[0] for t in texts.to_pylist()], pa.string())

    # Spark would work out a deterministic function again for every later use.
    return run.asNondeterministic()(text)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all documents, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, with profiles learnt from the documents not held out."""
    docs = read_table(spark, root, "documents")
    found = identify(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
