"""Filtering and packing stages of the corpus pipeline.

A stage takes (spark, docs, root): the documents to work on and the folder of the other
tables.  Filters return the kept documents with all their columns.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.decontamination import contaminated_words
from floodscope.llm.exact_dedup import exact_duplicates
from floodscope.llm.language_id import UNDETERMINED, held_out, language_of, learn_profiles
from floodscope.llm.packing import pack_texts
from floodscope.llm.simhash import near_duplicates
from floodscope.llm.text import fold_ascii, text_or_empty
from floodscope.sources.tables import read_table


def _key(text_sha256: Column) -> Column:
    """Tells documents apart by id and text, because ids may be null or repeated.

    Keys sort by id; those without an id come last.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), text_sha256.alias("text"))


def _text_key() -> Column:
    return _key(F.sha2(fold_ascii(text_or_empty("text")), 256))


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` with their keys as ids."""
    return docs.select(_text_key().alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """(key, doc): the rows of ``docs`` whose key is no ``doc_id`` of ``dropped``."""
    rows = docs.select(_text_key().alias("key"), F.struct("*").alias("doc"))
    return rows.join(dropped.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Keep documents in the ``wanted`` languages, or in any, and fill in ``lang`` where it is null.

    The text decides, not its label.  Null texts and texts without a letter have no language
    and go.  When no document is labelled, languages are unknown: all other texts then stay,
    unless certain languages are wanted.  Every document is judged in place, without a shuffle.
    """
    found = language_of(F.col("text"), learn_profiles(docs.where(~held_out())))
    judged = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    kept = judged.where(F.coalesce(F.col("found") != UNDETERMINED, F.lit(True)))
    if wanted is not None:
        kept = kept.where(F.col("found").isin(list(wanted)))
    return kept.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "found")).alias("doc")).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    copies = exact_duplicates(docs).where(~F.col("kept")).select(_key(F.col("text_sha256")).alias("doc_id"))
    return _without(docs, copies).dropDuplicates(["key"]).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates(_keyed(docs)).where("doc_id != component_id")).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return _without(docs, contaminated_words(_keyed(docs), read_table(spark, root, "benchmark"))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_texts(docs)
