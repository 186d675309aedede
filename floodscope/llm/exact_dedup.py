"""Exact duplicate removal by 128-bit content hash, with a byte comparison.

Texts count as equal when they are identical after lower-casing A-Z.  Rows are grouped
by the MD5 of that text together with the text itself, so two different texts that
collide in the hash still form two groups.  Copies collapse in the map-side aggregate:
a text that a third of all rows repeat is shuffled once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.text import fold_ascii, text_or_empty
from floodscope.sources.tables import read_table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per input row.

    The row with the largest id of each group stays.  A null text counts as empty.
    Rows repeated with the same id and text share one decision.  A row without an id is
    never the one that stays unless its whole group lacks ids; then ``keep_id`` is null
    and every row of the group is kept, because none can be named.  Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), fold_ascii(text_or_empty(text_col)).alias("body"))
    keyed = rows.select("doc_id", "body", F.unhex(F.md5("body")).alias("content_hash"))
    groups = keyed.groupBy("content_hash", "body") \
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")) \
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    # The second, longer hash tells apart the texts of a colliding group.
    members = keyed.select("doc_id", "content_hash", F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["content_hash", "text_sha256"]) \
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                "text_sha256")


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Decide for every row of ``documents`` whether it stays."""
    return exact_duplicates(read_table(spark, root, "documents"))
