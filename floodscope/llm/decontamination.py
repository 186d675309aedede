"""Benchmark decontamination: find test passages inside training documents.

The test items are cut into windows of consecutive normalised words.  The hashes of
these windows are broadcast, every word position of every document is looked up in
them, and each hit is verified against the words of the window.  Overlapping hits merge
by counting distinct word positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.text import fold_ascii, text_or_empty
from floodscope.session import checkpointed
from floodscope.sources.tables import read_table

WINDOW = 10
# Hashes broadcast at a time: 8 bytes each, so a block stays below about 100 MB of memory.
BLOCK_ROWS = 2_000_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same words in text that still has its capitals.
CASED_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters of folded text."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def item_windows(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, gram, n): each item's windows; an item of fewer words is one window."""
    w = items.select(F.col(id_col).cast("string").alias("item"), words(fold_ascii(text_or_empty(text_col))).alias("w"))
    w = w.where(F.size("w") > 0).withColumn("n", F.least(F.size("w"), F.lit(window)))
    at = w.select("item", "n", "w", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("n") + 1)).alias("i"))
    return at.select("item", "n", F.array_join(F.slice("w", F.col("i"), F.col("n")), " ").alias("gram")).distinct()


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_rows: int = BLOCK_ROWS,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, n, item): every place where a window of an item occurs in a document.

    ``start`` counts words from 1.  Null and empty texts have no words and no hits.  The
    windows are broadcast in blocks of at most ``block_rows`` hashes; a larger test set
    costs one more pass over the documents per block, never a larger broadcast.
    """
    grams = checkpointed(item_windows(items, window))
    hashes = grams.select(F.xxhash64("gram").alias("h"), "n").distinct()
    lengths = sorted(r.n for r in hashes.select("n").distinct().collect())  # at most ``window`` values
    blocks = -(-hashes.count() // block_rows)
    body = docs.select(F.col(id_col).alias("doc_id"), words(fold_ascii(text_or_empty(text_col))).alias("w"))
    hits = None
    for n in lengths:
        last = F.size("w") - n + 1
        starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1))))
        at = body.select("doc_id", "w", F.explode(starts).alias("start"))
        at = at.select("doc_id", "start", F.array_join(F.slice("w", F.col("start"), n), " ").alias("gram"))
        at = at.withColumn("h", F.xxhash64("gram"))
        for block in range(blocks):
            part = hashes.where((F.col("n") == n) & (F.pmod("h", F.lit(blocks)) == block)).select("h")
            found = at.join(F.broadcast(part), "h", "left_semi").select("doc_id", "start", "gram")
            hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit(1).alias("start"), F.lit(1).alias("n"),
                           F.lit("").alias("item")).limit(0)
    # The words themselves decide; the hash only selected candidates.
    return hits.join(grams, "gram").select("doc_id", "start", "n", "item")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids), one row per document.

    ``n_hit`` counts the words inside any occurrence of a test window, ``item_ids`` lists
    the items found, sorted as strings.  Rows repeated with one id share their hits, and so do
    rows without an id.
    """
    found = contaminated_words(docs, items, window, id_col=id_col, text_col=text_col)
    # A document's hits are bounded by its own length, so they fit wherever its text did.
    hit = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("spans"),
                                      F.array_sort(F.collect_set("item")).alias("item_ids"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1)))
    hit = hit.select("doc_id", "item_ids", F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"))
    n_words = F.size(F.array_remove(F.split(text_or_empty(text_col), CASED_SEPARATORS), ""))
    counts = docs.select(F.col(id_col).alias("doc_id"), n_words.cast("bigint").alias("n_words"))
    hit = hit.withColumnRenamed("doc_id", "hit_id")
    return counts.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain passages of the ``benchmark`` items, and how much of them."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
