"""Text quality by hierarchical empirical Bayes.

A logistic classifier over the shape of a text gives the evidence of the document
itself.  The evidence is then combined with what is known of its host and of its path on
that host.  Both are posteriors of a beta prior: a path is drawn towards its host and a
host towards the whole corpus, the more the fewer documents it has.  How strongly is
estimated from how much hosts, and paths within hosts, really differ.  All of it is
grouped sums; no group's rows meet in one place.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.llm.text import text_or_empty
from floodscope.session import checkpointed
from floodscope.sources.tables import read_table

# Labelled documents from which the classifier is fitted.
SAMPLE = 20_000
KEEP_FROM = 0.5


def shape_features(text: Column) -> dict[str, Column]:
    """Shares and sizes that tell prose from shouting, symbol noise, lists and repetition."""
    length = F.greatest(F.char_length(text), F.lit(1))
    words = F.split(text, r"\s+")
    size = F.greatest(F.size(words), F.lit(1))
    lines = F.split(text, "\n")
    return {
        "capitals": F.char_length(F.regexp_replace(text, r"\P{Lu}+", "")) / length,
        "symbols": F.char_length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")) / length,
        "digits": F.char_length(F.regexp_replace(text, r"[^0-9]+", "")) / length,
        "distinct_words": F.size(F.array_distinct(words)) / size,
        "words_per_root": F.size(F.array_distinct(words)) / F.sqrt(size),
        "word_length": F.least(length / size, F.lit(30.0)),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "log_length": F.log(length.cast("double")),
    }


def fit_evidence(rows: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[dict[str, float], float]:
    """(weights, intercept) of the classifier, from about ``sample`` labelled rows.

    ``rows`` holds doc_id and the features, ``labels`` doc_id and quality (0 or 1).
    Without labels of both kinds the classifier says nothing: all weights are 0.
    """
    names = [c for c in rows.columns if c not in ("doc_id", "host", "path")]
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = sample / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(share, 1.0) * (1 << 30))
    train = checkpointed(rows.join(chosen, "doc_id").select("label", *names))
    if train.select("label").distinct().count() < 2:
        return dict.fromkeys(names, 0.0), 0.0
    data = VectorAssembler(inputCols=names, outputCol="features").transform(train)
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(data)
    return dict(zip(names, map(float, model.coefficients))), float(model.intercept)


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the prior above these groups is worth, by the method of moments.

    ``groups`` has n and s, the number of documents and the sum of their evidence.
    """
    rate = F.col("s") / F.col("n")
    noise = mean * (1 - mean)
    spread = groups.where("n > 1").agg(
        F.sum(F.col("n") * (rate - mean) * (rate - mean)).alias("seen"), F.sum(noise).alias("noise"),
        F.sum(F.col("n") * noise).alias("total"), F.sum("n").alias("n")).first()
    if not spread.n or spread.seen <= spread.noise:
        return 1e6  # the groups differ no more than chance makes them
    between = (spread.seen - spread.noise) / spread.n
    return min(1e6, max(1.0, spread.total / spread.n / between - 1))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, labels: DataFrame, host_col: str, path_col: str, id_col: str = "doc_id",
                  text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """(doc_id, evidence, host_quality, path_quality, quality) for every row, all from 0 to 1.

    A null text counts as empty, a null host or path as one of its own.
    """
    shape = shape_features(text_or_empty(text_col))
    rows = checkpointed(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                                    F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
                                    *[c.cast("double").alias(name) for name, c in shape.items()]))
    weights, intercept = fit_evidence(rows, labels, sample)
    linear = sum((F.col(name) * w for name, w in weights.items()), F.lit(intercept))
    rows = rows.select("doc_id", "host", "path", (1 / (1 + F.exp(-linear))).alias("evidence"))

    paths = checkpointed(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("s")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    overall = total.s / total.n if total.n else 0.5
    k_host = _strength(hosts, F.lit(overall))
    hosts = hosts.select("host", ((F.col("s") + k_host * overall) / (F.col("n") + k_host)).alias("host_quality"))
    paths = paths.join(hosts, "host")
    k_path = _strength(paths, F.col("host_quality"))
    paths = paths.select("host", "path", "host_quality",
                         ((F.col("s") + k_path * F.col("host_quality")) / (F.col("n") + k_path)).alias("path_quality"))
    # The site's odds replace the corpus-wide odds that the classifier learnt.
    odds = _logit(F.col("evidence")) + _logit(F.col("path_quality")) - _logit(F.lit(overall))
    return rows.join(paths, ["host", "path"]).select("doc_id", "evidence", "host_quality", "path_quality",
                                                     (1 / (1 + F.exp(-odds))).alias("quality"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, with its source as host and its language as path there."""
    found = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), "source", "lang")
    return found.withColumn("keep", F.col("quality") >= KEEP_FROM)
