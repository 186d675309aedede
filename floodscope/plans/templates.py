"""Templates of rejected lines: which programs and formats the parser cannot read.

A line's template keeps the words that many lines share and puts ``<*>`` for everything between
them.  Lines whose template is rare get a coarser one, of more frequent words, until the
template stands for enough lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodscope.operators import records as rec
from floodscope.session import checkpointed
from floodscope.sources.tables import topic_messages

ANYTHING = "<*>"
SHARE = 0.02
# Words of a coarser template are this many times as frequent.
COARSER = 4
# Words with this many digits are times, addresses or numbers, which tell nothing of the format.
VARIABLE = r"([0-9][^0-9]*){5}"


def _template(words: Column, kept: list[str]) -> Column:
    """The words in ``kept`` with one mark for each run of others."""
    marked = F.array_join(F.transform(words, lambda w: F.when(w.isin(kept), w).otherwise(F.lit(ANYTHING))), " ")
    return F.regexp_replace(marked, r"<\*>( <\*>)+", ANYTHING)


def line_templates(lines: DataFrame, share: float = SHARE) -> DataFrame:
    """(template, n_lines, example) that together cover all ``lines`` (value, n); ``n`` counts equal lines.

    Every template stands for at least ``share`` of the lines, so there are at most 1 / ``share``
    of them, besides ``<*>`` for lines that have too little in common with others, and null for
    null lines.  ``example`` is the smallest line of a template.
    """
    rest = checkpointed(lines.select("value", "n", F.split("value", " ").alias("words")))
    found = [rest.where("value is null").select(F.lit(None).cast("string").alias("template"), "n", "value")]
    rest = rest.where("value is not null")
    total = rest.agg(F.sum("n")).first()[0] or 0
    words = rest.select(F.explode(F.array_distinct("words")).alias("word"), "n").where(~F.col("word").rlike(VARIABLE))
    # Few words are that frequent: at most those of an average line, divided by ``share``.
    common = words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= share * total).collect()
    least = share
    while least <= 1:
        kept = [r.word for r in common if r.n >= least * total]
        shaped = checkpointed(rest.withColumn("template", _template(F.col("words"), kept)))
        often = shaped.where(F.col("template") != ANYTHING).groupBy("template").agg(F.sum("n").alias("lines")) \
            .where(F.col("lines") >= share * total).select("template")
        found.append(shaped.join(often, "template", "left_semi").select("template", "n", "value"))
        rest = shaped.join(often, "template", "left_anti").select("value", "n", "words")
        least *= COARSER
    found.append(rest.select(F.lit(ANYTHING).alias("template"), "n", "value"))
    return reduce(DataFrame.unionByName, found).groupBy("template") \
        .agg(F.sum("n").alias("n_lines"), F.min("value").alias("example"))


def rejected_line_templates(spark: SparkSession, root: str, share: float = SHARE) -> DataFrame:
    """The templates of all lines that the parser rejects, with the number of records of each."""
    rejected = rec.reject_records(topic_messages(spark, root))
    return line_templates(rejected.groupBy("value").agg(F.count("*").alias("n")), share)
