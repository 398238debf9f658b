"""Mixing sources to target weights by repeating or thinning out their documents.

Everything is DataFrame expressions. A source's repetition rate is its target
over its size. Each document is taken floor(rate) times, and once more with a
probability equal to the fraction, decided by a hash of its id and text, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.sources.warehouse import snapshot

MOST_REPEATS = 3
WEIGHTS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) for ``sizes(source, source_size)``, one row for each source.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share the
    sum of all sizes. No target exceeds three times its source's size; what is
    over goes to the others by weight. With sources ordered by limit over weight, those
    that reach their limit come first, so one pass of running sums finds the level that the
    rest share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(1))
    return (
        sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % WEIGHTS + 1)
        .withColumn("most", F.col("source_size") * F.lit(MOST_REPEATS).cast("double"))
        .withColumn("need", F.col("most") / F.col("weight"))
        .withColumn("before", F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("left", F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(every) - F.coalesce("before", F.lit(0.0))) / F.col("left"))
        .withColumn("shared", F.max(F.when(F.col("level") <= F.col("need"), F.col("level"))).over(every))
        .select(
            "source",
            "source_size",
            F.least(F.col("most"), F.coalesce(F.col("shared") * F.col("weight"), F.col("most"))).alias("target"),
        )
    )


ADDED = ["size", "source_size", "target", "copies"]


def _planned(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs(doc_id, source, text)``, and ``row`` if there, with the columns of ``ADDED``, each under its name after an underscore."""
    sized = docs.withColumn("_size", word_count(F.col("text").cast("string")))
    totals = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = snapshot(spark, source_targets(totals), "source-targets").toDF("_source", "_source_size", "_target")
    rate = F.coalesce(F.try_divide("_target", "_source_size"), F.lit(0.0))
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_copies", F.floor(rate) + (chance < rate - F.floor(rate)).cast("long"))
    )


def copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, copies) of every row of ``docs``.

    ``size`` is the number of words between ASCII white space (null text: 0), and
    ``copies`` how often the mix takes the document. A source without words has
    the target 0 and gives none. Rows that are equal in doc_id and text are
    decided alike. Other columns than doc_id, source and text are not read.
    """
    planned = _planned(spark, docs.select("doc_id", "source", "text"))
    return planned.select("doc_id", *[F.col(f"_{c}").alias(c) for c in ADDED])


def mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as its source's rate asks, with its own columns."""
    taken = _planned(spark, docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")).filter("_copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")
