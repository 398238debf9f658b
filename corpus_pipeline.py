"""From raw documents to a training mix: five stages, each written before the next one reads it.

Every stage takes (spark, docs, tables folder) and returns a DataFrame with the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import contamination, language, mixing, quality, simhash
from tracklake.sources.tables import read_table
from tracklake.sources.warehouse import snapshot

LEAST_LANGUAGE_SCORE = 0.3
#: Share of known words, relative to what a text in its language should reach.
LEAST_KNOWN_WORDS = 0.3
ROW = "_row"


def _keyed(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs`` as ``doc``, each with a key of its own, as doc_id may be null or repeated. Written, so that the keys stay."""
    return snapshot(spark, docs.select(F.monotonically_increasing_id().alias(ROW), F.struct("*").alias("doc")), f"{name}-input")


def _texts(keyed: DataFrame) -> DataFrame:
    """The texts, each under its row's key instead of its doc_id."""
    return keyed.select(F.col(ROW).alias("doc_id"), "doc.text")


def _without(spark: SparkSession, keyed: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents of ``keyed`` less the rows whose key is in ``rejected.doc_id``.

    The keys are written first, so that Spark knows their size and only broadcasts a small table.
    """
    rows = snapshot(spark, rejected.select(F.col("doc_id").alias(ROW)).distinct(), name)
    return keyed.join(rows, ROW, "left_anti").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without letters, those whose language can't be told, and those in a language that no document is marked with."""
    keyed = _keyed(spark, docs, "language")
    found = language.identify(spark, _texts(keyed), language.fit(spark, docs))
    bad = found.filter((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE) | (F.col("known") < LEAST_KNOWN_WORDS))
    return _without(spark, keyed, bad, "unknown-languages")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    keyed = _keyed(spark, docs, "quality")
    model = quality.fit(spark, docs, read_table(spark, tables, "labels"))
    return _without(spark, keyed, quality.score(spark, _texts(keyed), model).filter("predicted = 0"), "poor-quality")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: of the smallest doc_id, or without doc_id if none has one."""
    keyed = _keyed(spark, docs, "near-duplicates")
    found = simhash.near_duplicates(spark, _texts(keyed)).select(F.col("doc_id").alias(ROW), "component_id")
    found = snapshot(spark, found.join(keyed.select(ROW, "doc.doc_id"), ROW), "near-duplicate-groups")
    first = found.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    others = found.join(first.select(f"first.{ROW}"), ROW, "left_anti")
    return _without(spark, keyed, others.select(F.col(ROW).alias("doc_id")), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also one without item_id."""
    keyed = _keyed(spark, docs, "benchmark")
    items = read_table(spark, tables, "benchmark").select(F.coalesce("item_id", F.lit(-1)).alias("item_id"), "text")
    return _without(spark, keyed, contamination.find_leaks(spark, _texts(keyed), items), "benchmark-leaks")


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats or thins out documents so that their sources meet the target weights."""
    return mixing.mix(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The training mix of the documents table under ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = snapshot(spark, stage(spark, docs, tables), name)
    return docs
