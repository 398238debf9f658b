"""The corpus jobs over a folder of Parquet tables, one function of (spark, tables folder) each."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import (
    archives,
    contamination,
    filter_audit,
    language,
    licenses,
    mixing,
    neighbours,
    pages,
    quality,
    simhash,
    tokens,
    toxicity,
)
from tracklake.sources.tables import read_table

#: The result of ``filter_interactions`` in DuckDB's SQL.
FILTER_INTERACTIONS_SQL = resources.files(__package__).joinpath("filter_audit.sql").read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its group of near duplicates."""
    return simhash.near_duplicates(spark, read_table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every web page."""
    return pages.extract(spark, read_table(spark, tables, "pages"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    docs = read_table(spark, tables, "documents")
    return quality.score(spark, docs, quality.fit(spark, docs, read_table(spark, tables, "labels")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest(spark, vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License and copyright notices in every document."""
    return licenses.find_notices(spark, read_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contamination.find_leaks(spark, read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def token_counts(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document; ``model_file`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.count_tokens(spark, read_table(spark, tables, "documents"), model_file)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every web page's record after writing all pages to web archives and reading these back."""
    return archives.archive_and_read_back(spark, read_table(spark, tables, "pages"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from the documents that name theirs."""
    docs = read_table(spark, tables, "documents")
    return language.identify(spark, docs, language.fit(spark, docs))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's size and target."""
    planned = mixing.copies(spark, read_table(spark, tables, "documents"))
    return planned.withColumn("taken", F.col("size") * F.col("copies"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score and its toxic passages, learned from the labelled documents."""
    docs = read_table(spark, tables, "documents")
    return toxicity.score(spark, docs, toxicity.fit(spark, docs, read_table(spark, tables, "labels")))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove in each language, for every order of applying them."""
    return filter_audit.audit(spark, read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
