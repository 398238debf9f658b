"""The corpus pipeline over small tables."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_narrow_the_corpus(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).withColumn("_row", F.lit(5)).withColumn("known", F.lit("x"))
    before = {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.snapshot(spark, stage(spark, docs, tables), name)
        assert out.columns == docs.columns
        after = {r["doc_id"] for r in out.select("doc_id").collect()}
        assert after and after <= before
        docs, before = out, after


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    """Texts, labels and the benchmark item are made up for the test."""
    draw = random.Random(4)
    good, other, item = (" ".join(f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.choice('lmnrst')}" for _ in range(60)) for _ in range(3))
    columns = "doc_id long, text string, lang string, source string"

    def kept(stage, rows: list[tuple]) -> list[tuple]:
        docs = spark.createDataFrame([(*r, "en", "s") for r in rows], columns)
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)

    spark.createDataFrame([(None, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(100, 200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert kept(corpus_pipeline.keep_known_languages, [(1, good), (1, "123"), (None, "..."), (None, good)]) == [(1, good), (None, good)]
    copies = [(7, good), (7, good), (None, good), (3, good), (3, good), (None, other), (None, other), (7, item)]
    assert kept(corpus_pipeline.keep_one_of_near_duplicates, copies) == [(3, good), (7, item), (None, other)]
    assert kept(corpus_pipeline.drop_benchmark_leaks, [(1, good), (1, item), (None, item), (None, other)]) == [(1, good), (None, other)]
    learned = [(k, good if k % 2 else "#$% 0 " * 60) for k in range(100, 200)]
    left = kept(corpus_pipeline.keep_good_quality, [*learned, (101, "#$% 0 " * 60), (None, "#$% 0 " * 60), (None, good)])
    assert left == sorted([(k, good) for k in range(101, 200, 2)] + [(None, good)], key=str)
