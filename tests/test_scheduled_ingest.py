"""Scheduled runs on one warehouse, and other edge cases on rows made up for the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tracklake import jobs
from tracklake.operators.catalog import ready_exercises, validation_error
from tracklake.operators.metrics import parse_access_log
from tracklake.plans import ingest


def test_every_run_takes_the_next_exercise(spark, data_root):
    base, root = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="scheduled-")
    manifest, meta = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("manifest_entries", "exercise_meta"))
    order = [r["exercise_id"] for r in ready_exercises(manifest, meta).orderBy(F.desc("position"), F.desc("entry_id")).collect()]
    first = jobs.process_ready_exercise(spark, base, warehouse_root=root).collect()
    after = ingest.current_manifest(spark, manifest, root)
    assert first[0]["exercise_id"] == order[0]
    moved = after.filter((F.col("id") == order[0]) & (F.col("state") == "processed"))
    if sum(first[0][1:]):
        assert moved.count() >= 1
        assert jobs.process_ready_exercise(spark, base, warehouse_root=root).first()["exercise_id"] == order[1]
    else:
        assert moved.count() == 0
    assert after.columns == manifest.columns and after.count() == manifest.count()


def test_short_description_with_a_final_newline(spark):
    rows = spark.createDataFrame([("create", "abcde\n"), ("create", "abcdef"), ("create", None)], "action string, description string")
    none = F.lit(None).cast("string")
    got = rows.select(validation_error(F.col("action"), none, none, F.col("description"))).collect()
    assert [r[0] for r in got] == ["invalid_short_description", None, None]


def test_access_lines_with_repeated_keys(spark):
    lines = ['{"status": 200, "a": 1, "status": 404, "response_time": 0.5}', '{"status": 200, "status": "404"}', '{"status": 200', '{"a" 1}', '{"status": 201}']
    rows = [(k, "access", "f", k, None, line) for k, line in enumerate(lines)]
    logs = spark.createDataFrame(rows, "line_id long, source string, file string, line_no long, captured_at timestamp, line string")
    got = {r["line_id"]: (r["status"], r["response_time"]) for r in parse_access_log(logs).collect()}
    assert got == {0: (404, 0.5), 1: (None, None), 2: (None, None), 3: (None, None), 4: (201, None)}
