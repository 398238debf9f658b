"""What jobs leave behind beside their result: catalogs, stored files, metrics and skipped captures."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F
from tracklake import jobs
from tracklake.plans import health, ingest
from tracklake.sources import files as file_sources
from tracklake.sources.tables import read_table

MIB = 1 << 20


def test_a_plain_session_can_write(tmp_path):
    """The first job of a session without any settings writes intermediate data."""
    code = (
        "from pyspark.sql import SparkSession; from tracklake.sources.warehouse import snapshot;"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate();"
        "assert spark.conf.get('spark.checkpoint.dir', None) is None; assert snapshot(spark, spark.range(3), 'rows').count() == 3"
    )
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join([os.path.dirname(os.path.dirname(__file__)), *sys.path])}
    subprocess.run([sys.executable, "-c", code], check=True, env=env, cwd=tmp_path, timeout=300)


def test_deletes_drop_metadata_and_files(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    jobs.delete_exercises(spark, base, str(tmp_path)).count()
    gone = {r["exercise_id"] for r in read_table(spark, base, "exercise_requests").filter("action = 'delete'").collect()}
    assert gone
    for name, column in (("exercise_meta", "exercise_id"), ("capture_files", "path"), ("document_files", "path")):
        before = {r[0] for r in read_table(spark, base, name).select(column).collect()}
        after = {r[0] for r in spark.read.parquet(f"{tmp_path}/{name}").select(column).collect()}
        own = {k for k in before if k in gone or any(k.startswith(f"exercises/{g}/") for g in gone)}
        assert after == before - own


def test_links_move_files_and_metadata(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.1")
    moved = jobs.link_simulations(spark, base, str(tmp_path)).filter("outcome = 'moved'").collect()
    assert moved
    stored = [r["path"] for r in spark.read.parquet(f"{tmp_path}/stored_files").collect()]
    linked = {(r["exercise_id"], s["path"]) for r in spark.read.parquet(f"{tmp_path}/exercise_meta").collect() for s in r["simulations"] or []}
    staged = {r["path"] for r in spark.read.parquet(f"{tmp_path}/manifest_entries").filter("manifest = 'staging'").collect()}
    for r in moved:
        folder = r["path"] if r["path"].startswith("staging") else f"staging/{r['path']}"
        assert (r["exercise_id"], r["new_path"]) in linked
        assert sum(p.startswith(r["new_path"] + "/") for p in stored) >= r["files_moved"]
        assert not any(p.startswith(folder + "/") for p in stored) and not any(p == folder or p.startswith(folder + "/") for p in staged)


def test_health_totals_are_stored(spark, data_root, tmp_path):
    totals = jobs.system_health(spark, os.path.join(data_root, "sf0.01"), warehouse_root=str(tmp_path)).first()
    stored = {r["metric_name"]: float(r["metric_value"]) for r in health.read_metrics(spark, str(tmp_path)).filter("component = 'system_aggregate'").collect()}
    assert len(stored) == 5 and all(abs(stored[k] - totals[k]) < 1e-5 for k in stored)


SIMULATIONS = "exercise_id string, simulations array<struct<path:string>>"


def test_skipped_captures(spark):
    meta = spark.createDataFrame([("e", [("a",), ("a",), ("b",), ("",)]), ("f", [("c",)]), ("g", None)], SIMULATIONS)
    sizes = {"a/1.bin": 10, "a/x/2.PB": 5, "a/3.pb": 101 * MIB, "b/1.BIN": 101 * MIB, "b/2.pb": 0, "c/1.bin": 100 * MIB, "c/1.txt": 1, "ab/9.pb": 1}
    files = spark.createDataFrame(list(sizes.items()), "path string, length long")
    got = sorted(tuple(r) for r in file_sources.skipped_captures(meta, files).collect())
    assert got == [
        ("e", "a", "a/3.pb", 101 * MIB, "too_large"), ("e", "a", "a/x/2.PB", 5, "dis_preferred"), ("e", "b", "b/1.BIN", 101 * MIB, "too_large")
    ]
    listed = {(r["exercise_id"], r["path"]) for r in file_sources.discover_captures(meta, files).filter("path is not null").collect()}
    assert listed == {("e", "a/1.bin"), ("e", "b/2.pb"), ("f", "c/1.bin")}


def test_ingest_records_what_it_skips(spark, data_root, tmp_path):
    """One exercise gets a second capture that is declared too large, made up for the test."""
    base = os.path.join(data_root, "sf0.01")
    tables = [read_table(spark, base, t) for t in ("manifest_entries", "exercise_meta", "capture_files", "document_files")]
    one = jobs.discover_captures(spark, base).join(jobs.ready_exercises(spark, base), "exercise_id").filter("capture_type = 'DIS'").first()
    extra = tables[2].limit(1).withColumn("path", F.lit(one["simulation_path"] + "/big.bin")).withColumn("length", F.lit(200 * MIB))
    tables[2] = tables[2].unionByName(extra)
    outcome = ingest.ingest(spark, *tables, str(tmp_path), F.lit("2026-12-31").cast("timestamp"))
    assert outcome.filter(F.col("exercise_id") == one["exercise_id"]).count() == 1
    skipped = spark.read.parquet(f"{tmp_path}/skipped_captures").collect()
    assert [(r["exercise_id"], r["path"], r["reason"]) for r in skipped] == [(one["exercise_id"], one["simulation_path"] + "/big.bin", "too_large")]
