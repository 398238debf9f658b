"""Warehouse plans: idempotent reruns, partition overwrite and keyed upserts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tracklake import jobs
from tracklake.sources.warehouse import read_saved


def snapshot(spark, root, name):
    df = read_saved(spark, root, name)
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def test_ingest_twice_changes_nothing(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    root = tempfile.mkdtemp(prefix="warehouse-")
    first = sorted(map(tuple, jobs.ingest_exercises(spark, base, warehouse_root=root).collect()))
    tables = {n: snapshot(spark, root, n) for n in ("dis_messages", "protobuf_messages", "pdf_documents")}
    second = sorted(map(tuple, jobs.ingest_exercises(spark, base, warehouse_root=root).collect()))
    assert first == second
    for name, rows in tables.items():
        assert snapshot(spark, root, name) == rows
    outcome = {r[0]: r for r in first}
    counts = {r.exercise_id: r["count"] for r in read_saved(spark, root, "dis_messages").groupBy("exercise_id").count().collect()}
    for exercise_id, row in outcome.items():
        assert counts.get(exercise_id, 0) == row[2]
        if row[1] == "failed":
            assert exercise_id not in counts


def test_save_table_keeps_each_row_once(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    saved = jobs.save_warehouse_table(spark, base, warehouse_root=tempfile.mkdtemp(prefix="wh-"))
    direct = jobs.dis_messages(spark, base)
    assert saved.columns == direct.columns
    assert saved.exceptAll(direct).count() == 0 and direct.exceptAll(saved).count() == 0


def test_health_run_upserts_by_key(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    root = tempfile.mkdtemp(prefix="metrics-")
    a = jobs.metrics_health_run(spark, base, as_of="2026-11-15 12:00:00", warehouse_root=root)
    b = jobs.metrics_health_run(spark, base, as_of="2026-11-15 12:00:00", warehouse_root=root)
    jobs.metrics_health_run(spark, base, as_of="2026-11-15 12:20:00", warehouse_root=root)
    key = ["experiment_id", "component", "collection_timestamp", "metric_name"]
    assert a.count() == b.count() == b.select(*key).distinct().count()
    table = read_saved(spark, root, "metrics_collection")
    assert table.count() == table.select(*key).distinct().count()
    assert table.select("collection_timestamp").distinct().count() == 2
    assert table.filter(F.col("component") == "system_aggregate").count() == 10


def test_capture_bytes_stay_where_they_are_read(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        decoded = {
            "dis_messages": jobs.listed_dis_messages(spark, base, jobs.discovered_listing(spark, base, "DIS")),
            "protobuf_messages": jobs.listed_protobuf_messages(spark, base, jobs.discovered_listing(spark, base, "PROTO")),
            "dis_weapon_events": jobs.dis_weapon_events(spark, base),
        }
        for name, rows in decoded.items():
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning" not in plan and plan.count("MapInArrow") == 1, name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
