"""Published catalog files, the load-test report and the after-action package, held against the tables and jobs they come from."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tracklake import jobs
from tracklake.sources import catalog_json
from tracklake.sources.tables import read_table


def camel(name: str) -> str:
    return "".join(p if k == 0 else p.capitalize() for k, p in enumerate(name.split("_")))


def plain(value):
    """A row's value as the published JSON should hold it."""
    if hasattr(value, "asDict"):
        return {camel(k): plain(v) for k, v in value.asDict().items() if v is not None}
    if isinstance(value, list):
        return [plain(v) for v in value]
    return value.strftime("%Y-%m-%dT%H:%M:%S.") + f"{value.microsecond // 1000:03d}Z" if hasattr(value, "strftime") else value


def test_published_catalog(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    for _ in range(2):
        got = {r["path"]: r for r in jobs.publish_catalog_files(spark, base, str(tmp_path)).collect()}
    entries = sorted(read_table(spark, base, "manifest_entries").collect(), key=lambda r: (r["position"], r["entry_id"]))
    meta = read_table(spark, base, "exercise_meta").collect()
    assert len(got) == len(meta) + 2

    def listed(manifest: str, state: str | None) -> list:
        own = [r for r in entries if (r["manifest"], r["state"]) == (manifest, state)]
        data = ("origin", "path", "created_at", "processed_at")
        return [{"id": r["id"], "data": {camel(k): plain(r[k]) for k in data if r[k] is not None}} for r in own]

    lists = {s: listed("exercises", s) for s in ("created", "processed")}
    assert json.loads(got["exercises/manifest.json"]["content"]) == lists and got["exercises/manifest.json"]["entries"] == sum(map(len, lists.values()))
    assert json.loads(got["staging/manifest.json"]["content"]) == listed("staging", None)
    for r in meta:
        row = got[f"exercises/{r['exercise_id']}/exercise-metadata.json"]
        want = plain(r)
        want["id"] = want.pop("exerciseId")
        assert json.loads(row["content"]) == want and row["entries"] == len(r["documents"]) + len(r["simulations"])
    found = catalog_json.read_exercise_manifest(spark, f"{tmp_path}/exercises/manifest.json")
    assert found.count() == got["exercises/manifest.json"]["entries"]


def test_load_test_report(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = jobs.load_test_report(spark, base).collect()
    runs = {r["run_id"]: r for r in jobs.delivery_latency(spark, base).groupBy("run_id").agg(F.sum("sent").alias("sent"), F.sum("delivered").alias("delivered")).collect()}
    assert len(rows) == len(runs)
    for r in rows:
        assert (r["sent"], r["delivered"]) == (runs[r["run_id"]]["sent"], runs[r["run_id"]]["delivered"]) and r["lost"] >= 0
        assert 0 <= (r["checked_at"] - r["ended_at"]).total_seconds() < 1200 and r["checked_at"].minute % 20 == 0
    health = jobs.system_health(spark, base, str(rows[0]["checked_at"])).first()
    assert (rows[0]["cpu_total"], rows[0]["memory_total"], rows[0]["health_status"]) == (health["cpu_total"], health["memory_total"], health["health_status"])


def test_after_action_package(spark, data_root, tmp_path):
    base, root = os.path.join(data_root, "sf0.01"), str(tmp_path)
    first = sorted(jobs.after_action_package(spark, base, root).collect())
    some = first[0]["exercise_id"]
    assert jobs.after_action_package(spark, base, root, [some]).collect() == first[:1]
    tables = {"positions": jobs.entity_positions_per_second, "formations": jobs.unit_formations, "engagements": jobs.engagement_sequences, "contacts": jobs.opposing_force_contacts}
    for name, job in tables.items():
        stored = spark.read.parquet(f"{root}/{name}").count()
        assert stored == sum(r[name] for r in first) == job(spark, base).count()
