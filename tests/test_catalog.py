"""Catalog rules against a literal, request-by-request replay in Python."""

from __future__ import annotations

import os

import pytest

from tracklake import jobs


def replay_links(requests, meta, files):
    """Outcome of each link path, applying requests one at a time as the catalog API does."""
    linked = {m.exercise_id: {s.original_path for s in (m.simulations or [])} for m in meta}
    remaining = set(files)
    out = {}
    for r in sorted({r.request_id: r for r in requests}.values(), key=lambda r: (r.received_at, r.request_id)):
        if r.action != "link_simulations":
            continue
        for i, path in enumerate(r.paths or []):
            if r.exercise_id not in linked:
                out[(r.request_id, i)] = ("rejected", None, None)
                continue
            full = path if path.startswith("staging") else "staging/" + path
            if path in linked[r.exercise_id] or "staging/" + path in linked[r.exercise_id]:
                out[(r.request_id, i)] = ("already_linked", None, None)
                continue
            moving = {f for f in remaining if f.startswith(full + "/")}
            if not moving:
                out[(r.request_id, i)] = ("empty", None, None)
                continue
            remaining -= moving
            linked[r.exercise_id].add(full)
            new_path = f"exercises/{r.exercise_id}/simulations/{path.rsplit('/', 1)[-1]}"
            out[(r.request_id, i)] = ("moved", new_path, len(moving))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_simulations_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    requests = spark.read.parquet(os.path.join(base, "exercise_requests.parquet")).collect()
    meta = spark.read.parquet(os.path.join(base, "exercise_meta.parquet")).collect()
    files = [r.path for r in spark.read.parquet(os.path.join(base, "capture_files.parquet")).select("path").collect()]
    expected = replay_links(requests, meta, files)
    got = {(r.request_id, r.path_index): (r.outcome, r.new_path, r.files_moved) for r in jobs.link_simulations(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patch_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    requests = spark.read.parquet(os.path.join(base, "exercise_requests.parquet")).collect()
    meta = {m.exercise_id: m.asDict() for m in spark.read.parquet(os.path.join(base, "exercise_meta.parquet")).collect()}
    fields = ["name", "description", "simulation_type", "origin", "start_date", "end_date", "trained_force", "wiki_url"]
    state, counts = {}, {}
    for r in sorted({r.request_id: r for r in requests}.values(), key=lambda r: (r.received_at, r.request_id)):
        if r.action != "update" or r.exercise_id not in meta:
            continue
        if r.origin not in (None, "") and r.origin not in ("CA-SUL", "CA-LESTE"):
            continue
        if r.simulation_type not in (None, "") and r.simulation_type not in ("viva", "virtual", "construtiva"):
            continue
        cur = state.setdefault(r.exercise_id, {f: meta[r.exercise_id][f] for f in fields})
        for f in fields:
            if getattr(r, f) not in (None, ""):
                cur[f] = getattr(r, f)
        cur["updated_at"] = r.received_at
        counts[r.exercise_id] = counts.get(r.exercise_id, 0) + 1
    got = {r.exercise_id: r.asDict() for r in jobs.patch_exercises(spark, base).collect()}
    assert set(got) == set(state)
    for k, v in state.items():
        assert {f: got[k][f] for f in fields + ["updated_at"]} == v and got[k]["updates"] == counts[k]
