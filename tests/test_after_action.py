"""Engagements, contacts, delivery times, catalog audit, search index and live picture against plain Python."""

from __future__ import annotations

import bisect
import math
import os
import struct
from collections import Counter, defaultdict

import pytest
import regex

from tracklake import jobs
from tracklake.operators import sessions
from tracklake.operators.engagements import HOUR


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def rows(spark, base, table, *columns):
    return spark.read.parquet(os.path.join(base, table + ".parquet")).select(*columns).collect()


def exercises_of_files(spark, base):
    """Path of each DIS capture -> the exercises it belongs to, with its place in their history."""
    times = {r.path: r.modification_time for r in rows(spark, base, "capture_files", "path", "modification_time")}
    out = defaultdict(dict)
    for r in jobs.discover_captures(spark, base).filter("capture_type = 'DIS'").collect():
        out[r.path][r.exercise_id] = (times[r.path], -1 if r.segment_no is None else r.segment_no, r.path)
    return out


def test_engagements(spark, base):
    owners = exercises_of_files(spark, base)
    last = {}
    for r in jobs.dis_entity_states(spark, base).collect():
        for exercise, place in owners.get(r.path, {}).items():
            key = (exercise, r.site, r.application, r.entity)
            last[key] = max(last.get(key, ((place, -1), None)), ((place, r.offset), r.force_id), key=lambda v: v[0])
    expected = defaultdict(Counter)
    for r in jobs.dis_weapon_events(spark, base).collect():
        for exercise in owners.get(r.path, {}):
            shooter = last.get((exercise, r.firing_site, r.firing_app, r.firing_entity), (None, None))[1]
            target = last.get((exercise, r.target_site, r.target_app, r.target_entity), (None, None))[1]
            expected[exercise, shooter, target].update([r.event_type, "hit" if r.event_type == "detonation" and r.result == 1 else "other"])
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.force_engagement_matrix(spark, base).collect()}
    assert got == {k: (c["fire"], c["detonation"], c["hit"]) for k, c in expected.items()}


@pytest.mark.parametrize("radius", [5000.0, 300.0])
def test_contacts(spark, base, radius):
    owners = exercises_of_files(spark, base)
    sides = defaultdict(lambda: ([], []))
    for r in jobs.dis_entity_states(spark, base).filter("force_id in (1, 2)").collect():
        if r.path in owners:
            sides[r.path][r.force_id - 1].append((f"{r.site}:{r.application}:{r.entity}", r.timestamp, (r.x, r.y, r.z)))
    expected = defaultdict(list)
    for path, (friendly, opposing) in sides.items():
        for a, at, where in friendly:
            for b, bt, there in opposing:
                apart = abs(at - bt) % HOUR
                if min(apart, HOUR - apart) * 3600 <= HOUR and math.dist(where, there) <= radius:
                    for exercise in owners[path]:
                        expected[exercise, a, b].append(math.dist(where, there))
    got = {tuple(r[:3]): (r.contacts, r.min_distance) for r in jobs.opposing_force_contacts(spark, base, radius).collect()}
    assert got.keys() == expected.keys()
    for key, distances in expected.items():
        assert got[key] == (len(distances), pytest.approx(min(distances)))


def test_delivery_latency(spark, base):
    arrivals = {p: defaultdict(list) for p in sessions.DELIVERY_KEYS}
    for protocol, messages in sessions.received_messages(jobs._events(spark, base)).items():
        for r in messages.collect():
            bisect.insort(arrivals[protocol][tuple(r[2:])], r.arrived_at)
    runs = defaultdict(list)
    for r in rows(spark, base, "sent_messages", "*"):
        near = [(abs(t - r.sent_at), -t.timestamp(), t) for t in arrivals[r.protocol].get(tuple(r[k] for k in sessions.DELIVERY_KEYS[r.protocol]), [])]
        gap, _, at = min(near, default=(None, None, None))
        delivered = gap is not None and gap.total_seconds() <= 300
        runs[r.run_id, r.sent_at.replace(second=0, microsecond=0)].append((at - r.sent_at).total_seconds() * 1000 if delivered else None)
    got = {(r.run_id, r.minute): r for r in jobs.delivery_latency(spark, base).collect()}
    assert got.keys() == runs.keys()
    for key, values in runs.items():
        times = sorted(v for v in values if v is not None)
        r = got[key]
        assert (r.sent, r.delivered) == (len(values), len(times))
        if times:
            p95 = next(t for i, t in enumerate(times, 1) if i * 100 >= 95 * len(times))
            assert (r.mean_ms, r.p95_ms, r.max_ms) == pytest.approx((sum(times) / len(times), p95, times[-1]), abs=1e-6)
        else:
            assert r.mean_ms is None and r.p95_ms is None and r.max_ms is None


def test_catalog_audit(spark, base):
    manifest = rows(spark, base, "manifest_entries", "manifest", "state", "id", "path")
    meta = rows(spark, base, "exercise_meta", "exercise_id", "documents", "simulations")
    papers = {r.path for r in rows(spark, base, "document_files", "path")}
    captures = {r.path for r in rows(spark, base, "capture_files", "path")}
    states = defaultdict(set)
    for e in manifest:
        if e.manifest == "exercises":
            states[e.id].add(e.state)
    known = {m.exercise_id for m in meta}
    named = {(m.exercise_id, d.path) for m in meta for d in m.documents or [] if d.path}
    folders = {s.path for m in meta for s in m.simulations or [] if s.path}
    expected = {("no_metadata", i, None) for i in states.keys() - known} | {("not_in_manifest", i, None) for i in known - states.keys()}
    expected |= {("two_states", i, None) for i, s in states.items() if {"created", "processed"} <= s}
    expected |= {("document_missing", i, p) for i, p in named if p not in papers}
    expected |= {("capture_missing", r.exercise_id, r.simulation_path) for r in jobs.discover_captures(spark, base).collect() if r.path is None}
    expected |= {("document_unlisted", p.split("/")[1], p) for p in papers - {p for _, p in named}}
    expected |= {
        ("capture_unlinked", p.split("/")[1], p)
        for p in captures if p.startswith("exercises/") and not any(p.startswith(f + "/") for f in folders)
    }
    expected |= {
        ("staging_missing", None, e.path)
        for e in manifest if e.manifest == "staging" and not any(p.startswith(e.path + "/") for p in captures)
    }
    got = list(map(tuple, jobs.catalog_consistency_audit(spark, base).collect()))
    assert len(got) == len(set(got)) and set(got) == expected


def test_live_picture(spark, base, tmp_path):
    events = {r.event_id: r for r in rows(spark, base, "collector_events", "*") if r.kind == "message" and r.payload}
    expected = defaultdict(list)
    for r in events.values():
        b = bytes(r.payload)
        if "dis" in r.collector and len(b) >= 144 and b[2] == 1 and struct.unpack_from(">H", b, 8)[0] >= 144:
            unit = ":".join(map(str, struct.unpack_from(">3H", b, 12)))
            expected[r.arrived_at.replace(second=0, microsecond=0), r.collector, unit].append((r.arrived_at, r.seq, r.event_id, b[18]))
    first = jobs.live_operating_picture(spark, base, str(tmp_path)).collect()
    again = jobs.live_operating_picture(spark, base, str(tmp_path)).collect()
    assert sorted(first) == sorted(again)
    got = {(r.minute, r.collector, r.unit): (r.reports, r.event_id, r.force_id) for r in first if "dis" in r.collector}
    assert got == {k: (len(v), max(v)[2], max(v)[3]) for k, v in expected.items()}
    others = [r for r in first if "dis" not in r.collector]
    assert others and all(r.force_id is None and -90 <= r.latitude <= 90 for r in others)
