"""Track views against brute-force computations over the decoded rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from tracklake import jobs


def test_track_length_and_last_position_brute_force(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    states = jobs.exercise_entity_states(spark, base).select(
        "exercise_id", "site", "application", "entity", "path", "offset", "modification_time", "segment_no", "x", "y", "z", "timestamp"
    ).collect()
    tracks = defaultdict(list)
    for r in states:
        order = (r.modification_time, -1 if r.segment_no is None else r.segment_no, r.path, r.offset)
        tracks[(r.exercise_id, r.site, r.application, r.entity)].append((order, (r.x, r.y, r.z), r.timestamp))
    length = {r[:4]: r for r in map(tuple, jobs.entity_track_length(spark, base).collect())}
    last = {r[:4]: r for r in map(tuple, jobs.entity_last_position(spark, base).collect())}
    assert set(length) == set(tracks) == set(last)
    for key, pts in tracks.items():
        pts.sort()
        dist = sum(math.dist(a[1], b[1]) for a, b in zip(pts, pts[1:]))
        assert length[key][4] == len(pts) and length[key][5] == pytest.approx(dist, rel=1e-9, abs=1e-6)
        assert last[key][4] == len(pts) and last[key][5:8] == pts[-1][1] and last[key][8] == pts[-1][2]


def test_radio_channel_usage_brute_force(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    radio = jobs.dis_radio_traffic(spark, base).collect()
    expected = defaultdict(lambda: [set(), 0, 0, 0])
    tuned = {}
    for r in sorted(radio, key=lambda r: (r.path, r.offset)):
        exercise = r.path.split("/")[1] if r.path.startswith("exercises/") else None
        radio_key = (r.path, r.site, r.app, r.entity, r.radio_id)
        if r.pdu_type == 25:
            if r.frequency is not None:
                tuned[radio_key] = r.frequency
            e = expected[(exercise, tuned.get(radio_key))]
            e[0].add((r.site, r.app, r.entity))
            e[1] += 1
        else:
            e = expected[(exercise, tuned.get(radio_key))]
            e[2] += 1
            e[3] += len(r.data or b"")
    got = {(r.exercise_id, r.frequency): (r.transmitters, r.transmitter_pdus, r.signal_pdus, r.signal_bytes) for r in jobs.radio_channel_usage(spark, base).collect()}
    assert got == {k: (len(v[0]), v[1], v[2], v[3]) for k, v in expected.items()}
