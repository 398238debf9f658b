"""Collector sessions, segments and counters against a brute-force walk of a made-up event log."""

from __future__ import annotations

import datetime as dt

from tracklake.operators import sessions

T0 = dt.datetime(2026, 9, 1, 12, 0, 0)

SCHEMA = (
    "event_id long, collector string, client_ip string, kind string, arrived_at timestamp, seq long, "
    "payload binary, upload_ok boolean, upload_ms long"
)


def ev(eid, coll, ip, kind, sec, seq, size=0, ok=None, ms=None):
    payload = bytearray(b"x" * size) if kind == "message" else None
    return (eid, coll, ip, kind, T0 + dt.timedelta(seconds=sec), seq, payload, ok, ms)


def event_log():
    """Made-up collector events: reconnect after 9 s and 11 s, a silent open connection, replays."""
    rows = [
        ev(1, "collector-dis-01", "10.0.0.1", "close", 0, 1),           # ignored: nobody connected
        ev(2, "collector-dis-01", "10.0.0.1", "connect", 1, 2),
        ev(3, "collector-dis-01", "::ffff:10.0.0.2", "connect", 2, 3),
        ev(4, "collector-dis-01", "10.0.0.1", "message", 3, 4, 10),
        ev(5, "collector-dis-01", "10.0.0.1", "message", 40, 5, 20),
        ev(6, "collector-dis-01", "10.0.0.1", "close", 41, 6),
        ev(7, "collector-dis-01", "::ffff:10.0.0.2", "close", 42, 7),     # count 0 at t=42
        ev(8, "collector-dis-01", "10.0.0.1", "message", 44, 8, 5),     # pending
        ev(9, "collector-dis-01", "10.0.0.1", "connect", 51, 9),        # 9 s later: same session
        ev(10, "collector-dis-01", "10.0.0.1", "close", 60, 10),
        ev(11, "collector-dis-01", "10.0.0.1", "message", 62, 11, 7),   # after the end: no session
        ev(12, "collector-dis-01", "fd00::1", "connect", 71.5, 12),     # 11.5 s later: new session
        ev(13, "collector-dis-01", "fd00::1", "message", 75, 13, 3),
        ev(14, "collector-dis-01", None, "upload", 76, 14, ok=True, ms=1500),
        ev(15, "collector-dis-01", None, "upload", 77, 15, ok=None, ms=500),
        ev(16, "collector-proto-01", "10.0.0.9", "connect", 0, 1),      # silent, never closes
        ev(17, "collector-proto-01", "10.0.0.9", "message", 5, 2, 4),
    ]
    return rows + [rows[3], rows[8]]


def test_sessions_and_summary(spark):
    df = spark.createDataFrame(event_log(), SCHEMA)
    got = sorted(sessions.collector_sessions(df).collect(), key=lambda r: (r.collector, r.first_seq))
    assert [(r.collector, r.first_seq, r.last_seq, r.connections, r.clients) for r in got] == [
        ("collector-dis-01", 2, 10, 3, 2),
        ("collector-dis-01", 12, None, 1, 1),
        ("collector-proto-01", 1, None, 1, 1),
    ]
    summary = sessions.session_summary(df).collect()
    assert len(summary) == 1
    s = summary[0]
    assert (s.messages, s.bytes, s.connections) == (3, 35, 3)
    assert s.sources == ["10.0.0.1", "::ffff:10.0.0.2", "10.0.0.1"]
    assert (s.parent_folder, s.child_folder) == ("10.0.0.1_2026-09-01", "12-00.01")
    assert s.segment_names == ["session-pdus_1.bin", "session-pdus_2.bin"]
    assert s.duration_minutes == round(59 / 60, 2)
    segs = sorted(sessions.stream_capture_segments(df).collect(), key=lambda r: (r.collector, r.session_start, r.segment_no))
    assert [(r.segment_no, r.messages, r.bytes) for r in segs if r.collector == "collector-dis-01"][:2] == [(1, 1, 10), (2, 2, 25)]


def test_counters_and_reconnects(spark):
    df = spark.createDataFrame(event_log(), SCHEMA)
    counters = {r.event_id: r for r in sessions.collector_counters(df).collect()}
    assert counters[1].disconnect_count == 1
    assert [counters[i].disconnect_count for i in (6, 7, 10)] == [1, 2, 3]
    assert counters[14].success_rate == 100.0 and counters[15].success_rate == 50.0
    assert counters[14].upload_seconds == 1.5
    rec = {r.connect_event_id: r.seconds for r in sessions.reconnect_times(df).collect()}
    assert rec == {2: 1.0, 9: 10.0}


def test_dedupe_and_late_audit(spark):
    rows = event_log() + [ev(18, "collector-proto-01", "10.0.0.9", "message", 1, 3, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sessions.dedupe_events(df).count() == 18
    audit = {r.collector: r for r in sessions.late_event_audit(df, delay_seconds=3).collect()}
    assert (audit["collector-proto-01"].late_events, audit["collector-proto-01"].max_lateness_seconds) == (1, 4.0)
    assert audit["collector-proto-01"].beyond_delay == 1 and audit["collector-dis-01"].late_events == 0
