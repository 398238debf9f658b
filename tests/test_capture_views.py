"""Views over captures, on capture files made up for the tests, and over logs by brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.dis_bytes import detonation, entity_state, fire
from tests.test_proto import framed, msg, sim_to_client, update
from tracklake import jobs
from tracklake.operators import analytics, dis, proto
from tracklake.plans import ingest
from tracklake.sources.warehouse import register_views, save_table, staging_folder

EXERCISE = "exercises/X-1/simulations/10.0.0.1_2026-09-01/10-00.00"
STAGED = "staging/10.0.0.2_2026-09-01/11-00.00"


def files_of(spark, contents: dict[str, bytes]):
    rows = [(path, len(c), bytearray(c)) for path, c in contents.items()]
    return spark.createDataFrame(rows, "path string, length bigint, content binary")


def test_fires_meet_the_detonations_of_their_event(spark):
    files = files_of(spark, {
        f"{EXERCISE}/session-pdus_1.bin": fire(event=(1, 2, 6), target=(1, 2, 4)) + fire(event=(1, 2, 7)) + detonation(event=(1, 2, 6), result=5),
        f"{EXERCISE}/session-pdus_2.bin": detonation(event=(1, 2, 6), result=1) + detonation(event=(1, 2, 9)),
        "exercises/X-2/simulations/a/b/session-pdus_1.bin": detonation(event=(1, 2, 7)),
        f"{STAGED}/session-pdus_1.bin": fire(event=(3, 3, 3)) + detonation(event=(3, 3, 3), result=2),
    })
    got = analytics.fire_detonation_outcomes(dis.dis_weapon_events(files)).collect()
    found = Counter((r.exercise_id, r.event_number, r.detonation_path and r.detonation_path[-5:], r.result) for r in got)
    assert found == {("X-1", 6, "1.bin", 5): 1, ("X-1", 6, "2.bin", 1): 1, ("X-1", 7, None, None): 1, (None, 3, "1.bin", 2): 1}
    assert {(r.firing_entity, r.target_entity, r.range) for r in got} == {(3, 4, 1500.0)}


def test_activity_and_errors_of_session_folders(spark):
    state = entity_state(entity=3)
    files = files_of(spark, {
        f"{EXERCISE}/session-pdus_1.bin": state + state + entity_state(entity=4) + b"\x06\x01",
        f"{EXERCISE}/nested/session-proto_1.pb": framed(sim_to_client(msg(43, update()))) + b"\x00\x00\x00\x00",
        f"{EXERCISE}/session-metadata.json": b"{}",
        f"{STAGED}/session-pdus_1.bin": b"",
        "other/session-pdus_1.bin": state,
    })
    dis_files, pb_files = (
        files.filter(F.col("path").endswith(end)).select("path", F.col("length").alias("file_length"), "content") for end in (".bin", ".pb")
    )
    headers, frames = dis.dis_headers(dis_files), proto.proto_frames(pb_files)
    active = analytics.simulation_activity(files.select("path", "length"), headers, frames, dis.entity_states_from_files(dis_files))
    sizes = {r.path: r.length for r in files.collect()}
    total = sum(n for path, n in sizes.items() if path.startswith(EXERCISE))
    assert {tuple(r) for r in active.collect()} == {(EXERCISE, 3, total, 3, 1, 2, 2), (STAGED, 1, 0, 0, 0, 0, 0)}

    errors = {(r.path, r.format): (r.offset, r.bytes_left) for r in analytics.capture_error_quarantine(headers, frames).collect()}
    pb_path = f"{EXERCISE}/nested/session-proto_1.pb"
    assert errors == {
        (f"{EXERCISE}/session-pdus_1.bin", "DIS"): (3 * len(state), 2),
        (pb_path, "PROTO"): (sizes[pb_path] - 4, 4),
    }


def test_census_of_protobuf_members(spark):
    known, other, broken = sim_to_client(msg(43, update())), sim_to_client(msg(7, b"")), b"\xff\xff"
    files = files_of(spark, {f"{EXERCISE}/session-proto_1.pb": framed(known, known, other, sim_to_client(b""), broken)})
    got = {r.field_number: (r.exercise_id, r.messages, r.bytes) for r in proto.proto_type_census(proto.decode_proto_files(files)).collect()}
    assert {k: v[:2] for k, v in got.items()} == {43: ("X-1", 2), 7: ("X-1", 1), 0: ("X-1", 1), None: ("X-1", 1)}
    frames = proto.proto_frames(files).filter("error is null")
    assert sum(v[2] for v in got.values()) == frames.agg(F.sum("length")).first()[0]


def test_estimates_are_within_their_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = defaultdict(set)
    for r in jobs.exercise_entity_states(spark, base).select("exercise_id", "site", "application", "entity").distinct().collect():
        exact[r.exercise_id].add(tuple(r))
    estimates = {r.exercise_id: r.entities for r in jobs.approx_distinct_entities(spark, base).collect()}
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())

    times = defaultdict(list)
    lines = spark.read.parquet(f"{base}/service_logs.parquet").select("line_id", "file")
    for r in jobs.parse_access_log(spark, base).join(lines, "line_id").filter("response_time > 0 and response_time < 60").collect():
        times[r.file].append(r.response_time)
    got = {r.file: r for r in jobs.approx_response_time_quantiles(spark, base).collect()}
    assert got.keys() == times.keys()
    for file, values in times.items():
        values.sort()
        nearest = [values[math.ceil(q * len(values)) - 1] for q in (0.5, 0.9, 0.99)]
        assert got[file].requests == len(values) and tuple(got[file])[2:] == pytest.approx(nearest, rel=0.01)


def test_metric_logs_hold_every_reconnect_close_and_upload(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    rows = jobs.collector_metric_logs(spark, base, log_root=str(tmp_path / "logs")).collect()
    counters = jobs.collector_counters(spark, base).collect()
    expected = Counter(("reestablishment_time", r.collector, r.client_ip, r.seconds) for r in jobs.reconnect_times(spark, base).collect())
    expected += Counter(("disconnect_count", r.collector, None, float(r.disconnect_count)) for r in counters if r.kind == "close")
    expected += Counter(("upload_time", r.collector, None, r.upload_seconds) for r in counters if r.kind == "upload")
    expected += Counter(("success_rate", r.collector, None, r.success_rate) for r in counters if r.kind == "upload")
    assert Counter((r.metric, r.collector, r.client_ip, r.value) for r in rows) == expected
    assert all(r.logged_at for r in rows)
    headers = {f.read_text().splitlines()[0] for f in (tmp_path / "logs").rglob("*.csv")}
    assert headers == {"collector,logged_at,client_ip,value"}


def test_analyst_sql_over_an_ingested_warehouse(spark, data_root, tmp_path):
    base, root = os.path.join(data_root, "sf0.001"), str(tmp_path)
    outcome = {r.exercise_id: r for r in jobs.ingest_exercises(spark, base, warehouse_root=root).collect() if r.status == "processed"}
    got = {r.exercise_id: (r.dis_rows, r.protobuf_rows, r.documents) for r in jobs.warehouse_sql(spark, base, warehouse_root=root).collect()}
    expected = {k: (r.dis_rows, r.protobuf_rows, r.pdf_rows) for k, r in outcome.items()}
    assert got == {k: v for k, v in expected.items() if any(v)}


def test_views_keep_declared_types(spark, tmp_path):
    """An exercise whose made-up id looks like a number stays text."""
    row = [("0042", "a.pdf", "text", "SUCCESS", None)]
    rows = spark.createDataFrame(row, "exercise_id string, document_name string, extracted_text string, status string, processed_at timestamp")
    assert save_table(rows, str(tmp_path), "pdf_documents") and not save_table(rows.limit(0), str(tmp_path), "pdf_documents")
    assert register_views(spark, str(tmp_path)) == ["pdf_documents"]
    assert spark.sql("select exercise_id from pdf_documents").first()[0] == "0042"


def test_exercises_whose_captures_gave_nothing(spark, data_root, tmp_path):
    listing = spark.createDataFrame([("A", "a1"), ("A", "a2"), ("B", "b1")], "exercise_id string, path string")
    rows = spark.createDataFrame([("A",)], "exercise_id string")
    assert [r[0] for r in ingest.exercises_without_rows(listing, rows).collect()] == ["B"]
    base = os.path.join(data_root, "sf0.01")
    for k, (job, kind) in enumerate(((jobs.dis_messages, "DIS"), (jobs.protobuf_messages, "PROTO"))):
        with_rows = {r[0] for r in job(spark, base, output_root=str(tmp_path / str(k))).select("exercise_id").distinct().collect()}
        listed = {r[0] for r in jobs.discover_captures(spark, base).filter(F.col("capture_type") == kind).select("exercise_id").collect()}
        failed = spark.read.schema("exercise_id string").parquet(str(tmp_path / str(k) / "failed_exercises"))
        assert {r[0] for r in failed.collect()} == listed - with_rows


def test_staging_folder_is_removed(spark):
    with staging_folder(spark, "test") as folder:
        spark.range(3).write.parquet(f"{folder}/rows")
        local = folder.removeprefix("file:")
        assert os.path.isdir(local)
    assert not os.path.exists(local)
