"""DIS framing and decoding against hand-built PDUs and a brute-force framer."""

from __future__ import annotations

import struct

import pyarrow as pa
import pytest

from tests import dis_bytes as B
from tracklake.functions.binary import PART_BYTES
from tracklake.operators import dis

GOLDEN_ENTITY_STATE = bytes.fromhex(
    "060701010000000000900000002a0004001a010001010027070201000101002707020100000000000000000000000000"
    "4150af90b382c2474139725ff511aed441507913179c1a073ff7afb800000000c0146e6e000000000000000000000000"
    "000000000000000000000000000000000000000000000000000000000000000001323600000000000000000000000000"
)


def files_df(spark, files: dict[str, bytes]):
    rows = [(p, len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, length long, content binary")


def brute_frames(content: bytes):
    """Reference framing: (offset, declared length or None, byte count, error)."""
    out, p = [], 0
    while p < len(content):
        rem = len(content) - p
        if rem < 12:
            out.append((p, None, rem, "truncated"))
            break
        n = struct.unpack_from(">H", content, p + 8)[0]
        if n < 12:
            out.append((p, n, rem, "bad_length"))
            break
        if n > rem:
            out.append((p, n, rem, "truncated"))
            break
        out.append((p, n, n, None))
        p += n
    return out


def test_golden_entity_state(spark):
    frames = dis.dis_frames(files_df(spark, {"a.bin": GOLDEN_ENTITY_STATE}))
    row = dis.dis_entity_states(frames).collect()[0]
    assert (row.version, row.dis_exercise, row.timestamp) == (6, 7, 0)
    assert (row.site, row.application, row.entity, row.force_id) == (42, 4, 26, 1)
    assert tuple(row.entity_type) == (1, 1, 39, 7, 2, 1, 0) == tuple(row.alt_entity_type)
    assert (row.vx, row.vy, row.vz) == (0.0, 0.0, 0.0)
    assert (row.x, row.y, row.z) == pytest.approx((4374082.80485589, 1667679.95730107, 4318284.36890269), abs=1e-6)
    assert (row.psi, row.theta, row.phi) == pytest.approx((1.93505, 0.0, -2.31924), abs=1e-5)
    assert row.marking == "26"
    assert row.parameters == []


def test_framing_matches_brute_force_on_edge_cases(spark):
    es = B.entity_state(entity=7, timestamp=2**31 + 5)
    padded = B.entity_state(entity=8, pad=16)  # declares 160 bytes for a 144-byte body
    unknown = B.header(200, 20) + b"\x01" * 8
    files = {
        "ok.bin": es + unknown + padded,
        "empty.bin": b"",
        "tail.bin": es + es[:50],
        "short.bin": es + b"\x01\x02\x03",
        "zero.bin": es + B.header(1, 0) + es,
        "many.bin": es * 10050,
    }
    got = {}
    for r in dis.dis_frames(files_df(spark, files)).collect():
        got.setdefault(r.path, []).append((r.offset, r.length, len(r.frame), r.error))
    for path, content in files.items():
        expected = brute_frames(content)
        assert sorted(got.get(path, [])) == expected, path
    rows = {r.entity: r for r in dis.dis_entity_states(dis.dis_frames(files_df(spark, {"ok.bin": files["ok.bin"]}))).collect()}
    assert rows[7].timestamp == 2**31 + 5
    assert set(rows) == {7, 8}


def test_error_rows_keep_header_and_bytes(spark):
    content = B.entity_state() + B.header(1, 5) + b"xyz"
    rows = sorted(dis.dis_frames(files_df(spark, {"f.bin": content})).collect(), key=lambda r: r.offset)
    bad = rows[-1]
    assert (bad.offset, bad.pdu_type, bad.length, bad.error, bytes(bad.frame)) == (144, 1, 5, "bad_length", content[144:])


def test_parameters_are_capped_by_length(spark):
    params = [(1, b"abc"), (2, b"defgh")]
    full = B.entity_state(params=params)
    # declares three records but only room for two
    lying = bytearray(full)
    lying[19] = 3
    rows = dis.dis_entity_states(dis.dis_frames(files_df(spark, {"p.bin": bytes(full), "q.bin": bytes(lying)}))).collect()
    for r in rows:
        assert [(p.record_type, bytes(p.data)) for p in r.parameters] == [(1, b"abc".ljust(15, b"\0")), (2, b"defgh".ljust(15, b"\0"))]


def test_weapon_events(spark):
    content = B.fire(rng=1500.0) + B.detonation(result=5)
    rows = sorted(dis.dis_weapon_events(files_df(spark, {"w.bin": content})).collect(), key=lambda r: r.offset)
    f, d = rows
    assert f.event_type == "fire" and d.event_type == "detonation"
    assert (f.firing_entity, f.target_entity, f.munition_entity, f.event_number) == (3, 4, 5, 6)
    assert (f.x, f.y, f.z, f.vx, f.range, f.result) == (1.0, 2.0, 3.0, 1.0, 1500.0, None)
    assert (d.x, d.y, d.z, d.vx, d.range, d.result) == (7.0, 8.0, 9.0, 4.0, None, 5)
    assert tuple(f.munition_type) == (2, 9, 225, 2, 1, 0, 0) and f.warhead == 1000 and d.fuse == 100


def test_emission_nesting(spark):
    systems = (
        ((1234, 1, 1), ((1, 9.4e9, 70000.0, 4, ((23, 1, 1, 1, 1),)), (2, 1.0e9, 5.0, 3, ()))),
        ((99, 2, 2), ()),
    )
    content = B.emission(systems=systems)
    rows = dis.dis_emissions(files_df(spark, {"e.bin": content})).collect()
    got = sorted((r.system_index, r.beam_index, r.target_index, r.beam_id, r.power, r.target_entity) for r in rows)
    assert got == [(0, 0, 0, 1, 70000.0, 1), (0, 1, None, 2, 5.0, None), (1, None, None, None, None, None)]
    single = B.emission()
    assert len(single) == 108
    r = dis.dis_emissions(files_df(spark, {"g.bin": single})).collect()[0]
    assert (r.emitter_site, r.emitter_app, r.emitter_entity, r.event_number, r.beam_id, r.power, r.beam_function) == (23, 1, 2, 8, 1, 70000.0, 4)
    overrun = bytearray(single)
    overrun[25] = 2  # claims a second system that is not there
    assert dis.dis_emissions(files_df(spark, {"h.bin": bytes(overrun)})).count() == 0


def test_radio_traffic(spark):
    content = B.transmitter() + B.signal(data=b"\x01\x02\x03", bits=20)
    rows = sorted(dis.dis_radio_traffic(files_df(spark, {"r.bin": content})).collect(), key=lambda r: r.offset)
    tx, sig = rows
    assert (tx.site, tx.app, tx.entity, tx.radio_id, tx.state, tx.frequency, tx.bandwidth, tx.power) == (1677, 1678, 169, 1, 2, 10_000_000_000, 20000.0, 35.0)
    assert tx.encoding is None and tx.data is None
    assert (sig.encoding, sig.sample_rate, sig.data_bits, sig.samples, bytes(sig.data)) == (4, 22050, 20, 512, b"\x01\x02\x03")
    assert sig.frequency is None


def test_set_data(spark):
    content = B.set_data() + B.set_data(request=5, fixed=(), variable=((1, 64, b"allunits"), (2, 12, b"\xab\xcd"), (3, 200, b"x")))
    rows = sorted(
        dis.dis_datums(files_df(spark, {"s.bin": content})).collect(),
        key=lambda r: (r.offset, r.datum_kind, r.datum_index),
    )
    got = [(r.request_id, r.datum_kind, r.datum_index, r.datum_id, r.bits, r.fixed_value, None if r.value is None else bytes(r.value)) for r in rows]
    assert got == [
        (77, "fixed", 0, 10, 32, 20, None),
        (77, "variable", 0, 1, 64, None, b"allunits"),
        (5, "variable", 0, 1, 64, None, b"allunits"),
        (5, "variable", 1, 2, 12, None, b"\xab\xcd"),
        (5, "variable", 2, 3, 200, None, b"x".ljust(25, b"\x00")),
    ]


def test_type_census_names(spark):
    content = B.entity_state() + B.fire() + B.header(200, 16) + b"\0" * 4 + B.header(6, 12)
    frames = dis.dis_frames(files_df(spark, {"exercises/E1/simulations/s/x.bin": content}))
    rows = {r.pdu_type: r for r in dis.dis_type_census(frames).collect()}
    assert rows[1].type_name == "entity_state" and rows[2].type_name == "fire"
    assert rows[200].type_name == "unknown" and rows[6].type_name == "resupply_offer"
    assert rows[1].exercise_id == "E1" and rows[1].bytes == 144 and rows[200].frames == 1


def test_single_pass_decoder_equals_two_pass(spark, data_root):
    import os

    files = spark.read.parquet(os.path.join(data_root, "sf0.01", "capture_files.parquet")).filter("lower(path) LIKE '%.bin'").select("path", "content")
    two = dis.dis_entity_states(dis.dis_frames(files))
    one = dis.entity_states_from_files(files)
    assert one.columns == two.columns
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_large_files_are_decoded_in_parts():
    """Files are framed a few megabytes at a time, also within a file, with the same frames as in one go."""
    long = B.entity_state(entity=7) * 40_000 + b"\x01" * 5
    contents = [long, b"", B.entity_state(entity=8), B.entity_state(entity=9) * 20_000]
    parts = list(dis.split_frames(pa.RecordBatch.from_arrays([pa.array(contents, pa.binary())], ["content"])))
    assert len(parts) >= 4 and max(sum(map(len, a[7].to_pylist())) for _, a in parts) <= PART_BYTES + 144
    got = [(k, *rest) for rows, a in parts for k, *rest in zip(rows.tolist(), a[0].to_pylist(), a[6].to_pylist(), a[8].to_pylist())]
    assert got == [(k, at, n, error) for k, content in enumerate(contents) for at, n, _, error in brute_frames(content)]
    assert dis.entity_states_of_file(long)["offset"].to_pylist() == list(range(0, 40_000 * 144, 144))
