"""Protobuf framing and the SimToClient wire decoder."""

from __future__ import annotations

import random
import struct

import pyarrow as pa

from tracklake.operators import proto

GOLDEN = bytes.fromhex(
    "000000330801122dda022a0a0308e907120308d10f188081c8ac06421209bc96900f7a962fc01154742497fff047c0d501008009441802"
)


def varint(v: int) -> bytes:
    v &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def field(number: int, wire: int, payload: bytes) -> bytes:
    return varint(number << 3 | wire) + payload


def msg(number: int, body: bytes) -> bytes:
    return field(number, 2, varint(len(body)) + body)


def update(knowledge=1001, group=2001, pertinence=7, position=(1.5, -2.5), height=10.0) -> bytes:
    body = msg(1, field(1, 0, varint(knowledge))) + msg(2, field(1, 0, varint(group)))
    body += field(3, 0, varint(pertinence))
    if position is not None:
        body += msg(8, field(1, 1, struct.pack("<d", position[0])) + field(2, 1, struct.pack("<d", position[1])))
    if height is not None:
        body += field(26, 5, struct.pack("<f", height))
    return body


def sim_to_client(content: bytes, context=5, client=2) -> bytes:
    return field(1, 0, varint(context)) + msg(2, content) + field(3, 0, varint(client))


def framed(*frames: bytes) -> bytes:
    return b"".join(struct.pack(">I", len(f)) + f for f in frames)


def test_golden_frame():
    row = proto.decode_sim_to_client(GOLDEN[4:])
    parsed, context, client, has_update, has_position, kid, gid, lat, lon, alt, ts, member = row
    assert (parsed, context, client, has_update, has_position) == (True, 1, 2, True, True)
    assert (kid, gid, ts, member) == (1001, 2001, 1704067200, 43)
    assert (round(lat, 4), round(lon, 4), alt) == (-15.7939, -47.8828, 550.0)


def test_decoder_cases():
    assert proto.decode_sim_to_client(sim_to_client(msg(43, update())))[:4] == (True, 5, 2, True)
    other = proto.decode_sim_to_client(sim_to_client(msg(12, b"")))
    assert other[0] and not other[3] and other[4:11] == (None,) * 7 and other[11] == 12
    no_pos = proto.decode_sim_to_client(sim_to_client(msg(43, update(position=None, height=None))))
    assert no_pos[4] is False and no_pos[7:10] == (0.0, 0.0, 0.0)
    negative = proto.decode_sim_to_client(sim_to_client(msg(43, update(pertinence=-3)), context=-1))
    assert negative[1] == -1 and negative[10] == -3
    assert proto.decode_sim_to_client(field(1, 0, varint(1))) is None  # Content missing
    assert proto.decode_sim_to_client(sim_to_client(msg(43, msg(2, field(1, 0, varint(1)))))) is None  # knowledge missing
    assert proto.decode_sim_to_client(b"\xff\xff") is None
    empty = proto.decode_sim_to_client(sim_to_client(b""))
    assert empty[0] and empty[11] == 0


def odd_frames(draw: random.Random) -> list[bytes]:
    """Frames made up for the test: whole, with unknown, repeated or missing parts, with groups, and damaged."""
    group = field(5, 3, field(1, 0, varint(draw.getrandbits(64)))) + field(5, 4, b"")
    unknown = [field(9, 1, b"12345678"), field(9, 5, b"1234"), msg(9, b"text"), field(9, 0, varint(draw.getrandbits(64))), group]
    body = update(draw.getrandbits(40), draw.getrandbits(32), -draw.getrandbits(20), (draw.random(), float("inf")), draw.random())
    parts = [msg(43, body), msg(43, update(position=None)), msg(43, msg(1, b"")), msg(12, b""), field(43, 0, b"\x01"), *unknown]
    content = b"".join(draw.choices(parts, k=draw.randint(0, 3)))
    whole = sim_to_client(content, context=draw.getrandbits(40)) + b"".join(draw.choices([*unknown, msg(2, content)], k=draw.randint(0, 2)))
    damaged = bytearray(whole)
    damaged[draw.randrange(len(damaged))] = draw.getrandbits(8)
    return [whole, bytes(damaged), whole[: draw.randrange(len(whole))], whole + field(9, 0, b"\x01") * draw.choice([0, 0, 70])]


def test_frames_decoded_together_equal_frames_decoded_alone():
    draw = random.Random(4)
    frames = [f for _ in range(1500) for f in odd_frames(draw)] + [None, b"", GOLDEN[4:]]
    batch = pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    got = zip(*(column.to_pylist() for column in proto._decode_batch(batch)[1]))
    want = [proto.decode_sim_to_client(f or b"") or (False,) + (None,) * 11 for f in frames]
    assert repr(list(got)) == repr(want)  # nan differs from itself
    assert 1000 < sum(row[0] for row in want) < len(frames) - 1000 and sum(bool(row[3]) for row in want) > 500


def test_framing_stops_with_one_error(spark):
    good = sim_to_client(msg(43, update()))
    files = {
        "a.pb": framed(good, good),
        "zero.pb": framed(good) + struct.pack(">I", 0) + framed(good),
        "long.pb": framed(good) + struct.pack(">I", 1_000_001),
        "tail.pb": framed(good) + b"\x00\x00",
        "cut.pb": framed(good) + struct.pack(">I", 50) + b"abc",
        "empty.pb": b"",
    }
    df = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    rows = {}
    for r in proto.proto_frames(df).collect():
        rows.setdefault(r.path, []).append((r.offset, r.length, r.error, r.frame is None))
    n = len(good)
    assert sorted(rows["a.pb"]) == [(0, n, None, False), (n + 4, n, None, False)]
    assert sorted(rows["zero.pb"])[-1] == (n + 4, 0, "zero_length", True)
    assert sorted(rows["long.pb"])[-1] == (n + 4, 1_000_001, "too_long", True)
    assert sorted(rows["tail.pb"])[-1] == (n + 4, None, "truncated", True)
    assert sorted(rows["cut.pb"])[-1] == (n + 4, 50, "truncated", True)
    assert "empty.pb" not in rows
    decoded = proto.decode_proto_frames(proto.proto_frames(df)).filter("parsed").count()
    assert decoded == 2 + 1 + 1 + 1 + 1
