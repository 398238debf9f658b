"""Length-prefixed protobuf captures as DataFrame operators.

A capture is repeated ``[u32 big-endian length][SimToClient]``. Framing walks
each file inside a ``mapInArrow`` task; decoding reads the proto2 wire format of
the few fields the warehouse keeps, without generated bindings:

* ``SimToClient``: 1 ``context`` int32, 2 ``message`` Content (required),
  3 ``client_id`` int32.
* ``Content``: 43 ``unit_knowledge_update``.
* ``UnitKnowledgeUpdate``: 1 ``knowledge`` Id and 2 ``knowledge_group`` Id
  (required), 3 ``pertinence`` int32, 8 ``position`` CoordLatLong,
  26 ``height_f`` float.
* ``Id``: 1 ``id`` uint32 (required). ``CoordLatLong``: 1 ``latitude`` and
  2 ``longitude`` doubles (required).

A field seen with another wire type than declared is kept as unknown, repeated
message fields merge, and a missing required field rejects the frame, as proto2
parsers do.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.binary import binary_buffers, field, frame_parts, gather_rows, slices_to_binary
from tracklake.operators.arrow_ops import Rows, column_names, map_batches

MAX_FRAME_BYTES = 1_000_000

PROTO_FRAME_DDL = "offset bigint, length bigint, frame binary, error string"

DECODED_DDL = (
    "parsed boolean, context int, client_id int, has_update boolean, has_position boolean, knowledge_id bigint, "
    "knowledge_group_id bigint, latitude double, longitude double, altitude double, "
    "timestamp bigint, field_number int"
)

UNIT_KNOWLEDGE_UPDATE = 43


# ---------------------------------------------------------------- framing


def _walk_proto(file: bytes, at: int, stop: int, starts: list[int], lengths: list[int]) -> tuple[int, int]:
    """Frame boundaries from ``at`` to ``stop``, for ``frame_parts``: where the prefix begins, and the declared length (-1 if cut off)."""
    end = len(file)
    stop = min(stop, end)
    while at < stop:
        n = int.from_bytes(file[at : at + 4], "big") if end - at >= 4 else -1
        starts.append(at)
        lengths.append(n)
        code = 1 if n < 0 else 2 if n == 0 else 3 if n > MAX_FRAME_BYTES else 1 if at + 4 + n > end else 0
        if code:
            return end, code
        at += 4 + n
    return at, 0


_ERRORS = np.array([None, "truncated", "zero_length", "too_long"], dtype=object)


def _frame_batch(batch: pa.RecordBatch) -> Iterator[Rows]:
    data, offsets = binary_buffers(batch.column("content"))
    for rows, starts, lengths, codes in frame_parts(data, offsets, _walk_proto):
        ok = codes == 0
        yield rows, [
            pa.array(starts - offsets[rows], type=pa.int64()),
            pa.array(lengths, type=pa.int64(), mask=lengths < 0),
            slices_to_binary(data, starts + 4, np.where(ok, lengths, 0), valid=ok),
            pa.array(_ERRORS[codes.astype(np.int64)], type=pa.string()),
        ]


def messages_of_types(contents: pa.Array, types: list[int] | None = None) -> Iterator[Rows]:
    """File index, then offset, content field number, bytes and error of the messages of ``types`` (all by default) and of every error, in parts."""
    for rows, (offset, _length, frame, error) in _frame_batch(pa.RecordBatch.from_arrays([contents], ["content"])):
        decoded = decode_together(frame)
        kinds = pa.array(decoded["field_number"], mask=~decoded["parsed"])
        if types is not None:
            keep = pc.or_(error.is_valid(), pc.is_in(kinds, pa.array(types, pa.int32())))
            rows, (offset, kinds, frame, error) = rows[keep.to_numpy(zero_copy_only=False)], [c.filter(keep) for c in (offset, kinds, frame, error)]
        yield rows, [offset, kinds, frame, error]


def proto_frames(files: DataFrame) -> DataFrame:
    """Split protobuf capture files on their 4-byte big-endian length prefixes.

    ``files`` needs ``path`` and ``content``; other columns are carried through.
    Framing of a file stops with one error row: ``truncated`` (1 to 3 bytes
    left, length NULL; or a frame running past the end), ``zero_length`` or
    ``too_long`` (over 1,000,000 bytes). Error rows have no frame bytes.
    """
    return map_batches(files.drop("length"), _frame_batch, PROTO_FRAME_DDL, consumed=("content",))


# ---------------------------------------------------------------- wire format


class _Bad(Exception):
    pass


def _varint(b: bytes, p: int, end: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if p >= end or shift > 63:
            raise _Bad()
        c = b[p]
        p += 1
        result |= (c & 0x7F) << shift
        if c < 0x80:
            return result & 0xFFFFFFFFFFFFFFFF, p
        shift += 7


def _int32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >= 1 << 31 else v


def _skip(b: bytes, p: int, end: int, wire: int, number: int) -> int:
    if wire == 0:
        _, p = _varint(b, p, end)
    elif wire == 1:
        p += 8
    elif wire == 2:
        n, p = _varint(b, p, end)
        p += n
    elif wire == 5:
        p += 4
    elif wire == 3:
        while True:
            key, p = _varint(b, p, end)
            w, f = key & 7, key >> 3
            if f == 0:
                raise _Bad()
            if w == 4:
                if f != number:
                    raise _Bad()
                break
            p = _skip(b, p, end, w, f)
    else:
        raise _Bad()
    if p > end:
        raise _Bad()
    return p


def _fields(b: bytes, p: int, end: int):
    """(field number, wire type, value start, value end or varint value) of a message."""
    while p < end:
        key, p = _varint(b, p, end)
        wire, number = key & 7, key >> 3
        if number == 0 or wire == 4:
            raise _Bad()
        if wire == 0:
            value, p = _varint(b, p, end)
            yield number, wire, value, p
        elif wire == 2:
            n, q = _varint(b, p, end)
            if q + n > end:
                raise _Bad()
            yield number, wire, q, q + n
            p = q + n
        else:
            start = p
            p = _skip(b, p, end, wire, number)
            yield number, wire, start, p
    if p != end:
        raise _Bad()


def _id(b: bytes, p: int, end: int, current: int | None) -> int:
    value = current
    for number, wire, a, _z in _fields(b, p, end):
        if number == 1 and wire == 0:
            value = a & 0xFFFFFFFF
    return value


def _position(b: bytes, p: int, end: int, current: list) -> list:
    lat, lon = current
    for number, wire, a, _z in _fields(b, p, end):
        if number == 1 and wire == 1:
            lat = struct.unpack_from("<d", b, a)[0]
        elif number == 2 and wire == 1:
            lon = struct.unpack_from("<d", b, a)[0]
    return [lat, lon]


def _update(b: bytes, p: int, end: int, u: dict) -> None:
    for number, wire, a, z in _fields(b, p, end):
        if number == 1 and wire == 2:
            u["knowledge_set"] = True
            u["knowledge"] = _id(b, a, z, u["knowledge"])
        elif number == 2 and wire == 2:
            u["group_set"] = True
            u["group"] = _id(b, a, z, u["group"])
        elif number == 3 and wire == 0:
            u["pertinence"] = _int32(a)
        elif number == 8 and wire == 2:
            u["position_set"] = True
            u["position"] = _position(b, a, z, u["position"])
        elif number == 26 and wire == 5:
            u["height"] = struct.unpack_from("<f", b, a)[0]


def decode_sim_to_client(b: bytes) -> tuple | None:
    """Decoded columns of one frame, or None when it does not parse as SimToClient."""
    try:
        context = client = 0
        has_message = False
        member = 0
        u = None
        for number, wire, a, z in _fields(b, 0, len(b)):
            if number == 1 and wire == 0:
                context = _int32(a)
            elif number == 3 and wire == 0:
                client = _int32(a)
            elif number == 2 and wire == 2:
                has_message = True
                for f, w, s, e in _fields(b, a, z):
                    if w == 2:
                        member = f
                    if f == UNIT_KNOWLEDGE_UPDATE and w == 2:
                        if u is None:
                            u = {
                                "knowledge": None, "group": None, "pertinence": 0, "position": [None, None],
                                "height": 0.0, "knowledge_set": False, "group_set": False, "position_set": False,
                            }
                        _update(b, s, e, u)
        if not has_message:
            return None
        if u is None:
            return (True, context, client, False, None, None, None, None, None, None, None, member)
        if u["knowledge"] is None or u["group"] is None:
            return None
        lat, lon = u["position"]
        if u["position_set"] and (lat is None or lon is None):
            return None
        return (
            True, context, client, True, u["position_set"], u["knowledge"], u["group"],
            lat if lat is not None else 0.0, lon if lon is not None else 0.0,
            float(u["height"]), u["pertinence"], member,
        )
    except (_Bad, struct.error, IndexError):
        return None


# ---------------------------------------------------------------- all frames of a batch at once

#: A message with more fields than this is read on its own, so that one long message doesn't hold up the others.
_MOST_FIELDS = 64
_COLUMN_TYPES = dict(
    parsed=np.bool_, context=np.int32, client_id=np.int32, has_update=np.bool_, has_position=np.bool_,
    knowledge_id=np.int64, knowledge_group_id=np.int64, latitude=np.float64, longitude=np.float64,
    altitude=np.float64, timestamp=np.int64, field_number=np.int32,
)
_OF_EVERY_MESSAGE = ("context", "client_id", "has_update", "field_number")


def _varints(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The varint at each position, the position behind it, and whether it is whole."""
    values, at, whole = np.zeros(len(at), dtype=np.uint64), at.copy(), np.zeros(len(at), dtype=bool)
    todo = np.arange(len(at))
    for shift in range(0, 64, 7):
        todo = todo[at[todo] < ends[todo]]
        if not len(todo):
            break
        byte = data[at[todo]]
        values[todo] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
        at[todo] += 1
        whole[todo] = byte < 0x80
        todo = todo[byte >= 0x80]
    return values, at, whole


def _next_fields(data: np.ndarray, span: np.ndarray, plain: np.ndarray):
    """The first field of every message, then the second, and so on: rows, numbers, wire types, values, starts and ends.

    ``plain`` turns false for messages that are damaged, hold groups or have too many fields.
    """
    at, ends = span[0].copy(), span[1]
    for _ in range(_MOST_FIELDS):
        rows = np.flatnonzero(plain & (at < ends))
        if not len(rows):
            return
        end = ends[rows]
        key, start, ok = _varints(data, at[rows], end)
        wire, number = (key & np.uint64(7)).astype(np.int64), (key >> np.uint64(3)).astype(np.int64)
        value, behind, whole = _varints(data, start, end)
        size = np.minimum(value, np.uint64(1 << 40)).astype(np.int64)
        stop = np.select([wire == 0, wire == 1, wire == 2, wire == 5], [behind, start + 8, behind + size, start + 4], end + 1)
        ok &= (number > 0) & (stop <= end) & (whole | (wire == 1) | (wire == 5))
        plain[rows[~ok]] = False
        at[rows] = stop
        yield tuple(c[ok] for c in (rows, number, wire, value, np.where(wire == 2, behind, start), stop))
    plain[at < ends] = False


def decode_together(frames: pa.Array) -> dict[str, np.ndarray]:
    """``decode_sim_to_client`` of every frame as one array per column; values that it leaves out are zero."""
    data, offsets = binary_buffers(frames)
    n = len(offsets) - 1
    out = {name: np.zeros(n, dtype=t) for name, t in _COLUMN_TYPES.items()}
    plain = np.ones(n, dtype=bool)
    message, update, knowledge, group, position = (np.full((2, n), -1, dtype=np.int64) for _ in range(5))
    has_id, has_group_id, has_latitude, has_longitude = (np.zeros(n, dtype=bool) for _ in range(4))

    def read(span, messages=(), integers=(), floats=(), last=None):
        for rows, number, wire, value, start, stop in _next_fields(data, span, plain):
            for wanted, part in messages:
                hit = (number == wanted) & (wire == 2)
                plain[rows[hit & (part[0, rows] >= 0)]] = False  # a repeated message merges with the one before
                part[:, rows[hit]] = start[hit], stop[hit]
            for wanted, name, kind, seen in integers:
                hit = (number == wanted) & (wire == 0)
                out[name][rows[hit]] = value[hit].astype(np.uint32).view(kind)
                if seen is not None:
                    seen[rows[hit]] = True
            for wanted, name, kind, seen in floats:
                width = np.dtype(kind).itemsize
                hit = (number == wanted) & (wire == (1 if width == 8 else 5))
                if hit.any():
                    out[name][rows[hit]] = field(gather_rows(data, start[hit], width), 0, kind)
                if seen is not None:
                    seen[rows[hit]] = True
            if last:
                out[last][rows[wire == 2]] = number[wire == 2]

    frame = np.stack([offsets[:-1], offsets[1:]])
    read(frame, messages=[(2, message)], integers=[(1, "context", np.int32, None), (3, "client_id", np.int32, None)])
    read(message, messages=[(UNIT_KNOWLEDGE_UPDATE, update)], last="field_number")
    read(
        update,
        messages=[(1, knowledge), (2, group), (8, position)],
        integers=[(3, "timestamp", np.int32, None)],
        floats=[(26, "altitude", "<f4", None)],
    )
    read(knowledge, integers=[(1, "knowledge_id", np.uint32, has_id)])
    read(group, integers=[(1, "knowledge_group_id", np.uint32, has_group_id)])
    read(position, floats=[(1, "latitude", "<f8", has_latitude), (2, "longitude", "<f8", has_longitude)])

    out["has_update"], out["has_position"] = update[0] >= 0, position[0] >= 0
    whole = has_id & has_group_id & (~out["has_position"] | (has_latitude & has_longitude))
    out["parsed"] = (message[0] >= 0) & (~out["has_update"] | whole)
    for k in np.flatnonzero(~plain).tolist():
        row = decode_sim_to_client(data[offsets[k] : offsets[k + 1]].tobytes()) or (False,) * len(out)
        for column, value in zip(out.values(), row):
            column[k] = value or 0
    return out


def _decode_batch(batch: pa.RecordBatch):
    decoded = decode_together(batch.column("frame"))
    unparsed = ~decoded["parsed"]
    without_update = unparsed | ~decoded["has_update"]
    masks = {"parsed": None} | dict.fromkeys(_OF_EVERY_MESSAGE, unparsed)
    arrays = [pa.array(column, mask=masks.get(name, without_update)) for name, column in decoded.items()]
    return np.arange(batch.num_rows), arrays


def decode_proto_frames(frames: DataFrame) -> DataFrame:
    """Decode ``proto_frames`` rows without error into SimToClient columns.

    ``parsed`` is false for frames that do not parse or lack a required field;
    ``field_number`` is the last Content member present (0 for none).
    """
    good = frames.filter(F.col("error").isNull()).drop("error")
    return map_batches(good, _decode_batch, DECODED_DDL, consumed=("frame",))


def updates_of_file(content: bytes) -> list[dict]:
    """Decoded unit knowledge updates of one capture file, in file order."""
    updates = []
    for _, (_offset, _length, frames, _error) in _frame_batch(pa.RecordBatch.from_arrays([pa.array([content], type=pa.binary())], ["content"])):
        _, decoded = _decode_batch(pa.RecordBatch.from_arrays([frames], ["frame"]))
        updates += [row for row in pa.table(decoded, names=column_names(DECODED_DDL)).to_pylist() if row["has_update"]]
    return updates


def decode_proto_files(files: DataFrame) -> DataFrame:
    """``decode_proto_frames(proto_frames(files))`` in one Arrow pass, without shipping the frames' bytes."""

    def run(batch: pa.RecordBatch) -> Iterator[Rows]:
        for rows, (offset, length, frame, error) in _frame_batch(batch):
            good = np.flatnonzero(error.is_null().to_numpy(zero_copy_only=False))
            at = pa.array(good, type=pa.int64())
            _, decoded = _decode_batch(pa.RecordBatch.from_arrays([frame.take(at)], ["frame"]))
            yield rows[good], [offset.take(at), length.take(at), *decoded]

    return map_batches(files.drop("length"), run, f"offset bigint, length bigint, {DECODED_DDL}", consumed=("content",))


def protobuf_messages(decoded: DataFrame, processed_at: Column) -> DataFrame:
    """The warehouse's protobuf table from decoded frames that carry ``exercise_id``."""
    return decoded.filter("parsed").select(
        "exercise_id",
        "context",
        "client_id",
        "knowledge_id",
        "knowledge_group_id",
        "latitude",
        "longitude",
        "altitude",
        "timestamp",
        F.lit("SUCCESS").alias("status"),
        processed_at.cast("timestamp").alias("processed_at"),
    )


def proto_type_census(decoded: DataFrame) -> DataFrame:
    """Messages and bytes per exercise and Content member (NULL when the frame does not parse)."""
    from tracklake.operators.dis import exercise_of_path

    return decoded.groupBy(
        exercise_of_path(F.col("path")).alias("exercise_id"),
        F.when(F.col("parsed"), F.col("field_number")).alias("field_number"),
    ).agg(F.count(F.lit(1)).alias("messages"), F.sum("length").cast("long").alias("bytes"))
