"""DIS (IEEE 1278.1) capture decoding as DataFrame operators.

A DIS capture file is PDUs laid end to end, big-endian, with no sync marker, so
the file is the unit of parallelism: ``dis_frames`` walks each file on its
headers' declared lengths inside a ``mapInArrow`` task and keeps
``(path, offset)`` as the row identity. The typed decoders read the fields of
their PDU types with NumPy record views in the same pass, so no frame's bytes
travel between Python and the JVM; ``dis_frames`` hands the frames themselves out.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.binary import binary_buffers, field, frame_parts, gather_rows, slices_to_binary
from tracklake.operators.arrow_ops import Rows, column_names, map_batches

HEADER_BYTES = 12
ENTITY_STATE_BYTES = 144

# Standard DIS 7 PDU type names, by type number 0 to 72 (IEEE 1278.1-2012).
PDU_TYPE_NAMES = [
    "other", "entity_state", "fire", "detonation", "collision", "service_request",
    "resupply_offer", "resupply_received", "resupply_cancel", "repair_complete",
    "repair_response", "create_entity", "remove_entity", "start_resume", "stop_freeze",
    "acknowledge", "action_request", "action_response", "data_query", "set_data", "data",
    "event_report", "comment", "electromagnetic_emission", "designator", "transmitter",
    "signal", "receiver", "iff", "underwater_acoustic", "supplemental_emission_entity_state",
    "intercom_signal", "intercom_control", "aggregate_state", "is_group_of",
    "transfer_ownership", "is_part_of", "minefield_state", "minefield_query",
    "minefield_data", "minefield_response_nack", "environmental_process", "gridded_data",
    "point_object_state", "linear_object_state", "areal_object_state", "tspi",
    "appearance", "articulated_parts", "lei_fire", "lei_detonation",
    "create_entity_reliable", "remove_entity_reliable", "start_resume_reliable",
    "stop_freeze_reliable", "acknowledge_reliable", "action_request_reliable",
    "action_response_reliable", "data_query_reliable", "set_data_reliable",
    "data_reliable", "event_report_reliable", "comment_reliable", "record_reliable",
    "set_record_reliable", "record_query_reliable", "collision_elastic",
    "entity_state_update", "directed_energy_fire", "entity_damage_status",
    "information_operations_action", "information_operations_report", "attribute",
]

FRAME_DDL = (
    "offset bigint, version int, dis_exercise int, pdu_type int, family int, "
    "timestamp bigint, length int, frame binary, error string"
)

ENTITY_TYPE_DDL = "struct<kind:int,domain:int,country:int,category:int,subcategory:int,specific:int,extra:int>"

ENTITY_STATE_DDL = (
    "site int, application int, entity int, force_id int, "
    f"entity_type {ENTITY_TYPE_DDL}, alt_entity_type {ENTITY_TYPE_DDL}, "
    "vx float, vy float, vz float, x double, y double, z double, "
    "psi float, theta float, phi float, appearance bigint, dr_algorithm int, "
    "dr_params binary, marking string, capabilities bigint, "
    "parameters array<struct<record_type:int,data:binary>>"
)

WEAPON_DDL = (
    "event_type string, firing_site int, firing_app int, firing_entity int, "
    "target_site int, target_app int, target_entity int, "
    "munition_site int, munition_app int, munition_entity int, "
    "event_site int, event_app int, event_number int, "
    "x double, y double, z double, vx float, vy float, vz float, "
    f"munition_type {ENTITY_TYPE_DDL}, warhead int, fuse int, quantity int, rate int, "
    "range float, result int"
)

EMISSION_DDL = (
    "emitter_site int, emitter_app int, emitter_entity int, event_number int, "
    "system_index int, system_name int, system_function int, system_number int, "
    "beam_index int, beam_id int, frequency float, power float, beam_function int, "
    "target_index int, target_site int, target_app int, target_entity int, "
    "target_emitter int, target_beam int"
)

RADIO_DDL = (
    "site int, app int, entity int, radio_id int, state int, frequency bigint, "
    "bandwidth float, power float, encoding int, sample_rate bigint, data_bits int, "
    "samples int, data binary"
)

DATUM_DDL = (
    "request_id bigint, datum_kind string, datum_index int, datum_id bigint, bits bigint, "
    "fixed_value bigint, value binary"
)

_ERRORS = np.array([None, "truncated", "truncated", "bad_length"], dtype=object)


# ---------------------------------------------------------------- framing


def _walk_dis(file: bytes, at: int, stop: int, starts: list[int], sizes: list[int]) -> tuple[int, int]:
    """Frame boundaries from ``at`` to ``stop``, for ``frame_parts``.

    Codes: 1 truncated without header, 2 truncated, 3 bad length; the last frame then has all remaining bytes.
    """
    add_start, add_size = starts.append, sizes.append
    end = len(file)
    stop = min(stop, end)
    while at < stop:
        rem = end - at
        declared = (file[at + 8] << 8) | file[at + 9] if rem >= HEADER_BYTES else 0
        add_start(at)
        if declared < HEADER_BYTES or declared > rem:
            add_size(rem)
            return end, 1 if rem < HEADER_BYTES else 3 if declared < HEADER_BYTES else 2
        add_size(declared)
        at += declared
    return at, 0


def split_frames(batch: pa.RecordBatch, with_bytes: bool = True) -> Iterator[Rows]:
    """File index and ``FRAME_DDL`` columns of every frame in the ``content`` of a batch of files, in parts."""
    data, offsets = binary_buffers(batch.column("content"))
    for rows, starts, sizes, codes in frame_parts(data, offsets, _walk_dis):
        has_header = codes != 1
        hdr = gather_rows(data, starts[has_header], HEADER_BYTES)

        def header_col(values, dtype):
            out = np.zeros(len(rows), dtype=dtype)
            out[has_header] = values
            return pa.array(out, mask=~has_header)

        yield rows, [
            pa.array(starts - offsets[rows], type=pa.int64()),
            header_col(hdr[:, 0].astype(np.int32), np.int32),
            header_col(hdr[:, 1].astype(np.int32), np.int32),
            header_col(hdr[:, 2].astype(np.int32), np.int32),
            header_col(hdr[:, 3].astype(np.int32), np.int32),
            header_col(field(hdr, 4, ">u4").astype(np.int64), np.int64),
            header_col(field(hdr, 8, ">u2").astype(np.int32), np.int32),
            *([slices_to_binary(data, starts, sizes)] if with_bytes else []),
            pa.array(_ERRORS[codes.astype(np.int64)], type=pa.string()),
        ]


def frames_of_types(contents: pa.Array, types: list[int] | None = None) -> Iterator[Rows]:
    """File index, then offset, PDU type, bytes and error of the frames of ``types`` (all by default) and of every error, in parts."""
    data, offsets = binary_buffers(contents)
    for rows, starts, sizes, codes in frame_parts(data, offsets, _walk_dis):
        whole = codes == 0
        kinds = np.zeros(len(rows), dtype=np.int32)
        kinds[whole] = data[starts[whole] + 2]
        if types is not None:
            keep = ~whole | np.isin(kinds, types)
            rows, starts, sizes, codes, whole, kinds = (a[keep] for a in (rows, starts, sizes, codes, whole, kinds))
        error = pa.array(_ERRORS[codes.astype(np.int64)], type=pa.string())
        yield rows, [pa.array(starts - offsets[rows], pa.int64()), pa.array(kinds, mask=~whole), slices_to_binary(data, starts, sizes), error]


def dis_frames(files: DataFrame) -> DataFrame:
    """Split DIS capture files into PDU frames on each header's declared length.

    ``files`` needs ``path`` and ``content``; other columns are carried to every
    frame row. Where a file cannot be framed further one error row is emitted
    (``truncated`` or ``bad_length``) carrying the remaining bytes, and the walk
    of that file ends. Empty files give no rows; there is no cap on frames.
    """
    return map_batches(files, split_frames, FRAME_DDL, consumed=("content",))


def dis_headers(files: DataFrame) -> DataFrame:
    """``dis_frames`` without the frames' bytes, for counting."""
    return map_batches(
        files, functools.partial(split_frames, with_bytes=False), FRAME_DDL.replace("frame binary, ", ""), consumed=("content",)
    )


def decode_pdus(files: DataFrame, decode, ddl: str, least: dict[int, int]) -> DataFrame:
    """Frame capture files and decode some PDU types in one Arrow pass.

    ``least`` names the types and the declared length each needs at least. ``decode`` gets their
    ``frame`` and ``pdu_type``. File columns other than ``content`` are carried to every row,
    followed by ``offset``, ``timestamp``, ``pdu_type`` and the decoder's columns.
    """
    needed = np.full(256, np.iinfo(np.int64).max)
    for pdu_type, length in least.items():
        needed[pdu_type] = length

    def run(batch: pa.RecordBatch) -> Iterator[Rows]:
        data, offsets = binary_buffers(batch.column("content"))
        for rows, starts, sizes, codes in frame_parts(data, offsets, _walk_dis):
            whole = codes == 0
            rows, starts, sizes = rows[whole], starts[whole], sizes[whole]
            header = gather_rows(data, starts, HEADER_BYTES)
            keep = sizes >= needed[header[:, 2]]
            rows, starts, sizes, header = rows[keep], starts[keep], sizes[keep], header[keep]
            kinds = header[:, 2].astype(np.int32)
            pdus = pa.RecordBatch.from_arrays([slices_to_binary(data, starts, sizes), pa.array(kinds)], ["frame", "pdu_type"])
            index, arrays = decode(pdus)
            own = [(starts - offsets[rows])[index], field(header, 4, ">u4").astype(np.int64)[index], kinds[index]]
            yield rows[index], [*map(pa.array, own), *arrays]

    return map_batches(files, run, "offset bigint, timestamp bigint, pdu_type int, " + ddl, consumed=("content",))


# ---------------------------------------------------------------- entity state


def _entity_type(mat: np.ndarray, at: int) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [
            pa.array(mat[:, at].astype(np.int32)),
            pa.array(mat[:, at + 1].astype(np.int32)),
            pa.array(field(mat, at + 2, ">u2").astype(np.int32)),
            pa.array(mat[:, at + 4].astype(np.int32)),
            pa.array(mat[:, at + 5].astype(np.int32)),
            pa.array(mat[:, at + 6].astype(np.int32)),
            pa.array(mat[:, at + 7].astype(np.int32)),
        ],
        names=["kind", "domain", "country", "category", "subcategory", "specific", "extra"],
    )


def _markings(mat: np.ndarray) -> pa.Array:
    """Marking text: the 11 bytes at 129 with every NUL removed, read as Latin-1."""
    raw = np.ascontiguousarray(mat[:, 129:140])
    keep = raw != 0
    counts = keep.sum(axis=1)
    packed = np.take_along_axis(raw, np.argsort(~keep, axis=1, kind="stable"), axis=1)
    flat = packed[np.arange(11)[None, :] < counts[:, None]]
    if bool(np.all(flat < 0x80)):
        offsets = np.zeros(len(raw) + 1, dtype=np.int32)
        np.cumsum(counts, out=offsets[1:])
        return pa.Array.from_buffers(pa.string(), len(raw), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
    text = raw.tobytes()
    return pa.array(
        [text[i : i + 11].replace(b"\x00", b"").decode("latin-1") for i in range(0, len(text), 11)],
        type=pa.string(),
    )


def _entity_state_arrays(data: np.ndarray, starts: np.ndarray, declared: np.ndarray) -> list[pa.Array]:
    """Entity-state columns of the PDUs starting at ``starts`` in ``data``."""
    n = len(starts)
    mat = gather_rows(data, starts, ENTITY_STATE_BYTES)
    count = np.minimum(mat[:, 19].astype(np.int64), np.maximum(declared - ENTITY_STATE_BYTES, 0) // 16)
    list_offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(count, out=list_offsets[1:])
    total = int(list_offsets[-1])
    rec_starts = (
        np.repeat(starts + ENTITY_STATE_BYTES - 16 * list_offsets[:-1], count) + 16 * np.arange(total, dtype=np.int64)
    )
    records = pa.StructArray.from_arrays(
        [
            pa.array(data[rec_starts].astype(np.int32) if total else np.zeros(0, np.int32), type=pa.int32()),
            slices_to_binary(data, rec_starts + 1, np.full(total, 15, dtype=np.int64)),
        ],
        names=["record_type", "data"],
    )
    params = pa.ListArray.from_arrays(pa.array(list_offsets.astype(np.int32)), records)
    return [
        pa.array(field(mat, 12, ">u2").astype(np.int32)),
        pa.array(field(mat, 14, ">u2").astype(np.int32)),
        pa.array(field(mat, 16, ">u2").astype(np.int32)),
        pa.array(mat[:, 18].astype(np.int32)),
        _entity_type(mat, 20),
        _entity_type(mat, 28),
        pa.array(field(mat, 36, ">f4")),
        pa.array(field(mat, 40, ">f4")),
        pa.array(field(mat, 44, ">f4")),
        pa.array(field(mat, 48, ">f8")),
        pa.array(field(mat, 56, ">f8")),
        pa.array(field(mat, 64, ">f8")),
        pa.array(field(mat, 72, ">f4")),
        pa.array(field(mat, 76, ">f4")),
        pa.array(field(mat, 80, ">f4")),
        pa.array(field(mat, 84, ">u4").astype(np.int64)),
        pa.array(mat[:, 88].astype(np.int32)),
        slices_to_binary(data, starts + 89, np.full(n, 15, dtype=np.int64)),
        _markings(mat),
        pa.array(field(mat, 140, ">u4").astype(np.int64)),
        params,
    ]


def _entity_state_batch(batch: pa.RecordBatch):
    data, offsets = binary_buffers(batch.column("frame"))
    starts = offsets[:-1]
    declared = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
    return np.arange(len(starts)), _entity_state_arrays(data, starts, declared)


def entity_states_of_file(content: bytes) -> pa.Table:
    """One capture file's entity states in file order, with each source frame as ``template``."""
    tables = []
    for _, arrays in split_frames(pa.RecordBatch.from_arrays([pa.array([content], type=pa.binary())], ["content"])):
        frames = pa.RecordBatch.from_arrays(arrays, column_names(FRAME_DDL))
        whole = pc.and_(pc.equal(frames["pdu_type"], 1), pc.greater_equal(frames["length"], ENTITY_STATE_BYTES))
        frames = frames.filter(pc.and_(whole, pc.is_null(frames["error"])))
        _, states = _entity_state_batch(frames)
        table = pa.Table.from_arrays(states, column_names(ENTITY_STATE_DDL))
        for name in ("offset", "version", "dis_exercise", "timestamp", "length"):
            table = table.append_column(name, frames[name])
        tables.append(table.append_column("template", frames["frame"]))
    return pa.concat_tables(tables).combine_chunks()


HEADER_DDL = "offset bigint, version int, dis_exercise int, timestamp bigint"


def _file_entity_state_batch(batch: pa.RecordBatch) -> Iterator[Rows]:
    """Frame whole files and decode their entity states in one pass (no frame column)."""
    data, offsets = binary_buffers(batch.column("content"))
    for rows, starts, sizes, codes in frame_parts(data, offsets, _walk_dis):
        ok = codes == 0
        hdr = gather_rows(data, starts[ok], HEADER_BYTES)
        keep = (hdr[:, 2] == 1) & (field(hdr, 8, ">u2").astype(np.int64) >= ENTITY_STATE_BYTES)
        rows, starts, sizes, hdr = rows[ok][keep], starts[ok][keep], sizes[ok][keep], hdr[keep]
        yield rows, [
            pa.array(starts - offsets[rows], type=pa.int64()),
            pa.array(hdr[:, 0].astype(np.int32)),
            pa.array(hdr[:, 1].astype(np.int32)),
            pa.array(field(hdr, 4, ">u4").astype(np.int64)),
            *_entity_state_arrays(data, starts, sizes),
        ]


def entity_states_from_files(files: DataFrame) -> DataFrame:
    """``dis_entity_states(dis_frames(files))`` in a single Arrow pass.

    Same rows and columns (``path, offset, version, dis_exercise, timestamp``
    and the entity fields, plus any carried file columns), without shipping
    every frame's bytes from Python to the JVM and back.
    """
    return map_batches(files, _file_entity_state_batch, f"{HEADER_DDL}, {ENTITY_STATE_DDL}", consumed=("content",))


def dis_entity_states(frames: DataFrame) -> DataFrame:
    """Full entity-state rows (type 1, declared length at least 144) from ``dis_frames`` rows.

    Carries every frame column except the frame bytes and header fields that are
    not part of the track (pdu_type, family, length, error).
    """
    whole = (F.col("pdu_type") == 1) & (F.col("length") >= ENTITY_STATE_BYTES)
    selected = frames.filter(F.col("error").isNull() & whole).drop("pdu_type", "family", "error")
    return map_batches(selected, _entity_state_batch, ENTITY_STATE_DDL, consumed=("frame", "length"))


def dis_messages(entity_states: DataFrame, processed_at: Column) -> DataFrame:
    """The warehouse's DIS table: entity number, force, kind, raw x/y/z and header time."""
    return entity_states.select(
        "exercise_id",
        F.col("entity").alias("entity_id"),
        "force_id",
        F.col("entity_type.kind").alias("kind"),
        F.col("x").alias("latitude"),
        F.col("y").alias("longitude"),
        F.col("z").alias("altitude"),
        "timestamp",
        processed_at.cast("timestamp").alias("processed_at"),
    )


# ---------------------------------------------------------------- fire / detonation


def _weapon_batch(batch: pa.RecordBatch):
    data, offsets = binary_buffers(batch.column("frame"))
    starts = offsets[:-1]
    n = len(starts)
    kinds = batch.column("pdu_type").to_numpy(zero_copy_only=False)
    mat = gather_rows(data, starts, 104 if n and (kinds == 3).any() else 96)
    if mat.shape[1] < 104:
        mat = np.pad(mat, ((0, 0), (0, 104 - mat.shape[1])))
    fire = kinds == 2

    def pick(fire_vals, det_vals):
        return np.where(fire, fire_vals, det_vals)

    mun_at = np.where(fire, 64, 72)
    mun = np.stack([mat[np.arange(n), mun_at + k] for k in range(16)], axis=1) if n else np.zeros((0, 16), np.uint8)
    loc_fire = [field(mat, 40 + 8 * k, ">f8") for k in range(3)]
    loc_det = [field(mat, 48 + 8 * k, ">f8") for k in range(3)]
    vel_fire = [field(mat, 80 + 4 * k, ">f4") for k in range(3)]
    vel_det = [field(mat, 36 + 4 * k, ">f4") for k in range(3)]
    ids = [pa.array(field(mat, at, ">u2").astype(np.int32)) for at in range(12, 36, 2)]
    arrays = [
        pa.array(np.where(fire, "fire", "detonation").astype(object), type=pa.string()),
        *ids,
        *[pa.array(pick(a, b)) for a, b in zip(loc_fire, loc_det)],
        *[pa.array(pick(a, b)) for a, b in zip(vel_fire, vel_det)],
        _entity_type(mun, 0),
        pa.array(field(mun, 8, ">u2").astype(np.int32)),
        pa.array(field(mun, 10, ">u2").astype(np.int32)),
        pa.array(field(mun, 12, ">u2").astype(np.int32)),
        pa.array(field(mun, 14, ">u2").astype(np.int32)),
        pa.array(field(mat, 92, ">f4"), mask=~fire),
        pa.array(mat[:, 100].astype(np.int32), mask=fire),
    ]
    return np.arange(n), arrays


def dis_weapon_events(files: DataFrame) -> DataFrame:
    """One row per fire (type 2, length >= 96) or detonation (type 3, length >= 104) PDU."""
    return decode_pdus(files, _weapon_batch, WEAPON_DDL, {2: 96, 3: 104}).drop("pdu_type")


# ---------------------------------------------------------------- emissions


def _u16(b: bytes, at: int) -> int:
    return (b[at] << 8) | b[at + 1]


def _emission_rows(b: bytes) -> list[tuple]:
    """Flattened system/beam/target rows of one emission PDU; [] if lists overrun."""
    size = len(b)
    if size < 28:
        return []
    head = (_u16(b, 12), _u16(b, 14), _u16(b, 16), _u16(b, 22))
    out = []
    p = 28
    none_beam = (None,) * 5
    none_target = (None,) * 6
    for s in range(b[25]):
        if p + 20 > size:
            return []
        beams = b[p + 1]
        system = (s, _u16(b, p + 4), b[p + 6], b[p + 7])
        p += 20
        if beams == 0:
            out.append(head + system + none_beam + none_target)
        for k in range(beams):
            if p + 52 > size:
                return []
            freq = np.frombuffer(b, dtype=">f4", count=1, offset=p + 4)[0].item()
            power = np.frombuffer(b, dtype=">f4", count=1, offset=p + 12)[0].item()
            beam = (k, b[p + 1], freq, power, b[p + 44])
            targets = b[p + 45]
            p += 52
            if targets == 0:
                out.append(head + system + beam + none_target)
            for t in range(targets):
                if p + 8 > size:
                    return []
                out.append(head + system + beam + (t, _u16(b, p), _u16(b, p + 2), _u16(b, p + 4), b[p + 6], b[p + 7]))
                p += 8
    return out


_EMISSION_TYPES = [pa.int32()] * 10 + [pa.float32(), pa.float32()] + [pa.int32()] * 7


def _emission_batch(batch: pa.RecordBatch):
    frames = batch.column("frame").to_pylist()
    index, rows = [], []
    for i, b in enumerate(frames):
        got = _emission_rows(b)
        index.extend([i] * len(got))
        rows.extend(got)
    columns = list(zip(*rows)) if rows else [()] * len(_EMISSION_TYPES)
    return np.asarray(index, dtype=np.int64), [pa.array(list(c), type=t) for c, t in zip(columns, _EMISSION_TYPES)]


def dis_emissions(files: DataFrame) -> DataFrame:
    """Electromagnetic-emission PDUs (type 23), one row per system, beam and target.

    Systems without beams and beams without targets keep one row with NULLs;
    a frame whose counted lists run past its end gives no rows.
    """
    return timed_emissions(files).drop("timestamp")


def timed_emissions(files: DataFrame) -> DataFrame:
    """``dis_emissions`` with the header's timestamp."""
    return decode_pdus(files, _emission_batch, EMISSION_DDL, {23: HEADER_BYTES}).drop("pdu_type")


# ---------------------------------------------------------------- radio


def _radio_batch(batch: pa.RecordBatch):
    data, offsets = binary_buffers(batch.column("frame"))
    starts = offsets[:-1]
    sizes = offsets[1:] - starts
    n = len(starts)
    kinds = batch.column("pdu_type").to_numpy(zero_copy_only=False)
    tx = kinds == 25
    mat = gather_rows(data, starts, 32)
    full = np.zeros((n, 104), dtype=np.uint8)
    if tx.any():
        full[tx] = gather_rows(data, starts[tx], 104)
    full[:, :32] = mat
    bits = field(mat, 28, ">u2").astype(np.int64)
    data_len = np.where(tx, 0, np.minimum((bits + 7) // 8, np.maximum(sizes - 32, 0)))
    sig = ~tx
    arrays = [
        pa.array(field(mat, 12, ">u2").astype(np.int32)),
        pa.array(field(mat, 14, ">u2").astype(np.int32)),
        pa.array(field(mat, 16, ">u2").astype(np.int32)),
        pa.array(field(mat, 18, ">u2").astype(np.int32)),
        pa.array(full[:, 28].astype(np.int32), mask=sig),
        pa.array(field(full, 72, ">i8"), mask=sig),
        pa.array(field(full, 80, ">f4"), mask=sig),
        pa.array(field(full, 84, ">f4"), mask=sig),
        pa.array(field(mat, 20, ">u2").astype(np.int32), mask=tx),
        pa.array(field(mat, 24, ">u4").astype(np.int64), mask=tx),
        pa.array(bits.astype(np.int32), mask=tx),
        pa.array(field(mat, 30, ">u2").astype(np.int32), mask=tx),
        slices_to_binary(data, starts + 32, data_len, valid=sig),
    ]
    return np.arange(n), arrays


def dis_radio_traffic(files: DataFrame) -> DataFrame:
    """Transmitter (25, length >= 104) and signal (26, length >= 32) PDUs as one radio table."""
    return decode_pdus(files, _radio_batch, RADIO_DDL, {25: 104, 26: 32}).drop("timestamp")


# ---------------------------------------------------------------- set data


def _u32(b: bytes, at: int) -> int:
    return int.from_bytes(b[at : at + 4], "big")


def _datum_rows(b: bytes) -> list[tuple]:
    size = len(b)
    if size < 40:
        return []
    request, fixed, variable = _u32(b, 24), _u32(b, 32), _u32(b, 36)
    out = []
    p = 40
    for k in range(fixed):
        if p + 8 > size:
            return out
        out.append((request, "fixed", k, _u32(b, p), 32, _u32(b, p + 4), None))
        p += 8
    for k in range(variable):
        if p + 8 > size:
            return out
        bits = _u32(b, p + 4)
        padded = (bits + 63) // 64 * 8
        if p + 8 + padded > size:
            return out
        out.append((request, "variable", k, _u32(b, p), bits, None, b[p + 8 : p + 8 + (bits + 7) // 8]))
        p += 8 + padded
    return out


_DATUM_TYPES = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def _datum_batch(batch: pa.RecordBatch):
    frames = batch.column("frame").to_pylist()
    index, rows = [], []
    for i, b in enumerate(frames):
        got = _datum_rows(b)
        index.extend([i] * len(got))
        rows.extend(got)
    columns = list(zip(*rows)) if rows else [()] * len(_DATUM_TYPES)
    return np.asarray(index, dtype=np.int64), [pa.array(list(c), type=t) for c, t in zip(columns, _DATUM_TYPES)]


def dis_datums(files: DataFrame) -> DataFrame:
    """Set-data PDUs (type 19), one row per fixed or variable datum.

    Variable datum lengths are in bits and values are padded to 64 bits; reading
    stops at the first datum that would run past the frame.
    """
    return decode_pdus(files, _datum_batch, DATUM_DDL, {19: HEADER_BYTES}).drop("timestamp", "pdu_type")


# ---------------------------------------------------------------- census


def pdu_type_name(col: Column) -> Column:
    """DIS 7 name of a PDU type number, ``unknown`` outside the standard list."""
    names = F.array(*[F.lit(n) for n in PDU_TYPE_NAMES])
    return F.when((col >= 0) & (col < len(PDU_TYPE_NAMES)), F.element_at(names, col + 1)).otherwise(F.lit("unknown"))


def exercise_of_path(path: Column) -> Column:
    """Second path component of keys under ``exercises/``, else NULL."""
    return F.when(path.startswith("exercises/"), F.split(path, "/", -1).getItem(1))


def dis_type_census(frames: DataFrame) -> DataFrame:
    """Frames and bytes per exercise and PDU type, unknown types included."""
    return (
        frames.filter(F.col("error").isNull())
        .groupBy(exercise_of_path(F.col("path")).alias("exercise_id"), "pdu_type")
        .agg(F.count(F.lit(1)).alias("frames"), F.sum("length").cast("long").alias("bytes"))
        .select("exercise_id", "pdu_type", pdu_type_name(F.col("pdu_type")).alias("type_name"), "frames", "bytes")
    )
