"""Arrow and NumPy helpers for decoding big-endian binary records inside tasks.

Decoders receive Arrow record batches (``mapInArrow``) and work on the raw
buffers of a binary column: the bytes of all rows of a batch are one NumPy
``uint8`` array plus an offsets array. Fixed-layout records are gathered into an
``(n, width)`` matrix and read field by field with big-endian dtypes, so no
per-row Python runs for fixed fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EMPTY_BYTES = np.zeros(0, dtype=np.uint8)

# Rows per output record batch; keeps Python -> JVM transfers bounded.
OUTPUT_ROWS = 65536

# Bytes of capture files that are framed and decoded at a time; a task's memory then doesn't depend on how many files arrive together.
PART_BYTES = 2 << 20


def binary_buffers(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Data bytes and ``n + 1`` int64 offsets of a (large) binary array.

    Offsets index into the returned data array. Null entries have zero length.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    large = pa.types.is_large_binary(arr.type) or pa.types.is_large_string(arr.type)
    bufs = arr.buffers()
    n = len(arr)
    if n == 0:
        return EMPTY_BYTES, np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(bufs[1], dtype=np.int64 if large else np.int32)
    offsets = offsets[arr.offset : arr.offset + n + 1].astype(np.int64)
    data = bufs[2]
    if data is None or data.size == 0:
        return EMPTY_BYTES, offsets
    return np.frombuffer(data, dtype=np.uint8), offsets


def gather_rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """``(n, width)`` matrix whose row i is ``data[starts[i] : starts[i] + width]``."""
    starts = np.asarray(starts, dtype=np.int64)
    if len(starts) == 0 or width == 0:
        return np.zeros((len(starts), width), dtype=np.uint8)
    need = int(starts.max()) + width
    if need > len(data):
        data = np.concatenate([data, np.zeros(need - len(data), dtype=np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(data, width)
    return windows[starts]


def field(mat: np.ndarray, offset: int, fmt: str) -> np.ndarray:
    """Column ``offset`` of a record matrix read as big-endian ``fmt`` (e.g. ``'>u2'``)."""
    dt = np.dtype(fmt)
    raw = np.ascontiguousarray(mat[:, offset : offset + dt.itemsize])
    return raw.view(dt).reshape(-1).astype(dt.newbyteorder("="))


def slices_to_binary(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, valid: np.ndarray | None = None
) -> pa.Array:
    """Binary array of ``data[starts[i] : starts[i] + lengths[i]]``; ``valid`` False gives NULL."""
    starts = np.asarray(starts, dtype=np.int64)
    lengths = np.asarray(lengths, dtype=np.int64)
    n = len(starts)
    out_offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lengths, out=out_offsets[1:])
    total = int(out_offsets[-1])
    if total == 0:
        payload = EMPTY_BYTES
    elif n and bool(np.all(starts[1:] == starts[:-1] + lengths[:-1])):
        # Slices tile one range of the input: reuse those bytes without copying.
        payload = data[int(starts[0]) : int(starts[0]) + total]
    elif n and bool(np.all(lengths == lengths[0])):
        payload = gather_rows(data, starts, int(lengths[0])).reshape(-1)
    else:
        idx = np.repeat(starts - out_offsets[:-1], lengths) + np.arange(total, dtype=np.int64)
        payload = data[idx]
    arr = pa.Array.from_buffers(
        pa.binary(), n, [None, pa.py_buffer(out_offsets.astype(np.int32)), pa.py_buffer(payload)]
    )
    if valid is not None and not bool(np.all(valid)):
        arr = pc.if_else(pa.array(valid, type=pa.bool_()), arr, pa.scalar(None, type=pa.binary()))
    return arr


def frame_parts(
    data: np.ndarray, offsets: np.ndarray, walk: Callable[[bytes, int, int, list[int], list[int]], tuple[int, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Frames of the files in ``data``, in parts of about ``PART_BYTES``, also within a file: file index, start, size and code of each.

    ``walk(file, at, stop, starts, sizes)`` adds the frames of one file that begin from ``at`` to before ``stop``. It returns where it
    stands and 0, or the file's end and a code for the last frame added if the file cannot be framed further. At least one part comes, maybe empty.
    """

    def part():
        rows = np.repeat(np.asarray(files, dtype=np.int64), counts)
        codes = np.zeros(len(rows), dtype=np.int8)
        for last, code in errors:
            codes[last] = code
        return rows, np.asarray(starts, dtype=np.int64) + offsets[rows], np.asarray(sizes, dtype=np.int64), codes

    bounds = offsets.tolist()
    files, counts, starts, sizes, errors, held = [], [], [], [], [], 0
    for index, (first, last) in enumerate(zip(bounds, bounds[1:])):
        file, at = data[first:last].tobytes(), 0
        while at < len(file):
            begun, known = at, len(starts)
            at, code = walk(file, at, at + PART_BYTES - held, starts, sizes)
            files.append(index), counts.append(len(starts) - known)
            if code:
                errors.append((len(starts) - 1, code))
            held += at - begun
            if held >= PART_BYTES:
                yield part()
                files, counts, starts, sizes, errors, held = [], [], [], [], [], 0
    yield part()


def emit(arrays: list[pa.Array], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``OUTPUT_ROWS`` rows with the given schema."""
    batch = pa.RecordBatch.from_arrays(arrays, schema=schema)
    if batch.num_rows <= OUTPUT_ROWS:
        yield batch
        return
    for start in range(0, batch.num_rows, OUTPUT_ROWS):
        yield batch.slice(start, OUTPUT_ROWS)
