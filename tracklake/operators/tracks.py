"""Entity tracks in time: frame times, positions at common seconds, formations, simplified and smoothed tracks.

A DIS header says only how far into the hour a frame was sent; the hour comes from the time its file
was last written. Work on whole tracks runs on Arrow batches that hold every track in one piece, each a session folder's
reports of one entity, so that memory is bounded by the longest session of one entity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tracklake.functions.binary import binary_buffers, emit, field, gather_rows
from tracklake.operators.analytics import ENTITY_KEY, report_order, session_folder
from tracklake.operators.arrow_ops import ddl_fields
from tracklake.operators.dis import ENTITY_STATE_BYTES, decode_pdus

HOUR_UNITS, HOUR_MS = 2_147_483_647, 3_600_000
#: Rows of one entity are spread over windows of at least this many seconds.
SLOT_SECONDS = 600

REPORT_DDL = (
    "site int, application int, entity int, force_id int, dr_algorithm int, x double, y double, z double, "
    "vx float, vy float, vz float, psi float, theta float, phi float, ax float, ay float, az float, wx float, wy float, wz float"
)
_FLOATS = (36, 40, 44, 72, 76, 80, 104, 108, 112, 116, 120, 124)


def _report_batch(batch: pa.RecordBatch):
    data, offsets = binary_buffers(batch.column("frame"))
    mat = gather_rows(data, offsets[:-1], ENTITY_STATE_BYTES)
    columns = [field(mat, at, ">u2").astype(np.int32) for at in (12, 14, 16)] + [mat[:, at].astype(np.int32) for at in (18, 88)]
    columns += [field(mat, at, ">f8") for at in (48, 56, 64)] + [field(mat, at, ">f4") for at in _FLOATS]
    return np.arange(len(mat)), [pa.array(c) for c in columns]


def frame_time_ms(timestamp: Column, modification_time: Column) -> Column:
    """Milliseconds since the epoch of a DIS frame: its place in the hour, in the last hour that isn't after its file's time."""
    within = F.call_function("div", timestamp * HOUR_MS, F.lit(HOUR_UNITS))
    written = F.unix_millis(modification_time)
    return written - F.pmod(written - within, F.lit(HOUR_MS))


def position_reports(files: DataFrame) -> DataFrame:
    """Position, motion and ``time_ms`` of every entity-state frame of ``files``, with the columns that put reports in order."""
    reports = decode_pdus(files, _report_batch, REPORT_DDL, {1: ENTITY_STATE_BYTES}).drop("pdu_type")
    return reports.withColumn("time_ms", frame_time_ms(F.col("timestamp"), F.col("modification_time"))).drop("timestamp")


def in_slots(rows: DataFrame, reach_ms: int, before: bool = True, after: bool = True) -> DataFrame:
    """``rows`` by ``slot`` of time, copied to the slots within ``reach_ms`` earlier and later; ``own`` marks each row's first copy.

    A window over a slot then sees everything near its own rows, and a busy entity's rows are spread over many tasks.
    """
    width = max(SLOT_SECONDS * 1000, reach_ms)
    slot = lambda shift: F.floor((F.col("time_ms") + shift) / width)
    near = F.array_distinct(F.array(slot(0), *([slot(-reach_ms)] if before else []), *([slot(reach_ms)] if after else [])))
    return rows.select("*", F.explode(near).alias("slot")).withColumn("own", F.col("slot") == slot(0))


# ---------------------------------------------------------------- dead reckoning


Vector = tuple[Column, Column, Column]


def _vector(*names: str) -> Vector:
    return tuple(F.col(n).cast("double") for n in names)


def _cross(a: Vector, b: Vector) -> Vector:
    return a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0]


def _turned(v: Vector, w: Vector, along: Column, plain: Column, across: Column) -> Vector:
    """``along`` w (w . v) + ``plain`` v + ``across`` w x v."""
    dot = sum((a * b for a, b in zip(w, v)), F.lit(0.0))
    return tuple(along * a * dot + plain * b + across * c for a, b, c in zip(w, v, _cross(w, v)))


def dead_reckoned(reports: DataFrame, seconds: Column) -> DataFrame:
    """``reports`` with x, y and z moved on by ``seconds``, as IEEE 1278.1 defines each dead-reckoning algorithm.

    2 and 3 keep the velocity, 4 and 5 add the acceleration. In 6 to 9 velocity and acceleration are given
    along the entity's own axes, which turn at its angular velocity; 8 and 9 add the acceleration. All others, 0 and 1 too, keep the position.
    """
    names = reports.columns
    w = _vector("wx", "wy", "wz")
    t, angle = F.col("_t"), F.col("_angle")
    small = angle < 1e-3

    def over(exact: Column, series: Column) -> Column:
        return F.when(small, series).otherwise(exact)

    sin, cos, square = F.sin(angle), F.cos(angle), angle * angle
    swing = cos + angle * sin - 1
    factors = {
        "_a1": over((angle - sin) / (square * angle), 1 / 6 - square / 120) * t * t * t,
        "_b1": over(sin / angle, 1 - square / 6) * t,
        "_c1": over((1 - cos) / square, 0.5 - square / 24) * t * t,
        "_a2": over((square / 2 - swing) / (square * square), 1 / 8 - square / 144) * t * t * t * t,
        "_b2": over(swing / square, 0.5 - square / 8) * t * t,
        "_c2": over((sin - angle * cos) / (square * angle), 1 / 3 - square / 30) * t * t * t,
    }
    speed = F.sqrt(sum((a * a for a in w), F.lit(0.0)))
    rows = reports.select("*", seconds.cast("double").alias("_t")).select("*", (speed * t).alias("_angle"))
    rows = rows.select("*", *[c.alias(n) for n, c in factors.items()])
    v, a = _vector("vx", "vy", "vz"), _vector("ax", "ay", "az")
    algorithm = F.col("dr_algorithm")
    moved = _turned(v, w, *(F.col(n) for n in ("_a1", "_b1", "_c1")))
    pushed = _turned(a, w, *(F.col(n) for n in ("_a2", "_b2", "_c2")))
    body = [m + F.when(algorithm >= 8, p).otherwise(0.0) for m, p in zip(moved, pushed)]
    rows = rows.select("*", *[F.when(algorithm >= 6, c).alias(n) for n, c in zip(("_bx", "_by", "_bz"), body)])
    (sps, cps), (sth, cth), (sph, cph) = ((F.sin(c), F.cos(c)) for c in _vector("psi", "theta", "phi"))
    bx, by, bz = _vector("_bx", "_by", "_bz")
    world = (
        cth * cps * bx + (sph * sth * cps - cph * sps) * by + (cph * sth * cps + sph * sps) * bz,
        cth * sps * bx + (sph * sth * sps + cph * cps) * by + (cph * sth * sps - sph * cps) * bz,
        -sth * bx + sph * cth * by + cph * cth * bz,
    )
    step = [
        F.when(algorithm.isin(2, 3), vi * t).when(algorithm.isin(4, 5), vi * t + ai * t * t / 2).when(algorithm.between(6, 9), wi).otherwise(0.0)
        for vi, ai, wi in zip(v, a, world)
    ]
    new = {n: (F.col(n) + s).alias(n) for n, s in zip(("x", "y", "z"), step)}
    return rows.select(*[new.get(n, F.col(n)) for n in names])


def entity_positions_per_second(reports: DataFrame, hold: float = 12.0) -> DataFrame:
    """Where every entity was at each full second: its last report, moved on by dead reckoning.

    A report holds until the entity's next one, at most ``hold`` seconds. Of reports at the same time the later one in
    ``report_order`` counts.
    """
    hold_ms = int(hold * 1000)
    key = ["exercise_id", *ENTITY_KEY]
    later = F.lead("time_ms").over(Window.partitionBy(*key, "slot").orderBy("time_ms", report_order()))
    rows = in_slots(reports, hold_ms, after=False).withColumn("_next", later).filter("own")
    first = F.ceil(F.col("time_ms") / 1000)
    last = F.least(F.floor((F.col("time_ms") + hold_ms) / 1000), F.ceil(F.col("_next") / 1000) - 1)
    rows = rows.withColumn("_seconds", F.when(last >= first, F.sequence(first, last)))
    rows = rows.select("*", F.explode("_seconds").alias("_second")).withColumn("age_ms", F.col("_second") * 1000 - F.col("time_ms"))
    return dead_reckoned(rows, F.col("age_ms") / 1000).select(
        *key, F.timestamp_seconds("_second").alias("at_second"), "age_ms", "x", "y", "z"
    )


# ---------------------------------------------------------------- whole groups in Arrow batches


def map_groups(
    df: DataFrame, keys: list[str], order: list[str], fn: Callable[[pa.Table, np.ndarray], list[pa.Array]], keep: list[str], added: str
) -> DataFrame:
    """Run ``fn`` over batches that hold whole groups of equal ``keys``, each group in ``order``.

    ``fn`` gets the rows and where each group starts, and returns the ``added`` columns for every row, or
    a null in the first of them to drop the row. The ``keep`` columns are carried over.
    """
    schema = to_arrow_schema(type(df.schema)([*(df.schema[c] for c in keep), *ddl_fields(added)]))

    def work(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = fn(table, starts)
        own = [table[c].combine_chunks() for c in keep]
        rows = pa.table([*own, *new], names=schema.names).cast(schema).filter(new[0].is_valid())
        for batch in rows.to_batches():
            yield from emit(batch.columns, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = _group_starts(pa.Table.from_batches([*left[-1:], batch]), keys)
            if left and len(starts) == 1:
                left.append(batch)
                continue
            cut = int(starts[-1]) - (left[-1].num_rows if left else 0)
            whole = pa.Table.from_batches([*left, batch.slice(0, cut)])
            if whole.num_rows:
                yield from work(whole, _group_starts(whole, keys))
            left = [batch.slice(cut)]
        if left:
            whole = pa.Table.from_batches(left)
            yield from work(whole, _group_starts(whole, keys))

    columns = list(dict.fromkeys([*keys, *order, *keep]))
    rest = [c for c in df.columns if c not in columns]
    sorted_rows = df.select(*columns, *rest).repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_rows.mapInArrow(run, type(df.schema)([*(df.schema[c] for c in keep), *ddl_fields(added)]))


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        codes = table[key].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def _points(table: pa.Table) -> np.ndarray:
    return np.stack([table[c].to_numpy() for c in ("x", "y", "z")], axis=1)


# ---------------------------------------------------------------- formations


def linked_points(points: np.ndarray, radius: float) -> np.ndarray:
    """For every point the smallest index among those that a chain of steps of at most ``radius`` links to it.

    Space is cut into cubes whose diagonal is the radius: all points of a cube are linked, and only cubes
    within reach of each other are compared.
    """
    side = max(radius, 1e-6) / np.sqrt(3) * (1 - 1e-9)
    cells, cell = np.unique(np.floor(points / side).astype(np.int64), axis=0, return_inverse=True)
    cell = cell.reshape(-1)
    order = np.argsort(cell, kind="stable")
    bounds = np.searchsorted(cell[order], np.arange(len(cells) + 1))
    parent = list(range(len(cells)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    place = {tuple(c): k for k, c in enumerate(cells.tolist())}
    reach = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]
    for at, (cx, cy, cz) in enumerate(cells.tolist()):
        for i, j, k in reach:
            other = place.get((cx + i, cy + j, cz + k))
            if other is None or root(at) == root(other):
                continue
            far = points[order[bounds[other] : bounds[other + 1]]]
            if any((np.linalg.norm(far - p, axis=1) <= radius).any() for p in points[order[bounds[at] : bounds[at + 1]]]):
                parent[root(at)] = root(other)
    roots = np.array([root(k) for k in range(len(cells))], dtype=np.int64)[cell]
    first = np.full(len(cells), len(points), dtype=np.int64)
    np.minimum.at(first, roots, np.arange(len(points)))
    return first[roots]


def unit_formations(reports: DataFrame, radius: float = 2000.0, min_size: int = 3) -> DataFrame:
    """Groups of at least ``min_size`` entities of one force that a chain of neighbours links, per exercise and minute.

    Entities count at their last report in the minute. Two are neighbours if at most ``radius`` metres apart. A group of rows
    that meets in one task holds one row per entity of one force in one minute.
    """
    minute = F.floor(F.col("time_ms") / 60_000)
    last = F.max_by(F.struct("force_id", "x", "y", "z"), F.struct("time_ms", report_order()))
    placed = reports.groupBy("exercise_id", minute.alias("_minute"), *ENTITY_KEY).agg(last.alias("_last")).select(
        "exercise_id", "_minute", *ENTITY_KEY, "_last.*"
    ).filter("not (isnan(x) or isnan(y) or isnan(z))")

    def label(table: pa.Table, starts: np.ndarray) -> list[pa.Array]:
        points = _points(table)
        bounds = [*starts.tolist(), len(points)]
        return [pa.array(np.concatenate([linked_points(points[a:b], radius) for a, b in zip(bounds, bounds[1:])]))]

    group = ["exercise_id", "_minute", "force_id"]
    labelled = map_groups(placed, group, ENTITY_KEY, label, [*group, *ENTITY_KEY, "x", "y", "z"], "_group long")
    members = F.transform(F.array_sort(F.collect_list(F.struct(*ENTITY_KEY))), lambda e: F.concat_ws(":", *(e[k] for k in ENTITY_KEY)))
    found = labelled.groupBy(*group, "_group").agg(
        F.count("*").cast("int").alias("size"), members.alias("members"), *[F.avg(c).alias(c) for c in ("x", "y", "z")]
    )
    return found.filter(F.col("size") >= min_size).select(
        "exercise_id", F.timestamp_seconds(F.col("_minute") * 60).alias("minute"), F.col("members")[0].alias("leader"),
        "force_id", "size", "members", "x", "y", "z",
    )


# ---------------------------------------------------------------- simplified tracks


def _off_line(points: np.ndarray, a: int, b: int) -> np.ndarray:
    """Distances of the points between ``a`` and ``b`` from the straight segment between these two."""
    start, along, inner = points[a], points[b] - points[a], points[a + 1 : b] - points[a]
    length = float(along @ along)
    share = np.clip(inner @ along / length, 0, 1) if length > 0 else np.zeros(len(inner))
    return np.linalg.norm(inner - share[:, None] * along, axis=1)


def kept_points(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of a line to keep so that none dropped is over ``tolerance`` away from it, and none is kept needlessly.

    Splits at the farthest point until all are near enough, then drops points that the bound doesn't need.
    """
    keep = np.zeros(len(points), dtype=bool)
    keep[[0, -1]] = True
    parts = [(0, len(points) - 1)]
    while parts:
        a, b = parts.pop()
        if b - a > 1:
            off = _off_line(points, a, b)
            if off.max() > tolerance:
                split = a + 1 + int(off.argmax())
                keep[split] = True
                parts += [(a, split), (split, b)]
    kept = np.flatnonzero(keep).tolist()
    at = 1
    while at < len(kept) - 1:
        if _off_line(points, kept[at - 1], kept[at + 1]).max() <= tolerance:
            del kept[at]
            at = max(1, at - 1)
        else:
            at += 1
    keep[:] = False
    keep[kept] = True
    return keep


TRACK = ["folder", *ENTITY_KEY]
POSITION = ["x", "y", "z"]


def folder_tracks(reports: DataFrame) -> DataFrame:
    """Reports with the session folder of their capture; those outside any folder are left out."""
    return reports.withColumn("folder", session_folder(F.col("path"))).filter("folder is not null")


def simplified_tracks(reports: DataFrame, tolerance: float = 25.0) -> DataFrame:
    """The reports that draw every entity's track in a session folder to within ``tolerance`` metres."""

    def keep(table: pa.Table, starts: np.ndarray) -> list[pa.Array]:
        points = _points(table)
        bounds = [*starts.tolist(), len(points)]
        kept = np.concatenate([kept_points(points[a:b], tolerance) for a, b in zip(bounds, bounds[1:])])
        return [pa.array(kept, mask=~kept)]

    rows = folder_tracks(reports).withColumn("segment", F.coalesce("segment_no", F.lit(-1)))
    rows = rows.select("path", "offset", *TRACK, *POSITION, "modification_time", "segment")
    order = ["modification_time", "segment", "path", "offset"]
    return map_groups(rows, TRACK, order, keep, ["path", "offset", *TRACK, *POSITION], "_kept boolean").drop("_kept")


# ---------------------------------------------------------------- smoothed tracks


def smooth(times: np.ndarray, points: np.ndarray, starts: np.ndarray, noise: float, push: float, gate: float):
    """A constant-velocity Kalman filter over many tracks at once, all advancing report by report.

    Returns the filtered positions, each report's distance from its prediction in standard deviations, and whether it is a jump.
    """
    sizes = np.diff([*starts, len(points)])
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = np.asarray(starts)[order], sizes[order]
    out, distance, jump = points.copy(), np.zeros(len(points)), np.zeros(len(points), dtype=bool)
    at, moving = points[starts].copy(), np.zeros((len(starts), 3))
    start_var = np.array([noise**2, 0.0, 100.0**2])
    var, row = np.tile(start_var, (len(starts), 1)), np.zeros(len(starts), dtype=np.int64)
    for k in range(1, int(sizes[0]) if len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -k, side="left"))
        now = starts[:n] + k
        dt = times[now] - times[now - 1]
        ahead = at[:n] + moving[:n] * dt[:, None]
        p, pv, v = var[:n].T
        p, pv, v = p + 2 * dt * pv + dt**2 * v + push**2 * dt**4 / 4, pv + dt * v + push**2 * dt**3 / 2, v + push**2 * dt**2
        miss = points[now] - ahead
        far = np.linalg.norm(miss, axis=1) / np.sqrt(p + noise**2)
        off = far > gate
        row[:n] = np.where(off, row[:n] + 1, 0)
        gain, gain_v = np.where(off, 0, p / (p + noise**2)), np.where(off, 0, pv / (p + noise**2))
        at[:n], moving[:n] = ahead + gain[:, None] * miss, moving[:n] + gain_v[:, None] * miss
        var[:n] = np.stack([p - gain * p, pv - gain * pv, v - gain_v * pv], axis=1)
        again = np.flatnonzero(row[:n] == 3)
        at[again], moving[again], var[again], row[again] = points[now[again]], 0, start_var, 0
        out[now], distance[now], jump[now] = at[:n], far, off
    return out, distance, jump


def smoothed_tracks(reports: DataFrame, noise: float = 50.0, push: float = 5.0, gate: float = 5.0) -> DataFrame:
    """Every report with its track's smoothed position, and whether it jumps impossibly far from the prediction.

    ``noise`` is a report's standard deviation in metres, ``push`` that of accelerations in m/s², ``gate`` the
    distance from the prediction in standard deviations beyond which a report is a jump. The third jump in a row starts the filter anew.
    """

    def run(table: pa.Table, starts: np.ndarray) -> list[pa.Array]:
        at, distance, jump = smooth(table["time_ms"].to_numpy() / 1000, _points(table), starts, noise, push, gate)
        return [*(pa.array(c) for c in at.T), pa.array(distance), pa.array(jump)]

    rows = folder_tracks(reports).select("path", "offset", *TRACK, *POSITION, "time_ms")
    return map_groups(
        rows, TRACK, ["time_ms", "path", "offset"], run, ["path", "offset"],
        "smooth_x double, smooth_y double, smooth_z double, distance double, is_jump boolean",
    )
