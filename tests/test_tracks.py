"""Frame times, dead reckoning, formations, simplified and smoothed tracks, and engagements; all reports are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracklake.operators import engagements, tracks

UTC = dt.timezone.utc
HOUR = 1_790_000_000_000 // 3_600_000 * 3_600_000
ENTITY = "exercise_id string, site int, application int, entity int"


def moment(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, UTC).replace(tzinfo=None)


def test_frame_times(spark):
    rows = [(0, moment(HOUR)), (2_147_483_646, moment(HOUR)), (596_523, moment(HOUR + 999)), (596_524, moment(HOUR + 999)), (2_147_483_647 * 2, moment(HOUR + 5))]
    df = spark.createDataFrame(rows, "t long, m timestamp").select(tracks.frame_time_ms(F.col("t"), F.col("m")))
    want = []
    for t, m in rows:
        within, written = t * 3_600_000 // 2_147_483_647, round(m.replace(tzinfo=UTC).timestamp() * 1000)
        want.append(max(w for w in range(within % 3_600_000 + HOUR - 7_200_000, HOUR + 7_200_000, 3_600_000) if w <= written))
    assert [r[0] for r in df.collect()] == want


MOTION = "dr_algorithm int, x double, y double, z double, vx float, vy float, vz float, psi float, theta float, phi float, ax float, ay float, az float, wx float, wy float, wz float"


@pytest.mark.parametrize("turn", [0.0, 1e-6, 0.4])
def test_dead_reckoning_follows_small_steps(spark, turn):
    """The body-axis formulas are the integral of a turning velocity; here it is summed in small steps."""
    v, a, w, age = np.array([30.0, 4.0, -2.0]), np.array([0.5, -1.0, 0.25]), np.array([1.0, -0.5, 2.0]) * turn, 6.0
    psi, theta, phi = 0.7, -0.3, 1.9
    rows = [(k, 1.0, 2.0, 3.0, *map(float, v), psi, theta, phi, *map(float, a), *map(float, w)) for k in (*range(10), 77)]
    df = spark.createDataFrame(rows, MOTION)
    got = {r["dr_algorithm"]: np.array([r["x"], r["y"], r["z"]]) for r in tracks.dead_reckoned(df, F.lit(age)).collect()}
    start = np.array([1.0, 2.0, 3.0])
    for k in (0, 1, 77):
        assert got[k] == pytest.approx(start)
    for k in (2, 3):
        assert got[k] == pytest.approx(start + v * age)
    for k in (4, 5):
        assert got[k] == pytest.approx(start + v * age + a * age**2 / 2)

    def spin(axis: int, angle: float) -> np.ndarray:
        c, s = math.cos(angle), math.sin(angle)
        m = np.eye(3)
        i, j = [(1, 2), (2, 0), (0, 1)][axis]
        m[i, i], m[j, j], m[i, j], m[j, i] = c, c, -s, s
        return m

    world = spin(2, psi) @ spin(1, theta) @ spin(0, phi)
    skew = np.array([[0, -w[2], w[1]], [w[2], 0, -w[0]], [-w[1], w[0], 0]])
    steps, plain, pushed, turned = 60_000, np.zeros(3), np.zeros(3), np.eye(3)
    small = np.eye(3) + skew * (age / steps) + skew @ skew * (age / steps) ** 2 / 2
    for k in range(steps):
        middle = turned @ (np.eye(3) + skew * (age / steps) / 2)
        plain += middle @ v * (age / steps)
        pushed += middle @ (v + a * (k + 0.5) * (age / steps)) * (age / steps)
        turned = turned @ small
    for k in (6, 7):
        assert got[k] == pytest.approx(start + world @ plain, abs=1e-3)
    for k in (8, 9):
        assert got[k] == pytest.approx(start + world @ pushed, abs=1e-3)


def reports(spark, rows: list[tuple]):
    """Rows of (entity, milliseconds, path, offset, x), with a speed of one metre a second."""
    full = [("e", 1, 1, e, HOUR + t, moment(HOUR), None, p, o, 1, 2, float(x), 0.0, 0.0, 1.0, *[0.0] * 11) for e, t, p, o, x in rows]
    order = "time_ms long, modification_time timestamp, segment_no int, path string, offset long, force_id int, "
    return spark.createDataFrame(full, f"{ENTITY}, {order}{MOTION}")


def test_positions_at_full_seconds(spark):
    draw = random.Random(2)
    rows = [(e, draw.choice([draw.randrange(-30_000, 60_000), 600_000 + draw.randrange(-20, 20) * 500]), draw.choice("ab"), k, draw.randrange(999)) for e in range(6) for k in range(40)]
    got = {(r["entity"], int(r["at_second"].replace(tzinfo=UTC).timestamp() * 1000) - HOUR): (r["age_ms"], r["x"]) for r in tracks.entity_positions_per_second(reports(spark, rows), 12).collect()}
    want = {}
    for e in range(6):
        for s in range(-40_000, 700_000, 1000):
            last = max(((t, p, o, x) for k, t, p, o, x in rows if k == e and t <= s), default=None)
            if last and s - last[0] <= 12_000:
                want[e, s] = (s - last[0], last[3] + (s - last[0]) / 1000)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_linked_points_match_all_pairs():
    draw = np.random.default_rng(4)
    for _ in range(30):
        points = draw.uniform(-6, 6, size=(60, 3)) * [1, 1, draw.choice([0, 1])]
        near = np.linalg.norm(points[:, None] - points[None], axis=2) <= 2.0
        label = np.arange(60)
        while True:
            new = np.where(near, label[None], 60).min(axis=1)
            if (new == label).all():
                break
            label = new
        assert (tracks.linked_points(points, 2.0) == label).all()


def test_formations(spark):
    rows = [(e, 1000, "a", e, 1500 * e) for e in range(4)] + [(9, 1000, "a", 9, 9000), (0, 500, "b", 0, 90_000), (3, 61_000, "a", 7, 0), (2, 61_000, "a", 8, 0)]
    got = tracks.unit_formations(reports(spark, rows)).collect()
    assert [(r["leader"], r["force_id"], r["size"], r["members"], r["x"]) for r in got] == [("1:1:0", 1, 4, [f"1:1:{e}" for e in range(4)], 2250.0)]
    assert tracks.unit_formations(reports(spark, rows), min_size=2).count() == 2


def test_kept_points_obey_the_bound():
    draw = np.random.default_rng(6)
    for n in (1, 2, 3, 40, 200):
        for scale in (1, 30):
            points = np.cumsum(draw.normal(size=(n, 3)) * scale, axis=0).round()
            kept = np.flatnonzero(tracks.kept_points(points, 25.0))
            assert kept[0] == 0 and kept[-1] == n - 1

            def fits(a: int, b: int) -> bool:
                for p in points[a + 1 : b]:
                    d = points[b] - points[a]
                    share = min(1.0, max(0.0, float((p - points[a]) @ d) / float(d @ d))) if d.any() else 0.0
                    if np.linalg.norm(points[a] + share * d - p) > 25.0 + 1e-6:
                        return False
                return True

            assert all(fits(a, b) for a, b in zip(kept, kept[1:]))
            assert not any(fits(a, b) for a, b in zip(kept, kept[2:]))


def test_whole_groups_meet_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spark.range(500).selectExpr("id", "if(id < 200, 'a', concat('g', id % 60)) as g")

        def size(table, starts):
            sizes = np.diff([*starts, table.num_rows])
            return [pa.array(np.repeat(sizes, sizes))]

        got = tracks.map_groups(rows, ["g"], ["id"], size, ["g"], "n long")
        want = {r["g"]: r["count"] for r in rows.groupBy("g").count().collect()}
        assert all(r["n"] == want[r["g"]] for r in got.collect()) and got.count() == 500
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def kalman(times, points):
    """One track, one report after the other, with full matrices."""
    noise, out = np.diag([2500.0, 10_000.0]), []
    state, cov, row = np.array([points[0], np.zeros(3)]), noise, 0
    for k, p in enumerate(points):
        if k == 0:
            out.append((*p, 0.0, False))
            continue
        d = times[k] - times[k - 1]
        move = np.array([[1, d], [0, 1]])
        state, cov = move @ state, move @ cov @ move.T + 25 * np.array([[d**4 / 4, d**3 / 2], [d**3 / 2, d**2]])
        far = np.linalg.norm(p - state[0]) / math.sqrt(cov[0, 0] + 2500)
        if far > 5:
            row += 1
            if row == 3:
                state, cov, row = np.array([p, np.zeros(3)]), noise, 0
        else:
            row, gain = 0, cov[:, 0] / (cov[0, 0] + 2500)
            state, cov = state + np.outer(gain, p - state[0]), cov - np.outer(gain, cov[0])
        out.append((*state[0], far, far > 5))
    return out


def test_smoothing_many_tracks_at_once():
    draw = np.random.default_rng(8)
    lengths = [1, 30, 3, 30, 12]
    times = np.concatenate([np.cumsum(draw.integers(0, 5, n)) for n in lengths]).astype(float)
    points = np.concatenate([np.cumsum(draw.normal(scale=20, size=(n, 3)), axis=0) for n in lengths])
    points[5] += 5000
    points[40:] += 90_000
    starts = np.cumsum([0, *lengths[:-1]])
    at, distance, jump = tracks.smooth(times, points, starts, 50.0, 5.0, 5.0)
    want = [row for s, n in zip(starts, lengths) for row in kalman(times[s : s + n], points[s : s + n])]
    assert np.column_stack([at, distance]) == pytest.approx(np.array([w[:4] for w in want]), rel=1e-9, abs=1e-6)
    assert jump.tolist() == [w[4] for w in want] and jump[5] and jump.sum() >= 4


def test_engagement_sequences_match_a_walk(spark):
    draw = random.Random(5)
    frames = [(s, 590_000 + draw.randrange(0, 400) * 1000, draw.choice("ab"), k, draw.choice(["emission", "fire", "hit", "miss"])) for k in range(240) for s in [draw.randrange(3)]]
    order = "time_ms long, path string, offset long"
    weapon = [("e", t, p, o, "fire" if k == "fire" else "detonation", 1, 1, s, {"hit": 1, "miss": 2}.get(k)) for s, t, p, o, k in frames if k != "emission"]
    emitted = [("e", t, p, o, 1, 1, s, beam) for s, t, p, o, k in frames if k == "emission" for beam in (1, 2)]
    got = engagements.engagement_sequences(
        spark.createDataFrame(weapon, f"exercise_id string, {order}, event_type string, firing_site int, firing_app int, firing_entity int, result int"),
        spark.createDataFrame(emitted, f"exercise_id string, {order}, emitter_site int, emitter_app int, emitter_entity int, beam_id int"),
        limit=20,
    ).collect()
    found = {(r["fire_path"], r["fire_offset"]): (r["emission_offset"], r["hit_offset"], r["complete"]) for r in got}
    want = {}
    for s, t, p, o, kind in frames:
        if kind != "fire":
            continue
        own = sorted((f[1:] for f in frames if f[0] == s))
        at = own.index((t, p, o, kind))
        emission = next((f for f in reversed(own[:at]) if f[3] == "emission"), None)
        hit = next((f for f in own[at + 1 :] if f[3] in ("fire", "hit")), None)
        emission = emission[2] if emission and t - emission[0] <= 20_000 else None
        hit = hit[2] if hit and hit[3] == "hit" and hit[0] - t <= 20_000 else None
        want[p, o] = (emission, hit, emission is not None and hit is not None)
    assert found == want and any(c for _, _, c in want.values())
