"""Health runs of many ticks computed together against one run at a time."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tracklake import jobs
from tracklake.operators.metrics import STATUS_HEALTHY
from tracklake.plans import health, health_history

TICKS = ["2026-09-01 00:00:00", "2026-09-08 09:20:00", "2026-10-03 23:40:00", "2026-11-30 12:00:00"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_single_runs(spark, data_root, folder):
    inputs = jobs._health_inputs(spark, os.path.join(data_root, folder))
    together = health_history.metric_rows(inputs, TICKS, "x").collect()
    single = [r for tick in TICKS for r in health.health_rows(*inputs, tick, "x").collect()]
    key = ["component", "collection_timestamp", "metric_name"]
    got, expected = ({tuple(r[k] for k in key): (r.metric_value, r.unit) for r in rows} for rows in (together, single))
    assert len(together) == len(got) == len(single) and got == expected


def test_last_lines_by_number_not_by_time(spark):
    """Made-up log whose line numbers don't follow the capture times, with a short tail."""
    start = dt.datetime(2026, 9, 1)
    lines = [
        (i, "access", "proxy/access.log", (i * 37) % 60, start + dt.timedelta(minutes=(i * 53) % 600), f'x "GET /" {200 + 300 * (i % 3 == 0)} 1 0.5')
        for i in range(60)
    ]
    logs = spark.createDataFrame(lines, "line_id long, source string, file string, line_no long, captured_at timestamp, line string")
    first = health_history.tick_number("2026-09-01 00:00:00")
    got = {r.tick_no - first: r.response_success for r in health_history._access(logs, (first, first + 40), tail=7).collect()}
    for tick in range(41):
        seen = [r for r in lines if r[4] <= start + dt.timedelta(minutes=20 * tick)]
        last = sorted(seen, key=lambda r: r[3])[-7:]
        assert got[tick] == round(100 * sum(" 200 " in r[5] for r in last) / len(last), 2)


def test_incidents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    start, end = "2026-09-05 00:00:00", "2026-09-20 00:00:00"
    first, last = map(health_history.tick_number, (start, end))
    _, status = health_history.tick_values(jobs._health_inputs(spark, base), first, last)
    expected, before = [], None
    for r in status.orderBy("tick").collect():
        if r.health_status != STATUS_HEALTHY:
            if r.health_status != before:
                expected.append([r.tick, r.tick, r.health_status, 0])
            expected[-1][1] = r.tick
            expected[-1][3] += 1
        before = r.health_status
    got = jobs.health_incidents(spark, base, start, end).orderBy("started_at").collect()
    assert [[r.started_at, r.ended_at, r.health_status, r.ticks] for r in got] == expected
