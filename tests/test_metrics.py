"""Metric rules at their boundaries, on made-up log lines and job histories."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tracklake.operators import metrics

AS_OF = "2026-11-15 12:00:00"
T = dt.datetime(2026, 11, 15, 11, 50)
LOG_DDL = "line_id long, source string, file string, line_no long, captured_at timestamp, line string"


def logs(spark, rows):
    return spark.createDataFrame(rows, LOG_DDL)


def test_access_log_parsing_and_kpis(spark):
    lines = [
        json.dumps({"status": 199, "response_time": 0.5}),
        json.dumps({"status": 200, "response_time": 0}),
        json.dumps({"status": 399, "response_time": 60}),
        json.dumps({"status": 400, "response_time": 59.5}),
        json.dumps({"status": "200", "response_time": "0.2"}),
        '{"status": 302, "response_time": 0.1',
        '10.0.0.1 - - [x] "GET / HTTP/1.1" 204 512 "-" "-" 0.250',
        "   ",
    ]
    df = logs(spark, [(i, "access", "proxy/access.log", i, T, line) for i, line in enumerate(lines)])
    parsed = {r.line_id: r for r in metrics.parse_access_log(df).collect()}
    assert [parsed[i].status for i in range(7)] == [199, 200, 399, 400, None, None, 204]
    assert [parsed[i].response_time for i in range(7)] == [0.5, 0.0, 60.0, 59.5, None, 0.1, 0.25]
    assert parsed[7].is_blank and parsed[7].status is None
    k = metrics.access_log_kpis(df, AS_OF).collect()[0]
    assert k.file == "proxy/access.log" and k.requests == 7
    assert k.response_success == round(100 * 3 / 7, 2)
    assert k.response_time == round((0.5 + 59.5 + 0.1 + 0.25) / 4, 4) and (k.min_response_time, k.max_response_time) == (0.1, 59.5)


def test_no_log_gives_zeros(spark):
    k = metrics.access_log_kpis(logs(spark, []), AS_OF).collect()[0]
    assert (k.file, k.requests, k.response_success, k.response_time) == (None, 0, 0.0, 0.0)


def test_container_usage_units(spark):
    rows = [
        (1, "container_stats", "s", 1, T, json.dumps({"Container": "a", "Name": "NGINX-proxy", "CPUPerc": "12.345%", "MemUsage": "512MiB / 4GiB"})),
        (2, "container_stats", "s", 2, T, json.dumps({"Container": "b", "Name": "nginx-2", "CPUPerc": "99%", "MemUsage": "1GiB / 4GiB"})),
        (3, "container_stats", "s", 3, T, json.dumps({"Container": "c", "Name": "minio", "CPUPerc": "--", "MemUsage": "1GiB / 4GiB"})),
        (4, "container_stats", "s", 4, T, json.dumps({"Container": "d", "Name": "minio-1", "CPUPerc": "5%", "MemUsage": "300kB / 1GB"})),
        (5, "container_stats", "s", 5, T, json.dumps({"Container": "e", "Name": "spark", "CPUPerc": "1%", "MemUsage": "2048KiB / 1GB"})),
        (6, "container_stats", "s", 6, T - dt.timedelta(minutes=30), json.dumps({"Name": "dremio", "CPUPerc": "7%", "MemUsage": "1GB"})),
    ]
    got = {r.component: (r.cpu_usage, r.memory_usage) for r in metrics.container_usage(logs(spark, rows), AS_OF).collect()}
    assert got["nginx"] == (12.35, 0.5)
    assert got["minio"] == (5.0, 0.0)
    assert got["spark"] == (1.0, round(2048 / 1048576, 3))
    assert got["dremio"] == (0.0, 0.0) and got["airflow"] == (0.0, 0.0)


def test_job_history_bounds(spark):
    start = dt.datetime(2026, 11, 15, 10, 0)
    runs = spark.createDataFrame(
        [
            (1, "d", "success", start, start + dt.timedelta(minutes=10), start),
            (2, "d", "SUCCESS", start, start + dt.timedelta(minutes=10), start),
            (3, "d", "success", start, start, start),
            (4, "d", "success", start - dt.timedelta(days=8), start, start),
            (5, "d", "failed", None, None, start),
        ],
        "run_id long, dag_id string, state string, start_date timestamp, end_date timestamp, execution_date timestamp",
    )
    k = metrics.workflow_run_kpis(runs, AS_OF).collect()[0]
    assert (k.total_runs, k.proexec_success, k.proexec_time) == (3, round(200 / 3, 2), 10.0)
    ms = int(dt.datetime(2026, 11, 15, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    apps = spark.createDataFrame(
        [("a", "x", [(ms, ms + 1000, True)]), ("b", "x", [(ms, ms + 500, False), (ms, ms + 7_200_000, True)]),
         ("c", "x", []), ("d", "x", None), ("e", "x", [(ms, -1, False)])],
        "app_id string, name string, attempts array<struct<start_time:long,end_time:long,completed:boolean>>",
    )
    a = metrics.application_kpis(apps, AS_OF).collect()[0]
    assert (a.total_apps, a.proexecjob_success, a.proexec_job_time) == (3, round(200 / 3, 2), round((1 + 7200) / 2, 2))
    jobs = spark.createDataFrame(
        [("j1", 1, "completed", "q", ms, ms + 100), ("j2", 2, "FAILED", "q", ms, ms), ("j3", 3, "CANCELED", "q", ms, ms),
         ("j4", 4, "CANCELLED", "q", ms, ms), ("j5", 5, "COMPLETED", "q", ms, ms + 600_001)],
        "job_id string, list_position long, job_state string, query_type string, start_time long, end_time long",
    )
    q = metrics.query_job_kpis(jobs, AS_OF).collect()[0]
    assert (q.total_jobs, q.query_success, q.failed_jobs, q.query_time) == (5, 40.0, 2, 0.1)


def test_units_and_health_rules(spark):
    names = spark.createDataFrame(
        [("airflow", "proexec_time"), ("spark", "proexec_job_time"), ("nginx", "cpu_usage"), ("x", "memory_usage"),
         ("minio", "read_speed"), ("x", "response_success"), ("x", "bronze_storage_used"), ("x", "cpu_total")],
        "component string, metric_name string",
    )
    units = [r.u for r in names.select(metrics.metric_unit(F.col("component"), F.col("metric_name")).alias("u")).collect()]
    assert units == ["min", "s", "%", "GB", "MB/s", "%", "GB", ""]

    def status(cpu, mem, rate, active):
        values = spark.createDataFrame(
            [("nginx", "cpu_usage", cpu), ("nginx", "memory_usage", mem)]
            + [("x", n, rate) for n in ("response_success", "proexec_success", "proexecjob_success", "query_success")],
            "component string, metric_name string, value double",
        )
        activity = spark.createDataFrame([(c, i < active) for i, c in enumerate(metrics.COMPONENTS)], "component string, active boolean")
        return metrics.system_health(values, activity).collect()[0].health_status

    assert status(80.0, 15.0, 70.0, 4) == metrics.STATUS_HEALTHY
    assert status(80.1, 15.0, 70.0, 4) == metrics.STATUS_CPU
    assert status(80.0, 15.1, 70.0, 4) == metrics.STATUS_MEMORY
    assert status(80.0, 15.0, 69.9, 4) == metrics.STATUS_PERFORMANCE
    assert status(80.0, 15.0, 70.0, 3) == metrics.STATUS_OFFLINE


def test_rolling_kpis_match_direct_windows(spark, data_root):
    import os

    base = os.path.join(data_root, "sf0.01")
    runs = spark.read.parquet(os.path.join(base, "workflow_runs.parquet"))
    apps = spark.read.parquet(os.path.join(base, "spark_apps.parquet"))
    jobs = spark.read.parquet(os.path.join(base, "query_jobs.parquet"))
    ticks = metrics.tick_grid(spark, "2026-11-01 00:00:00", "2026-11-03 00:00:00")
    first = metrics.first_tick_number("2026-11-01 00:00:00")
    got = {(r.tick, r.source): r for r in metrics.rolling_kpis(runs, apps, jobs, ticks, first).collect()}
    every_run, every_job = runs.count() + 1, jobs.count() + 1
    for tick in ("2026-11-01 00:00:00", "2026-11-02 13:20:00", "2026-11-03 00:00:00"):
        t = dt.datetime.fromisoformat(tick)
        w = metrics.workflow_run_kpis(runs, tick, limit=every_run).collect()[0]
        r = got[(t, "airflow")]
        assert (r.total, r.success_rate, r.mean_duration) == pytest.approx((w.total_runs, w.proexec_success, w.proexec_time))
        q = metrics.query_job_kpis(jobs, tick, limit=every_job).collect()[0]
        r = got[(t, "dremio")]
        assert (r.total, r.success_rate, r.mean_duration) == pytest.approx((q.total_jobs, q.query_success, q.query_time))
