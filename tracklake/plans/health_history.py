"""Health runs at every 20-minute tick of a period, computed together.

Each table is read a fixed number of times, whatever the number of ticks. A row is assigned to the
first tick that sees it. Where a KPI looks at the last k rows only, a tick's group keeps its own last
k, since no other row can ever be among them; so what is laid out per tick stays below ticks x k.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.operators import metrics
from tracklake.operators.metrics import TICK_SECONDS, WINDOW_TICKS
from tracklake.sources.warehouse import snapshot

TICK_US = TICK_SECONDS * 1_000_000

# Component and metric name of every KPI column.
KPI_COLUMNS = {
    "response_success": ("nginx", "response_success"), "response_time": ("nginx", "response_time"),
    "proexec_success": ("airflow", "proexec_success"), "proexec_time": ("airflow", "proexec_time"),
    "minio_read_speed": ("minio", "read_speed"), "minio_write_speed": ("minio", "write_speed"),
    "bronze_storage_used": ("minio", "bronze_storage_used"), "warehouse_storage_used": ("minio", "warehouse_storage_used"),
    "spark_read_speed": ("spark", "read_speed"), "spark_write_speed": ("spark", "write_speed"),
    "proexecjob_success": ("spark", "proexecjob_success"), "proexec_job_time": ("spark", "proexec_job_time"),
    "query_success": ("dremio", "query_success"), "query_time": ("dremio", "query_time"),
}


def tick_number(tick: str) -> int:
    """How many 20-minute steps after the epoch a tick lies; refuses times between ticks."""
    seconds = dt.datetime.fromisoformat(tick).replace(tzinfo=dt.timezone.utc).timestamp()
    if seconds % TICK_SECONDS:
        raise ValueError(f"{tick} is not a multiple of 20 minutes")
    return int(seconds) // TICK_SECONDS


def _visible(rows: DataFrame, first: Column, last: Column, period: tuple[int, int]) -> DataFrame:
    """Each row once for every tick from ``first`` to ``last`` within the period."""
    low, high = F.greatest(first, F.lit(period[0])), F.least(last, F.lit(period[1]))
    return rows.withColumn("_low", low).withColumn("_high", high).filter("_low <= _high").withColumn(
        "tick_no", F.explode(F.sequence("_low", "_high"))
    )


def _tail_intervals(size: int, end: int):
    """For lines of one file: the first tick at which ``size`` later lines have been seen."""

    def run(lines: pd.DataFrame) -> pd.DataFrame:
        lines = lines.sort_values(["line_no", "line_id"], ascending=False)
        earliest: list[int] = []  # the `size` earliest ticks of the lines after this one, negated
        until = []
        for seen in lines["seen"]:
            until.append(-earliest[0] if len(earliest) == size else end)
            if len(earliest) < size:
                heapq.heappush(earliest, -seen)
            else:
                heapq.heappushpop(earliest, -seen)
        return lines.assign(until=until)[["line_id", "seen", "until"]]

    return run


def _access(service_logs: DataFrame, period: tuple[int, int], tail: int = 1000) -> DataFrame:
    candidates = metrics.ACCESS_LOG_CANDIDATES
    seen = F.greatest(F.ceil(F.unix_micros("captured_at") / TICK_US), F.lit(period[0])).alias("seen")
    lines = service_logs.filter((F.col("source") == "access") & F.col("file").isin(candidates)).select("*", seen)
    lines = lines.filter(F.col("seen") <= period[1])
    newest = Window.partitionBy("file", "seen").orderBy(F.col("line_no").desc(), F.col("line_id").desc())
    last = lines.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") <= tail)
    spans = last.select("file", "line_no", "line_id", "seen").groupBy("file").applyInPandas(
        _tail_intervals(tail, period[1] + 1), "line_id long, seen long, until long"
    )
    parsed = metrics.parse_access_log(last).join(spans, "line_id")
    shown = _visible(parsed, F.col("seen"), F.col("until") - 1, period)
    started = lines.filter(metrics._trimmed(F.col("line")) != "").groupBy("file").agg(F.min("seen").alias("_started"))
    rank = F.array_position(F.array(*map(F.lit, candidates)), F.col("_file"))
    return (
        metrics.access_stats(shown.withColumn("_file", F.col("file")), "_file", "tick_no")
        .join(started.withColumnRenamed("file", "_file"), "_file").filter("tick_no >= _started")
        .groupBy("tick_no").agg(F.min_by(F.struct("response_success", "response_time"), rank).alias("_a")).select("tick_no", "_a.*")
    )


def _runs(workflow_runs: DataFrame, period: tuple[int, int], limit: int = 100) -> DataFrame:
    start = F.unix_micros("start_date") / TICK_US
    runs = workflow_runs.filter("start_date is not null").withColumn("seen", F.greatest(F.ceil(start), F.lit(period[0])))
    newest = Window.partitionBy("seen").orderBy(F.col("start_date").desc(), F.col("run_id").desc())
    last = runs.filter(F.col("seen") <= period[1]).withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") <= limit)
    pushed_out = F.lead("seen", limit, period[1] + 1).over(Window.orderBy("start_date", "run_id"))
    last = last.withColumn("_until", pushed_out)
    return metrics.run_stats(_visible(last, F.col("seen"), F.least(F.col("_until") - 1, F.floor(start) + WINDOW_TICKS), period), "tick_no")


def _queries(query_jobs: DataFrame, period: tuple[int, int], limit: int = 500) -> DataFrame:
    start = F.col("start_time") * 1000 / TICK_US
    first = query_jobs.orderBy("list_position", "job_id").limit(limit)
    return metrics.query_stats(_visible(first, F.ceil(start), F.floor(start) + WINDOW_TICKS, period), "tick_no")


def _cluster(service_logs: DataFrame, grid: DataFrame, period: tuple[int, int]) -> DataFrame:
    seen = F.greatest(F.ceil(F.unix_micros("captured_at") / TICK_US), F.lit(period[0]))
    latest = service_logs.filter("source = 'cluster_status'").groupBy(seen.alias("tick_no")).agg(
        F.max_by(F.struct("line"), F.struct("captured_at", "line_no", "line_id")).alias("_status")
    )
    so_far = F.last("_status", ignorenulls=True).over(Window.orderBy("tick_no"))
    sizes = grid.join(latest, "tick_no", "left").select("tick_no", so_far.alias("_status"))
    return sizes.select("tick_no", metrics.cluster_size(F.col("_status.line")).alias("_c")).select("tick_no", "_c.*")


def _first_activity(
    service_logs: DataFrame, workflow_runs: DataFrame, spark_apps: DataFrame, query_jobs: DataFrame, bucket_objects: DataFrame
) -> list[int]:
    """When each source has its first row, in microseconds; sources without any are left out."""
    sources = [
        (service_logs.filter("source = 'access'"), F.unix_micros("captured_at")),
        (workflow_runs, F.unix_micros("execution_date")),
        (bucket_objects, F.unix_micros("last_modified")),
        (spark_apps, F.try_element_at("attempts", F.lit(1))["start_time"] * 1000),
        (query_jobs, F.col("start_time") * 1000),
    ]
    found = [rows.agg(F.min(at)).first()[0] for rows, at in sources]
    return [at for at in found if at is not None]


def tick_values(inputs: tuple[DataFrame, ...], first: int, last: int) -> tuple[DataFrame, DataFrame]:
    """Component KPI rows and the system's health at every tick numbered ``first`` to ``last``."""
    service_logs, workflow_runs, spark_apps, query_jobs, bucket_objects = inputs
    period = (first, last)
    spark = service_logs.sparkSession
    grid = spark.range(first, last + 1).select(F.col("id").alias("tick_no"))
    tick = F.timestamp_micros(F.col("tick_no") * TICK_US).alias("tick")

    stats = service_logs.filter("source = 'container_stats'").withColumn("tick_no", F.ceil(F.unix_micros("captured_at") / TICK_US))
    usage = metrics.first_usage(stats.filter(F.col("tick_no").between(first, last)), metrics.COMPONENTS, "tick_no")
    apps = metrics.rolling_kpis(workflow_runs, spark_apps, query_jobs, grid.select(tick), first).filter("source = 'spark'").select(
        F.floor(F.unix_micros("tick") / TICK_US).alias("tick_no"), F.col("success_rate").alias("proexecjob_success"),
        F.col("mean_duration").alias("proexec_job_time"),
    )
    parts = [
        usage, _access(service_logs, period), _runs(workflow_runs, period), apps, _queries(query_jobs, period),
        _cluster(service_logs, grid, period),
    ]
    wide = grid
    for part in parts:
        wide = wide.join(part, "tick_no", "left")
    stored = metrics.storage_usage(bucket_objects).first()
    wide = wide.select("*", tick, *[F.lit(v).alias(k) for k, v in stored.asDict().items()], F.lit(sum(stored)).alias("g"))
    wide = wide.select("*", *metrics.modelled_speeds(F.col("tick")))

    def value(component: Column, name: str, number: Column) -> Column:
        return F.struct(component.alias("component"), F.lit(name).alias("metric_name"), F.coalesce(number.cast("double"), F.lit(0.0)).alias("value"))

    kpis = F.array(*[value(F.lit(component), name, F.col(column)) for column, (component, name) in KPI_COLUMNS.items()])
    used = F.transform(
        metrics.usage_rows(metrics.COMPONENTS),
        lambda u: F.array(*[value(u["component"], name, u[name]) for name in ("cpu_usage", "memory_usage")]),
    )
    values = wide.select("tick", F.inline(F.concat(kpis, F.flatten(used))))

    starts = _first_activity(*inputs)
    active = sum((F.when(F.unix_micros("tick") >= at, 1).otherwise(0) for at in starts), F.lit(0))
    health = metrics.system_totals(values, "tick").withColumn("active_components", active.cast("int"))
    return values, health.withColumn("health_status", metrics.health_status())


def metric_rows(inputs: tuple[DataFrame, ...], ticks: Iterable[str], experiment_id: str) -> DataFrame:
    """Metrics-table rows of a health run at each of the ``ticks``."""
    numbers = sorted({tick_number(t) for t in ticks})
    values, health = tick_values(inputs, numbers[0], numbers[-1])
    totals = metrics.health_as_metrics(health, "tick")
    wanted = (F.unix_micros("tick") / TICK_US).cast("long").isin(numbers)
    return metrics.metrics_to_long(values.unionByName(totals).filter(wanted), experiment_id, F.col("tick"))


def health_incidents(health: DataFrame) -> DataFrame:
    """Longest runs of consecutive ticks with one and the same unhealthy status."""
    by_time = Window.orderBy("tick")
    changed = ~F.lag("health_status").over(by_time).eqNullSafe(F.col("health_status"))
    return (
        health.withColumn("_changed", changed).withColumn("_run", F.count_if("_changed").over(by_time))
        .filter(F.col("health_status") != metrics.STATUS_HEALTHY)
        .groupBy("_run", "health_status")
        .agg(
            F.min("tick").alias("started_at"), F.max("tick").alias("ended_at"), F.count(F.lit(1)).alias("ticks"),
            F.max("cpu_total").alias("max_cpu_total"), F.max("memory_total").alias("max_memory_total"),
            F.min("avg_success_rate").alias("min_avg_success_rate"),
        )
        .select("started_at", "ended_at", "health_status", "ticks", "max_cpu_total", "max_memory_total", "min_avg_success_rate")
    )


def health_after(spark: SparkSession, inputs: tuple[DataFrame, ...], runs: DataFrame) -> DataFrame:
    """``runs`` with ``checked_at``, the first tick that isn't before their ``ended_at``, and the platform's totals and status then."""
    runs = snapshot(spark, runs.withColumn("checked_at", F.timestamp_micros(F.ceil(F.unix_micros("ended_at") / TICK_US) * TICK_US)), "runs")
    first, last = runs.agg(*[(F.unix_micros(f("checked_at")) / TICK_US).cast("long") for f in (F.min, F.max)]).first()
    if first is None:
        first, last = 0, 0
    health = tick_values(inputs, first, last)[1].select(F.col("tick").alias("checked_at"), "cpu_total", "memory_total", "health_status")
    return runs.join(health, "checked_at", "left").select(*runs.columns, "cpu_total", "memory_total", "health_status")
