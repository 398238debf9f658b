"""The periodic health run: every component's KPIs, long-format rows, system totals, upsert.

All components are computed in one run as one lazy plan per KPI, unioned into
long-format rows, and upserted into the ``metrics_collection`` table keyed by
(experiment, component, collection time, metric name). The table is never
dropped; earlier runs' rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import metrics
from tracklake.sources.warehouse import WAREHOUSE_TABLES, read_saved, upsert

METRICS_TABLE = "metrics_collection"
METRICS_KEY = ["experiment_id", "component", "collection_timestamp", "metric_name"]
METRICS_PARTITIONS = ["experiment_id", "collection_date"]
METRICS_COLUMNS = ["experiment_id", "component", "collection_timestamp", "metric_name", "metric_value", "unit", "created_at"]


def component_kpis(
    service_logs: DataFrame, workflow_runs: DataFrame, spark_apps: DataFrame, query_jobs: DataFrame,
    bucket_objects: DataFrame, as_of,
) -> tuple[DataFrame, DataFrame]:
    """(component KPI rows, system health row) for one ``as_of``."""
    containers = metrics.container_usage(service_logs, as_of)
    access = metrics.access_log_kpis(service_logs, as_of)
    runs = metrics.workflow_run_kpis(workflow_runs, as_of)
    storage = metrics.storage_usage(bucket_objects)
    speeds = metrics.modelled_throughput(storage, service_logs, as_of)
    apps = metrics.application_kpis(spark_apps, as_of)
    queries = metrics.query_job_kpis(query_jobs, as_of)
    values = metrics.component_values(containers, access, runs, storage, speeds, apps, queries)
    activity = component_activity(service_logs, workflow_runs, spark_apps, query_jobs, bucket_objects, as_of)
    return values, metrics.system_health(values, activity)


def component_activity(
    service_logs: DataFrame, workflow_runs: DataFrame, spark_apps: DataFrame, query_jobs: DataFrame,
    bucket_objects: DataFrame, as_of,
) -> DataFrame:
    """One row per component: active when its source has a row at or before ``as_of``."""
    t = F.lit(str(as_of)).cast("timestamp") if not hasattr(as_of, "cast") else as_of.cast("timestamp")
    ms = F.unix_millis(t)
    parts = [
        ("nginx", service_logs.filter((F.col("source") == "access") & (F.col("captured_at") <= t))),
        ("airflow", workflow_runs.filter(F.col("execution_date") <= t)),
        ("minio", bucket_objects.filter(F.col("last_modified") <= t)),
        ("spark", spark_apps.filter(F.try_element_at("attempts", F.lit(1)).getField("start_time") <= ms)),
        ("dremio", query_jobs.filter(F.col("start_time") <= ms)),
    ]
    out = None
    for name, rows in parts:
        flag = rows.agg((F.count(F.lit(1)) > 0).alias("active")).select(F.lit(name).alias("component"), "active")
        out = flag if out is None else out.unionByName(flag)
    return out


def health_rows(
    service_logs: DataFrame, workflow_runs: DataFrame, spark_apps: DataFrame, query_jobs: DataFrame,
    bucket_objects: DataFrame, as_of, experiment_id: str,
) -> DataFrame:
    """Metrics-table rows of one health run: component KPIs plus ``system_aggregate`` totals."""
    values, health = component_kpis(service_logs, workflow_runs, spark_apps, query_jobs, bucket_objects, as_of)
    wide = values.unionByName(metrics.health_as_metrics(health))
    return metrics.metrics_to_long(wide, experiment_id, as_of)


def store_metrics(spark: SparkSession, rows: DataFrame, warehouse_root: str) -> None:
    """Upsert metric rows into the persistent metrics table."""
    keyed = rows.withColumn("collection_date", F.to_date("collection_timestamp"))
    upsert(spark, keyed, warehouse_root, METRICS_TABLE, METRICS_KEY, METRICS_PARTITIONS)


def read_metrics(spark: SparkSession, warehouse_root: str) -> DataFrame | None:
    table = read_saved(spark, warehouse_root, METRICS_TABLE, schema=WAREHOUSE_TABLES[METRICS_TABLE])
    return None if table is None else table.select(*METRICS_COLUMNS)
