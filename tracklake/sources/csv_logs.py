"""Per-metric CSV logs of the collectors: append headed CSV files, read them back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "collector string, logged_at timestamp, client_ip string, value double, metric string"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def append_metric_logs(rows: DataFrame, root: str) -> None:
    """Append ``(collector, metric, logged_at, client_ip, value)`` rows, one headed CSV log folder per metric."""
    (
        rows.select("collector", "logged_at", "client_ip", "value", "metric")
        .write.mode("append")
        .partitionBy("metric")
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(root)
    )


def read_metric_logs(spark: SparkSession, root: str) -> DataFrame:
    """All metric logs under ``root`` with a declared schema (no inference)."""
    return (
        spark.read.schema(LOG_SCHEMA)
        .option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(root)
        .select("collector", "metric", "logged_at", "client_ip", "value")
    )
