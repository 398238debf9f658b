"""The partitioned warehouse: partition-overwrite writes, keyed upserts and SQL views.

Tables are Parquet folders under a warehouse root, partitioned by
``exercise_id`` (decoded tables) or by experiment and day (metrics). Writes
replace only the partitions present in the new rows (dynamic partition
overwrite), so rerunning an exercise replaces its rows instead of appending
duplicates. A keyed upsert first writes the merged partitions to a staging
folder and then swaps them in, so a plan never overwrites a path it reads.
Staging folders are removed once their rows are in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.session import checkpoint_root

#: Tables that analysts query, with their columns.
WAREHOUSE_TABLES = {
    "dis_messages": (
        "exercise_id string, entity_id int, force_id int, kind int, latitude double, longitude double, altitude double, "
        "timestamp bigint, processed_at timestamp"
    ),
    "protobuf_messages": (
        "exercise_id string, context int, client_id int, knowledge_id bigint, knowledge_group_id bigint, latitude double, "
        "longitude double, altitude double, timestamp bigint, status string, processed_at timestamp"
    ),
    "pdf_documents": "exercise_id string, document_name string, extracted_text string, status string, processed_at timestamp",
    "metrics_collection": (
        "experiment_id string, component string, collection_timestamp timestamp, metric_name string, "
        "metric_value decimal(15,6), unit string, created_at timestamp, collection_date date"
    ),
}


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint root, unique per call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its methods take it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


@contextmanager
def staging_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared checkpoint root for rows on their way to a table; removed at the end."""
    path = fresh_location(spark, name)
    fs, hpath = _located(spark, path)
    fs.mkdirs(hpath)
    try:
        yield path
    finally:
        fs.delete(hpath, True)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def save_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` into table ``name`` under ``root``, replacing only its partitions.

    The table folder is created when absent; an empty input is skipped and
    leaves the table unchanged. Rows are gathered by partition first, so that a
    partition gets few files; Spark splits the large ones over several tasks.
    Returns whether anything was written.
    """
    partition_by = partition_by if partition_by is not None else ["exercise_id"]
    if df.isEmpty():
        return False
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table_path(root, name))
    )
    return True


def read_saved(
    spark: SparkSession, root: str, name: str, columns: list[str] | None = None, schema=None
) -> DataFrame | None:
    """A warehouse table as written (partition columns included), or None when absent.

    With ``schema`` the partition columns keep their declared types instead of
    types inferred from folder names.
    """
    path = table_path(root, name)
    if not _exists(spark, path):
        return None
    df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    return df.select(*columns) if columns else df


def upsert(
    spark: SparkSession,
    new_rows: DataFrame,
    root: str,
    name: str,
    key: list[str],
    partition_by: list[str],
) -> None:
    """Keyed upsert: the last write wins per ``key``; rows of other keys are kept.

    Only partitions touched by ``new_rows`` are rewritten. The merged rows of
    those partitions are first written to a staging folder (no plan reads and
    overwrites the same files), then swapped in with a dynamic partition
    overwrite. Rerunning after a failure repeats the same deterministic merge.
    """
    incoming = new_rows.withColumn("_rank", F.lit(1))
    current = read_saved(spark, root, name, schema=new_rows.schema)
    if current is not None:
        touched = new_rows.select(*partition_by).distinct()
        old = current.join(touched, partition_by, "left_semi").withColumn("_rank", F.lit(0))
        both = old.unionByName(incoming.select(*old.columns))
    else:
        both = incoming
    pick = Window.partitionBy(*key).orderBy(F.col("_rank").desc())
    merged = both.withColumn("_n", F.row_number().over(pick)).filter("_n = 1").drop("_n", "_rank")
    with staging_folder(spark, f"{name}-merged") as staging:
        merged.write.parquet(f"{staging}/rows")
        save_table(spark.read.schema(merged.schema).parquet(f"{staging}/rows"), root, name, partition_by)


def snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back: a result that later writes cannot change."""
    path = fresh_location(spark, f"{name}-snapshot")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Temp views over the warehouse tables that exist under ``root``; returns their names."""
    out = []
    for name in names or WAREHOUSE_TABLES:
        df = read_saved(spark, root, name, schema=WAREHOUSE_TABLES.get(name))
        if df is not None:
            df.createOrReplaceTempView(name)
            out.append(name)
    return out
