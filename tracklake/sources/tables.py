"""Reading the raw input tables (one Parquet dataset per table under a base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet`` as a DataFrame; columns are pruned by later selects."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<base>/<name>.parquet`` as a streaming source (a folder of files, or a single file).

    The schema is declared from the table itself; new files dropped into a
    folder table arrive as new micro-batches.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
