"""Exercise ingest: captures and documents of ready exercises into the warehouse.

Steps, as one job per run:

1. Ready exercises come from the manifest and metadata (``ready_exercises``).
2. Discovery lists each simulation's captures; an exercise with a simulation
   without captures fails.
3. DIS and protobuf captures are decoded once and written to a staging folder
   under the shared checkpoint root; row counts come from the staged rows, so
   nothing is decoded twice. The folder is removed at the end.
4. Exercises whose chosen DIS or protobuf files gave no rows fail; the others
   have their partitions of ``dis_messages``, ``protobuf_messages`` and
   ``pdf_documents`` replaced (dynamic partition overwrite).
5. Only then the manifest moves them from created to processed.

Rerunning over the same input rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import catalog, dis, documents, proto
from tracklake.sources import files as file_sources
from tracklake.sources.warehouse import WAREHOUSE_TABLES, save_table, snapshot, staging_folder

STATUS_DDL = "exercise_id string, status string, dis_rows bigint, protobuf_rows bigint, pdf_rows bigint"


def _decoded_captures(spark: SparkSession, meta: DataFrame, capture_files: DataFrame, processed_at: Column, staging: str):
    """(discovery rows, DIS rows, protobuf rows) of the given exercises' captures.

    The discovery listing is written once to the staging folder and read back,
    so the decode plans and the failure checks share it.
    """
    listing = file_sources.discover_captures(meta, capture_files)
    listing.write.parquet(f"{staging}/discovery")
    found = spark.read.schema(listing.schema).parquet(f"{staging}/discovery")
    content = capture_files.select("path", "content")
    dis_files, pb_files = (
        file_sources.with_content(found.filter(F.col("capture_type") == kind).select("exercise_id", "path"), content)
        for kind in ("DIS", "PROTO")
    )
    dis_rows = dis.dis_messages(dis.entity_states_from_files(dis_files), processed_at)
    pb_rows = proto.protobuf_messages(proto.decode_proto_files(pb_files), processed_at)
    return found, dis_rows, pb_rows


def _manifest_versions(spark: SparkSession, warehouse_root: str) -> tuple[str, list[int]]:
    """The manifest's folder and the numbers of its completely written versions."""
    folder = f"{warehouse_root.rstrip('/')}/manifest_entries"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/v*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return folder, sorted(int(f.getPath().getParent().getName()[1:]) for f in found or [])


def current_manifest(spark: SparkSession, original: DataFrame, warehouse_root: str) -> DataFrame:
    """The manifest as the last ingest into this warehouse left it; ``original`` before the first one."""
    folder, versions = _manifest_versions(spark, warehouse_root)
    return spark.read.schema(original.schema).parquet(f"{folder}/v{versions[-1]}") if versions else original


def save_manifest(spark: SparkSession, manifest: DataFrame, warehouse_root: str) -> None:
    """Write the next version; a version counts once it is complete, so a crash leaves the last one in force."""
    folder, versions = _manifest_versions(spark, warehouse_root)
    manifest.write.mode("overwrite").parquet(f"{folder}/v{versions[-1] + 1 if versions else 1}")


def exercises_without_rows(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Exercises with captures in ``listing`` of which none gave a row; their ingest fails."""
    return listing.select("exercise_id").distinct().join(rows.select("exercise_id").distinct(), "exercise_id", "left_anti")


def ingest(
    spark: SparkSession,
    manifest: DataFrame,
    exercise_meta: DataFrame,
    capture_files: DataFrame,
    document_files: DataFrame,
    warehouse_root: str,
    processed_at: Column,
    only_selected: bool = False,
) -> DataFrame:
    """Ingest ready exercises (or only the selected one) and return their outcome rows.

    Captures that are left out are recorded in the warehouse's ``skipped_captures``.
    """
    ready = catalog.ready_exercises(manifest, exercise_meta)
    if only_selected:
        ready = ready.filter("selected")
    ready_ids = ready.select("exercise_id").distinct()
    meta = exercise_meta.join(ready_ids, "exercise_id", "left_semi")
    save_table(file_sources.skipped_captures(meta, capture_files), warehouse_root, "skipped_captures")
    with staging_folder(spark, "ingest") as staging:
        found, dis_rows, pb_rows = _decoded_captures(spark, meta, capture_files, processed_at, staging)
        selected_docs = documents.select_pdf_documents(meta)
        extracted = documents.extract_pdf_text(selected_docs, document_files)
        staged = {}
        for name, rows in (
            ("dis_messages", dis_rows),
            ("protobuf_messages", pb_rows),
            ("pdf_documents", documents.pdf_documents(selected_docs, extracted, processed_at)),
        ):
            rows.write.parquet(f"{staging}/{name}")
            staged[name] = spark.read.schema(WAREHOUSE_TABLES[name]).parquet(f"{staging}/{name}")
        outcome = snapshot(spark, _outcome(ready_ids, found, staged), "ingest-outcome")
        done = outcome.filter(F.col("status") == "processed").select("exercise_id")
        for name, rows in staged.items():
            save_table(rows.join(done, "exercise_id", "left_semi"), warehouse_root, name)

    save_manifest(spark, catalog.advance_manifest(manifest, done, processed_at), warehouse_root)
    new_manifest = catalog.mark_processed(manifest, done, processed_at)
    new_manifest.write.mode("overwrite").parquet(f"{warehouse_root.rstrip('/')}/exercise_manifest")
    return outcome


def _outcome(ready_ids: DataFrame, found: DataFrame, staged: dict[str, DataFrame]) -> DataFrame:
    """Status and written row counts of every ready exercise."""
    failed = found.filter("path is null").select("exercise_id")
    for kind, name in (("DIS", "dis_messages"), ("PROTO", "protobuf_messages")):
        failed = failed.union(exercises_without_rows(found.filter(F.col("capture_type") == kind), staged[name]))
    out = ready_ids.join(failed.distinct().withColumn("failed", F.lit(True)), "exercise_id", "left")
    counts = {"dis_rows": "dis_messages", "protobuf_rows": "protobuf_messages", "pdf_rows": "pdf_documents"}
    for column, name in counts.items():
        out = out.join(staged[name].groupBy("exercise_id").agg(F.count("*").alias(column)), "exercise_id", "left")
    return out.select(
        "exercise_id",
        F.when(F.col("failed"), "failed").otherwise("processed").alias("status"),
        *[F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in counts],
    )
