"""Disagreements between the manifests, the exercises' metadata and the stored files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.catalog import folders_upto
from tracklake.sources import files as file_sources


def catalog_consistency_audit(
    manifest: DataFrame, exercise_meta: DataFrame, document_files: DataFrame, capture_files: DataFrame
) -> DataFrame:
    """One row per finding, exercise and path.

    Captures are matched by directory: each directory is looked up with all folders above it.
    """
    none = F.lit(None).cast("string")
    listed = manifest.filter("manifest = 'exercises'").select(F.col("id").alias("exercise_id"), "state")
    known = exercise_meta.select("exercise_id")
    papers = exercise_meta.select("exercise_id", F.explode("documents.path").alias("path"))
    stored_papers = document_files.select("path")
    second = F.split(F.col("path"), "/", -1).getItem(1)

    captures = capture_files.select("path").withColumn("directory", F.regexp_extract("path", "(?s)^(.*)/", 1))
    directories = captures.filter(F.col("path").contains("/")).select("directory").distinct()
    folders = directories.select("directory", F.explode(folders_upto(F.col("directory"))).alias("folder"))
    simulations = file_sources.simulations(exercise_meta).select(F.col("simulation_path").alias("folder")).distinct()
    linked = folders.join(simulations, "folder").select("directory").distinct()
    staged = manifest.filter("manifest = 'staging'").select("path")

    findings = {
        "no_metadata": listed.join(known, "exercise_id", "left_anti").select("exercise_id", none.alias("path")),
        "not_in_manifest": known.join(listed, "exercise_id", "left_anti").select("exercise_id", none.alias("path")),
        "two_states": listed.groupBy("exercise_id").agg(
            F.bool_or(F.col("state") == "created").alias("_c"), F.bool_or(F.col("state") == "processed").alias("_p")
        ).filter("_c and _p").select("exercise_id", none.alias("path")),
        "document_missing": papers.filter("path <> ''").join(stored_papers, "path", "left_anti").select("exercise_id", "path"),
        "capture_missing": file_sources.discover_captures(exercise_meta, capture_files).filter("path is null").select(
            "exercise_id", F.col("simulation_path").alias("path")
        ),
        "document_unlisted": stored_papers.join(papers.select("path"), "path", "left_anti").select(second.alias("exercise_id"), "path"),
        "capture_unlinked": captures.filter(F.col("path").startswith("exercises/")).join(linked, "directory", "left_anti").select(
            second.alias("exercise_id"), "path"
        ),
        "staging_missing": staged.join(folders.select(F.col("folder").alias("path")), "path", "left_anti").select(
            none.alias("exercise_id"), "path"
        ),
    }
    parts = [rows.select(F.lit(name).alias("finding"), "exercise_id", "path") for name, rows in findings.items()]
    return reduce(DataFrame.unionByName, parts).distinct()
