"""The after-action package of exercises: positions, formations, engagements and contacts as tables, and a summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import dis, engagements, tracks
from tracklake.operators.analytics import ENTITY_KEY
from tracklake.sources.warehouse import read_saved, save_table, snapshot


def after_action_package(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Write the four tables of the exercises in ``files`` under ``root`` and return one summary row for each.

    ``files`` has exercise_id, path, modification_time, segment_no and content, each capture once per exercise. The tables are partitioned
    by exercise: a further run replaces the rows of its own exercises and leaves the others alone.
    """
    reports = snapshot(spark, tracks.position_reports(files), "position-reports")
    timed = tracks.frame_time_ms(F.col("timestamp"), F.col("modification_time")).alias("time_ms")
    contents = {
        "positions": tracks.entity_positions_per_second(reports),
        "formations": tracks.unit_formations(reports),
        "engagements": engagements.engagement_sequences(
            dis.dis_weapon_events(files).select("*", timed), dis.timed_emissions(files).select("*", timed)
        ),
        "contacts": engagements.opposing_force_contacts(dis.entity_states_from_files(files)),
    }
    exercises = snapshot(spark, files.select("exercise_id").distinct(), "package-exercises")
    seen = reports.groupBy("exercise_id").agg(
        F.count("*").alias("reports"), F.timestamp_millis(F.min("time_ms")).alias("first_report"),
        F.timestamp_millis(F.max("time_ms")).alias("last_report"), F.count_distinct(F.struct(*ENTITY_KEY)).alias("entities"),
    )
    out = exercises.join(seen, "exercise_id", "left")
    for name, rows in contents.items():
        save_table(rows, root, name)
        table = read_saved(spark, root, name, schema=rows.schema)
        counts = (rows.limit(0) if table is None else table).groupBy("exercise_id").agg(F.count("*").alias(name))
        out = out.join(counts, "exercise_id", "left")
    return out.fillna(0, ["reports", "entities", *contents]).select(
        "exercise_id", "reports", "first_report", "last_report", "entities", *contents
    )
