"""Analyst views over decoded captures: last positions, extents, weapon outcomes, activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.dis import exercise_of_path

ENTITY_KEY = ["site", "application", "entity"]


def report_order() -> Column:
    """Order of an entity's reports: file modification time, segment number with NULL first, path, offset."""
    return F.struct(
        F.col("modification_time"),
        F.coalesce(F.col("segment_no"), F.lit(-1)),
        F.col("path"),
        F.col("offset"),
    )


def entity_last_position(entity_states: DataFrame) -> DataFrame:
    """Reports per exercise and entity, and the position of the latest report.

    The latest report is the greatest by ``report_order``. ``max_by`` aggregates partially before the
    shuffle, so a busy entity never gathers its rows in one place.
    """
    last = F.struct("x", "y", "z", "timestamp")
    return (
        entity_states.groupBy("exercise_id", *ENTITY_KEY)
        .agg(F.count(F.lit(1)).alias("reports"), F.max_by(last, report_order()).alias("last"))
        .select(
            "exercise_id",
            *ENTITY_KEY,
            "reports",
            F.col("last.x").alias("last_x"),
            F.col("last.y").alias("last_y"),
            F.col("last.z").alias("last_z"),
            F.col("last.timestamp").alias("last_timestamp"),
        )
    )


def approx_distinct_entities(entity_states: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (site, application, entity) per exercise."""
    key = F.struct(*ENTITY_KEY)
    return entity_states.groupBy("exercise_id").agg(
        F.approx_count_distinct(key, rsd=relative_error).cast("long").alias("entities")
    )


def entity_track_extent(geodetic: DataFrame) -> DataFrame:
    """Report count and latitude/longitude/altitude bounds per exercise and entity."""
    return (
        geodetic.filter(F.col("latitude").isNotNull())
        .groupBy(exercise_of_path(F.col("path")).alias("exercise_id"), *ENTITY_KEY)
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
            F.min("longitude").alias("min_longitude"),
            F.max("longitude").alias("max_longitude"),
            F.min("altitude").alias("min_altitude"),
            F.max("altitude").alias("max_altitude"),
        )
    )


def fire_detonation_outcomes(weapon_events: DataFrame) -> DataFrame:
    """Each fire with the detonations of the same event id in its exercise.

    Equi-join on (exercise, event site, event app, event number) with
    null-safe exercise equality; fires without a detonation keep one row.
    """
    ev = weapon_events.withColumn("exercise_id", exercise_of_path(F.col("path")))
    key = ["event_site", "event_app", "event_number"]
    fires = ev.filter(F.col("event_type") == "fire").select(
        "exercise_id", *key, F.col("path").alias("fire_path"), F.col("offset").alias("fire_offset"),
        "firing_entity", "target_entity", "range",
    )
    dets = ev.filter(F.col("event_type") == "detonation").select(
        F.col("exercise_id").alias("d_exercise"),
        *[F.col(k).alias("d_" + k) for k in key],
        F.col("path").alias("detonation_path"),
        F.col("offset").alias("detonation_offset"),
        "result",
    )
    cond = fires.exercise_id.eqNullSafe(dets.d_exercise)
    for k in key:
        cond = cond & (fires[k] == dets["d_" + k])
    return fires.join(dets, cond, "left").select(
        "exercise_id", "fire_path", "fire_offset", "detonation_path", "detonation_offset",
        "firing_entity", "target_entity", "event_number", "range", "result",
    )


def session_folder(path):
    """Capture session folder of a key: 5 components under ``exercises/``, 3 under ``staging/``."""
    parts = F.split(path, "/", -1)
    return (
        F.when(path.startswith("exercises/"), F.array_join(F.slice(parts, 1, 5), "/"))
        .when(path.startswith("staging/"), F.array_join(F.slice(parts, 1, 3), "/"))
    )


def simulation_activity(files: DataFrame, dis_frames: DataFrame, proto_frames: DataFrame, entity_states: DataFrame) -> DataFrame:
    """Files, bytes, frames, framing errors and distinct entities per session folder.

    Each input is reduced to one row per folder before the folder-level joins,
    so only small aggregates are shuffled.
    """
    folder = session_folder(F.col("path")).alias("folder")
    listing = (
        files.select(folder, "length").filter("folder IS NOT NULL")
        .groupBy("folder").agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))
    )
    dis = dis_frames.select(folder, "error").groupBy("folder").agg(
        F.count_if(F.col("error").isNull()).alias("dis_frames"),
        F.count_if(F.col("error").isNotNull()).alias("dis_errors"),
    )
    proto = proto_frames.select(folder, "error").groupBy("folder").agg(
        F.count_if(F.col("error").isNull()).alias("proto_frames"),
        F.count_if(F.col("error").isNotNull()).alias("proto_errors"),
    )
    ents = (
        entity_states.select(folder, *ENTITY_KEY).distinct()
        .groupBy("folder").agg(F.count(F.lit(1)).alias("entities"))
    )
    out = listing.join(dis, "folder", "left").join(proto, "folder", "left").join(ents, "folder", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "folder",
        "files",
        "bytes",
        F.coalesce("dis_frames", zero).alias("dis_frames"),
        F.coalesce("proto_frames", zero).alias("proto_frames"),
        (F.coalesce("dis_errors", zero) + F.coalesce("proto_errors", zero)).alias("error_rows"),
        F.coalesce("entities", zero).alias("entities"),
    )


def capture_error_quarantine(dis_frames: DataFrame, proto_frames: DataFrame) -> DataFrame:
    """Every framing failure with its reason and the bytes left unread in the file.

    Both frame tables must carry the source file's ``file_length``.
    """
    cols = ["path", "offset", "format", "error", (F.col("file_length") - F.col("offset")).alias("bytes_left")]
    dis = dis_frames.filter(F.col("error").isNotNull()).withColumn("format", F.lit("DIS")).select(*cols)
    proto = proto_frames.filter(F.col("error").isNotNull()).withColumn("format", F.lit("PROTO")).select(*cols)
    return dis.unionByName(proto)


def entity_track_length(entity_states: DataFrame) -> DataFrame:
    """Distance travelled (ECEF metres, straight lines between reports) per exercise and entity.

    Reports are ordered by (file modification time, segment number with NULL
    first, path, offset). The sum is computed in two levels so no window spans
    an entity's whole history: steps inside each file come from a window per
    (file, entity), and one summary row per (file, entity) carries the first and
    last position; a window over those summaries adds the jump between
    consecutive files.
    """
    key = ["exercise_id", *ENTITY_KEY]
    in_file = Window.partitionBy(*key, "path").orderBy("offset")
    prev = [F.lag(c).over(in_file) for c in ("x", "y", "z")]
    step = F.sqrt(sum(((F.col(c) - p) * (F.col(c) - p) for c, p in zip(("x", "y", "z"), prev)), F.lit(0.0)))
    steps = entity_states.select(*key, "path", "offset", "modification_time", "segment_no", "x", "y", "z", step.alias("_step"))
    pos = F.struct("x", "y", "z")
    files = steps.groupBy(*key, "path", "modification_time", "segment_no").agg(
        F.count(F.lit(1)).alias("_reports"),
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("_inside"),
        F.min_by(pos, "offset").alias("_first"),
        F.max_by(pos, "offset").alias("_last"),
    )
    across = Window.partitionBy(*key).orderBy(
        F.col("modification_time"), F.coalesce(F.col("segment_no"), F.lit(-1)), F.col("path")
    )
    before = F.lag("_last").over(across)
    jump = F.sqrt(
        sum(((F.col("_first")[c] - before[c]) * (F.col("_first")[c] - before[c]) for c in ("x", "y", "z")), F.lit(0.0))
    )
    return (
        files.select(*key, "_reports", "_inside", F.coalesce(jump, F.lit(0.0)).alias("_jump"))
        .groupBy(*key)
        .agg(F.sum("_reports").alias("reports"), (F.sum("_inside") + F.sum("_jump")).alias("track_metres"))
    )


def radio_channel_usage(radio: DataFrame) -> DataFrame:
    """Per exercise and transmitter frequency: transmitting entities, transmitter PDUs and signal bytes.

    Signal PDUs are attributed to the frequency their radio (entity, radio id)
    last announced in the same file before them; signals of radios with no
    announced frequency are grouped under a NULL frequency.
    """
    r = radio.withColumn("exercise_id", exercise_of_path(F.col("path")))
    key = ["exercise_id", "path", "site", "app", "entity", "radio_id"]
    by_radio = Window.partitionBy(*key).orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tuned = r.withColumn("_freq", F.last("frequency", ignorenulls=True).over(by_radio))
    return tuned.groupBy("exercise_id", F.col("_freq").alias("frequency")).agg(
        F.count_distinct(F.when(F.col("pdu_type") == 25, F.struct("site", "app", "entity"))).alias("transmitters"),
        F.count_if(F.col("pdu_type") == 25).alias("transmitter_pdus"),
        F.count_if(F.col("pdu_type") == 26).alias("signal_pdus"),
        F.coalesce(F.sum(F.when(F.col("pdu_type") == 26, F.octet_length("data"))), F.lit(0)).cast("long").alias("signal_bytes"),
    )
