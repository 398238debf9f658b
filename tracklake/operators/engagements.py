"""After-action views: who shot at whom, and which opposing entities came near each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.analytics import ENTITY_KEY, report_order
from tracklake.operators.tracks import in_slots

FRIENDLY, OPPOSING = 1, 2
ENTITY_IMPACT = 1
HOUR = 2_147_483_647  # header timestamp units in an hour
CELL_RADII = 4
SLOT_SECONDS = 4


def force_engagement_matrix(weapon_events: DataFrame, entity_states: DataFrame) -> DataFrame:
    """Fires, detonations and hits per exercise, force of the shooter and force of the target.

    An entity's force is the one its last report in the exercise names, NULL if it never reported.
    Events are counted per pair of entities before they meet the forces.
    """
    forces = entity_states.groupBy("exercise_id", *ENTITY_KEY).agg(F.max_by("force_id", report_order()).alias("force"))
    sides = ("firing", "target")
    ids = [f"{side}_{part}" for side in sides for part in ("site", "app", "entity")]
    fire = F.col("event_type") == "fire"
    counts = weapon_events.groupBy("exercise_id", *ids).agg(
        F.count_if(fire).alias("fires"),
        F.count_if(~fire).alias("detonations"),
        F.count_if(~fire & (F.col("result") == ENTITY_IMPACT)).alias("hits"),
    )
    for side in sides:
        own = forces.select(
            "exercise_id", F.col("site").alias(f"{side}_site"), F.col("application").alias(f"{side}_app"),
            F.col("entity").alias(f"{side}_entity"), F.col("force").alias(f"{side}_force"),
        )
        counts = counts.join(own, ["exercise_id", f"{side}_site", f"{side}_app", f"{side}_entity"], "left")
    return counts.groupBy("exercise_id", "firing_force", "target_force").agg(
        *[F.sum(c).alias(c) for c in ("fires", "detonations", "hits")]
    )


def _range(value: Column, reach: float, width: float) -> Column:
    """Numbers of the cells of ``width`` that lie within ``reach`` of ``value``."""
    return F.sequence(F.floor((value - reach) / width), F.floor((value + reach) / width))


def opposing_force_contacts(entity_states: DataFrame, radius: float = 5000.0) -> DataFrame:
    """Pairs of reports of a friendly and an opposing entity within ``radius`` metres and one second.

    Space is cut into cubes four radii wide and the hour into slots of four seconds. Each friendly
    report is copied to the few cubes and slots within its reach, each opposing report has one, so
    an equality join finds every pair exactly once and only compares reports close to each other.
    """
    position = ["x", "y", "z"]
    cell = CELL_RADII * max(radius, 1.0)
    reports = entity_states.filter(F.col("force_id").isin(FRIENDLY, OPPOSING)).select(
        "exercise_id", "path", "force_id", F.concat_ws(":", *ENTITY_KEY).alias("unit"), *position,
        (F.col("timestamp") % HOUR).alias("time"),
    )
    seconds = F.col("time") * 3600.0 / HOUR
    slots = 3600 // SLOT_SECONDS
    friendly = reports.filter(F.col("force_id") == FRIENDLY)
    near = F.array_distinct(F.transform(_range(seconds, 1.001, SLOT_SECONDS), lambda k: F.pmod(k, F.lit(slots))))
    friendly = friendly.select("*", F.explode(near).alias("slot"))
    for c in position:
        friendly = friendly.select("*", F.explode(_range(F.col(c), radius + 1.0, cell)).alias("cell_" + c))
    opposing = reports.filter(F.col("force_id") == OPPOSING).select(
        "exercise_id", "path", F.floor(seconds / SLOT_SECONDS).alias("slot"),
        *[F.floor(F.col(c) / cell).alias("cell_" + c) for c in position],
        F.col("unit").alias("opposing"), F.col("time").alias("_time"), *[F.col(c).alias("_" + c) for c in position],
    )
    pairs = friendly.join(opposing, ["exercise_id", "path", "slot", *["cell_" + c for c in position]])
    apart = F.abs(F.col("time") - F.col("_time"))
    distance = F.sqrt(sum(((F.col(c) - F.col("_" + c)) * (F.col(c) - F.col("_" + c)) for c in position), F.lit(0.0)))
    return (
        pairs.filter(F.least(apart, HOUR - apart) * 3600 <= HOUR)
        .select("exercise_id", F.col("unit").alias("friendly"), "opposing", distance.alias("distance"))
        .filter(F.col("distance") <= radius)
        .groupBy("exercise_id", "friendly", "opposing")
        .agg(F.count(F.lit(1)).alias("contacts"), F.min("distance").alias("min_distance"))
    )


def engagement_sequences(weapon_events: DataFrame, emissions: DataFrame, limit: float = 60.0) -> DataFrame:
    """Every shot with the shooter's last emission before it and the hit that followed, each at most ``limit`` seconds away.

    Both inputs need ``time_ms``. A shooter's emissions, shots and hits are laid on one time line. A shot's emission is the last one before
    it; its hit is the next event among shots and hits, so that a further shot ends the search.
    """
    limit_ms = int(limit * 1000)
    frame = ["exercise_id", "time_ms", "path", "offset"]
    emitted = emissions.select(*frame, *[F.col(f"emitter_{a}").alias(b) for a, b in zip(("site", "app", "entity"), ENTITY_KEY)], F.lit("emission").alias("kind"))
    is_fire = F.col("event_type") == "fire"
    shots = weapon_events.filter(is_fire | (F.col("result") == ENTITY_IMPACT)).select(
        *frame, *[F.col(f"firing_{a}").alias(b) for a, b in zip(("site", "app", "entity"), ENTITY_KEY)],
        F.when(is_fire, "fire").otherwise("hit").alias("kind"),
    )
    line = in_slots(emitted.distinct().unionByName(shots), limit_ms)
    by_shooter = Window.partitionBy("exercise_id", *ENTITY_KEY, "slot").orderBy("time_ms", "path", "offset")
    event = F.struct("time_ms", "path", "offset", "kind")
    emission = F.last(F.when(F.col("kind") == "emission", event), ignorenulls=True).over(by_shooter.rowsBetween(Window.unboundedPreceding, -1))
    following = F.first(F.when(F.col("kind") != "emission", event), ignorenulls=True).over(by_shooter.rowsBetween(1, Window.unboundedFollowing))
    fires = line.withColumn("_emission", emission).withColumn("_hit", following).filter("own and kind = 'fire'")
    before = F.when(F.col("time_ms") - F.col("_emission.time_ms") <= limit_ms, F.col("_emission"))
    after = F.when((F.col("_hit.kind") == "hit") & (F.col("_hit.time_ms") - F.col("time_ms") <= limit_ms), F.col("_hit"))
    return fires.select(
        "exercise_id", F.col("path").alias("fire_path"), F.col("offset").alias("fire_offset"), F.timestamp_millis("time_ms").alias("fired_at"),
        *ENTITY_KEY, before["path"].alias("emission_path"), before["offset"].alias("emission_offset"),
        after["path"].alias("hit_path"), after["offset"].alias("hit_offset"), (before.isNotNull() & after.isNotNull()).alias("complete"),
    )
