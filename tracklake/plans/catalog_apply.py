"""Replaying a table of catalog requests, in order, against a catalog snapshot.

Requests apply in order of ``received_at``, then ``request_id``. An exercise has lives: each
create or delete of its id ends one and begins the next. ``timeline`` numbers them with one
window per exercise, so every request knows whether its exercise exists when it arrives.
Everything else follows without a replay loop: metadata, documents and links of the last life
remain, a manifest entry remains unless its id is created or deleted later, and a stored file
remains unless its folder's exercise is deleted later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators import catalog

AT = ["received_at", "request_id"]


def timeline(requests: DataFrame, exercise_meta: DataFrame) -> DataFrame:
    """Distinct requests with the exercise they address and its state when they arrive.

    Adds ``error`` (first broken rule), ``known`` (the exercise exists), ``life`` (creates and
    deletes of its id so far) and ``last_life`` (none follows). A create's ``exercise_id`` is the
    id derived for it.
    """
    reqs = catalog.with_validation(catalog.unique_requests(requests))
    creates = (F.col("action") == "create") & F.col("error").isNull()
    derived = catalog.derived_exercise_id(F.col("origin"), F.col("simulation_type"), F.col("description"), F.col("received_at"))
    stored = exercise_meta.select("exercise_id").distinct().withColumn("_stored", F.lit(True))
    reqs = (
        reqs.withColumn("exercise_id", F.when(creates, derived).otherwise(F.col("exercise_id")))
        .withColumn("_exists_after", F.when(creates, True).when(F.col("action") == "delete", False))
        .join(stored, "exercise_id", "left")
    )
    by_exercise = Window.partitionBy("exercise_id").orderBy(*AT)
    before = by_exercise.rowsBetween(Window.unboundedPreceding, -1)
    after = by_exercise.rowsBetween(1, Window.unboundedFollowing)
    return (
        reqs.withColumn(
            "known", F.coalesce(F.last("_exists_after", ignorenulls=True).over(before), F.col("_stored"), F.lit(False))
        )
        .withColumn("life", F.count("_exists_after").over(before))
        .withColumn("last_life", F.count("_exists_after").over(after) == 0)
        .drop("_exists_after", "_stored")
    )


def links_of(replayed: DataFrame, exercise_meta: DataFrame, files: DataFrame) -> DataFrame:
    """Outcome of every path of the replayed link requests."""
    return catalog.link_outcomes(replayed.filter(F.col("action") == "link_simulations"), exercise_meta, files)


def request_outcomes(replayed: DataFrame, links: DataFrame) -> DataFrame:
    """The HTTP status the catalog answers each request with, and why it was refused."""
    moved = links.groupBy("request_id").agg(F.count("new_path").alias("_moved"))
    r = replayed.join(moved, "request_id", "left")
    action, name = F.col("action"), F.col("document.name")
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when((action == "attach_document") & (name.isNull() | (name == "")), "missing_document_name")
        .when((action == "link_simulations") & (F.coalesce(F.size("paths"), F.lit(0)) <= 0), "missing_paths")
        .when(~action.isin("create", "delete") & ~F.col("known"), "unknown_exercise")
        .when((action == "link_simulations") & (F.coalesce("_moved", F.lit(0)) == 0), "nothing_moved")
    )
    r = r.withColumn("reason", reason)
    status = (
        F.when(F.col("reason") == "unknown_exercise", 404)
        .when(F.col("reason").isNotNull(), 400)
        .when(action == "create", 201)
        .otherwise(200)
    )
    return r.select("request_id", "action", "exercise_id", status.alias("status"), "reason")


def new_metadata(replayed: DataFrame, links: DataFrame, exercise_meta: DataFrame) -> DataFrame:
    """Metadata of the exercises that exist after the last request."""
    ends = replayed.filter(F.col("last_life") & ((F.col("action") == "delete") | _created()))
    created = catalog.registered_metadata(replayed.filter("last_life")).select(*exercise_meta.columns)
    meta = exercise_meta.join(ends.select("exercise_id"), "exercise_id", "left_anti").unionByName(created)

    effective = replayed.filter("last_life and known")
    fields = [*catalog.PATCH_FIELDS]
    patched = catalog.patch_exercises(effective, meta).select("exercise_id", *[F.col(f).alias("_p_" + f) for f in fields])
    uploads = catalog.attach_documents(effective, meta).join(replayed.select("request_id", "received_at", "document"), "request_id")
    document = F.struct(
        F.concat(F.lit("d"), F.col("request_id").cast("string")), "document.name", F.lit(""), "path", "document.size",
        "document.mimetype", "received_at",
    )
    documents = _appended(uploads, F.col("doc_index"), document, exercise_meta, "documents")
    name = F.element_at(F.split("new_path", "/", -1), -1)
    moved = links.filter(F.col("outcome") == "moved").join(effective.select("request_id"), "request_id")
    simulation = F.struct(name, name, "new_path", "folder", "received_at")
    simulations = _appended(moved, F.struct(*AT, "path_index"), simulation, exercise_meta, "simulations")
    touched = (
        effective.join(request_outcomes(replayed, links).filter("status = 200").select("request_id"), "request_id")
        .filter(F.col("action").isin("update", "attach_document", "link_simulations"))
        .groupBy("exercise_id").agg(F.max("received_at").alias("_touched"))
    )
    for part in (patched, documents, simulations, touched):
        meta = meta.join(part, "exercise_id", "left")
    new = {f: F.coalesce("_p_" + f, f) for f in fields} | {
        "documents": _concat("documents", "_new_documents"),
        "simulations": _concat("simulations", "_new_simulations"),
        "updated_at": F.coalesce("_touched", "updated_at"),
    }
    return meta.select(*[new.get(c, F.col(c)).alias(c) for c in exercise_meta.columns])


def _created() -> Column:
    return (F.col("action") == "create") & F.col("error").isNull()


def _appended(rows: DataFrame, order: Column, item: Column, exercise_meta: DataFrame, column: str) -> DataFrame:
    """New elements of an exercise's array column, in order."""
    element = exercise_meta.schema[column].dataType.elementType
    ordered = F.sort_array(F.collect_list(F.struct(order.alias("at"), item.cast(element).alias("item"))))
    return rows.groupBy("exercise_id").agg(F.transform(ordered, lambda x: x["item"]).alias("_new_" + column))


def _concat(old: str, new: str) -> Column:
    return F.when(F.col(new).isNull(), F.col(old)).when(F.col(old).isNull(), F.col(new)).otherwise(F.concat(old, new))


def new_manifests(replayed: DataFrame, links: DataFrame, manifest: DataFrame) -> DataFrame:
    """Both manifests after the last request, ranked in array order within manifest and state.

    A create takes the place of its id's created entries, a delete removes its id in every state,
    and a successful link removes the staging entries at or below the folders it names. A list has
    one row per exercise or staged folder, so ranking a whole list stays a small job.
    """
    old = manifest.select(
        "manifest", "state", F.lit(0).alias("_new"), F.col("position").alias("_at"), F.col("entry_id").alias("_tie"),
        "id", "path", "created_at", F.lit(None).cast("long").alias("request_id"),
    )
    ended = replayed.filter(_created() | (F.col("action") == "delete")).groupBy(F.col("exercise_id").alias("id")).agg(
        F.max(F.col("action") == "delete").alias("_deleted")
    )
    exercises = old.filter("manifest = 'exercises'").join(ended, "id", "left").filter(
        "_deleted is null or (state <=> 'processed' and not _deleted)"
    ).drop("_deleted")
    appended = replayed.filter(_created() & F.col("last_life")).select(
        F.lit("exercises").alias("manifest"), F.lit("created").alias("state"), F.lit(1).alias("_new"),
        F.unix_micros("received_at").alias("_at"), F.col("request_id").alias("_tie"), F.col("exercise_id").alias("id"),
        F.concat(F.lit("exercises/"), F.col("exercise_id")).alias("path"), F.col("received_at").alias("created_at"), "request_id",
    )
    successful = links.filter("outcome = 'moved'").select("request_id").distinct()
    linked = links.join(successful, "request_id").select(F.col("folder").alias("_folder")).distinct()
    staging = old.filter("manifest = 'staging'")
    gone = (
        staging.select(F.col("_tie"), F.explode(catalog.folders_upto(F.col("path"))).alias("_folder"))
        .join(linked, "_folder").select("_tie").distinct()
    )
    left = exercises.unionByName(appended).unionByName(staging.join(gone, "_tie", "left_anti"))
    rank = F.row_number().over(Window.partitionBy("manifest", "state").orderBy("_new", "_at", "_tie"))
    return left.select("manifest", "state", rank.cast("long").alias("rank"), "id", "path", "created_at", "request_id")


def stored_files(
    replayed: DataFrame, links: DataFrame, capture_files: DataFrame, document_files: DataFrame
) -> DataFrame:
    """The object store's listing after the last request.

    Every file is a version of its path: as found, moved there by a link, or uploaded. The latest
    version of a path stays unless an exercise whose folder holds it is deleted afterwards.
    """
    never = F.lit(None).cast("timestamp")
    found = document_files.select("path", "length", F.lit(True).alias("_document")).unionByName(
        capture_files.join(document_files.select("path"), "path", "left_anti").select("path", "length", F.lit(False).alias("_document"))
    ).withColumn("directory", F.regexp_extract("path", "(?s)^(.*)/", 1))
    moved = links.filter("outcome = 'moved'").select(F.struct(*AT, "path_index", "folder", "new_path").alias("_move"), "folder")
    moves = (
        catalog.staged_directories(capture_files)
        .select("directory", F.explode(catalog.folders_upto(F.col("directory"))).alias("folder"))
        .join(moved, "folder").groupBy("directory").agg(F.min("_move").alias("_move"))
    )
    found = found.join(moves, "directory", "left").withColumn("_move", F.when(~F.col("_document"), F.col("_move")))
    rest = F.expr("substring(path, length(_move.folder) + 1)")
    versions = found.select(
        F.when(F.col("_move").isNull(), F.col("path")).otherwise(F.concat("_move.new_path", rest)).alias("path"),
        F.struct(
            F.coalesce("_move.received_at", never).alias("received_at"), F.col("_move.request_id").alias("request_id"),
            F.col("_move.path_index").alias("path_index"), F.col("path").alias("original_path"), F.col("length").cast("long").alias("length"),
        ).alias("_version"),
    )
    name = F.col("document.name")
    uploads = replayed.filter((F.col("action") == "attach_document") & F.col("known") & name.isNotNull() & (name != "")).select(
        F.concat(F.lit("exercises/"), F.col("exercise_id"), F.lit("/documents/"), name).alias("path"),
        F.struct(
            "received_at", "request_id", F.lit(0).alias("path_index"), F.lit(None).cast("string").alias("original_path"),
            F.col("document.size").alias("length"),
        ).alias("_version"),
    )
    latest = versions.unionByName(uploads).groupBy("path").agg(F.max("_version").alias("_version"))
    deletes = replayed.filter(F.col("action") == "delete").groupBy(F.col("exercise_id").alias("_id")).agg(
        F.max(F.struct(*AT)).alias("_deleted")
    )
    put = F.struct(F.col("_version.received_at").alias("received_at"), F.col("_version.request_id").alias("request_id"))
    gone = (
        latest.select("path", put.alias("_put"), F.explode(catalog.ids_between(F.col("path"), "/")).alias("_id"))
        .join(deletes, "_id").filter("_put.received_at is null or _deleted > _put").select("path").distinct()
    )
    return latest.join(gone, "path", "left_anti").select(
        "path", "_version.original_path", "_version.length", "_version.request_id"
    )
