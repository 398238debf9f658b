"""Exercise catalog rules applied to tables of requests.

The catalog API edits one JSON document per request; here the same rules run
over a table of requests against catalog snapshots (``exercise_meta``,
``manifest_entries``), producing new snapshots and per-request outcomes.
Requests are de-duplicated by ``request_id`` (client retries are exact copies)
and apply in order of ``received_at`` then ``request_id``. Ids compare exactly.

Order-dependent rules are rewritten as aggregates where the order only picks a
winner (last non-empty value per field), and as windows over small groups
(one staged folder, one exercise) where it decides an outcome.

Places in the manifest lists are counted range by range (``ranking.ranked``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.ranking import ranked

VALID_ORIGINS = ["CA-SUL", "CA-LESTE"]
VALID_SIMULATION_TYPES = ["viva", "virtual", "construtiva"]
PATCH_FIELDS = ["name", "description", "simulation_type", "origin", "start_date", "end_date", "trained_force", "wiki_url"]

REQUEST_ORDER = ["received_at", "request_id"]


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (retries are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def _given(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def validation_error(action: Column, origin: Column, simulation_type: Column, description: Column) -> Column:
    """First failing catalog rule of a create or update request, NULL if none."""
    short = F.substring(description, 1, 6)
    return (
        F.when(_given(origin) & ~origin.isin(VALID_ORIGINS), F.lit("invalid_origin"))
        .when(_given(simulation_type) & ~simulation_type.isin(VALID_SIMULATION_TYPES), F.lit("invalid_simulation_type"))
        .when(
            (action == "create") & _given(short) & short.rlike("[^A-Za-z0-9]"),
            F.lit("invalid_short_description"),
        )
    )


def with_validation(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "error",
        F.when(
            F.col("action").isin("create", "update"),
            validation_error(F.col("action"), F.col("origin"), F.col("simulation_type"), F.col("description")),
        ),
    )


def validate_exercises(requests: DataFrame) -> DataFrame:
    """First broken rule of every create and update request."""
    reqs = with_validation(unique_requests(requests)).filter(F.col("action").isin("create", "update"))
    return reqs.select("request_id", "action", "error")


def derived_exercise_id(origin: Column, simulation_type: Column, description: Column, received_at: Column) -> Column:
    """``origin-type-desc6-yyyy-MM-dd``; a missing origin or type reads ``undefined``."""
    return F.concat_ws(
        "-",
        F.coalesce(origin, F.lit("undefined")),
        F.coalesce(simulation_type, F.lit("undefined")),
        F.substring(F.coalesce(description, F.lit("")), 1, 6),
        F.date_format(received_at, "yyyy-MM-dd"),
    )


def registrations(requests: DataFrame) -> DataFrame:
    """Accepted create requests with their derived ids."""
    reqs = with_validation(unique_requests(requests)).filter((F.col("action") == "create") & F.col("error").isNull())
    return reqs.withColumn(
        "exercise_id", derived_exercise_id(F.col("origin"), F.col("simulation_type"), F.col("description"), F.col("received_at"))
    )


def register_exercises(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """The created list after registering every valid create request.

    A registered id removes any earlier entry with that id and goes to the end;
    of several requests for one id only the last stays.
    """
    regs = registrations(requests)
    last = Window.partitionBy("exercise_id").orderBy(F.col("received_at").desc(), F.col("request_id").desc())
    newest = regs.withColumn("_n", F.row_number().over(last)).filter("_n = 1")
    new_entries = newest.select(
        "exercise_id",
        F.lit(1).alias("_group"),
        F.col("received_at").alias("_k1"),
        F.col("request_id").alias("_k2"),
        F.col("received_at").alias("created_at"),
        "request_id",
    )
    created = manifest.filter((F.col("manifest") == "exercises") & (F.col("state") == "created"))
    kept = created.join(newest.select("exercise_id"), created.id == newest.exercise_id, "left_anti").select(
        F.col("id").alias("exercise_id"),
        F.lit(0).alias("_group"),
        F.lit(None).cast("timestamp").alias("_k1"),
        F.col("position").alias("_k2"),
        "created_at",
        F.lit(None).cast("long").alias("request_id"),
    )
    both = ranked(kept.unionByName(new_entries), ["_group", "_k1", "_k2"])
    return both.select("exercise_id", F.col("rank").cast("int"), "created_at", "request_id")


def registered_metadata(requests: DataFrame) -> DataFrame:
    """Fresh metadata records (empty document and simulation lists) for registered ids."""
    regs = registrations(requests)
    last = Window.partitionBy("exercise_id").orderBy(F.col("received_at").desc(), F.col("request_id").desc())
    newest = regs.withColumn("_n", F.row_number().over(last)).filter("_n = 1")
    return newest.select(
        "exercise_id", "name", "description", "simulation_type", "origin", "start_date", "end_date",
        "trained_force", "wiki_url",
        F.array().cast("array<struct<id:string,name:string,description:string,path:string,size:bigint,mimetype:string,uploaded_at:timestamp>>").alias("documents"),
        F.array().cast("array<struct<id:string,name:string,path:string,original_path:string,moved_at:timestamp>>").alias("simulations"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
    )


def catalog_snapshot(manifest: DataFrame, exercise_meta: DataFrame) -> DataFrame:
    """Exercise manifest entries in array order with their metadata sizes."""
    entries = manifest.filter(F.col("manifest") == "exercises")
    meta = exercise_meta.select(
        F.col("exercise_id").alias("_id"),
        F.size("documents").alias("_docs"),
        F.size("simulations").alias("_sims"),
    )
    rank = Window.partitionBy("state").orderBy("position", "entry_id")
    joined = entries.join(meta, entries.id == meta._id, "left")
    return joined.select(
        F.col("id").alias("exercise_id"),
        "state",
        F.row_number().over(rank).cast("int").alias("rank"),
        F.col("_id").isNotNull().alias("has_metadata"),
        F.coalesce("_docs", F.lit(0)).cast("int").alias("documents"),
        F.coalesce("_sims", F.lit(0)).cast("int").alias("simulations"),
    )


def ids_between(path: Column, marker: str) -> Column:
    """Candidate exercise ids of ``exercises/<id><marker>...`` keys (ids may hold ``/``)."""
    rest = F.substring(path, len("exercises/") + 1, 1 << 30)
    parts = F.split(rest, marker, -1)
    cands = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), lambda k: F.array_join(F.slice(parts, 1, k), marker))
    return F.when(path.startswith("exercises/") & (F.size(parts) > 1), cands).otherwise(F.array().cast("array<string>"))


def exercise_overview(manifest: DataFrame, exercise_meta: DataFrame, document_files: DataFrame, capture_files: DataFrame) -> DataFrame:
    """Status, name and stored document / simulation-folder counts of every listed exercise."""
    entries = manifest.filter(F.col("manifest") == "exercises").groupBy(F.col("id").alias("exercise_id")).agg(
        F.max(F.col("state") == "processed").alias("processed")
    )
    docs = (
        document_files.select(F.explode(ids_between(F.col("path"), "/documents/")).alias("exercise_id"))
        .groupBy("exercise_id").agg(F.count(F.lit(1)).alias("document_count"))
    )
    sims = (
        capture_files.select("path", F.explode(ids_between(F.col("path"), "/simulations/")).alias("exercise_id"))
        .select(
            "exercise_id",
            F.split(
                F.substring(F.col("path"), F.length(F.lit("exercises/")) + F.length("exercise_id") + F.length(F.lit("/simulations/")) + 1, 1 << 30),
                "/",
                -1,
            ).getItem(0).alias("folder"),
        )
        .groupBy("exercise_id").agg(F.count_distinct("folder").alias("simulation_count"))
    )
    meta = exercise_meta.select(F.col("exercise_id").alias("_id"), "name")
    out = entries.join(meta, entries.exercise_id == meta._id, "left").join(docs, "exercise_id", "left").join(sims, "exercise_id", "left")
    has_meta = F.col("_id").isNotNull()
    zero = F.lit(0).cast("long")
    return out.select(
        "exercise_id",
        F.when(F.col("processed"), "processado").when(has_meta, "criado").otherwise("erro").alias("status"),
        F.when(has_meta, F.col("name")).alias("name"),
        F.when(has_meta, F.coalesce("document_count", zero)).otherwise(zero).alias("document_count"),
        F.when(has_meta, F.coalesce("simulation_count", zero)).otherwise(zero).alias("simulation_count"),
    )


def lookup_exercises(requests: DataFrame, exercise_meta: DataFrame) -> DataFrame:
    """Metadata for every lookup request; ``found`` is false for unknown ids."""
    lookups = unique_requests(requests).filter(F.col("action") == "lookup").select("request_id", "exercise_id")
    meta = exercise_meta.select(F.col("exercise_id").alias("_id"), "name", "origin", "simulation_type")
    return lookups.join(meta, lookups.exercise_id == meta._id, "left").select(
        "request_id", "exercise_id", F.col("_id").isNotNull().alias("found"), "name", "origin", "simulation_type"
    )


def accepted_updates(requests: DataFrame, exercise_meta: DataFrame) -> DataFrame:
    """Valid update requests whose target exercise exists."""
    updates = with_validation(unique_requests(requests)).filter((F.col("action") == "update") & F.col("error").isNull())
    return updates.join(exercise_meta.select("exercise_id"), "exercise_id", "left_semi")


def patch_exercises(requests: DataFrame, exercise_meta: DataFrame) -> DataFrame:
    """Final fields of every exercise with at least one accepted update.

    Each field takes the last non-empty value sent for it (``max_by`` over the
    request order), else keeps its stored value.
    """
    order = F.struct(*REQUEST_ORDER)
    aggs = [F.max_by(F.when(_given(F.col(f)), F.col(f)), F.when(_given(F.col(f)), order)).alias("_new_" + f) for f in PATCH_FIELDS]
    changes = accepted_updates(requests, exercise_meta).groupBy("exercise_id").agg(
        *aggs, F.max("received_at").alias("updated_at"), F.count(F.lit(1)).alias("updates")
    )
    meta = exercise_meta.select("exercise_id", *[F.col(f).alias("_old_" + f) for f in PATCH_FIELDS])
    joined = changes.join(meta, "exercise_id")
    return joined.select(
        "exercise_id",
        *[F.coalesce(F.col("_new_" + f), F.col("_old_" + f)).alias(f) for f in PATCH_FIELDS],
        "updated_at",
        "updates",
    )


def deleted_ids(requests: DataFrame) -> DataFrame:
    return unique_requests(requests).filter(F.col("action") == "delete").select("exercise_id").distinct()


def delete_exercises(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Exercise manifest entries left after deleting the requested ids (exact match, both states)."""
    entries = manifest.filter(F.col("manifest") == "exercises")
    gone = deleted_ids(requests)
    return entries.join(gone, entries.id == gone.exercise_id, "left_anti").select(
        "entry_id", F.col("id").alias("exercise_id"), "state", "position"
    )


def files_without(files: DataFrame, exercises: DataFrame) -> DataFrame:
    """Stored files that don't lie in the folder of one of the ``exercises``; the listing's rows are never copied, only their folders."""
    below = files.select("path", F.explode(ids_between(F.col("path"), "/")).alias("exercise_id"))
    return files.join(below.join(exercises, "exercise_id").select("path").distinct(), "path", "left_anti")


def attach_documents(requests: DataFrame, exercise_meta: DataFrame) -> DataFrame:
    """Accepted document uploads with their derived path and final array position."""
    attach = unique_requests(requests).filter(
        (F.col("action") == "attach_document") & _given(F.col("document.name"))
    )
    meta = exercise_meta.select("exercise_id", F.size("documents").alias("_existing"))
    accepted = attach.join(meta, "exercise_id")
    order = Window.partitionBy("exercise_id").orderBy(*REQUEST_ORDER)
    return accepted.select(
        "request_id",
        "exercise_id",
        (F.col("_existing") + F.row_number().over(order) - 1).cast("int").alias("doc_index"),
        F.concat(F.lit("exercises/"), F.col("exercise_id"), F.lit("/documents/"), F.col("document.name")).alias("path"),
    )


def staged_folder(path: Column) -> Column:
    """Full key of a requested staging folder, named with or without ``staging/``."""
    return F.when(path.startswith("staging"), path).otherwise(F.concat(F.lit("staging/"), path))


def link_simulations(requests: DataFrame, exercise_meta: DataFrame, files: DataFrame) -> DataFrame:
    """Outcome of every staged path named by link requests against the exercises in ``exercise_meta``."""
    known = exercise_meta.select("exercise_id").distinct().withColumn("known", F.lit(True))
    links = (
        unique_requests(requests).filter(F.col("action") == "link_simulations")
        .join(known, "exercise_id", "left")
        .withColumn("known", F.col("known").isNotNull())
        .withColumn("life", F.lit(0).cast("long"))
    )
    return link_outcomes(links, exercise_meta, files).select(*LINK_COLUMNS)


LINK_COLUMNS = ["request_id", "path_index", "exercise_id", "path", "outcome", "new_path", "files_moved"]


def link_outcomes(links: DataFrame, exercise_meta: DataFrame, files: DataFrame) -> DataFrame:
    """Outcome of every path of link requests that know whether their exercise exists.

    ``links`` carries ``known`` (the exercise exists when the request arrives) and ``life`` (how
    often the exercise was created or deleted before; stored links count for life 0 only).

    Staged files only ever leave their folder, so each goes to the first request that names a
    folder above it for a known exercise that has not linked that folder yet. That needs no
    replay: files are counted per directory, and each directory takes its earliest claim.
    """
    e = links.select(
        "request_id", "received_at", "exercise_id", "known", "life", F.posexplode("paths").alias("path_index", "path")
    ).withColumn("folder", staged_folder(F.col("path")))
    stored = exercise_meta.select("exercise_id", F.explode("simulations.original_path").alias("path")).distinct()
    for flag, prefix in (("_as_named", ""), ("_as_staged", "staging/")):
        e = e.withColumn("_key", F.concat(F.lit(prefix), F.col("path"))).join(
            stored.select("exercise_id", F.col("path").alias("_key"), F.lit(True).alias(flag)), ["exercise_id", "_key"], "left"
        ).drop("_key")
    e = e.withColumn("_stored", (F.col("life") == 0) & (F.col("_as_named").isNotNull() | F.col("_as_staged").isNotNull()))

    claim = ["received_at", "request_id", "path_index"]
    claims = e.filter(F.col("known") & ~F.col("_stored")).groupBy("folder").agg(F.min(F.struct(*claim)).alias("_claim"))
    moved = (
        staged_directories(files)
        .select("directory", "files", F.explode(folders_upto(F.col("directory"))).alias("folder"))
        .join(claims, "folder")
        .groupBy("directory", "files").agg(F.min("_claim").alias("_claim"))
        .groupBy(F.col("_claim.request_id").alias("request_id"), F.col("_claim.path_index").alias("path_index"))
        .agg(F.sum("files").alias("files_moved"))
    )
    e = e.join(moved, ["request_id", "path_index"], "left")
    earlier = Window.partitionBy("exercise_id", "life", "folder").orderBy(*claim).rowsBetween(Window.unboundedPreceding, -1)
    moved_before = F.coalesce(F.max(F.col("files_moved").isNotNull()).over(earlier), F.lit(False))
    e = e.withColumn(
        "outcome",
        F.when(~F.col("known"), "rejected")
        .when(F.col("_stored"), "already_linked")
        .when(F.col("files_moved").isNotNull(), "moved")
        .when(moved_before, "already_linked")
        .otherwise("empty"),
    )
    name = F.element_at(F.split(F.col("path"), "/", -1), -1)
    return e.select(
        "request_id", "received_at", F.col("path_index").cast("int").alias("path_index"), "exercise_id", "life", "path", "folder",
        "outcome",
        F.when(F.col("outcome") == "moved", F.concat(F.lit("exercises/"), F.col("exercise_id"), F.lit("/simulations/"), name)).alias("new_path"),
        F.col("files_moved").cast("long").alias("files_moved"),
    )


def staged_directories(files: DataFrame) -> DataFrame:
    """Directories under ``staging`` that hold files directly, with their number of files."""
    directory = F.regexp_extract("path", "(?s)^(.*)/", 1)
    staged = files.filter(F.col("path").startswith("staging") & F.col("path").contains("/"))
    return staged.groupBy(directory.alias("directory")).agg(F.count(F.lit(1)).alias("files"))


def folders_upto(directory: Column) -> Column:
    """A directory and every folder above it."""
    from tracklake.sources.files import path_prefixes

    return path_prefixes(F.concat(directory, F.lit("/")))


def ready_exercises(manifest: DataFrame, exercise_meta: DataFrame) -> DataFrame:
    """Created entries whose metadata has a document and a simulation; the last one is selected."""
    created = manifest.filter((F.col("manifest") == "exercises") & (F.col("state") == "created"))
    meta = exercise_meta.filter((F.size("documents") > 0) & (F.size("simulations") > 0)).select(
        F.col("exercise_id").alias("_id")
    )
    ready = created.join(meta, created.id == meta._id).select(F.col("id").alias("exercise_id"), "position", "entry_id")
    place = F.struct("position", "entry_id")
    return ready.select("exercise_id", "position", (place == ready.select(F.max(place)).scalar()).alias("selected"))


def advance_manifest(manifest: DataFrame, moved: DataFrame, processed_at: Column) -> DataFrame:
    """All manifest entries, with the created entries of ``moved`` ids at the end of processed, one for each id."""
    ids = moved.select(F.col("exercise_id").alias("id")).distinct().withColumn("_moved", F.lit(True))
    end = manifest.filter("manifest = 'exercises'").agg(F.max("position")).first()[0] or 0
    first = Window.partitionBy("manifest", "state", "id").orderBy("position", "entry_id")
    leaves = F.coalesce(F.col("_moved") & (F.col("manifest") == "exercises") & (F.col("state") == "created"), F.lit(False))
    return (
        manifest.join(ids, "id", "left")
        .withColumn("_leaves", leaves)
        .withColumn("_nth", F.row_number().over(first))
        .filter("not _leaves or _nth = 1")
        .withColumn("position", F.when(F.col("_leaves"), F.col("position") + end + 1).otherwise(F.col("position")))
        .withColumn("state", F.when(F.col("_leaves"), "processed").otherwise(F.col("state")))
        .withColumn("processed_at", F.when(F.col("_leaves"), processed_at.cast("timestamp")).otherwise(F.col("processed_at")))
        .select(*manifest.columns)
    )


def mark_processed(manifest: DataFrame, moved: DataFrame, processed_at: Column) -> DataFrame:
    """Exercise manifest after moving ``moved`` ids from created to the end of processed."""
    entries = manifest.filter(F.col("manifest") == "exercises")
    ids = moved.select(F.col("exercise_id").alias("_moved")).distinct()
    created = entries.filter(F.col("state") == "created")
    staying = created.join(ids, created.id == ids._moved, "left_anti").select(
        F.lit("created").alias("state"), F.lit(0).alias("_g"), "position", "entry_id",
        F.col("id").alias("exercise_id"), "processed_at",
    )
    leaving = (
        created.join(ids, created.id == ids._moved, "left_semi")
        .groupBy("id")
        .agg(F.min(F.struct("position", "entry_id")).alias("_first"))
        .select(
            F.lit("processed").alias("state"), F.lit(1).alias("_g"), F.col("_first.position").alias("position"),
            F.col("_first.entry_id").alias("entry_id"), F.col("id").alias("exercise_id"),
            processed_at.cast("timestamp").alias("processed_at"),
        )
    )
    done = entries.filter(F.col("state") == "processed").select(
        F.lit("processed").alias("state"), F.lit(0).alias("_g"), "position", "entry_id",
        F.col("id").alias("exercise_id"), "processed_at",
    )
    rows = ranked(staying.unionByName(done).unionByName(leaving), ["_g", "position", "entry_id"], within="state")
    return rows.select("state", F.col("rank").cast("int"), "exercise_id", "processed_at")


def staging_manifest(manifest: DataFrame, summaries: DataFrame) -> DataFrame:
    """Existing staging entries followed by one entry per closed session (appended, never replaced)."""
    existing = manifest.filter(F.col("manifest") == "staging").select(
        F.lit(0).alias("_g"), F.col("position").cast("double").alias("_k1"), F.col("entry_id").cast("string").alias("_k2"),
        F.col("created_at").alias("_k3"), "id", "origin", "path", "created_at",
    )
    new = summaries.select(
        F.lit(1).alias("_g"),
        F.unix_micros("session_end").cast("double").alias("_k1"),
        F.col("collector").alias("_k2"),
        F.col("session_start").alias("_k3"),
        F.col("parent_folder").alias("id"),
        F.element_at("sources", 1).alias("origin"),
        F.concat(F.lit("staging/"), F.col("parent_folder"), F.lit("/"), F.col("child_folder")).alias("path"),
        F.col("session_end").alias("created_at"),
    )
    return ranked(existing.unionByName(new), ["_g", "_k1", "_k2", "_k3"]).select("rank", "id", "origin", "path", "created_at")
