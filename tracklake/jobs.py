"""Named jobs over a folder of input tables.

Every function here takes ``(spark, tables_dir)``: it reads the raw tables it
needs from ``<tables_dir>/<table>.parquet``, builds one lazy plan from the
operators of this package and returns the result DataFrame. Run parameters
(run time, as-of time, origins) are keyword arguments whose defaults make runs
reproducible.

Capture jobs select ``content`` only where frames are decoded, and every
Python stage receives the fewest columns it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import analytics, catalog, catalog_audit, dis, documents, engagements, geo, metrics, proto, sessions, tracks, trends
from tracklake.session import prepare
from tracklake.sources import files as file_sources
from tracklake.plans import after_action, catalog_apply, health, health_history
from tracklake.plans import ingest as ingest_plan
from tracklake.sources import catalog_json, csv_logs, export, warehouse
from tracklake.sources.tables import read_table, read_table_stream
from tracklake.streaming import alarms
from tracklake.streaming import capture as capture_stream
from tracklake.streaming import entities as entities_stream
from tracklake.streaming import runner
from tracklake.streaming import sessions as sessions_stream

# Reproducible run time stamped on warehouse rows unless the caller passes one.
DEFAULT_PROCESSED_AT = "2026-12-31 00:00:00"


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, name)


def _suffix(col: Column, suffix: str) -> Column:
    return F.lower(col).endswith(suffix)


# ---------------------------------------------------------------- capture inputs


def dis_files(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every ``.bin`` capture (any case) with its bytes."""
    files = _read(spark, base, "capture_files")
    return files.filter(_suffix(F.col("path"), ".bin")).select("path", *extra, "content")


def proto_files(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every ``.pb`` capture (any case) with its bytes."""
    files = _read(spark, base, "capture_files")
    return files.filter(_suffix(F.col("path"), ".pb")).select("path", *extra, "content")


def discovered_listing(spark: SparkSession, base: str, capture_type: str, once: bool = False) -> DataFrame:
    """Captures chosen by discovery for each simulation, written so that their number is known before they meet the bytes.

    A file that lies in several simulations of an exercise appears for each, or with ``once`` a single time.
    """
    found = file_sources.discover_captures(_read(spark, base, "exercise_meta"), _read(spark, base, "capture_files"))
    chosen = found.filter(F.col("capture_type") == capture_type).select("exercise_id", "path", "segment_no")
    return warehouse.snapshot(spark, chosen.distinct() if once else chosen, "discovery")


def listed_files(spark: SparkSession, base: str, listing: DataFrame) -> DataFrame:
    """The captures of a written listing with their bytes."""
    return file_sources.with_content(listing, _read(spark, base, "capture_files").select("path", "modification_time", "content"))


def discovered_files(spark: SparkSession, base: str, capture_type: str, once: bool = False) -> DataFrame:
    """Captures chosen by discovery for each simulation, with their bytes."""
    return listed_files(spark, base, discovered_listing(spark, base, capture_type, once))


def all_entity_states(spark: SparkSession, base: str) -> DataFrame:
    """Entity states of every ``.bin`` capture, keyed by (path, offset)."""
    return dis.entity_states_from_files(dis_files(spark, base))


def exercise_entity_states(spark: SparkSession, base: str) -> DataFrame:
    """Entity states of the DIS captures discovery assigns to each exercise."""
    return dis.entity_states_from_files(discovered_files(spark, base, "DIS"))


def _with_failures(spark: SparkSession, listing: DataFrame, rows: DataFrame, root: str) -> DataFrame:
    """``rows`` written under ``root``, beside ``failed_exercises``: those whose captures gave none."""
    rows = _written(spark, rows, f"{root}/rows")
    _written(spark, ingest_plan.exercises_without_rows(listing, rows), f"{root}/failed_exercises")
    return rows


# ---------------------------------------------------------------- sources


def scan_binary_files(spark: SparkSession, base: str, prefixes: list[str] | None = None) -> DataFrame:
    return file_sources.scan_binary_files(_read(spark, base, "capture_files"), prefixes)


def discover_captures(spark: SparkSession, base: str) -> DataFrame:
    return file_sources.discover_captures(_read(spark, base, "exercise_meta"), _read(spark, base, "capture_files"))


# ---------------------------------------------------------------- DIS


def dis_frames(spark: SparkSession, base: str) -> DataFrame:
    return dis.dis_frames(dis_files(spark, base))


def dis_entity_states(spark: SparkSession, base: str) -> DataFrame:
    return all_entity_states(spark, base)


def dis_messages(spark: SparkSession, base: str, processed_at=DEFAULT_PROCESSED_AT, output_root: str | None = None) -> DataFrame:
    """Entity states of every exercise's DIS captures; exercises without any are listed in ``failed_exercises``."""
    listing = discovered_listing(spark, base, "DIS")
    rows = listed_dis_messages(spark, base, listing, processed_at)
    return _with_failures(spark, listing, rows, output_root or warehouse.fresh_location(spark, "dis-messages"))


def listed_dis_messages(spark: SparkSession, base: str, listing: DataFrame, processed_at=DEFAULT_PROCESSED_AT) -> DataFrame:
    """Entity states of the captures of a written listing."""
    return dis.dis_messages(dis.entity_states_from_files(listed_files(spark, base, listing)), _ts(processed_at))


def dis_type_census(spark: SparkSession, base: str) -> DataFrame:
    return dis.dis_type_census(dis.dis_headers(dis_files(spark, base)))


def dis_weapon_events(spark: SparkSession, base: str) -> DataFrame:
    return dis.dis_weapon_events(dis_files(spark, base))


def dis_emissions(spark: SparkSession, base: str) -> DataFrame:
    return dis.dis_emissions(dis_files(spark, base))


def dis_radio_traffic(spark: SparkSession, base: str) -> DataFrame:
    return dis.dis_radio_traffic(dis_files(spark, base))


def dis_datums(spark: SparkSession, base: str) -> DataFrame:
    return dis.dis_datums(dis_files(spark, base))


# ---------------------------------------------------------------- protobuf


def proto_frames(spark: SparkSession, base: str) -> DataFrame:
    return proto.proto_frames(proto_files(spark, base))


def protobuf_messages(spark: SparkSession, base: str, processed_at=DEFAULT_PROCESSED_AT, output_root: str | None = None) -> DataFrame:
    """Messages of every exercise's protobuf captures; exercises without any are listed in ``failed_exercises``."""
    listing = discovered_listing(spark, base, "PROTO")
    rows = listed_protobuf_messages(spark, base, listing, processed_at)
    return _with_failures(spark, listing, rows, output_root or warehouse.fresh_location(spark, "protobuf-messages"))


def listed_protobuf_messages(spark: SparkSession, base: str, listing: DataFrame, processed_at=DEFAULT_PROCESSED_AT) -> DataFrame:
    """Messages of the captures of a written listing."""
    files = listed_files(spark, base, listing).select("exercise_id", "path", "content")
    return proto.protobuf_messages(proto.decode_proto_files(files), _ts(processed_at))


def proto_type_census(spark: SparkSession, base: str) -> DataFrame:
    return proto.proto_type_census(proto.decode_proto_files(proto_files(spark, base)))


# ---------------------------------------------------------------- capture analytics


def entity_last_position(spark: SparkSession, base: str) -> DataFrame:
    return analytics.entity_last_position(exercise_entity_states(spark, base))


def approx_distinct_entities(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_distinct_entities(exercise_entity_states(spark, base))


def fire_detonation_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return analytics.fire_detonation_outcomes(dis_weapon_events(spark, base))


def force_engagement_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Who shot at whom, by force, in each exercise."""
    files = discovered_files(spark, base, "DIS", once=True)
    return engagements.force_engagement_matrix(dis.dis_weapon_events(files), dis.entity_states_from_files(files))


def opposing_force_contacts(spark: SparkSession, base: str, radius: float = 5000.0) -> DataFrame:
    """Friendly and opposing entities that came within ``radius`` metres of each other."""
    return engagements.opposing_force_contacts(dis.entity_states_from_files(discovered_files(spark, base, "DIS", once=True)), radius)


def exercise_position_reports(spark: SparkSession, base: str) -> DataFrame:
    """Timed position reports of every exercise, each DIS capture once."""
    return tracks.position_reports(discovered_files(spark, base, "DIS", once=True))


def stored_position_reports(spark: SparkSession, base: str) -> DataFrame:
    """Timed position reports of all ``.bin`` captures."""
    files = dis_files(spark, base, ("modification_time",))
    return tracks.position_reports(files.withColumn("segment_no", file_sources.segment_number(F.col("path"))))


def entity_positions_per_second(spark: SparkSession, base: str, hold: float = 12.0) -> DataFrame:
    """Every entity's position at each full second, by dead reckoning from its last report."""
    return tracks.entity_positions_per_second(exercise_position_reports(spark, base), hold)


def unit_formations(spark: SparkSession, base: str, radius: float = 2000.0, min_size: int = 3) -> DataFrame:
    """Groups of entities of one force that stand or move together, in each minute of an exercise."""
    return tracks.unit_formations(exercise_position_reports(spark, base), radius, min_size)


def simplified_tracks(spark: SparkSession, base: str, tolerance: float = 25.0) -> DataFrame:
    """Few reports that draw every entity's track to within ``tolerance`` metres."""
    return tracks.simplified_tracks(stored_position_reports(spark, base), tolerance)


def smoothed_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed positions of all reports, with impossible jumps marked."""
    return tracks.smoothed_tracks(stored_position_reports(spark, base))


def engagement_sequences(spark: SparkSession, base: str, limit: float = 60.0) -> DataFrame:
    """Every shot, with the emission before it and the hit after it."""
    files = discovered_files(spark, base, "DIS", once=True)
    time = tracks.frame_time_ms(F.col("timestamp"), F.col("modification_time")).alias("time_ms")
    return engagements.engagement_sequences(
        dis.dis_weapon_events(files).select("*", time), dis.timed_emissions(files).select("*", time), limit
    )


def after_action_package(
    spark: SparkSession, base: str, output_root: str | None = None, exercise_ids: list[str] | None = None
) -> DataFrame:
    """Positions, formations, engagements and contacts of all (or some) exercises as tables, with a summary row for each exercise."""
    listing = discovered_listing(spark, base, "DIS", once=True)
    files = listed_files(spark, base, listing if exercise_ids is None else listing.filter(F.col("exercise_id").isin(exercise_ids)))
    return after_action.after_action_package(spark, files, output_root or warehouse.fresh_location(spark, "after-action"))


def capture_error_quarantine(spark: SparkSession, base: str, quarantine_root: str | None = None) -> DataFrame:
    """Framing failures written to their own quarantine table, read back."""
    dis_fr = dis.dis_headers(_with_length(dis_files, spark, base))
    pb_fr = proto.proto_frames(_with_length(proto_files, spark, base))
    root = quarantine_root or warehouse.fresh_location(spark, "quarantine")
    rows = analytics.capture_error_quarantine(dis_fr, pb_fr)
    return _written(spark, rows, f"{root}/capture_errors")


def _with_length(reader, spark: SparkSession, base: str) -> DataFrame:
    files = reader(spark, base, ("length",))
    return files.withColumnRenamed("length", "file_length")


def simulation_activity(spark: SparkSession, base: str) -> DataFrame:
    files = _read(spark, base, "capture_files")
    dis_fr = dis.dis_headers(dis_files(spark, base))
    pb_fr = proto.proto_frames(proto_files(spark, base))
    states = all_entity_states(spark, base).select("path", "site", "application", "entity")
    return analytics.simulation_activity(files.select("path", "length"), dis_fr, pb_fr, states)


# ---------------------------------------------------------------- documents


def select_pdf_documents(spark: SparkSession, base: str) -> DataFrame:
    return documents.select_pdf_documents(_read(spark, base, "exercise_meta"))


def extract_pdf_text(spark: SparkSession, base: str) -> DataFrame:
    selected = documents.select_pdf_documents(_read(spark, base, "exercise_meta"))
    return documents.extract_pdf_text(selected, _read(spark, base, "document_files"))


def document_search_index(spark: SparkSession, base: str) -> DataFrame:
    """Terms of all exercise documents, for finding the exercises whose papers mention one."""
    return documents.document_search_index(select_pdf_documents(spark, base), _read(spark, base, "document_files"))


def normalize_document_text(spark: SparkSession, base: str) -> DataFrame:
    return documents.normalize_document_text(_read(spark, base, "documents"))


def pdf_documents(spark: SparkSession, base: str, processed_at=DEFAULT_PROCESSED_AT, warehouse_root: str | None = None) -> DataFrame:
    """Texts of all catalog PDFs, written to the warehouse by exercise and read back."""
    selected = documents.select_pdf_documents(_read(spark, base, "exercise_meta"))
    extracted = documents.extract_pdf_text(selected, _read(spark, base, "document_files"))
    rows = documents.pdf_documents(selected, extracted, _ts(processed_at))
    root = _warehouse(spark, warehouse_root, "warehouse")
    written = warehouse.save_table(rows, root, "pdf_documents")
    return warehouse.read_saved(spark, root, "pdf_documents", rows.columns, rows.schema) if written else rows


# ---------------------------------------------------------------- geodesy


TRACK_KEY = ["path", "offset"]


def _state_positions(spark: SparkSession, base: str) -> DataFrame:
    return all_entity_states(spark, base).select("path", "offset", "site", "application", "entity", "x", "y", "z", "psi", "theta", "phi")


def tracks_to_geodetic(spark: SparkSession, base: str) -> DataFrame:
    return geo.to_geodetic(_state_positions(spark, base), keep=TRACK_KEY)


def tracks_to_ecef(spark: SparkSession, base: str, origin: str | None = None) -> DataFrame:
    decoded = proto.decode_proto_files(proto_files(spark, base))
    updates = decoded.filter(F.col("parsed") & F.col("has_update") & F.col("has_position"))
    x, y, z = geo.to_ecef(F.col("latitude"), F.col("longitude"), F.col("altitude"), geo.parse_origin(origin))
    return updates.select("path", "offset", x.alias("x"), y.alias("y"), z.alias("z"))


def tracks_local_frame(spark: SparkSession, base: str, origin=geo.DEFAULT_ORIGIN) -> DataFrame:
    return geo.local_frame(_state_positions(spark, base).select("path", "offset", "x", "y", "z"), origin, keep=TRACK_KEY)


def tracks_range_bearing(spark: SparkSession, base: str, origin=geo.DEFAULT_ORIGIN) -> DataFrame:
    ned = geo.local_frame(_state_positions(spark, base).select("path", "offset", "x", "y", "z"), origin, keep=TRACK_KEY)
    return geo.range_bearing(ned, TRACK_KEY)


def tracks_to_utm(spark: SparkSession, base: str) -> DataFrame:
    lla = geo.to_geodetic(_state_positions(spark, base), keep=TRACK_KEY).filter(F.col("latitude").isNotNull())
    return geo.to_utm(lla, TRACK_KEY)


def tracks_attitude(spark: SparkSession, base: str) -> DataFrame:
    lla = geo.to_geodetic(_state_positions(spark, base), keep=TRACK_KEY + ["psi", "theta", "phi"])
    return geo.dis_to_local_attitude(lla, TRACK_KEY)


def entity_track_extent(spark: SparkSession, base: str) -> DataFrame:
    lla = geo.to_geodetic(_state_positions(spark, base), keep=TRACK_KEY + ["site", "application", "entity"])
    return analytics.entity_track_extent(lla)


def tracks_dis_time(spark: SparkSession, base: str) -> DataFrame:
    events = _read(spark, base, "collector_events")
    return sessions.dis_event_times(events)


# ---------------------------------------------------------------- catalog


def catalog_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return catalog.catalog_snapshot(_read(spark, base, "manifest_entries"), _read(spark, base, "exercise_meta"))


def validate_exercises(spark: SparkSession, base: str) -> DataFrame:
    return catalog.validate_exercises(_read(spark, base, "exercise_requests"))


def register_exercises(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """The created list after registrations; fresh metadata records are written beside it."""
    requests = _read(spark, base, "exercise_requests")
    root = output_root or warehouse.fresh_location(spark, "registrations")
    catalog.registered_metadata(requests).write.parquet(f"{root}/exercise_meta")
    return catalog.register_exercises(requests, _read(spark, base, "manifest_entries"))


def exercise_overview(spark: SparkSession, base: str) -> DataFrame:
    return catalog.exercise_overview(
        _read(spark, base, "manifest_entries"),
        _read(spark, base, "exercise_meta"),
        _read(spark, base, "document_files").select("path"),
        _read(spark, base, "capture_files").select("path"),
    )


def lookup_exercises(spark: SparkSession, base: str) -> DataFrame:
    return catalog.lookup_exercises(_read(spark, base, "exercise_requests"), _read(spark, base, "exercise_meta"))


def patch_exercises(spark: SparkSession, base: str) -> DataFrame:
    return catalog.patch_exercises(_read(spark, base, "exercise_requests"), _read(spark, base, "exercise_meta"))


def delete_exercises(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """The exercise manifest after all delete requests; the metadata and stored files that they leave are written beside it."""
    root = output_root or warehouse.fresh_location(spark, "deletions")
    gone = catalog.deleted_ids(_read(spark, base, "exercise_requests"))
    _read(spark, base, "exercise_meta").join(gone, "exercise_id", "left_anti").write.parquet(f"{root}/exercise_meta")
    for name in ("capture_files", "document_files"):
        kept = catalog.files_without(_read(spark, base, name).select("path", "modification_time", "length"), gone)
        kept.write.parquet(f"{root}/{name}")
    return catalog.delete_exercises(_read(spark, base, "exercise_requests"), _read(spark, base, "manifest_entries"))


def attach_documents(spark: SparkSession, base: str) -> DataFrame:
    return catalog.attach_documents(_read(spark, base, "exercise_requests"), _read(spark, base, "exercise_meta"))


def link_simulations(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """The outcome of every path of the link requests; the catalog and files that they leave are written beside it."""
    root = output_root or warehouse.fresh_location(spark, "links")
    replayed, links = _replayed_requests(spark, base, root, "link_simulations")
    meta, manifest = _read(spark, base, "exercise_meta"), _read(spark, base, "manifest_entries")
    captures, papers = (_read(spark, base, t).select("path", "length") for t in ("capture_files", "document_files"))
    catalog_apply.new_metadata(replayed, links, meta).write.parquet(f"{root}/exercise_meta")
    catalog_apply.new_manifests(replayed, links, manifest).write.parquet(f"{root}/manifest_entries")
    catalog_apply.stored_files(replayed, links, captures, papers).write.parquet(f"{root}/stored_files")
    return catalog.link_simulations(
        _read(spark, base, "exercise_requests"),
        _read(spark, base, "exercise_meta"),
        _read(spark, base, "capture_files").select("path"),
    )


def publish_catalog_files(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """The catalog's manifests and metadata as the JSON files that other services read, as found after writing them."""
    files = catalog_json.catalog_files(_read(spark, base, "manifest_entries"), _read(spark, base, "exercise_meta"))
    return catalog_json.publish_catalog(spark, files, output_root or warehouse.fresh_location(spark, "catalog-files"))


def skipped_captures(spark: SparkSession, base: str) -> DataFrame:
    """Captures that the ingest leaves out of the exercises that are ready for it, and why."""
    meta = _read(spark, base, "exercise_meta")
    return file_sources.skipped_captures(meta.join(ready_exercises(spark, base), "exercise_id", "left_semi"), _read(spark, base, "capture_files"))


def catalog_consistency_audit(spark: SparkSession, base: str) -> DataFrame:
    """Where manifests, exercise metadata and stored files disagree."""
    return catalog_audit.catalog_consistency_audit(
        _read(spark, base, "manifest_entries"), _read(spark, base, "exercise_meta"),
        _read(spark, base, "document_files").select("path"), _read(spark, base, "capture_files").select("path", "length"),
    )


def ready_exercises(spark: SparkSession, base: str) -> DataFrame:
    return catalog.ready_exercises(_read(spark, base, "manifest_entries"), _read(spark, base, "exercise_meta"))


def mark_processed(spark: SparkSession, base: str, processed_at=DEFAULT_PROCESSED_AT) -> DataFrame:
    manifest = _read(spark, base, "manifest_entries")
    ready = catalog.ready_exercises(manifest, _read(spark, base, "exercise_meta"))
    return catalog.mark_processed(manifest, ready, _ts(processed_at))


def staging_manifest(spark: SparkSession, base: str) -> DataFrame:
    summaries = sessions.session_summary(_read(spark, base, "collector_events"))
    return catalog.staging_manifest(_read(spark, base, "manifest_entries"), summaries)


# ---------------------------------------------------------------- collector sessions


def _events(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "collector_events")


def dedupe_collector_events(spark: SparkSession, base: str) -> DataFrame:
    return sessions.dedupe_events(_events(spark, base))


def collector_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions.collector_sessions(_events(spark, base))


def stream_capture_segments(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """Run the event stream up to now and return every session's 30-second segments; a further run with the same root goes on."""
    prepare(spark)
    root = output_root or warehouse.fresh_location(spark, "capture-segments")
    return sessions_stream.capture_segments_so_far(spark, read_table_stream(spark, base, "collector_events"), root)


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_summary(_events(spark, base))


def reconnect_times(spark: SparkSession, base: str) -> DataFrame:
    return sessions.reconnect_times(_events(spark, base))


def collector_counters(spark: SparkSession, base: str) -> DataFrame:
    return sessions.collector_counters(_events(spark, base))


def sender_rate(spark: SparkSession, base: str) -> DataFrame:
    return sessions.sender_rate(_read(spark, base, "sent_messages"))


def late_event_audit(spark: SparkSession, base: str, delay_seconds: float = 60.0) -> DataFrame:
    return sessions.late_event_audit(_events(spark, base), delay_seconds)


def client_traffic_profile(spark: SparkSession, base: str) -> DataFrame:
    return sessions.client_traffic_profile(_events(spark, base))


def delivery_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return sessions.delivery_reconciliation(_read(spark, base, "sent_messages"), _events(spark, base))


def delivery_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per sender run and minute, the messages delivered and how long delivery took."""
    return sessions.delivery_latency(_read(spark, base, "sent_messages"), _events(spark, base))


# ---------------------------------------------------------------- metrics

DEFAULT_AS_OF = "2026-11-15 12:00:00"
DEFAULT_EXPERIMENT = "health"


def container_usage(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.container_usage(_read(spark, base, "service_logs"), as_of)


def parse_access_log(spark: SparkSession, base: str) -> DataFrame:
    return metrics.parse_access_log(_read(spark, base, "service_logs")).select("line_id", "is_blank", "status", "response_time")


def access_log_kpis(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.access_log_kpis(_read(spark, base, "service_logs"), as_of)


def approx_response_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return metrics.approx_response_time_quantiles(_read(spark, base, "service_logs"))


def workflow_run_kpis(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.workflow_run_kpis(_read(spark, base, "workflow_runs"), as_of)


def application_kpis(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.application_kpis(_read(spark, base, "spark_apps"), as_of)


def query_job_kpis(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.query_job_kpis(_read(spark, base, "query_jobs"), as_of)


def storage_usage(spark: SparkSession, base: str) -> DataFrame:
    return metrics.storage_usage(_read(spark, base, "bucket_objects"))


def storage_usage_sampled(spark: SparkSession, base: str) -> DataFrame:
    return metrics.storage_usage_sampled(_read(spark, base, "bucket_objects"))


def modelled_throughput(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    storage = metrics.storage_usage(_read(spark, base, "bucket_objects"))
    return metrics.modelled_throughput(storage, _read(spark, base, "service_logs"), as_of)


def rolling_kpis(spark: SparkSession, base: str) -> DataFrame:
    ticks = metrics.tick_grid(spark)
    first = metrics.first_tick_number()
    return metrics.rolling_kpis(
        _read(spark, base, "workflow_runs"), _read(spark, base, "spark_apps"), _read(spark, base, "query_jobs"), ticks, first
    )


# ---------------------------------------------------------------- warehouse plans


def _warehouse(spark: SparkSession, root: str | None, name: str) -> str:
    return root if root else warehouse.fresh_location(spark, name)


def ingest_exercises(spark: SparkSession, base: str, processed_at=DEFAULT_PROCESSED_AT, warehouse_root: str | None = None) -> DataFrame:
    """Ingest every ready exercise into the warehouse; one outcome row per exercise."""
    root = _warehouse(spark, warehouse_root, "warehouse")
    return ingest_plan.ingest(
        spark,
        _read(spark, base, "manifest_entries"),
        _read(spark, base, "exercise_meta"),
        _read(spark, base, "capture_files"),
        _read(spark, base, "document_files"),
        root,
        _ts(processed_at),
    )


def process_ready_exercise(spark: SparkSession, base: str, processed_at=DEFAULT_PROCESSED_AT, warehouse_root: str | None = None) -> DataFrame:
    """The scheduled ingest: only the last ready exercise; fails when none is ready.

    Given the same ``warehouse_root``, the next run goes on with the next exercise.
    """
    root = _warehouse(spark, warehouse_root, "warehouse")
    manifest = ingest_plan.current_manifest(spark, _read(spark, base, "manifest_entries"), root)
    meta = _read(spark, base, "exercise_meta")
    if catalog.ready_exercises(manifest, meta).filter("selected").isEmpty():
        raise RuntimeError("no exercise is ready: every created exercise needs a document and a simulation")
    outcome = ingest_plan.ingest(
        spark, manifest, meta, _read(spark, base, "capture_files"), _read(spark, base, "document_files"),
        root, _ts(processed_at), only_selected=True,
    )
    return outcome.select("exercise_id", "dis_rows", "protobuf_rows", "pdf_rows")


def save_warehouse_table(spark: SparkSession, base: str, processed_at=DEFAULT_PROCESSED_AT, warehouse_root: str | None = None) -> DataFrame:
    """Write the DIS table, rewrite it with the same rows, skip an empty write; read it back."""
    root = _warehouse(spark, warehouse_root, "warehouse")
    rows = dis_messages(spark, base, processed_at)
    warehouse.save_table(rows, root, "dis_messages")
    warehouse.save_table(rows, root, "dis_messages")
    warehouse.save_table(rows.limit(0), root, "dis_messages")
    return warehouse.read_saved(spark, root, "dis_messages", schema=rows.schema).select(*rows.columns)


def warehouse_sql(spark: SparkSession, base: str, query: str | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Analyst SQL over the ingested tables (ingests first when no warehouse is given)."""
    if warehouse_root is None:
        warehouse_root = warehouse.fresh_location(spark, "warehouse")
        ingest_exercises(spark, base, warehouse_root=warehouse_root)
        metrics_health_run(spark, base, warehouse_root=warehouse_root)
    warehouse.register_views(spark, warehouse_root)
    return spark.sql(query or EXERCISE_ACTIVITY_SQL)


# Default analyst query: per exercise, decoded DIS and protobuf rows, documents and
# the share of documents that extracted cleanly.
EXERCISE_ACTIVITY_SQL = """
WITH d AS (SELECT exercise_id, COUNT(*) AS dis_rows, COUNT(DISTINCT entity_id) AS entities
           FROM dis_messages GROUP BY exercise_id),
     p AS (SELECT exercise_id, COUNT(*) AS protobuf_rows, COUNT(DISTINCT client_id) AS clients
           FROM protobuf_messages GROUP BY exercise_id),
     f AS (SELECT exercise_id, COUNT(*) AS documents,
                  ROUND(100.0 * SUM(CASE WHEN status = 'SUCCESS' THEN 1 ELSE 0 END) / COUNT(*), 2) AS document_success
           FROM pdf_documents GROUP BY exercise_id),
     ids AS (SELECT exercise_id FROM d UNION SELECT exercise_id FROM p UNION SELECT exercise_id FROM f)
SELECT ids.exercise_id,
       COALESCE(d.dis_rows, 0) AS dis_rows, COALESCE(d.entities, 0) AS entities,
       COALESCE(p.protobuf_rows, 0) AS protobuf_rows, COALESCE(p.clients, 0) AS clients,
       COALESCE(f.documents, 0) AS documents, f.document_success
FROM ids LEFT JOIN d ON d.exercise_id = ids.exercise_id
         LEFT JOIN p ON p.exercise_id = ids.exercise_id
         LEFT JOIN f ON f.exercise_id = ids.exercise_id
"""


def export_captures(spark: SparkSession, base: str, out_prefix: str = "export/", export_root: str | None = None) -> DataFrame:
    """Entity states written back as one DIS capture per source file."""
    root = export_root or warehouse.fresh_location(spark, "exports")
    return warehouse.snapshot(spark, export.export_files(dis_files(spark, base), export.encode_dis_file, root, out_prefix), "export-listing")


def export_protobuf_captures(spark: SparkSession, base: str, out_prefix: str = "export/", export_root: str | None = None) -> DataFrame:
    """Unit knowledge updates written back as one protobuf capture per source file."""
    root = export_root or warehouse.fresh_location(spark, "exports")
    return warehouse.snapshot(spark, export.export_files(proto_files(spark, base), export.encode_proto_file, root, out_prefix), "export-listing")


def collector_metric_logs(spark: SparkSession, base: str, log_root: str | None = None) -> DataFrame:
    """Collector metrics appended to per-metric CSV logs and read back typed."""
    root = log_root or warehouse.fresh_location(spark, "collector-logs")
    csv_logs.append_metric_logs(sessions.collector_metric_rows(_events(spark, base)), root)
    return csv_logs.read_metric_logs(spark, root)


# ---------------------------------------------------------------- health run


def _health_inputs(spark: SparkSession, base: str):
    return (
        _read(spark, base, "service_logs"),
        _read(spark, base, "workflow_runs"),
        _read(spark, base, "spark_apps"),
        _read(spark, base, "query_jobs"),
        _read(spark, base, "bucket_objects"),
    )


def metrics_to_long(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, experiment_id: str = DEFAULT_EXPERIMENT) -> DataFrame:
    values, _health = health.component_kpis(*_health_inputs(spark, base), as_of)
    return metrics.metrics_to_long(values, experiment_id, as_of)


def system_health(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, experiment_id: str = DEFAULT_EXPERIMENT, warehouse_root: str | None = None
) -> DataFrame:
    """System totals and status, with the totals stored in the metrics table as component ``system_aggregate``."""
    _values, status = health.component_kpis(*_health_inputs(spark, base), as_of)
    status = warehouse.snapshot(spark, status, "system-health")
    totals = metrics.metrics_to_long(metrics.health_as_metrics(status), experiment_id, as_of)
    health.store_metrics(spark, totals, _warehouse(spark, warehouse_root, "warehouse"))
    return status


def metrics_health_run(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, experiment_id: str = DEFAULT_EXPERIMENT,
    warehouse_root: str | None = None,
) -> DataFrame:
    """One health run: all components' KPIs and system totals upserted into the metrics table."""
    root = _warehouse(spark, warehouse_root, "warehouse")
    rows = health.health_rows(*_health_inputs(spark, base), as_of, experiment_id)
    health.store_metrics(spark, rows, root)
    stamp = F.timestamp_millis(F.unix_millis(_ts(as_of)))
    written = health.read_metrics(spark, root).filter(
        (F.col("experiment_id") == experiment_id) & (F.col("collection_timestamp") == stamp)
    )
    return warehouse.snapshot(spark, written, "health-run")


def health_incidents(
    spark: SparkSession, base: str, start: str = metrics.DEFAULT_TICK_RANGE[0], end: str = metrics.DEFAULT_TICK_RANGE[1]
) -> DataFrame:
    """Every period between ``start`` and ``end`` in which the health checks found the platform unhealthy."""
    first, last = map(health_history.tick_number, (start, end))
    _values, status = health_history.tick_values(_health_inputs(spark, base), first, last)
    return health_history.health_incidents(status)


def log_line_templates(spark: SparkSession, base: str) -> DataFrame:
    """The platform's log lines grouped by wording."""
    return trends.log_line_templates(_read(spark, base, "service_logs"))


def kpi_change_points(spark: SparkSession, base: str) -> DataFrame:
    """The hours at which the level of a platform KPI shifted."""
    inputs = [_read(spark, base, t) for t in ("service_logs", "workflow_runs", "spark_apps", "query_jobs")]
    return trends.kpi_change_points(trends.hourly_series(*inputs))


def load_test_report(spark: SparkSession, base: str) -> DataFrame:
    """Every load-test run with its deliveries and the platform's health right after it."""
    runs = sessions.load_test_runs(_read(spark, base, "sent_messages"), _read(spark, base, "collector_events"))
    return health_history.health_after(spark, _health_inputs(spark, base), runs)


def default_ticks(day: str = "2026-11-01") -> list[str]:
    """Every 20 minutes over one UTC day."""
    start = dt.datetime.fromisoformat(day)
    return [(start + dt.timedelta(minutes=20 * k)).strftime("%Y-%m-%d %H:%M:%S") for k in range(72)]


def upsert_metrics(
    spark: SparkSession, base: str, experiment_id: str = DEFAULT_EXPERIMENT, ticks: list[str] | None = None,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Health runs at every tick upserted, then the last tick written again.

    Rows of different ticks never share a key, so all ticks are computed and upserted together.
    """
    ticks = ticks or default_ticks()
    root = _warehouse(spark, warehouse_root, "warehouse")
    inputs = _health_inputs(spark, base)
    health.store_metrics(spark, health_history.metric_rows(inputs, ticks, experiment_id), root)
    health.store_metrics(spark, health.health_rows(*inputs, ticks[-1], experiment_id), root)
    return warehouse.snapshot(spark, health.read_metrics(spark, root), "metrics-table")


# ---------------------------------------------------------------- streaming


def stream_entity_states(
    spark: SparkSession, base: str, output_root: str | None = None, delay: str = "10 minutes"
) -> DataFrame:
    """Run the live entity-state decoder over the collector event stream; read its sink."""
    prepare(spark)
    root = output_root or warehouse.fresh_location(spark, "entity-stream")
    stream = entities_stream.entity_states_stream(read_table_stream(spark, base, "collector_events"), delay)
    runner.run_available(stream, f"{root}/rows", f"{root}/checkpoint")
    return runner.read_sink(spark, f"{root}/rows", stream.schema)


def live_operating_picture(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """Where every unit was in each minute, from the live event stream.

    The stream only decodes and appends, so it keeps no state and drops no late event; a restart
    with the same ``output_root`` goes on where it stopped. The picture is drawn from what is stored.
    """
    prepare(spark)
    root = output_root or warehouse.fresh_location(spark, "operating-picture")
    reports = entities_stream.position_reports(read_table_stream(spark, base, "collector_events"))
    runner.run_available(reports, f"{root}/reports", f"{root}/checkpoint")
    return entities_stream.operating_picture(runner.read_sink(spark, f"{root}/reports", reports.schema))


def stream_session_summaries(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """Run the live session stream over a finished event table until it is drained; the sessions' metadata records."""
    prepare(spark)
    root = output_root or warehouse.fresh_location(spark, "session-stream")
    return sessions_stream.session_summaries(spark, runner.finished_events(spark, base, root), root)


def collector_stream_capture(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """Run the live collectors over a finished event table until it is drained; one row per segment file written."""
    prepare(spark)
    root = output_root or warehouse.fresh_location(spark, "collector-stream")
    capture_stream.capture_sessions(spark, runner.finished_events(spark, base, root), root)
    return capture_stream.segment_listing(spark, root)


def lost_message_alarms(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """Run the live loss alarm over finished tables until both are drained; one row per message that no collector received."""
    prepare(spark)
    root = output_root or warehouse.fresh_location(spark, "lost-messages")
    ends = [_read(spark, base, t).agg(F.max(c)).first()[0] for t, c in (("sent_messages", "sent_at"), ("collector_events", "arrived_at"))]
    last = max((t for t in ends if t is not None), default=dt.datetime(1970, 1, 1))
    sent = alarms.sent_keys(read_table_stream(spark, base, "sent_messages"))
    received = alarms.received_keys(read_table_stream(spark, base, "collector_events"))
    stream = alarms.lost_messages(*alarms.finished_keys(spark, sent, received, last, root))
    runner.run_available(stream, f"{root}/alarms", f"{root}/checkpoint")
    return runner.read_sink(spark, f"{root}/alarms", stream.schema)


def silent_collector_alarms(spark: SparkSession, base: str, silence: float = 30.0, output_root: str | None = None) -> DataFrame:
    """Run the collector watchdog over a finished event table until it is drained; one row per silence.

    A silence that nothing ends counts if the table goes on beyond its alarm.
    """
    prepare(spark)
    root = output_root or warehouse.fresh_location(spark, "silent-collectors")
    stream = alarms.silence_alarms(runner.finished_events(spark, base, root), silence)
    with alarms.rocksdb_state(spark):
        runner.run_available(stream, f"{root}/alarms", f"{root}/checkpoint")
    last = _read(spark, base, "collector_events").agg(F.max("arrived_at")).first()[0]
    found = alarms.alarms_with_ends(runner.read_sink(spark, f"{root}/alarms", stream.schema))
    return found.filter(F.col("ended_at").isNotNull() | (F.col("alarm_at") < F.lit(last)))


def _replayed_requests(spark: SparkSession, base: str, root: str, action: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Catalog requests (of one ``action``) with their exercise's state on arrival, and the outcome of every linked path; both written under ``root``."""
    meta = _read(spark, base, "exercise_meta")
    requests = _read(spark, base, "exercise_requests")
    requests = requests.filter(F.col("action") == action) if action else requests
    replayed = _written(spark, catalog_apply.timeline(requests, meta), f"{root}/requests")
    files = _read(spark, base, "capture_files").select("path")
    return replayed, _written(spark, catalog_apply.links_of(replayed, meta, files), f"{root}/links")


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to a new folder and read back; an existing folder is an error, never replaced."""
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def exercise_catalog_apply(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    """Replay catalog requests in order: every request's status, and why it was refused.

    The new metadata, manifests, file listing and refused requests are written under ``output_root``.
    """
    root = output_root or warehouse.fresh_location(spark, "catalog")
    replayed, links = _replayed_requests(spark, base, root)
    captures, papers = (_read(spark, base, t).select("path", "length") for t in ("capture_files", "document_files"))
    _written(spark, catalog_apply.new_metadata(replayed, links, _read(spark, base, "exercise_meta")), f"{root}/exercise_meta")
    _written(spark, catalog_apply.new_manifests(replayed, links, _read(spark, base, "manifest_entries")), f"{root}/manifests")
    _written(spark, catalog_apply.stored_files(replayed, links, captures, papers), f"{root}/stored_files")
    outcomes = _written(spark, catalog_apply.request_outcomes(replayed, links), f"{root}/outcomes")
    _written(spark, outcomes.filter("reason is not null"), f"{root}/refused")
    return outcomes


def catalog_manifests_after_requests(spark: SparkSession, base: str) -> DataFrame:
    """The exercise and staging manifests once every catalog request has been applied."""
    replayed, links = _replayed_requests(spark, base, warehouse.fresh_location(spark, "catalog"))
    return catalog_apply.new_manifests(replayed, links, _read(spark, base, "manifest_entries"))


def stored_files_after_requests(spark: SparkSession, base: str) -> DataFrame:
    """The object store's listing once every catalog request has been applied."""
    replayed, links = _replayed_requests(spark, base, warehouse.fresh_location(spark, "catalog"))
    captures, papers = (_read(spark, base, t).select("path", "length") for t in ("capture_files", "document_files"))
    return catalog_apply.stored_files(replayed, links, captures, papers)


# ---------------------------------------------------------------- further track views


def entity_track_length(spark: SparkSession, base: str) -> DataFrame:
    """Distance each entity travelled per exercise (straight lines between its reports)."""
    return analytics.entity_track_length(exercise_entity_states(spark, base))


def radio_channel_usage(spark: SparkSession, base: str) -> DataFrame:
    """Transmitters, transmitter PDUs and signal bytes per exercise and frequency."""
    return analytics.radio_channel_usage(dis.dis_radio_traffic(dis_files(spark, base)))
