"""Live collectors writing capture files: one file per session and 30-second segment.

Messages are appended to a store with their bytes. When the session walk closes
sessions, a ``foreachBatch`` step joins these to their messages, writes one segment file per
(session, segment) and one ``session-metadata.json`` per session from executors, and appends
the sessions to the staging manifest.

File names derive from the session (folder) and segment number, and every
batch writes its listing and manifest rows under its batch id, so replaying a
batch after a restart rewrites the same files instead of adding new ones.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.sessions import assign_to_sessions, capture_segments, dedupe_events, summarize_sessions, window_start
from tracklake.sources.filesystem import open_output, resolve
from tracklake.streaming.runner import dropped_rows
from tracklake.streaming.sessions import DELAY, closed_sessions, store_messages, stored_messages

LISTING_DDL = "collector string, session_start timestamp, segment_no int, path string, messages bigint, bytes bigint"
MANIFEST_DDL = "id string, origin string, path string, created_at timestamp, collector string"


def _segment_writer(out_root: str):
    def write(table: pa.Table) -> pa.Table:
        import pyarrow.compute as pc

        table = table.take(pc.sort_indices(table, sort_keys=[("seq", "ascending")]))
        first = table.slice(0, 1)
        size = 0
        with open_output(f"{out_root}/{first.column('path')[0].as_py()}") as out:
            for payload in table.column("payload"):
                size += out.write(payload.as_py() or b"")
        counts = pa.table({"messages": [table.num_rows], "bytes": [size]})
        names = ["collector", "session_start", "segment_no", "path"]
        return pa.table([*[first.column(n) for n in names], *counts.columns], names=[*names, "messages", "bytes"])

    return write


def _metadata_writer(out_root: str):
    def write(table: pa.Table) -> pa.Table:
        path = table.column("path")[0].as_py()
        with open_output(f"{out_root}/{path}") as out:
            out.write(json.dumps(json.loads(table.column("json")[0].as_py()), ensure_ascii=False, indent=2).encode())
        return table.select(["path"])

    return write


def write_session_batch(spark: SparkSession, sessions: DataFrame, batch_id: int, store: str, out_root: str) -> None:
    """Segment files, metadata files, listing and manifest rows of one batch of closed sessions."""
    if sessions.isEmpty():
        return
    sessions = sessions.persist()
    messages = stored_messages(spark, store, sessions)
    segments = capture_segments(messages, sessions)
    summaries = summarize_sessions(sessions, segments).withColumn(
        "folder", F.concat_ws("/", F.lit("staging"), "parent_folder", "child_folder")
    )
    key = ["collector", "session_no", "window_start"]
    rows = assign_to_sessions(dedupe_events(messages).select("collector", "seq", "arrived_at", "payload"), sessions)
    named = segments.select(*key, "segment_no").join(
        sessions.select("collector", "session_no", "session_start").join(
            summaries.select("collector", "session_start", "folder", "segment_names"), ["collector", "session_start"]
        ).drop("session_start"),
        ["collector", "session_no"],
    )
    files = (
        rows.withColumn("window_start", window_start(F.col("arrived_at")))
        .join(named, key)
        .withColumn("path", F.concat("folder", F.lit("/"), F.element_at("segment_names", F.col("segment_no"))))
        .select("collector", "session_start", "segment_no", "path", "seq", "payload")
    )
    listing = files.groupBy("path").applyInArrow(_segment_writer(out_root), LISTING_DDL)
    listing.write.mode("overwrite").parquet(f"{out_root}/_listing/batch={batch_id}")
    metadata = summaries.select(
        F.concat("folder", F.lit("/session-metadata.json")).alias("path"),
        F.to_json(F.struct(*[c for c in summaries.columns if c != "folder"])).alias("json"),
    )
    metadata.groupBy("path").applyInArrow(_metadata_writer(out_root), "path string").write.format("noop").mode("overwrite").save()
    manifest = summaries.select(
        F.col("parent_folder").alias("id"),
        F.element_at("sources", 1).alias("origin"),
        F.col("folder").alias("path"),
        F.col("session_end").alias("created_at"),
        "collector",
    )
    manifest.write.mode("overwrite").parquet(f"{out_root}/_manifest/batch={batch_id}")
    sessions.unpersist()


def capture_sessions(spark: SparkSession, events: DataFrame, root: str, delay: str = DELAY) -> int:
    """Process all events available now and write the files of every session that ends.

    Everything is kept under ``root``: files in ``files``, the message store and the checkpoints. A
    later call goes on from there. Messages are stored before sessions close.
    Returns how many late rows the watermark dropped.
    """
    root = resolve(spark, root)
    store, out_root = f"{root}/messages", f"{root}/files"
    store_messages(events, store, f"{root}/checkpoint-messages", payload=True)
    query = (
        closed_sessions(events, delay)
        .writeStream.foreachBatch(lambda df, batch_id: write_session_batch(spark, df, batch_id, store, out_root))
        .option("checkpointLocation", f"{root}/checkpoint-sessions")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return dropped_rows(query)


def segment_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per written segment file (latest write of each batch)."""
    return spark.read.schema(LISTING_DDL + ", batch int").parquet(f"{root}/files/_listing").drop("batch")


def staging_entries(spark: SparkSession, root: str) -> DataFrame:
    """Staging manifest entries appended by the closed sessions."""
    return spark.read.schema(MANIFEST_DDL + ", batch int").parquet(f"{root}/files/_manifest").drop("batch")
