"""Live DIS traffic decoded into entity-state rows as it arrives.

Replayed deliveries are dropped within the watermark (copies share
``event_id`` and ``arrived_at``), each payload is one PDU, and the same Arrow
decoder as the batch track table reads the fields. The plan is stateless apart
from de-duplication, so every micro-batch is decoded independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.dis import dis_entity_states
from tracklake.operators.geo import to_geodetic
from tracklake.operators.proto import decode_proto_frames
from tracklake.operators.sessions import payload_frames

REPORT = ["event_id", "arrived_at", "seq", "collector"]


def position_reports(events: DataFrame) -> DataFrame:
    """Positions in the messages of all collectors, in degrees and metres; works row by row, also on a stream.

    ``unit`` is ``site:application:entity`` for DIS entity states and the knowledge id for
    protobuf unit updates. Other messages give no row, replayed ones one each.
    """
    messages = events.filter("kind = 'message' and payload is not null").select(*REPORT, "payload")
    on_dis = F.col("collector").contains("dis")
    states = dis_entity_states(payload_frames(messages.filter(on_dis & (F.octet_length("payload") >= 144))))
    states = states.withColumn("unit", F.concat_ws(":", "site", "application", "entity"))
    dis = to_geodetic(states, keep=[*REPORT, "unit", "force_id"])
    frames = messages.filter(~on_dis).select(
        *REPORT, F.substring(F.col("payload"), 5, 1 << 30).alias("frame"), F.lit(None).cast("string").alias("error")
    )
    updates = decode_proto_frames(frames).filter("parsed and has_update and has_position").select(
        *REPORT, F.col("knowledge_id").cast("string").alias("unit"), F.lit(None).cast("int").alias("force_id"),
        "latitude", "longitude", "altitude",
    )
    return dis.select(*updates.columns).unionByName(updates)


def operating_picture(reports: DataFrame) -> DataFrame:
    """Each unit's number of reports and latest position per minute and collector."""
    latest = F.max_by(F.struct("event_id", "force_id", "latitude", "longitude", "altitude"), F.struct("arrived_at", "seq", "event_id"))
    return (
        reports.dropDuplicates(["event_id"])
        .groupBy(F.date_trunc("minute", "arrived_at").alias("minute"), "collector", "unit")
        .agg(F.count(F.lit(1)).alias("reports"), latest.alias("_last"))
        .select("minute", "collector", "unit", "reports", "_last.*")
    )


ENTITY_STREAM_COLUMNS = [
    "event_id", "collector", "client_ip", "arrived_at", "site", "application", "entity", "force_id",
    "x", "y", "z", "dis_timestamp",
]


def entity_states_stream(events: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Streaming entity-state rows of DIS collectors' messages, once per ``event_id``."""
    msgs = events.filter(
        (F.col("kind") == "message") & F.col("collector").contains("dis") & (F.octet_length("payload") >= 144)
    ).select("event_id", "collector", "client_ip", "arrived_at", "payload")
    unique = msgs.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["event_id"])
    frames = payload_frames(unique).filter(F.octet_length("frame") >= F.col("length"))
    return dis_entity_states(frames).select(
        "event_id", "collector", "client_ip", "arrived_at", "site", "application", "entity", "force_id",
        "x", "y", "z", F.col("timestamp").alias("dis_timestamp"),
    )
