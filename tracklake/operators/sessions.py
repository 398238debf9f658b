"""Collector sessions, capture segments and collector/sender counters in batch.

Input is the collector event log ``(event_id, collector, client_ip, kind,
arrived_at, seq, payload, upload_ok, upload_ms)``. Replayed deliveries share an
``event_id`` and are dropped once, after projecting away the payload bytes
wherever they are not needed. Within a collector, event order is ``seq``.

Sessions follow connections, not message gaps: only ``connect`` and ``close``
events drive the session walk, so the per-collector window runs over a small
fraction of the log. Messages (the bulk) are then assigned to sessions by a
range join on ``seq`` made an equi-join by bucketing ``seq``; a busy collector
is spread over many buckets instead of landing in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.numeric import round_places

SESSION_GAP_SECONDS = 10
SEGMENT_SECONDS = 30
SEQ_BUCKET = 1 << 16
MAX_SEQ = 1 << 62


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (copies are identical)."""
    return events.dropDuplicates(["event_id"])


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def connection_walk(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Connect/close events with connection count, session number and flags.

    The count never goes below zero (a close at zero is ignored). With S the
    running sum of +1/-1, the clamped count is ``S - min(0, min S so far)``.
    A connect at zero starts a new session unless it arrives within
    ``gap_seconds`` of the close that brought the count to zero.
    """
    cc = dedupe_events(
        events.filter(F.col("kind").isin("connect", "close")).select(
            "event_id", "collector", "client_ip", "kind", "arrived_at", "seq"
        )
    )
    w = Window.partitionBy("collector").orderBy("seq", "event_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    step = F.when(F.col("kind") == "connect", 1).otherwise(-1)
    s1 = cc.withColumn("_s", F.sum(step).over(upto))
    s2 = s1.withColumn("count_after", F.col("_s") - F.least(F.lit(0), F.min("_s").over(upto)))
    s3 = s2.withColumn("count_before", F.coalesce(F.lag("count_after").over(w), F.lit(0)))
    zero_close = (F.col("kind") == "close") & (F.col("count_before") == 1)
    s4 = s3.withColumn("zero_close", zero_close).withColumn(
        "_last_zero_close", F.last(F.when(zero_close, F.col("arrived_at")), ignorenulls=True).over(before)
    )
    opening = (F.col("kind") == "connect") & (F.col("count_before") == 0)
    starts = opening & (
        F.col("_last_zero_close").isNull()
        | (_micros(F.col("arrived_at")) > _micros(F.col("_last_zero_close")) + gap_seconds * 1_000_000)
    )
    s5 = s4.withColumn("starts_session", starts)
    return s5.withColumn("session_no", F.sum(F.col("starts_session").cast("int")).over(upto)).drop("_s", "_last_zero_close")


def sessions_from_walk(walk: DataFrame) -> DataFrame:
    """One row per session of a connection walk."""
    in_session = walk.filter(F.col("session_no") > 0)
    counted = in_session.filter(~((F.col("kind") == "close") & (F.col("count_before") == 0)))
    last_event = F.max_by(F.struct("count_after", "arrived_at", "seq"), F.struct("seq", "event_id"))
    last_zero = F.max_by(F.struct("arrived_at", "seq"), F.when(F.col("zero_close"), F.struct("seq", "event_id")))
    agg = counted.groupBy("collector", "session_no").agg(
        F.min_by(F.struct("arrived_at", "seq"), F.when(F.col("starts_session"), F.struct("seq", "event_id"))).alias("_first"),
        last_event.alias("_last"),
        last_zero.alias("_zero"),
        F.count_if(F.col("kind") == "connect").alias("connections"),
        F.count_distinct(F.when(F.col("kind") == "connect", F.col("client_ip"))).alias("clients"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "connect", F.struct("seq", "event_id", "client_ip")))).alias("_sources"),
    )
    closed = F.col("_last.count_after") == 0
    return agg.select(
        "collector",
        "session_no",
        F.col("_first.arrived_at").alias("session_start"),
        F.when(closed, F.col("_zero.arrived_at")).alias("session_end"),
        F.col("_first.seq").alias("first_seq"),
        F.when(closed, F.col("_zero.seq")).alias("last_seq"),
        "connections",
        "clients",
        F.transform("_sources", lambda s: s["client_ip"]).alias("sources"),
    )


def collector_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per collector: from the first connect until nobody is connected for ``gap_seconds``."""
    return sessions_from_walk(connection_walk(events, gap_seconds)).select(
        "collector", "session_start", "session_end", "first_seq", "last_seq", "connections", "clients"
    )


def assign_to_sessions(rows: DataFrame, sessions: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Rows of a collector whose ``seq`` lies in a session's [first_seq, last_seq] (open: >= first_seq).

    Each session is expanded to the ``seq`` buckets it covers and joined on
    (collector, bucket); open sessions end at the collector's largest ``seq``.
    """
    top = rows.groupBy("collector").agg(F.max("seq").alias("_top"))
    spans = sessions.join(top, "collector", "left").select(
        F.col("collector").alias("_c"),
        "session_no",
        "session_start",
        F.col("first_seq").alias("_lo"),
        F.coalesce(F.col("last_seq"), F.greatest(F.col("_top"), F.col("first_seq"))).alias("_hi"),
    )
    spans = spans.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / bucket), F.floor(F.col("_hi") / bucket)))
    )
    keyed = rows.withColumn("_bucket", F.floor(F.col("seq") / bucket))
    joined = keyed.join(
        spans, (keyed.collector == spans._c) & (keyed._bucket == spans._bucket), "inner"
    ).filter((F.col("seq") >= F.col("_lo")) & (F.col("seq") <= F.col("_hi")))
    return joined.drop("_c", "_lo", "_hi", "_bucket")


def window_start(ts: Column, seconds: int = SEGMENT_SECONDS) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)


def messages_of(events: DataFrame) -> DataFrame:
    """De-duplicated ``message`` events with payload size (the bytes stay behind); a ``size`` column is used as it is."""
    size = F.col("size") if "size" in events.columns else F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")
    return dedupe_events(
        events.filter(F.col("kind") == "message").select("event_id", "collector", "arrived_at", "seq", size.alias("size"))
    )


def capture_segments(events: DataFrame, sessions: DataFrame, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Messages per session and epoch-aligned window, numbered from 1 within the session."""
    msgs = assign_to_sessions(messages_of(events), sessions)
    seg = msgs.groupBy("collector", "session_no", "session_start", window_start(F.col("arrived_at"), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("size").cast("long").alias("bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    number = Window.partitionBy("collector", "session_no").orderBy("window_start")
    return seg.withColumn("segment_no", F.row_number().over(number).cast("int"))


def stream_capture_segments(events: DataFrame) -> DataFrame:
    walk_sessions = sessions_from_walk(connection_walk(events))
    return capture_segments(events, walk_sessions).select(
        "collector", "session_start", "segment_no", "window_start", "messages", "bytes", "first_seq", "last_seq"
    )


def session_folders(collector: Column, session_start: Column, first_source: Column):
    """(parent_folder, child_folder) of a session, as the collector names them."""
    ip = F.regexp_replace(F.replace(first_source, F.lit("::ffff:"), F.lit("")), ":", "_")
    parent = F.concat(ip, F.lit("_"), F.date_format(session_start, "yyyy-MM-dd"))
    child = F.date_format(session_start, "HH-mm.ss")
    return parent, child


def segment_names(collector: Column, count: Column) -> Column:
    """``session-pdus_N.bin`` (DIS collectors) or ``session-proto_N.pb`` for N = 1..count."""
    dis = collector.contains("dis")
    names = F.transform(
        F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
        lambda n: F.when(dis, F.concat(F.lit("session-pdus_"), n.cast("string"), F.lit(".bin"))).otherwise(
            F.concat(F.lit("session-proto_"), n.cast("string"), F.lit(".pb"))
        ),
    )
    return F.when(count > 0, names).otherwise(F.array().cast("array<string>"))


def summarize_sessions(sessions: DataFrame, segments: DataFrame) -> DataFrame:
    """The collector's metadata record of every closed session."""
    per_session = segments.groupBy("collector", "session_no").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.count(F.lit(1)).alias("segments"),
    )
    closed = sessions.filter(F.col("session_end").isNotNull())
    s = closed.join(per_session, ["collector", "session_no"], "left")
    parent, child = session_folders(F.col("collector"), F.col("session_start"), F.element_at("sources", 1))
    zero = F.lit(0).cast("long")
    minutes = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 60_000_000.0
    return s.select(
        "collector",
        "session_start",
        "session_end",
        round_places(minutes, 2).alias("duration_minutes"),
        F.coalesce("messages", zero).alias("messages"),
        F.coalesce("bytes", zero).alias("bytes"),
        F.col("connections").cast("long").alias("connections"),
        "sources",
        parent.alias("parent_folder"),
        child.alias("child_folder"),
        segment_names(F.col("collector"), F.coalesce("segments", zero)).alias("segment_names"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    walk_sessions = sessions_from_walk(connection_walk(events))
    return summarize_sessions(walk_sessions, capture_segments(events, walk_sessions))


def reconnect_times(events: DataFrame) -> DataFrame:
    """Seconds from a client's pending disconnect to its next connect, per collector."""
    cc = dedupe_events(
        events.filter(F.col("kind").isin("connect", "close")).select(
            "event_id", "collector", "client_ip", "kind", "arrived_at", "seq"
        )
    )
    w = Window.partitionBy("collector", "client_ip").orderBy("seq", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    last_close = F.last(F.when(F.col("kind") == "close", F.struct("seq", "arrived_at")), ignorenulls=True).over(w)
    last_connect = F.last(F.when(F.col("kind") == "connect", F.col("seq")), ignorenulls=True).over(w)
    marked = cc.withColumn("_close", last_close).withColumn("_conn", last_connect)
    pending = (F.col("kind") == "connect") & F.col("_close").isNotNull() & (
        F.col("_conn").isNull() | (F.col("_conn") < F.col("_close.seq"))
    )
    return marked.filter(pending).select(
        "collector",
        "client_ip",
        F.col("event_id").alias("connect_event_id"),
        ((F.unix_millis("arrived_at") - F.unix_millis(F.col("_close.arrived_at"))) / 1000.0).alias("seconds"),
    )


def collector_counters(events: DataFrame, with_time: bool = False) -> DataFrame:
    """Disconnects so far per session (per close) and upload time and running success rate (per upload).

    ``with_time`` adds the triggering event's ``arrived_at``.
    """
    walk = connection_walk(events)
    sess = sessions_from_walk(walk).select(
        "collector", F.col("session_no").alias("_sn"), F.col("first_seq").alias("_lo"),
        F.coalesce("last_seq", F.lit(MAX_SEQ)).alias("_hi"),
    )
    closes = walk.filter(F.col("kind") == "close").select("event_id", "collector", "kind", "seq", "session_no", "arrived_at")
    inside = closes.join(sess, (closes.collector == sess.collector) & (closes.session_no == sess._sn), "left").select(
        closes.event_id, closes.collector, closes.kind, closes.seq, closes.session_no, closes.arrived_at,
        ((closes.seq >= sess._lo) & (closes.seq <= sess._hi)).alias("_inside"),
    )
    group = Window.partitionBy("collector", "session_no", F.coalesce("_inside", F.lit(False))).orderBy("seq", "event_id")
    close_rows = inside.select(
        "event_id", "collector", "kind", "arrived_at",
        F.count(F.lit(1)).over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("disconnect_count"),
        F.lit(None).cast("double").alias("upload_seconds"),
        F.lit(None).cast("double").alias("success_rate"),
    )
    uploads = dedupe_events(
        events.filter(F.col("kind") == "upload").select("event_id", "collector", "kind", "seq", "arrived_at", "upload_ok", "upload_ms")
    )
    running = Window.partitionBy("collector").orderBy("seq", "event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ok = F.sum(F.coalesce(F.col("upload_ok"), F.lit(False)).cast("int")).over(running)
    total = F.count(F.lit(1)).over(running)
    upload_rows = uploads.select(
        "event_id", "collector", "kind", "arrived_at",
        F.lit(None).cast("long").alias("disconnect_count"),
        (F.col("upload_ms") / 1000.0).alias("upload_seconds"),
        round_places(100.0 * ok / total, 2).alias("success_rate"),
    )
    out = close_rows.unionByName(upload_rows)
    return out if with_time else out.drop("arrived_at")


def collector_metric_rows(events: DataFrame) -> DataFrame:
    """Collector metric log rows: reconnect times, disconnect counts, upload times and success rates."""
    arrivals = dedupe_events(events.filter(F.col("kind") == "connect").select("event_id", "arrived_at"))
    reconnect = reconnect_times(events).join(
        arrivals.withColumnRenamed("event_id", "connect_event_id"), "connect_event_id"
    ).select(
        "collector", F.lit("reestablishment_time").alias("metric"), F.col("arrived_at").alias("logged_at"),
        "client_ip", F.col("seconds").alias("value"),
    )
    counters = collector_counters(events, with_time=True)
    none_ip = F.lit(None).cast("string").alias("client_ip")
    closes = counters.filter(F.col("kind") == "close").select(
        "collector", F.lit("disconnect_count").alias("metric"), F.col("arrived_at").alias("logged_at"), none_ip,
        F.col("disconnect_count").cast("double").alias("value"),
    )
    uploads = counters.filter(F.col("kind") == "upload")
    times = uploads.select(
        "collector", F.lit("upload_time").alias("metric"), F.col("arrived_at").alias("logged_at"), none_ip,
        F.col("upload_seconds").alias("value"),
    )
    rates = uploads.select(
        "collector", F.lit("success_rate").alias("metric"), F.col("arrived_at").alias("logged_at"), none_ip,
        F.col("success_rate").alias("value"),
    )
    return reconnect.unionByName(closes).unionByName(times).unionByName(rates)


def sender_rate(sent: DataFrame) -> DataFrame:
    """Cumulative packets per second since the sender started, for every logged packet."""
    elapsed = (F.unix_micros("sent_at") - F.unix_micros("run_started_at")) / 1_000_000.0
    return sent.select(
        "msg_id",
        "run_id",
        "packet_count",
        F.when(elapsed > 0, round_places(F.col("packet_count") / elapsed, 2)).alias("msg_rate"),
        "encoding_ms",
        "size_bytes",
    )


def late_event_audit(events: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Lateness of events against the largest earlier ``arrived_at`` of their collector.

    The running maximum is a two-level scan: ``seq`` is cut into chunks, each
    chunk computes its local running maximum, and a prefix maximum over the
    per-chunk maxima (one row per chunk) supplies what came before. No window
    ever holds a whole collector.
    """
    ev = dedupe_events(events.select("event_id", "collector", "arrived_at", "seq")).withColumn(
        "_chunk", F.floor(F.col("seq") / SEQ_BUCKET)
    ).withColumn("_t", F.unix_micros("arrived_at"))
    local = Window.partitionBy("collector", "_chunk").orderBy("seq", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    with_local = ev.withColumn("_local_max", F.max("_t").over(local))
    chunks = ev.groupBy("collector", "_chunk").agg(F.max("_t").alias("_chunk_max"))
    prior = Window.partitionBy("collector").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefix = chunks.select("collector", "_chunk", F.max("_chunk_max").over(prior).alias("_before_chunk"))
    joined = with_local.join(chunk_prefix, ["collector", "_chunk"])
    prev_max = F.greatest(F.col("_local_max"), F.col("_before_chunk"))
    late_us = prev_max - F.col("_t")
    scored = joined.select("collector", F.when(late_us > 0, late_us / 1_000_000.0).alias("_late"))
    return scored.groupBy("collector").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("_late").alias("late_events"),
        F.coalesce(F.max("_late"), F.lit(0.0)).alias("max_lateness_seconds"),
        F.count_if(F.col("_late") > delay_seconds).alias("beyond_delay"),
    )


def client_traffic_profile(events: DataFrame) -> DataFrame:
    """Messages, bytes, connects and collectors per sender address and UTC day."""
    ev = dedupe_events(
        events.filter(F.col("client_ip").isNotNull()).select(
            "event_id", "client_ip", "collector", "kind", "arrived_at",
            F.coalesce(F.octet_length("payload"), F.lit(0)).alias("size"),
        )
    )
    msg = F.col("kind") == "message"
    return ev.groupBy("client_ip", F.to_date("arrived_at").alias("day")).agg(
        F.count_if(msg).alias("messages"),
        F.coalesce(F.sum(F.when(msg, F.col("size"))), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(F.col("kind") == "connect").alias("connects"),
        F.count_distinct("collector").alias("collectors"),
    )


# ---------------------------------------------------------------- payload fields


def payload_u16(payload: Column, offset: int) -> Column:
    """Big-endian unsigned 16-bit field at byte ``offset`` of a binary column."""
    return F.conv(F.hex(F.substring(payload, offset + 1, 2)), 16, 10).cast("long")


def payload_u32(payload: Column, offset: int) -> Column:
    """Big-endian unsigned 32-bit field at byte ``offset`` of a binary column."""
    return F.conv(F.hex(F.substring(payload, offset + 1, 4)), 16, 10).cast("long")


def payload_u8(payload: Column, offset: int) -> Column:
    return F.conv(F.hex(F.substring(payload, offset + 1, 1)), 16, 10).cast("int")


def dis_event_times(events: DataFrame) -> DataFrame:
    """Event time of each DIS message from its header timestamp and arrival hour, and the delay.

    The header's u32 timestamp counts the hour in 2^31 - 1 steps; the hour
    itself comes from ``arrived_at``.
    """
    from tracklake.operators.geo import dis_time_of_hour_ms

    msgs = dedupe_events(
        events.filter(
            (F.col("kind") == "message") & F.col("collector").contains("dis") & (F.octet_length("payload") >= 12)
        ).select("event_id", "arrived_at", payload_u32(F.col("payload"), 4).alias("dis_timestamp"))
    )
    hour_us = F.unix_micros(F.date_trunc("hour", F.col("arrived_at")))
    event_us = hour_us + dis_time_of_hour_ms(F.col("dis_timestamp")) * 1000
    return msgs.select(
        "event_id",
        "dis_timestamp",
        F.timestamp_micros(event_us).alias("event_time"),
        F.floor((F.unix_micros("arrived_at") - event_us) / 1000).cast("long").alias("delay_ms"),
    )


def payload_frames(events: DataFrame) -> DataFrame:
    """DIS message payloads as frames (one PDU each) with their header fields."""
    return events.select(
        "*",
        payload_u8(F.col("payload"), 0).alias("version"),
        payload_u8(F.col("payload"), 1).alias("dis_exercise"),
        payload_u8(F.col("payload"), 2).alias("pdu_type"),
        payload_u8(F.col("payload"), 3).alias("family"),
        payload_u32(F.col("payload"), 4).alias("timestamp"),
        payload_u16(F.col("payload"), 8).cast("int").alias("length"),
        F.col("payload").alias("frame"),
        F.lit(None).cast("string").alias("error"),
    ).drop("payload")


def received_entity_states(events: DataFrame, whole_frames: bool = True) -> DataFrame:
    """Entity-state PDUs received by DIS collectors (type 1, declared length >= 144).

    With ``whole_frames`` a payload must also hold all its declared bytes;
    otherwise 144 bytes (the fixed part) are enough.
    """
    from tracklake.operators.dis import dis_entity_states

    msgs = dedupe_events(
        events.filter(
            (F.col("kind") == "message") & F.col("collector").contains("dis") & (F.octet_length("payload") >= 144)
        ).select("event_id", "collector", "client_ip", "arrived_at", "payload")
    )
    frames = payload_frames(msgs)
    if whole_frames:
        frames = frames.filter(F.octet_length("frame") >= F.col("length"))
    return dis_entity_states(frames)


DELIVERY_KEYS = {"dis": ["entity", "dis_timestamp", "x", "y", "z"], "proto": ["context", "client_id"]}


def received_messages(events: DataFrame) -> dict[str, DataFrame]:
    """Per protocol, each message that the collectors received, decoded to its delivery key."""
    from tracklake.operators.proto import decode_proto_frames

    states = received_entity_states(events, whole_frames=False).withColumnRenamed("timestamp", "dis_timestamp")
    messages = dedupe_events(
        events.filter((F.col("kind") == "message") & ~F.col("collector").contains("dis") & F.col("payload").isNotNull()).select(
            "event_id", "arrived_at", F.substring(F.col("payload"), 5, 1 << 30).alias("frame")
        )
    ).withColumn("error", F.lit(None).cast("string"))
    decoded = decode_proto_frames(messages).filter("parsed").withColumn("context", F.col("context").cast("long"))
    found = {"dis": states, "proto": decoded}
    return {protocol: found[protocol].select("event_id", "arrived_at", *key) for protocol, key in DELIVERY_KEYS.items()}


def _has_key(protocol: str):
    """Whether a sent message has all fields of its delivery key."""
    return reduce(and_, [F.col(k).isNotNull() for k in DELIVERY_KEYS[protocol]])


def delivery_reconciliation(sent: DataFrame, events: DataFrame) -> DataFrame:
    """Sent, received, lost and surplus messages per sender run.

    Sent rows are keyed by (entity, DIS timestamp, x, y, z) or (context,
    client id); received payloads are decoded to the same keys. Events are counted
    per key before they meet the runs' distinct keys, so runs that share keys don't
    multiply events.
    """
    received = received_messages(events)

    def side(protocol: str) -> DataFrame:
        key, messages = DELIVERY_KEYS[protocol], received[protocol]
        rows = sent.filter(F.col("protocol") == protocol)
        has_key = _has_key(protocol)
        counts = rows.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("sent"), F.count_if(~has_key).alias("unkeyed")
        )
        keys = rows.filter(has_key).select("run_id", *[F.col(k).cast(messages.schema[k].dataType).alias(k) for k in key]).distinct()
        hits = messages.groupBy(*key).agg(F.count(F.lit(1)).alias("_hits"))
        per_run = keys.join(hits, key, "left").groupBy("run_id").agg(
            F.sum("_hits").alias("received"), F.count(F.lit(1)).alias("_keys"), F.count_if(F.col("_hits").isNull()).alias("lost")
        )
        out = counts.join(per_run, "run_id", "left")
        zero = F.lit(0).cast("long")
        keys_n = F.coalesce("_keys", zero)
        lost_n = F.coalesce("lost", zero)
        received_n = F.coalesce("received", zero)
        return out.select(
            "run_id",
            F.lit(protocol).alias("protocol"),
            "sent",
            "unkeyed",
            received_n.alias("received"),
            lost_n.alias("lost"),
            (received_n - (keys_n - lost_n)).alias("surplus"),
        )

    return side("dis").unionByName(side("proto"))


DELIVERY_SLACK = 5 * 60 * 1_000_000  # microseconds


def message_latencies(sent: DataFrame, events: DataFrame) -> DataFrame:
    """(protocol, run_id, sent_at, latency) of every sent message; the latency is in microseconds, NULL if it wasn't delivered.

    A sent message is matched to the nearest received one with its key, at most five minutes away.
    Both sides are laid on one time line per key, cut into five-minute slots so that a busy key
    spreads over many tasks; received messages are copied to the slots beside their own.
    """
    received = received_messages(events)

    def latencies(protocol: str) -> DataFrame:
        key = DELIVERY_KEYS[protocol]
        messages = received[protocol]
        types = {k: messages.schema[k].dataType for k in key}
        offered = sent.filter(F.col("protocol") == protocol)
        unkeyed = offered.filter(~_has_key(protocol)).select("run_id", "sent_at", F.lit(None).cast("long").alias("latency"))
        at = F.unix_micros("sent_at")
        rows = offered.filter(_has_key(protocol)).select(
            *[F.col(k).cast(types[k]).alias(k) for k in key], F.floor(at / DELIVERY_SLACK).alias("slot"), at.alias("at"),
            F.lit(None).cast("long").alias("arrival"), "run_id", "sent_at",
        )
        at = F.unix_micros("arrived_at")
        slot = F.floor(at / DELIVERY_SLACK)
        arrivals = messages.select(*key, F.explode(F.sequence(slot - 1, slot + 1)).alias("slot"), at.alias("at")).distinct()
        line = rows.unionByName(arrivals.withColumn("arrival", F.col("at")), allowMissingColumns=True)
        by_key = Window.partitionBy(*key, "slot")
        before = F.last("arrival", ignorenulls=True).over(by_key.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
        after = F.last("arrival", ignorenulls=True).over(by_key.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow))
        near = line.select("run_id", "sent_at", "at", before.alias("_before"), after.alias("_after")).filter("run_id is not null")
        early, late = F.col("_before") - F.col("at"), F.col("_after") - F.col("at")
        latency = F.when(early.isNull() | (late <= -early), late).otherwise(early)
        keyed = near.select("run_id", "sent_at", F.when(F.abs(latency) <= DELIVERY_SLACK, latency).alias("latency"))
        return keyed.unionByName(unkeyed).withColumn("protocol", F.lit(protocol))

    return latencies("dis").unionByName(latencies("proto"))


def delivery_latency(sent: DataFrame, events: DataFrame) -> DataFrame:
    """Per sender run and minute: messages offered and delivered, and how long delivery took."""
    ms = F.col("latency") / 1000.0
    return message_latencies(sent, events).groupBy("run_id", F.date_trunc("minute", "sent_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("sent"),
        F.count("latency").alias("delivered"),
        (F.sum("latency") / F.count("latency") / 1000.0).alias("mean_ms"),
        F.expr("percentile_disc(0.95) within group (order by latency)").alias("_p95"),
        F.max(ms).alias("max_ms"),
    ).select("run_id", "minute", "sent", "delivered", "mean_ms", (F.col("_p95") / 1000.0).alias("p95_ms"), "max_ms")


def load_test_runs(sent: DataFrame, events: DataFrame) -> DataFrame:
    """Every load-test run: when it ran, what it offered, what arrived and how fast, per run and protocol."""
    unkeyed = (F.col("protocol") == "dis") & ~_has_key("dis") | (F.col("protocol") == "proto") & ~_has_key("proto")
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000
    runs = sent.groupBy("run_id", "protocol").agg(
        F.min("run_started_at").alias("started_at"), F.max("sent_at").alias("ended_at"), F.count("*").alias("sent"),
        F.sum("size_bytes").cast("long").alias("bytes"), F.count_if(unkeyed).alias("unkeyed"),
    ).withColumn("rate", F.when(seconds > 0, F.col("sent") / seconds))
    arrived = message_latencies(sent, events).groupBy("run_id", "protocol").agg(
        F.count("latency").alias("delivered"), F.expr("percentile_disc(0.95) within group (order by latency)").alias("_p95")
    )
    delivered = F.coalesce("delivered", F.lit(0))
    return runs.join(arrived, ["run_id", "protocol"], "left").select(
        "run_id", "protocol", "started_at", "ended_at", "sent", "rate", "bytes", "unkeyed", delivered.alias("delivered"),
        (F.col("sent") - F.col("unkeyed") - delivered).alias("lost"), (F.col("_p95") / 1000.0).alias("p95_ms"),
    )
