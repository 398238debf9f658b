"""Sent and received messages by direct counting, with runs that were repeated with the same keys."""

from __future__ import annotations

import os
import struct
from collections import Counter

from pyspark.sql import functions as F

from tracklake.operators.sessions import delivery_reconciliation


def test_dis_runs_match_direct_counting(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    sent, events = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("sent_messages", "collector_events"))
    sent = sent.union(sent.withColumn("run_id", F.concat("run_id", F.lit("-again"))))
    payloads = {}
    for r in events.filter("kind = 'message' and collector like '%dis%'").select("event_id", "payload").collect():
        payloads[r["event_id"]] = bytes(r["payload"] or b"")
    hits = Counter(
        (struct.unpack(">H", p[16:18])[0], struct.unpack(">I", p[4:8])[0], *struct.unpack(">3d", p[48:72]))
        for p in payloads.values()
        if len(p) >= 144 and p[2] == 1
    )
    runs: dict[str, list] = {}
    for r in sent.filter("protocol = 'dis'").collect():
        runs.setdefault(r["run_id"], []).append((r["entity"], r["dis_timestamp"], r["x"], r["y"], r["z"]))
    want = set()
    for run, keys in runs.items():
        own = {k for k in keys if None not in k}
        received, lost = sum(hits[k] for k in own), sum(not hits[k] for k in own)
        want.add((run, "dis", len(keys), sum(None in k for k in keys), received, lost, received - (len(own) - lost)))
    got = delivery_reconciliation(sent, events).filter("protocol = 'dis'")
    assert set(map(tuple, got.collect())) == want and any(w[4] for w in want)
