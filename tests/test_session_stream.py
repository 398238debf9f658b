"""The live session and capture streams give the same sessions and segments as the batch plans."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pandas as pd
import pytest

from tracklake import jobs
from tracklake.operators.sessions import session_summary


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_busy_collectors(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = rows(jobs.stream_session_summaries(spark, base))
    assert got == rows(jobs.session_summary(spark, base)) and len(got) > 20


def test_capture_files(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    root = tempfile.mkdtemp(prefix="capture-stream-")
    listing = jobs.collector_stream_capture(spark, base, f"file:{root}")
    key = ["collector", "session_start", "segment_no", "messages", "bytes"]
    closed = jobs.session_summary(spark, base).select("collector", "session_start")
    want = jobs.stream_capture_segments(spark, base).join(closed, ["collector", "session_start"], "left_semi")
    assert rows(listing.select(*key)) == rows(want.select(*key))
    for r in listing.collect():
        assert os.path.getsize(f"{root}/files/{r['path']}") == r["bytes"]
