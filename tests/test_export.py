"""Exported captures: DIS byte for byte, protobuf by decoding what was written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.dis_bytes import entity_state
from tracklake import jobs
from tracklake.operators import proto


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dis_export_is_exact(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    expected = {}
    frames = jobs.dis_frames(spark, base).filter("error is null and pdu_type = 1 and length >= 144").select("path", "offset", "frame")
    for r in sorted(frames.collect(), key=lambda r: (r.path, r.offset)):
        expected.setdefault("export/" + r.path, []).append(bytes(r.frame))
    got = {r.path: r for r in jobs.export_captures(spark, base, export_root=str(tmp_path)).collect()}
    assert got.keys() == expected.keys()
    for path, parts in expected.items():
        payload = (tmp_path / path).read_bytes()
        assert payload == b"".join(parts) and (got[path].frames, got[path].bytes) == (len(parts), len(payload))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_protobuf_export_decodes_to_the_same(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    fields = ["context", "client_id", "knowledge_id", "knowledge_group_id", "latitude", "longitude", "altitude", "timestamp"]

    def decoded(files):
        rows = proto.decode_proto_frames(proto.proto_frames(files)).filter("parsed and has_update").collect()
        out = {}
        for r in sorted(rows, key=lambda r: (r.path, r.offset)):
            out.setdefault(r.path, []).append(repr([r[f] for f in fields]))
        return out

    source = decoded(jobs.proto_files(spark, base))
    listing = {r.path: r for r in jobs.export_protobuf_captures(spark, base, export_root=str(tmp_path)).collect()}
    assert {p: r.frames for p, r in listing.items()} == {"export/" + p: len(rows) for p, rows in source.items()}
    contents = [(p, bytearray((tmp_path / p).read_bytes())) for p in listing]
    assert all(listing[p].bytes == len(c) for p, c in contents)
    written = spark.createDataFrame(contents, "path string, content binary")
    assert proto.proto_frames(written).filter(F.col("error").isNotNull()).isEmpty()
    assert decoded(written) == {"export/" + p: rows for p, rows in source.items()}
