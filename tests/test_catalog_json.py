"""Reading manifest and metadata JSON documents (made up for the test)."""

from __future__ import annotations

import json
import os
import tempfile

from tracklake.sources.catalog_json import read_exercise_manifest, read_exercise_metadata


def test_manifest_shapes(spark):
    root = tempfile.mkdtemp(prefix="manifest-")
    doc = {"created": [{"id": "B", "data": {"origin": "CA-SUL", "createdAt": "2026-10-01T10:00:00.000Z"}}, {"id": "A", "data": {}}],
           "processed": [{"id": "C", "data": {"processedAt": "2026-10-02T00:00:00Z"}}]}
    with open(os.path.join(root, "manifest.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    rows = [(r.state, r.position, r.id) for r in read_exercise_manifest(spark, os.path.join(root, "manifest.json")).collect()]
    assert sorted(rows) == [("created", 0, "B"), ("created", 1, "A"), ("processed", 0, "C")]
    with open(os.path.join(root, "bare.json"), "w") as fh:
        json.dump([{"id": "X", "data": {}}], fh)
    assert [(r.state, r.id) for r in read_exercise_manifest(spark, os.path.join(root, "bare.json")).collect()] == [("created", "X")]
    assert read_exercise_manifest(spark, os.path.join(root, "missing.json")).count() == 0


def test_metadata_keeps_corrupt_documents(spark):
    root = tempfile.mkdtemp(prefix="meta-")
    for name, body in (("E1", json.dumps({"id": "E1", "name": "Exercício", "documents": [{"name": "a.pdf", "size": 3}], "simulations": []})),
                       ("E2", "{not json")):
        os.makedirs(os.path.join(root, name))
        with open(os.path.join(root, name, "exercise-metadata.json"), "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = {r.id: r for r in read_exercise_metadata(spark, root).collect()}
    assert rows["E1"].name == "Exercício" and rows["E1"].documents[0].size == 3
    assert any(r._corrupt_record is not None for r in rows.values())
