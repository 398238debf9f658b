"""The catalog replay against applying the requests one at a time, in order."""

from __future__ import annotations

import os

import pytest

from tracklake import jobs
from tracklake.operators.catalog import VALID_ORIGINS, VALID_SIMULATION_TYPES

FIELDS = ["name", "description", "simulation_type", "origin", "start_date", "end_date", "trained_force", "wiki_url"]


class Catalog:
    """The catalog's state, changed by one request at a time."""

    def __init__(self, meta, manifest, captures, papers):
        self.meta = {
            m.exercise_id: {f: m[f] for f in FIELDS}
            | {"documents": [d.path for d in m.documents or []], "links": [(s.original_path, s.path) for s in m.simulations or []]}
            for m in meta
        }
        entries = sorted(manifest, key=lambda e: (e.position, e.entry_id))
        self.lists = {}
        for e in entries:
            self.lists.setdefault((e.manifest, e.state), []).append((e.id, e.path, e.created_at, None))
        self.files = {p: (p, n, None) for p, n in captures} | {p: (p, n, None) for p, n in papers}
        self.captures = {p for p, _ in captures} - {p for p, _ in papers}

    def apply(self, r):
        return getattr(self, r.action)(r)

    def _invalid(self, r):
        return (r.origin and r.origin not in VALID_ORIGINS) or (r.simulation_type and r.simulation_type not in VALID_SIMULATION_TYPES)

    def create(self, r):
        short = (r.description or "")[:6]
        if self._invalid(r) or (short and not (short.isascii() and short.isalnum())):
            return 400
        parts = [v if v is not None else "undefined" for v in (r.origin, r.simulation_type)]
        new = "-".join([*parts, short, r.received_at.strftime("%Y-%m-%d")])
        self.meta[new] = {f: r[f] for f in FIELDS} | {"documents": [], "links": []}
        created = self.lists.setdefault(("exercises", "created"), [])
        created[:] = [e for e in created if e[0] != new] + [(new, "exercises/" + new, r.received_at, r.request_id)]
        return 201

    def update(self, r):
        if self._invalid(r):
            return 400
        if r.exercise_id not in self.meta:
            return 404
        self.meta[r.exercise_id].update({f: r[f] for f in FIELDS if r[f]})
        return 200

    def lookup(self, r):
        return 200 if r.exercise_id in self.meta else 404

    def delete(self, r):
        self.meta.pop(r.exercise_id, None)
        for (manifest, _), entries in self.lists.items():
            if manifest == "exercises":
                entries[:] = [e for e in entries if e[0] != r.exercise_id]
        self.files = {p: f for p, f in self.files.items() if not p.startswith(f"exercises/{r.exercise_id}/")}
        return 200

    def attach_document(self, r):
        if not r.document or not r.document.name:
            return 400
        if r.exercise_id not in self.meta:
            return 404
        path = f"exercises/{r.exercise_id}/documents/{r.document.name}"
        self.meta[r.exercise_id]["documents"].append(path)
        self.files[path] = (None, r.document.size, r.request_id)
        return 200

    def link_simulations(self, r):
        if not r.paths:
            return 400
        if r.exercise_id not in self.meta:
            return 404
        links, moved_any = self.meta[r.exercise_id]["links"], False
        folders = [p if p.startswith("staging") else "staging/" + p for p in r.paths]
        for path, folder in zip(r.paths, folders):
            if {path, "staging/" + path} & {original for original, _ in links}:
                continue
            moving = [p for p in self.captures if p.startswith(folder + "/")]
            if moving:
                target = f"exercises/{r.exercise_id}/simulations/{path.split('/')[-1]}"
                for p in moving:
                    self.captures.discard(p)
                    original, length, _ = self.files.pop(p)
                    self.files[target + p[len(folder):]] = (original, length, r.request_id)
                links.append((folder, target))
                moved_any = True
        if moved_any:
            staging = self.lists[("staging", None)]
            staging[:] = [e for e in staging if not any(e[1] == f or (e[1] or "").startswith(f + "/") for f in folders)]
        return 200 if moved_any else 400


def replay(spark, base):
    def rows(name, *columns):
        table = spark.read.parquet(os.path.join(base, name + ".parquet"))
        return (table.select(*columns) if columns else table).collect()

    state = Catalog(
        rows("exercise_meta"), rows("manifest_entries"), [tuple(r) for r in rows("capture_files", "path", "length")],
        [tuple(r) for r in rows("document_files", "path", "length")],
    )
    requests = {r.request_id: r for r in rows("exercise_requests")}.values()
    statuses = {r.request_id: state.apply(r) for r in sorted(requests, key=lambda r: (r.received_at, r.request_id))}
    return state, statuses


@pytest.fixture(scope="module")
def nested_tables(spark, tmp_path_factory):
    """Made-up requests: folders inside one another, and exercises deleted and created again."""
    import datetime as dt

    base = str(tmp_path_factory.mktemp("catalog"))
    document = "struct<name:string,size:bigint,mimetype:string>"
    fields = ", ".join(f"{f} string" for f in FIELDS)
    meta = (
        f"exercise_id string, {fields}, "
        "documents array<struct<id:string,name:string,description:string,path:string,size:bigint,mimetype:string,uploaded_at:timestamp>>, "
        "simulations array<struct<id:string,name:string,path:string,original_path:string,moved_at:timestamp>>, "
        "created_at timestamp, updated_at timestamp"
    )
    day = dt.datetime(2026, 1, 1)
    blank = [None] * len(FIELDS)
    old_link = ("s", "s", "exercises/A/simulations/s", "staging/s", day)
    tables = {
        "exercise_meta": ([("A", *blank, [], [old_link], day, day), ("AB", *blank, None, None, day, day)], meta),
        "manifest_entries": (
            [(1, "exercises", "created", 1, "A", "exercises/A", day), (2, "exercises", "processed", 1, "A", "exercises/A", day),
             (3, "exercises", "created", 1, "AB", "exercises/AB", day), (4, "staging", None, 1, "x", "staging/p/x", day),
             (5, "staging", None, 2, "px", "staging/px", day), (6, "staging", None, 3, "s", "staging/s", day)],
            "entry_id bigint, manifest string, state string, position bigint, id string, path string, created_at timestamp",
        ),
        "capture_files": (
            [(p, len(p)) for p in ("staging/p/x/1.bin", "staging/p/x/2.bin", "staging/p/y/1.bin", "staging/px/1.bin", "staging/s/1.bin",
                                   "exercises/A/simulations/s/0.bin", "exercises/AB/simulations/q/1.bin")],
            "path string, length bigint",
        ),
        "document_files": ([("exercises/A/documents/a.pdf", 9)], "path string, length bigint"),
    }
    new_id = "CA-SUL-viva-abc123-2026-02-01"
    steps = [
        ("link_simulations", "A", None, ["p/x", "s", "p/x"]), ("link_simulations", "AB", None, ["staging/p", "p/x"]),
        ("attach_document", "A", ("a.pdf", 5, None), None), ("delete", "A", None, None), ("attach_document", "A", ("b.pdf", 6, None), None),
        ("create", None, None, None), ("attach_document", new_id, ("c.pdf", 7, None), None), ("delete", new_id, None, None),
        ("lookup", new_id, None, None), ("create", None, None, None), ("attach_document", new_id, ("d.pdf", 8, None), None),
        ("link_simulations", new_id, None, ["s", "nowhere"]), ("link_simulations", new_id, None, []), ("update", "A", None, None),
        ("update", new_id, None, None),
    ]
    requests = []
    for i, (action, target, doc, paths) in enumerate(steps):
        values = dict.fromkeys(FIELDS)
        if action in ("create", "update"):
            values |= {"origin": "CA-SUL", "simulation_type": "viva", "description": "abc123 more", "name": f"n{i}"}
        requests.append((i, dt.datetime(2026, 2, 1, i), action, target, *[values[f] for f in FIELDS], doc, paths))
    schema = f"request_id bigint, received_at timestamp, action string, exercise_id string, {fields}, document {document}, paths array<string>"
    tables["exercise_requests"] = (requests + requests[:4], schema)
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(os.path.join(base, name + ".parquet"))
    return base


@pytest.fixture(params=["sf0.01", "odd", "nested"])
def base(request, nested_tables):
    if request.param == "nested":
        return nested_tables
    return os.path.join(request.getfixturevalue("data_root"), request.param)


def test_replay(spark, base, tmp_path):
    state, statuses = replay(spark, base)
    root = str(tmp_path / "catalog")
    outcomes = jobs.exercise_catalog_apply(spark, base, root)
    assert {r.request_id: r.status for r in outcomes.collect()} == statuses

    meta = {r.exercise_id: r for r in spark.read.parquet(root + "/exercise_meta").collect()}
    assert set(meta) == set(state.meta)
    for key, expected in state.meta.items():
        got = meta[key]
        assert {f: got[f] for f in FIELDS} == {f: expected[f] for f in FIELDS}
        assert [d.path for d in got.documents or []] == expected["documents"]
        assert [(s.original_path, s.path) for s in got.simulations or []] == expected["links"]

    lists = {}
    for r in jobs.catalog_manifests_after_requests(spark, base).orderBy("rank").collect():
        entries = lists.setdefault((r.manifest, r.state), [])
        entries.append((r.id, r.path, r.created_at, r.request_id))
        assert r.rank == len(entries)
    assert lists == {k: v for k, v in state.lists.items() if v}

    files = {r.path: (r.original_path, r.length, r.request_id) for r in jobs.stored_files_after_requests(spark, base).collect()}
    assert files == state.files
