"""The filter audit against its reference SQL and a walk through every order; documents are made up for the tests."""

from __future__ import annotations

import os
from itertools import permutations

import pytest

from tests.compare import assert_same, duck
from tracklake.llm import filter_audit, queries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_same(queries.filter_interactions(spark, tables), *duck(tables, queries.FILTER_INTERACTIONS_SQL))


def test_failed_filters(spark):
    long = " ".join(f"w{k}" for k in range(100))
    rows = [
        (1, long, "en"), (2, long, None), (2, long, None), (None, long, "en"), (3, None, "en"), (4, "", "en"), (5, long + " # Aa", "en"),
        (6, "Aa " * 100, ""), (7, f"{long} {long}", "en"), (8, long.upper(), "en"),
    ]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, lang string, fails int")
    got = sorted((tuple(r) for r in filter_audit.failed_filters(spark, docs).collect()), key=str)
    a, b, c, d, e = (1 << k for k in range(5))
    want = [(1, "en", 0), (2, "", e), (2, "", e), (None, "en", 0), (3, "en", a), (4, "en", a + e), (5, "en", d), (6, "", b + c), (7, "en", b), (8, "en", c)]
    assert got == sorted(want, key=str)
    labels = spark.createDataFrame([(5, 1, 0), (5, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(spark, docs, labels).filter("part = 'en'").collect()
    assert len(rows) == 600 and sum(r["good_lost"] for r in rows) == sum(r["toxic_lost"] for r in rows) == 120
    assert filter_audit.audit(spark, docs.limit(0), labels).count() == 0


def test_every_order_of_three_filters(spark):
    sets = [(fails, (fails * 7) % 5 + 1) for fails in range(8)]
    failed = spark.createDataFrame([("p", f, n % 2, 0) for f, many in sets for n in range(many)], "part string, fails int, good int, toxic int")
    got = {(r["filter_order"], r["step"]): r for r in filter_audit.interactions(spark, failed, "XYZ").collect()}
    total = dict.fromkeys("XYZ", 0)
    for order in permutations("XYZ"):
        left = dict(sets)
        for step, name in enumerate(order, 1):
            bit = 1 << "XYZ".index(name)
            out = {f: n for f, n in left.items() if f & bit}
            left = {f: n for f, n in left.items() if not f & bit}
            row = got.pop(("".join(order), step))
            total[name] += sum(out.values())
            assert (row["kept"], row["removed"]) == (sum(left.values()), sum(out.values()))
            assert row["redundant"] == sum(n for f, n in sets if f & bit) - row["removed"] and row["unique_fails"] == dict(sets)[bit]
            assert row["good_lost"] == sum(n // 2 for n in out.values())
    assert not got
    for r in filter_audit.interactions(spark, failed, "XYZ").collect():
        assert r["shapley"] == total[r["filter_order"][r["step"] - 1]]
