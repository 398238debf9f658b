"""Log line templates by their laws, and change points against a search of every segmentation; rows are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tracklake import jobs
from tracklake.operators import trends


def check_laws(lines: list[tuple], found: list) -> None:
    """``lines`` are (source, line_id, line), ``found`` rows of templates."""
    templates = [(r["source"], r["template"].split(" "), r["lines"], r["first_line_id"], []) for r in found]
    for source, line_id, line in lines:
        words = line.split()
        if words:
            fits = [t for t in templates if t[0] == source and len(t[1]) == len(words) and all(a == b if a != "<*>" else True for a, b in zip(t[1], words))]
            assert fits, line
            fits[0][4].append((line_id, words)) if len(fits) == 1 else None
    assert sum(t[2] for t in templates) == sum(1 for _, _, line in lines if line.split())
    for source, words, n, first, own in templates:
        assert not any(c.isdigit() for w in words for c in w) and n >= len(own)
        if n == len(own):
            assert first == min(k for k, _ in own)
            for at, word in enumerate(words):
                same = {w[at] for _, w in own}
                if len(same) == 1 and not any(c.isdigit() for c in next(iter(same))):
                    assert word in same
            masks = {tuple("<*>" if any(c.isdigit() for c in w) else w for w in ws) for _, ws in own}
            assert len(masks) == 1 or 2 * sum(w != "<*>" for w in words) >= len(words)
    for a, b in combinations(templates, 2):
        if a[0] == b[0] and len(a[1]) == len(b[1]):
            assert 2 * sum(x == y != "<*>" for x, y in zip(a[1], b[1])) < len(a[1])


def test_templates_obey_their_laws(spark):
    draw = random.Random(4)
    forms = ["user {} logged in from {}", "cannot open {} for user {} today", "took 12ms in all", "a b c d", "x y c d"]
    lines = [(draw.choice("st"), k, draw.choice(forms).format(draw.choice(["ann", "bo", "u7"]), draw.choice(["home", "10.0.0.1", "work"]))) for k in range(300)]
    lines += [("s", 900, "  "), ("s", 901, ""), ("s", 902, " took\t9ms  in all "), ("s", 903, "7"), (("s", 904, "8 9"))]
    df = spark.createDataFrame([(s, k, x) for s, k, x in lines], "source string, line_id long, line string")
    found = trends.log_line_templates(df).collect()
    check_laws(lines, found)
    again = trends.log_line_templates(df.orderBy(F.desc("line_id")).repartition(7)).collect()
    assert sorted(found) == sorted(again)


def test_templates_of_the_service_logs(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/service_logs.parquet").select("source", "line_id", "line").collect()
    check_laws([tuple(r) for r in rows], jobs.log_line_templates(spark, f"{data_root}/sf0.01").collect())


def test_cuts_match_every_segmentation():
    draw = np.random.default_rng(2)
    seen = 0
    for _ in range(60):
        n = int(draw.integers(1, 15))
        values = np.repeat(draw.integers(0, 6, n), 1)[:n] + np.where(np.arange(n) > n // 2, 4.0, 0.0)
        price = 0.5 * values.var() * np.log(n)
        best = (np.inf, 0, ())
        for k in range(n // 3 + 1):
            for cuts in combinations(range(1, n), k):
                parts = np.split(values, cuts)
                if min(map(len, parts)) >= 3 or not cuts:
                    cost = round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * k, 7)
                    best = min(best, (cost, k, cuts))
        assert trends.best_cuts(values, 3, 0.5) == list(best[2])
        seen += len(best[2])
    assert seen > 20 and trends.best_cuts(np.ones(100)) == []


def test_a_shift_is_reported(spark):
    series = spark.range(200).selectExpr("'s' series", "timestamp_seconds(id * 3600) hour", "if(id < 120, 1.0D, 5.0D) + id % 2 value")
    assert [(r["changed_at"].hour, r["before"], r["after"]) for r in trends.kpi_change_points(series).collect()] == [(0, 1.5, 5.5)]
