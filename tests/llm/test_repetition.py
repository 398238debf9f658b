"""Runs of repeated words against a search of every period; texts are made up for the tests."""

from __future__ import annotations

import random

from tracklake.llm import repetition


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [k + q < len(words) and words[k] == words[k + q] for k in range(len(words))]
        for start in range(len(words)):
            if not same[start] or (start and same[start - 1]):
                continue
            length = next(k for k in range(start, len(words)) if not same[k]) + q - start
            run = words[start : start + length]
            if length >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, length, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    draw = random.Random(3)
    seen = 0
    for _ in range(4000):
        kinds = draw.choice([1, 2, 2, 3, 6])
        words = [draw.randrange(kinds) for _ in range(draw.randrange(50))]
        for _ in range(draw.randrange(4)):
            root = [draw.randrange(kinds + 1) for _ in range(draw.randrange(1, 18))]
            at = draw.randrange(len(words) + 1)
            words[at:at] = (root * 7)[: draw.randrange(7 * len(root))]
        want = all_runs(words)
        seen += len(want)
        assert repetition.find_runs(words) == want
        repeated = {k for start, length, q in want for k in range(start + q, start + length)}
        assert repetition.collapse(words, want) == [w for k, w in enumerate(words) if k not in repeated]
    assert seen > 3000


def test_long_texts_take_few_steps():
    for words in ([1] * 300_000, ([0] * 999 + [1]) * 200, list(range(60_000)) * 5):
        assert repetition.find_runs(words)[0][:2] in {(0, len(words)), (0, 999)}


def test_documents(spark):
    rows = [(1, "a b  a\tb a b\na b c", 0), (1, "a b  a\tb a b\na b c", 0), (2, None, 0), (3, "", 0), (None, "x X x x x x x x y y", 0), (4, "é é " * 6 + "z z z z z z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((tuple(r) for r in repetition.repeated_passages(spark, docs).collect()), key=str)
    runs = lambda *found: [dict(zip(("start", "length", "period"), r)) for r in found]
    want = [
        (1, runs((0, 8, 2)), 0, 8, 2, 4000, "a b c"), (1, runs((0, 8, 2)), 0, 8, 2, 4000, "a b c"), (2, [], None, None, None, None, ""),
        (3, [], None, None, None, None, ""), (None, runs((2, 6, 1)), 2, 6, 1, 6000, "x X x y y"),
        (4, runs((0, 6, 1), (6, 6, 1)), 0, 6, 1, 6000, "é é z"),
    ]
    assert [(r[0], [s.asDict() for s in r[1]], *r[2:]) for r in got] == sorted(want, key=str)
    assert repetition.repeated_passages(spark, docs.limit(0)).count() == 0
