"""Tagging toxic passages; words and labels are made up for the tests."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest

from tracklake.llm import toxicity


def test_marginals_match_all_paths():
    draw = np.random.default_rng(3)
    scores, move = draw.normal(size=11), np.exp(draw.normal(size=(2, 2)))
    first = np.zeros(11, bool)
    first[[0, 1, 7]] = True
    single, pair, total = np.zeros(11), np.zeros((11, 2, 2)), 0.0
    for path in itertools.product((0, 1), repeat=11):
        weight = np.exp(scores @ path) * np.prod([1 if first[k] else move[path[k - 1], path[k]] for k in range(11)])
        total += weight
        single += weight * np.array(path)
        for k in np.flatnonzero(~first):
            pair[k, path[k - 1], path[k]] += weight
    got, got_pair = toxicity.marginals(scores, first, move)
    assert got == pytest.approx(single / total) and got_pair == pytest.approx(pair / total)
    assert toxicity.marginals(np.zeros(0), np.zeros(0, bool), move)[0].shape == (0,)


def test_gradients():
    draw = random.Random(5)
    words = [draw.choice(["mud", "mudder", "calm", "fine"]) for _ in range(9)]
    features, y = toxicity.word_features(words), np.array([w[0] == "m" for w in words], dtype=int)
    first = np.arange(9) % 5 == 0
    model = toxicity.ToxicField(weights=np.random.default_rng(1).normal(size=toxicity.BUCKETS + 1))

    def likelihood() -> float:
        scores, move = model.scores(features, np.arange(9), first), np.exp(model.move)
        def weight(path):
            return np.exp(scores @ path) * np.prod([1 if first[k] else move[path[k - 1], path[k]] for k in range(9)])
        return float(np.log(weight(y) / sum(weight(p) for p in itertools.product((0, 1), repeat=9)))) / 9

    slope, slope_move = model.gradients(features, y, first)
    for flat, slopes, at in [(model.weights, slope, features[3, 0]), (model.weights, slope, features[3, -1]), (model.weights, slope, -1), (model.move.reshape(-1), slope_move.reshape(-1), 1)]:
        flat[at] += 1e-4
        up = likelihood()
        flat[at] -= 2e-4
        assert (up - likelihood()) / 2e-4 == pytest.approx(slopes[at], abs=1e-6)
        flat[at] += 1e-4


def test_toxic_documents_and_passages(spark):
    draw = random.Random(8)
    rows = []
    for k in range(400):
        words = ["".join(draw.choice("abdeilnorst") for _ in range(draw.randrange(2, 8))) for _ in range(80)]
        if k % 4 == 0:
            for at in draw.sample(range(80), 5):
                words[at] = draw.choice(["Grumpzig", "grumpzigla", "mudface"])
        rows.append((k, " ".join(words), 1))
    odd = [(900, None, 1), (901, "", 1), (None, rows[0][1], 1), (902, "é MUDFACE! mudface", 1), (903, "calm " * 50_000 + "mudface", 1), rows[4]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, predicted int")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (7, None), (0, 1)], "doc_id long, toxic int")
    model = toxicity.fit(spark, docs, labels)
    got = toxicity.score(spark, docs, model).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in got)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 900]
    assert np.mean([r["predicted"] == int(r["doc_id"] % 4 == 0) for r in held]) > 0.95
    found = {r["doc_id"]: r for r in got}
    assert not found[900]["spans"] and not found[901]["spans"] and found[900]["predicted"] == 0
    assert [(s["start"], s["end"]) for s in found[902]["spans"]] == [(2, 18)]
    assert [(s["start"], s["end"]) for s in found[903]["spans"]] == [(250_000, 250_007)]
    assert found[None]["predicted"] == 1 and found[None]["score"] == pytest.approx(found[0]["score"])
    assert toxicity.fit(spark, docs, labels.filter("toxic = 0")) is None and toxicity.fit(spark, docs.limit(0), labels) is None
    assert {r["score"] for r in toxicity.score(spark, docs, None).collect()} == {0.0}
    assert toxicity.score(spark, docs.limit(0), model).count() == 0
