"""Neighbour search, benchmark leaks and source mixing against brute force; data is made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tracklake.llm import contamination, mixing, neighbours


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((1500, 16)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = 2 * vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0]), (None, rows[0][1]), rows[40]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(spark, table, table.filter("vec_id % 20 = 0"), k=20).collect()
    hits = 0
    for q in range(0, 1500, 20):
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        scores = vectors @ vectors[q]
        best = sorted((k for k in range(1500) if k != q), key=lambda k: (-round(scores[k], 9), k))[:20]
        assert [r["rank"] for r in own] == list(range(1, 21)) and q not in {r["vec_id"] for r in own}
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]], abs=1e-9) for r in own)
        hits += len({r["vec_id"] for r in own} & set(best))
    assert hits / (75 * 20) >= 0.9 and {r["query_id"] for r in got} == set(range(0, 1500, 20))
    same = [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == 140), key=lambda r: r["rank"])]
    copies = [k for k in same if 100 <= k < 160]
    assert copies == list(range(100, 100 + len(copies)))
    assert neighbours.nearest(spark, table.limit(0), table.limit(0)).count() == 0


def test_wand_finds_what_full_scoring_finds():
    draw = random.Random(2)
    vocabulary = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(draw.choice(vocabulary) for _ in range(draw.randrange(5, 15)))) for k in range(80)]
    count = {w.encode(): sum(w in t.split() for _, t in items) for w in vocabulary}
    index = contamination.ItemIndex(items, count, len(items), 10)
    for _ in range(200):
        words = [draw.choice(vocabulary).encode() for _ in range(25)]
        scores = np.zeros(len(items))
        for w in set(words) & set(index.term):
            scores[index.items[index.term[w]]] += index.weights[index.term[w]]
        assert sorted(i for i, _ in index.search(words, 0.5)) == np.flatnonzero(scores >= 0.5 - 1e-9).tolist()


def test_leaks(spark):
    draw = random.Random(3)

    def text(n: int) -> str:
        return " ".join(f"w{draw.randrange(3000)}" for _ in range(n))

    items = [(k, text(draw.randrange(10, 40))) for k in range(50)] + [(60, None), (61, "..."), (None, text(20))]
    docs = [(k, text(draw.randrange(500))) for k in range(100)]
    docs += [(200 + k, f"{text(70)}\n{t.upper()}! {text(90)}") for k, t in items[:50]]
    docs += [(300, items[7][1]), (301, " ".join(items[8][1].split()[: len(items[8][1].split()) // 2])), (302, None), (303, "")]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contamination.find_leaks(spark, docs, items).collect()}
    assert got == {(200 + k, k) for k in range(50)} | {(300, 7)}
    assert contamination.find_leaks(spark, docs, items.limit(0)).count() == 0


def test_unrelated_items_change_no_leak(spark):
    """Made-up items: one whose halves stand far apart in a text, alone and beside a very long one."""
    words = [f"w{k}" for k in range(60)]
    apart = " ".join(words[:30] + ["x"] * 900 + words[30:])
    docs = spark.createDataFrame([(1, apart), (2, " ".join(words))], "doc_id long, text string")
    items = [(1, " ".join(words)), (2, " ".join(f"v{k}" for k in range(1500)))]
    for own in (items[:1], items):
        found = contamination.find_leaks(spark, docs, spark.createDataFrame(own, "item_id long, text string")).collect()
        assert [(r["doc_id"], r["item_id"]) for r in found] == [(2, 1)]


def shared_out(sizes: list[int]) -> list[float]:
    """Targets by handing out the excess again and again."""
    weight, most = [k % 3 + 1 for k in range(len(sizes))], [3.0 * s for s in sizes]
    target, full = [0.0] * len(sizes), set()
    while True:
        rest = sum(sizes) - sum(most[k] for k in full)
        level = rest / max(1, sum(w for k, w in enumerate(weight) if k not in full))
        target = [most[k] if k in full else level * weight[k] for k in range(len(sizes))]
        over = {k for k in range(len(sizes)) if target[k] > most[k]}
        if not over:
            return target
        full |= over


def test_mix_meets_targets(spark):
    names = ["B", "a", "b", "é", "empty", None]
    rows, draw = [], random.Random(5)
    for name, n in zip(names, [3000, 40, 700, 900, 0, 400]):
        rows += [(len(rows) + k, name, "w " * draw.randrange(1, 20), 1, "k") for k in range(n)]
    rows += [(9000, "empty", None, 1, "k"), (9001, "empty", " \t", 1, "k"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int, copies string")
    got = mixing.copies(spark, docs).collect()
    assert len(got) == len(rows) and got and sorted(mixing.copies(spark, docs).collect()) == sorted(got)
    source = {r[0]: r[1] for r in rows}
    order = sorted({n for n in names if n is not None}) + [None]
    sizes = [sum(r["size"] for r in got if source[r["doc_id"]] == n) for n in order]
    for name, size, target in zip(order, sizes, shared_out(sizes)):
        own = [r for r in got if source[r["doc_id"]] == name]
        assert all(r["source_size"] == size and r["target"] == pytest.approx(target) and 0 <= r["copies"] <= 3 for r in own)
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(target, rel=0.15)
    mixed = mixing.mix(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got)
    assert mixing.mix(spark, docs.limit(0)).count() == 0


def test_mix_without_ids_and_with_any_column_names(spark):
    rows = [(None, "a" if k % 3 else "b", f"word{k} more words", k) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, _size long").selectExpr("*", "_size _copies", "_size row", "_size _source")
    for name in ("a", "b"):
        own = [r for r in mixing.copies(spark, docs).filter(f"source_size = {6000 if name == 'a' else 3000}").collect()]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.1)
    mixed = mixing.mix(spark, docs)
    assert mixed.columns == docs.columns and mixed.filter("_size <> _copies or row <> _size or text not like concat('word', row, ' %')").isEmpty()
