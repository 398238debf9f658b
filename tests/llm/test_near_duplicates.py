"""SimHash groups and connected components against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tracklake.llm.components import connected_components
from tracklake.llm.simhash import near_duplicates


def roots(nodes, links):
    """Smallest reachable node of each node, by repeated passes."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))


def test_components_of_random_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 460)]
    got = connected_components(spark, spark.createDataFrame(links + [(None, 5)], "a long, b long")).collect()
    nodes = {n for a, b in links for n in (a, b) if a != b}
    assert {r["node"]: r["root"] for r in got} == roots(nodes, [x for x in links if x[0] != x[1]])
    assert len(got) == len(nodes)


def test_groups_match_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{k}é" for k in range(400)]
    texts = [None, "", " \t ", "one", "One", "two words", "x" * 100_000]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([40, 400]))]
        texts.append(" ".join(base))
        for _ in range(8):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append("  ".join(copy).upper() if draw.random() < 0.2 else "\n".join(copy))
    rows = [(k, t, k) for k, t in enumerate(texts)]
    rows.append(rows[9])
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")
    got = near_duplicates(spark, docs).collect()
    prints = {k: fingerprint(t) for k, t, _ in rows}
    pairs = itertools.combinations(prints, 2)
    want = roots(prints, [(a, b) for a, b in pairs if (prints[a] ^ prints[b]).bit_count() <= 3])
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {
        (k, f"{prints[k]:016x}", want[k]) for k in prints
    }
    assert len(set(want.values())) < len(want) - 20


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_without_documents(spark, rows):
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter(F.col("component_id").isNotNull()).count() == 0 and found.count() == len(rows)
