"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

Every text gets a 64-bit fingerprint: each bit is the majority vote of its word
shingles' hashes. Two texts are linked when their fingerprints differ in at most
``radius`` bits, and linked texts form components.

All distinct fingerprints are compared with each other, but in tiles. A tile holds
fingerprints with the same number of set bits in each third of the 64. The distance of
two fingerprints is at least the sum of the differences of these counts, so pairs
of tiles that differ by more than the radius are never formed. The others are
compared with numpy: exclusive-or, bit counts, threshold. Equal fingerprints are one node
beforehand, and a pair of tiles returns a spanning forest of its links, so large groups of
copies don't multiply rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.components import connected_components, star_links
from tracklake.llm.texts import slices
from tracklake.session import prepare
from tracklake.sources.warehouse import snapshot

SHINGLE_WORDS = 3
RADIUS = 3
TILE = 2048
HASH_SEED = 42
#: First bit and width of the parts whose set bits are counted.
PARTS = ((0, 22), (22, 21), (43, 21))
_CELL = [f"c{k}" for k in range(len(PARTS))]
_STRIP = 1 << 16


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words (of all words, if fewer); A-Z lower-cased, ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[size - 1 :].tolist() or [len(joined)]
    first = [0, *(ends + 1).tolist()][: len(last)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)]


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """For each list of hashes the fingerprint with the bits set in over half of them; 0 for an empty list."""
    counts = np.array([len(h) for h in hashes])
    out = np.zeros(len(hashes), dtype=np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        flat = np.fromiter(itertools.chain.from_iterable(hashes), dtype=np.uint64, count=int(counts.sum()))
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.concatenate([[0], np.cumsum(counts[some])[:-1]])
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[some] = np.packbits(votes * 2 > counts[some, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is the 64 bits as a signed long."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = majority_bits([shingle_hashes(t, shingle_words) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, fingerprint long"
    )


def _cell(fingerprint: Column) -> list[Column]:
    """Set bits in each part of the fingerprint."""
    return [
        F.bit_count(F.shiftrightunsigned(fingerprint, at).bitwiseAND(F.lit((1 << width) - 1))).alias(name)
        for name, (at, width) in zip(_CELL, PARTS)
    ]


def _offsets(radius: int) -> list[tuple[int, ...]]:
    """Differences between cells that may hold fingerprints within the radius, each unordered pair once."""
    steps = itertools.product(range(-radius, radius + 1), repeat=len(PARTS))
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * len(PARTS)]


def _compare(radius: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for k in range(batch.num_rows):
                a = left[k].values.to_numpy().view(np.uint64)
                b = right[k].values.to_numpy().view(np.uint64)
                strip = max(1, _STRIP // len(b))
                for s in range(0, len(a), strip):
                    i, j = np.nonzero(np.bitwise_count(a[s : s + strip, None] ^ b[None, :]) <= radius)
                    if len(i):
                        x, y = a[s + i].view(np.int64), b[j].view(np.int64)
                        other = x != y
                        if other.any():
                            found.append(star_links(x[other], y[other]))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return work


def links(spark: SparkSession, prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints at most ``radius`` bits apart.

    ``prints`` has one row for each distinct fingerprint. Cells are at most 23 * 22 * 22,
    whatever the input, so their table of sizes is small; cells above ``tile``
    fingerprints are cut into several tiles.
    """
    nodes = prints.select("fingerprint", *_cell(F.col("fingerprint")))
    sizes = snapshot(
        spark, nodes.groupBy(*_CELL).agg(F.ceil(F.count("*") / F.lit(tile)).cast("int").alias("tiles")), "cells"
    )
    tiles = (
        nodes.join(F.broadcast(sizes), _CELL)
        .groupBy(*_CELL, F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    tiles = snapshot(spark, tiles, "tiles")
    near = F.array(*[F.struct(*[(F.col(c) + d).alias(c) for c, d in zip(_CELL, step)]) for step in _offsets(radius)])
    same = F.lit(True)
    for c in _CELL:
        same = same & (F.col(c) == F.col(f"own.{c}"))
    right = (
        tiles.select(F.struct(*_CELL, "tile").alias("own"), F.col("prints").alias("right"), F.explode(near).alias("to"))
        .select("own", "right", "to.*")
        .join(F.broadcast(sizes), _CELL)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .filter(~same | (F.col("tile") <= F.col("own.tile")))
        .select(*_CELL, "tile", "right")
    )
    pairs = right.join(tiles.withColumnRenamed("prints", "left"), [*_CELL, "tile"]).select("left", "right")
    return pairs.mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (columns doc_id and text).

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest doc_id that
    can be reached over links, itself included. Null or empty texts, and texts
    without words, have the fingerprint zero and are linked like any other. Rows
    repeated under one doc_id are all returned. A row without doc_id is returned
    too; it belongs to its fingerprint's component. Other columns are not read.
    """
    prepare(spark)
    prints = snapshot(spark, fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(spark, links(spark, nodes.select("fingerprint"), radius))
    linked = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = linked.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
