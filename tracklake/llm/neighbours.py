"""Approximate nearest neighbours with a forest of hash prefixes.

Every vector has one long hash string per tree, a bit for each random plane. A tree is the
sorted array of these strings, so vectors that share a prefix lie side by side. A query
descends in all trees to its longest matching prefixes, then ascends in all trees at
once, one bit at a time, until enough candidates are found. Candidates are then
ranked by their exact inner product.

The rows are dealt by id into shards that fit into a task's memory, each with a
forest of its own, and blocks of queries visit every shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.session import prepare

TREES = 40
BITS = 32
SHARD_ROWS = 25_000
QUERY_ROWS = 5_000
#: Candidates, counted once per tree, as a share of the shard; high enough for vectors without any close neighbour.
CANDIDATE_SHARE = 1.2
_SEED = 11


class PrefixForest:
    """Sorted hash strings of a set of vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        self.vectors = vectors.astype(np.float32)
        self.longest = float(np.sqrt((vectors**2).sum(axis=1).max()))
        draw = np.random.default_rng(_SEED)
        self.planes = draw.standard_normal((vectors.shape[1] + 1, trees * BITS)).astype(np.float32)
        short = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        strings = self._strings(vectors, short)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def _strings(self, vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """Hash strings as integers, one column for each tree.

        One more component gives all indexed vectors the same length (queries get 0),
        so that the smallest angle is the largest inner product.
        """
        bits = (np.column_stack([vectors, extra]).astype(np.float32) @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.int64)

    def candidates(self, queries: np.ndarray, least: int):
        """For each query the rows under its longest prefixes, as deep as gives ``least`` over all trees."""
        own = self._strings(queries, np.zeros(len(queries)))
        trees = own.shape[1]
        low, high = np.zeros((len(queries), trees), np.int64), np.full((len(queries), trees), len(self.vectors))
        open_ = np.ones(len(queries), bool)
        for depth in range(BITS, 0, -1):
            at, free = np.flatnonzero(open_), BITS - depth
            if not len(at):
                break
            first = own[at] >> free << free
            for t in range(trees):
                low[at, t] = np.searchsorted(self.sorted[:, t], first[:, t])
                high[at, t] = np.searchsorted(self.sorted[:, t], first[:, t] + (1 << free))
            open_[at[(high[at] - low[at]).sum(axis=1) >= least]] = False
        low[open_], high[open_] = 0, len(self.vectors)
        seen = np.zeros(len(self.vectors), bool)
        for q in range(len(queries)):
            seen[:] = False
            for t in range(trees):
                seen[self.order[low[q, t] : high[q, t], t]] = True
            yield np.flatnonzero(seen)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table; of rows repeated under one id, the first."""
    ids, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(table.num_rows, -1)[first]


def _search(k: int, share: float):
    def work(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and queries.num_rows:
            (ids, vectors), (own, asked) = _matrix(rows), _matrix(queries)
            forest, least = PrefixForest(vectors), max(50 * k, int(share * len(ids)))
            for q, near in enumerate(forest.candidates(asked, least)):
                near = near[ids[near] != own[q]]
                rough = forest.vectors[near] @ asked[q].astype(np.float32)
                if len(near) > k:
                    slack = 1e-5 * forest.longest * float(np.linalg.norm(asked[q]))
                    near = near[rough >= np.partition(rough, -k)[-k] - slack]
                exact = (vectors[near] * asked[q]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(best), own[q]), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    return work


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero, and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = CANDIDATE_SHARE
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` nearest rows of ``vectors`` by inner product.

    Both tables have vec_id and embedding. A query never finds its own id. Equal scores
    go to the smaller vec_id. Unusable vectors (see ``usable``) and rows without
    vec_id take no part, rows repeated under one vec_id count once, and vectors are
    only compared with those of the same length. Fewer than ``k`` other vectors give
    fewer rows. Other columns are not read.
    """
    prepare(spark)

    def clean(table: DataFrame) -> DataFrame:
        wide = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        return wide.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector"))

    rows, asked = clean(vectors), clean(queries)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.array(*[F.lit(i) for i in range(n)]))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = rows.withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    right = asked.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))
    key = ["size", "shard", "block"]
    found = (
        left.groupBy(*key)
        .cogroup(right.groupBy(*key))
        .applyInArrow(_search(k, share), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
