"""Approximate nearest neighbours by inner product, with an LSH forest over blocks of vectors.

Every tree gives a vector a long string of hash bits, the sides of random
planes it lies on, and keeps the strings sorted, so that vectors with a common
prefix lie next to each other.  A query descends each tree to its longest
matches.  Then it ascends all trees together, one bit at a time, until enough different
vectors share its prefix, and scores those exactly.

Vectors are dealt into blocks of bounded size with a forest each, queries into
chunks, and each chunk meets each block once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BITS = 24
BLOCK_ROWS = 8192
CHUNK_ROWS = 4096


class Forest:
    """Sorted hash strings of distinct vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS), dtype=np.float32)
        self.vectors = vectors.astype(np.float32)
        keys = self._keys(self.vectors)
        self.orders = np.argsort(keys, axis=1, kind="stable")
        self.sorted_keys = np.take_along_axis(keys, self.orders, axis=1)

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return (bits @ (1 << np.arange(BITS)[::-1])).T

    def candidates(self, queries: np.ndarray, least: int):
        """For each query, the numbers of at least ``least`` vectors (or all) with the longest common prefixes."""
        keys, depth = self._keys(queries.astype(np.float32)), min(BITS, len(self.vectors).bit_length())
        low = np.empty((depth + 1, *keys.shape), dtype=np.int64)
        high = np.empty_like(low)
        for level in range(depth + 1):
            first = keys >> (BITS - level) << (BITS - level)
            for tree, own in enumerate(self.sorted_keys):
                low[level, tree] = np.searchsorted(own, first[tree])
                high[level, tree] = np.searchsorted(own, first[tree] + (1 << (BITS - level)))
        reach = (high - low).sum(axis=1)
        for q in range(len(queries)):
            level = max(np.flatnonzero(reach[:, q] >= min(least, len(self.vectors))))
            while True:
                met = np.zeros(len(self.vectors), dtype=bool)
                for order, a, b in zip(self.orders, low[level, :, q].tolist(), high[level, :, q].tolist(), strict=True):
                    met[order[a:b]] = True
                found = np.flatnonzero(met)
                if len(found) >= least or level == 0:
                    break
                level -= 1
            yield found


def nearest_in_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, trees: int, share: float, seed: int
) -> list[tuple[int, int, float]]:
    """``query_id, vec_id, score`` of the ``k`` nearest vectors found for each query, itself left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, member_of = np.unique(vectors, axis=0, return_inverse=True)  # many equal vectors must not crowd out others
    members = np.split(np.argsort(member_of, kind="stable"), np.cumsum(np.bincount(member_of))[:-1])
    forest, out = Forest(distinct, trees, seed), []
    for query_id, query, found in zip(query_ids, queries, forest.candidates(queries, int(np.ceil(share * len(distinct)))), strict=True):
        rough = forest.vectors[found] @ query.astype(np.float32)
        if len(found) > k + 1:
            last = np.partition(rough, -k - 1)[-k - 1]
            found = found[rough >= last - 1e-5 * max(1.0, np.abs(rough).max())]
        near = np.concatenate([members[d][: k + 1] for d in found])
        near = near[ids[near] != query_id]
        scores = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        out += zip([query_id] * len(best), ids[near[best]].tolist(), scores[best].tolist(), strict=True)
    return out


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 48, share: float = 0.6, seed: int = 1
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` found for each query, nearest first.

    Both tables have ``vec_id, embedding``; a query's own id is never its
    neighbour, and ties go to the smaller id.  Scores are inner products in
    double precision.  ``share`` is the part of a block's distinct vectors that
    a query looks at; more finds more.  Vectors that are null or zero or hold
    nulls, NaN or infinities take no part, and only vectors of equal length meet.
    """

    def usable(df: DataFrame) -> DataFrame:
        slim = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        good = F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
        return slim.filter(good).withColumn("width", F.size("embedding"))

    rows, asked = usable(vectors), usable(queries)
    blocks, chunks = max(1, -(-rows.count() // BLOCK_ROWS)), max(1, -(-asked.count() // CHUNK_ROWS))
    spread = F.xxhash64("vec_id", F.lit(seed))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(spread, F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    def near(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = nearest_in_block(
                left["vec_id"].to_numpy(), np.stack(left["embedding"]), right["vec_id"].to_numpy(), np.stack(right["embedding"]),
                k, trees, share, seed,
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["width", "block", "chunk"]
    found = (
        dealt(rows, "block", blocks, "chunk", chunks)
        .groupBy(keys)
        .cogroup(dealt(asked, "chunk", chunks, "block", blocks).groupBy(keys))
        .applyInPandas(near, "query_id long, vec_id long, score double")
    )
    # Each block gives k rows at most for a query, so a query's rows are few.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.away")).alias("score"))
    )
