"""Nearest neighbours with a forest of hash prefixes.

Every tree hashes a vector to a long string of bits, one for each random direction, and keeps the
strings sorted. Vectors near each other share long prefixes in some trees. A query descends each
tree to its longest match, then all trees ascend together, one bit at a time, until the matches hold
enough candidates; exact distances rank them. No depth has to be chosen beforehand.

The index is cut into shards by hash. Each shard has a forest of its own and answers every query, and
the best of all shards are the result. So no vector is left out, nothing is broadcast, and a task
holds one shard and one block of queries.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


class PrefixForest:
    """``trees`` sorted arrays of hash strings over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, trees: int = 48, seed: int = 3):
        self.vectors = vectors
        self.centre = vectors.mean(0)
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], trees * BITS))
        keys = self.hashes(vectors)
        self.order = np.argsort(keys, axis=0, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, 0)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """One string of 32 bits for each vector and tree."""
        bits = ((vectors - self.centre) @ self.directions) > 0
        return np.packbits(bits.reshape(len(vectors), -1, BITS), axis=2).view(">u4")[..., 0].astype(np.int64)

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query, the rows of the deepest common ascent that matches ``enough`` rows,
        counted once for each tree."""
        keys = self.hashes(queries)
        low, high = np.zeros((2, *keys.shape), np.int64)
        high += len(self.vectors)
        open_ = np.ones(len(queries), bool)
        for shift in range(BITS + 1):
            if not open_.any():
                break
            start = keys[open_] >> shift << shift
            for t in range(keys.shape[1]):
                low[open_, t] = np.searchsorted(self.keys[:, t], start[:, t])
                high[open_, t] = np.searchsorted(self.keys[:, t], start[:, t] + (1 << shift))
            open_ &= (high - low).sum(1) < enough
        for lows, highs in zip(low, high, strict=True):
            found = np.zeros(len(self.vectors), bool)
            for t, (a, b) in enumerate(zip(lows, highs, strict=True)):
                found[self.order[a:b, t]] = True
            yield np.flatnonzero(found)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def nearest(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            trees: int = 48, share: float = 0.75, shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, ``key``, score) of the ``k`` nearest rows to every row that ``queries`` marks.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller key. A query meets
    all rows but those with its own key. ``share`` is how many rows of a shard, counted once for
    each tree, the forest must match before it stops ascending. Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do rows without a key. Only vectors of one length meet.
    Rows alike in key and vector count once.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))
    rows = rows.select(F.col(key).alias("id"), F.col(vector).alias("v"), queries.alias("asks")).distinct()
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = -(-n // shard_rows) or 1, -(-asking // block_rows) or 1
    dims = F.size("v").alias("dims")
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    index = rows.select("id", "v", dims, part(shards).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("asks").select("id", "v", dims, part(blocks).alias("block"), every(shards).alias("shard"))

    def answer(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(index):
            ids, stored, wanted = index["id"].to_numpy(), _matrix(index["v"]), _matrix(asked["v"])
            forest = PrefixForest(stored, trees)
            found = forest.candidates(wanted, max(50 * k, int(share * len(ids))))
            for own, query, rows in zip(asked["id"], wanted, found, strict=True):
                rows = rows[ids[rows] != own]
                distance = np.sqrt(((stored[rows] - query) ** 2).sum(1))
                best = np.lexsort((ids[rows], distance))[:k]
                out.append(pd.DataFrame({"query_id": own, "id": ids[rows][best], "score": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["dims", "shard", "block"]
    near = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(answer, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
