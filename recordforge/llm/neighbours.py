"""Nearest neighbours by inner product from hash-prefix forests.

Vectors are indexed in blocks. Each block has several trees, and a tree is a sorted array of long hash
strings, one bit for each random hyperplane. A query descends to its longest matching prefix in every tree,
then all trees ascend together, a bit at a time, until enough candidates are under the prefixes.
These are scored exactly.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordforge.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64


class PrefixForest:
    """Trees over the rows of ``items``; inner products are made angles by one more coordinate that evens out lengths."""

    def __init__(self, items: np.ndarray, trees: int, seed: int = 0):
        squares = (items * items).sum(axis=1)
        rest = np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]
        self.planes = np.random.default_rng(seed).standard_normal((trees, items.shape[1] + 1, BITS)).astype(np.float32)
        codes = [self._codes(np.hstack([items, rest]), p) for p in self.planes]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.codes = [c[o] for c, o in zip(codes, self.order)]

    @staticmethod
    def _codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        bits = np.packbits(vectors.astype(np.float32) @ planes > 0, axis=1)
        return bits.view(">u8").ravel().astype(np.uint64)

    def candidates(self, queries: np.ndarray, least: int):
        """Yield for each query the rows under the longest common prefix length that gives ``least`` rows in all trees together."""
        padded = np.hstack([queries, np.zeros((len(queries), 1))])
        own = [self._codes(padded, p) for p in self.planes]
        low = np.zeros((len(self.codes), len(queries)), np.int64)
        high, open_ = low.copy(), np.arange(len(queries))
        for length in range(BITS, -1, -1):
            tail = np.uint64((1 << (BITS - length)) - 1)
            for t, codes in enumerate(self.codes):
                low[t, open_] = np.searchsorted(codes, own[t][open_] & ~tail, "left")
                high[t, open_] = np.searchsorted(codes, own[t][open_] | tail, "right")
            open_ = open_[(high - low)[:, open_].sum(axis=0) < least]
            if not open_.size:
                break
        for q in range(len(queries)):
            yield np.unique(np.concatenate([o[a:b] for o, a, b in zip(self.order, low[:, q], high[:, q])]))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 8, share: float = 0.6, least: int = 2000, block_rows: int = 32_768
) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest found for each row of ``queries``, without itself.

    Both tables hold vec_id and embedding. Vectors that are null, empty, zero or hold null or non-finite
    components take no part, and vectors of different lengths never meet. Equal vectors are indexed once with their
    smallest ids, so copies neither fill a block nor crowd out others; equal scores go by the smaller id. A forest is asked
    for ``least`` entries or ``share`` of its block's rows, whichever is more; entries of several trees may name one row.
    """
    usable = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    vectors, queries = (t.select("vec_id", "embedding").where(usable).where("vec_id IS NOT NULL").distinct() for t in (vectors, queries))
    smallest = vectors.withColumn("n", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("n") <= k + 1)
    items = cut_lineage(smallest.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    blocks, parts = max(1, -(-items.count() // block_rows)), max(1, -(-queries.count() // block_rows))
    dealt_items = items.select(
        F.size("embedding").alias("dim"), F.pmod(F.xxhash64("embedding"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "embedding", "ids",
    )
    dealt_queries = queries.select(
        F.size("embedding").alias("dim"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), "vec_id", "embedding",
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(left) and len(right):
            x, q = _matrix(left["embedding"]), _matrix(right["embedding"])
            first = np.array([i[0] for i in left["ids"]])
            found = PrefixForest(x, trees).candidates(q, max(least, int(share * len(x))))
            for own, vector, rows in zip(right["vec_id"], q, found):
                scores = x[rows] @ vector
                if len(rows) > k + 1:
                    near = scores >= np.partition(scores, -k - 1)[-k - 1]
                    rows, scores = rows[near], scores[near]
                best: list[tuple] = []
                for at in np.lexsort((first[rows], -scores)):
                    if len(best) >= k and scores[at] < best[-1][2]:
                        break
                    best += [(own, i, scores[at]) for i in left["ids"].iat[rows[at]] if i != own]
                out += sorted(best, key=lambda b: (-b[2], b[1]))[:k]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    key = ["dim", "block", "part"]
    found = dealt_items.groupBy(*key).cogroup(dealt_queries.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
