"""Approximate nearest neighbours by inner product: a forest of sorted hash strings.

Every tree gives each vector a string of hash bits, one per random hyperplane,
and keeps the strings in a sorted array. A query descends to its longest
matching prefix in all trees and then ascends one bit at a time, in all trees
at once, until the vectors under its prefixes are enough. Only those are
compared with the query.

Vectors are dealt into blocks of bounded size, each with a forest of its own,
and every query visits all blocks. An added component makes all vectors equally
long, so that the angle orders them as the inner product does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.sources.tables import read_table

TREES = 48
BITS = 24
ENOUGH = 6_000  # rows of a block, counted once per tree, that a query gathers before it stops ascending
BLOCK_ROWS = 8_192
QUERY_ROWS = 1_024
NEIGHBOURS = 20
SEED = 11


class Forest:
    """Sorted arrays of the hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, trees: int = TREES, bits: int = BITS, seed: int = SEED):
        self.bits = bits
        self.planes = np.random.default_rng(seed).standard_normal((trees, bits, vectors.shape[1] + 1))
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        codes = self._codes(np.c_[vectors, rest])
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits, dtype=np.int64)[::-1]
        return np.stack([(vectors @ p.T > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query the rows under its prefixes, at the longest length where they are ``enough``."""
        codes = self._codes(np.c_[queries, np.zeros(len(queries))])
        low = np.zeros(codes.shape, dtype=np.int64)
        high = np.full(codes.shape, self.codes.shape[1])
        waiting = np.arange(len(queries))
        for free in range(self.bits + 1):  # low bits that need not match
            first = codes[:, waiting] >> free << free
            a = np.stack([np.searchsorted(c, f) for c, f in zip(self.codes, first)])
            b = np.stack([np.searchsorted(c, f + (1 << free)) for c, f in zip(self.codes, first)])
            low[:, waiting], high[:, waiting] = a, b
            waiting = waiting[(b - a).sum(axis=0) < enough]
            if not len(waiting):
                break
        found = np.zeros(self.codes.shape[1], dtype=bool)
        for i in range(len(queries)):
            found[:] = False
            for order, a, b in zip(self.order, low[:, i], high[:, i]):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def usable(vector: Column) -> Column:
    """Not null or zero, and all components finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS, enough: int = ENOUGH) -> DataFrame:
    """``query_id, rank, <key>, score``: the ``k`` largest inner products found for each query row.

    A query is never its own neighbour; ties go to the smaller key. Null, zero and
    non-finite vectors take no part, and vectors are compared only with those of
    as many components.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("query"))
    rows = rows.filter(usable(F.col("v"))).withColumn("width", F.size("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    total, asked, longest = rows.agg(F.count(F.lit(1)), F.count_if("query"), F.max(length)).first()
    blocks, parts = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asked // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = ["width", "block", "part"]
    stored = rows.select("id", "v", "width", own(blocks).alias("block"), every(parts).alias("part"))
    queries = rows.filter("query").select("id", "v", "width", own(parts).alias("part"), every(blocks).alias("block"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1)

    def search(block: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if block.num_rows and asking.num_rows:
            ids, data = matrix(block)
            query_ids, query_data = matrix(asking)
            forest = Forest(data, longest)
            for q, x, near in zip(query_ids, query_data, forest.candidates(query_data, enough)):
                near = near[ids[near] != q]
                scores = data[near] @ x
                if len(near) > k:
                    close = scores >= np.partition(scores, -k)[-k]
                    near, scores = near[close], scores[close]
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((q, ids[near][best], scores[best]))
        sizes = [len(i) for _, i, _ in found]
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
        return pa.table({"query_id": np.repeat(np.array([q for q, _, _ in found], dtype=np.int64), sizes), "id": join([i for _, i, _ in found], np.int64), "score": join([s for _, _, s in found], np.float64)})

    close = stored.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return close.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
