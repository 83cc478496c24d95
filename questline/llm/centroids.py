"""Clustering around centroids in exact integers, with a distance matrix that is kept up to date.

Every vector keeps its dot products with all centroids. When the centroids
move, only the components that changed are multiplied again and added to the
stored products; the squared distance follows from them and the two lengths.
Centroids settle component by component, so later rounds touch few of them.

Components are scaled and rounded down to integers. All sums are exact, so the
result does not depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.session import checkpoint_root
from questline.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
WIDTH = 64
SCALE = 256
SEED = 2
LARGEST = 1 << 27  # squared distances of 64 such components still fit a long


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(rows, -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), type=kind))


def _assigned(state: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Add the products of the components that ``moved`` to the stored ones, and find each vector's nearest centroid."""
    changes = [(c, np.flatnonzero(row), row[np.flatnonzero(row)]) for c, row in enumerate(moved) if row.any()]
    lengths = (centroids**2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, dots = _matrix(batch.column("x"), batch.num_rows), _matrix(batch.column("dots"), batch.num_rows).copy()
            for c, components, by in changes:
                dots[:, c] += x[:, components] @ by
            distances = (x**2).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(axis=1)  # the first of equal ones
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), batch.column("x"), _lists(dots, pa.int64()),
                    pa.array(nearest, type=pa.int32()), pa.array(distances[np.arange(len(x)), nearest]),
                ],
                ["id", "x", "dots", "cluster", "distance"],
            )

    rows = state.select("id", "x", "dots").mapInArrow(assign, "id bigint, x array<int>, dots array<bigint>, cluster int, distance bigint")
    return rows.checkpoint()


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and component sums of every cluster in each batch."""
    for batch in batches:
        x, cluster = _matrix(batch.column("x"), batch.num_rows), batch.column("cluster").to_numpy()
        present, place, rows = np.unique(cluster, return_inverse=True, return_counts=True)
        sums = np.zeros((len(present), x.shape[1]), dtype=np.int64)
        np.add.at(sums, place, x)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(present, x.shape[1])), pa.array(np.tile(np.arange(x.shape[1], dtype=np.int32), len(present))),
                pa.array(np.repeat(rows, x.shape[1])), pa.array(sums.ravel()),
            ],
            ["cluster", "component", "n", "total"],
        )


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The exact means, rounded down, of all clusters with members; the others stay."""
    parts = state.select("x", "cluster").mapInArrow(_sums, "cluster int, component int, n bigint, total bigint")
    new = centroids.copy()
    for r in parts.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        new[r.cluster, r.component] = r.total // r.n
    return new


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    width: int = WIDTH,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """``<key>, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    Vectors of another width, with a null or non-finite component, or with one
    too large for exact distances (2**27 after scaling) take no part. The first
    centroids are the vectors with the smallest SHA-256 of ``<seed>:<key>``;
    vectors without a key come last there. Repeated rows all count. With fewer
    vectors than ``clusters`` there are as many clusters as vectors, and an
    empty table gives no rows. Only centroids pass through the driver.
    """
    checkpoint_root(vectors.sparkSession)
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.lit(float(scale)) * x)
    good = F.forall("scaled", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), scaled.alias("scaled")).filter((F.size("scaled") == width) & good)
    rows = rows.select("id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("x"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.select("x", order.alias("order")).orderBy(F.asc_nulls_last("order"), "x").limit(clusters).collect()
    centroids = np.array([r.x for r in first], dtype=np.int64).reshape(-1, width)
    # products with centroids at the origin, from where the first ones move to their places
    state = rows.withColumn("dots", F.array_repeat(F.lit(0).cast("bigint"), len(centroids)))
    moved = centroids
    if len(centroids):
        for n in range(rounds + 1):
            state = _assigned(state, centroids, moved)
            if n < rounds:
                new = _means(state, centroids)
                moved, centroids = new - centroids, new
                if not moved.any():
                    break
    else:
        state = state.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("bigint")})

    sums = {r.cluster: r.total for r in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    known = [(c, total, sum(sums.values()), digest(c)) for c, total in sums.items()]
    clustered = vectors.sparkSession.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return state.select(F.col("id").alias(key), "cluster", "distance").join(F.broadcast(clustered), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
