"""Clusters vectors around centroids, exactly: all components are integers.

The planes halfway between every two centroids are laid down once a round. A
vector then plays a tournament: the current winner meets the next centroid, and
the side of their plane on which the vector lies eliminates one of them. So k
centroids take k - 1 products with a plane's normal, and only the last winner's
distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.common import stored

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
# Up to this size of a component, no product or distance outgrows 64 bits.
LARGEST = 1 << 27


class Tournament:
    """Finds the nearest of some centroids (rows of integers) for whole batches of points."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(axis=1)
        # A point lies nearer to b than to a if its product with normals[a, b]
        # exceeds thresholds[a, b].
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Number of each point's nearest centroid; the smaller number wins a tie."""
        best = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", points, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best

    def distances(self, points: np.ndarray, winners: np.ndarray) -> np.ndarray:
        return ((points - self.centroids[winners]) ** 2).sum(axis=1)


def batch_points(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def integer_points(vectors: DataFrame, vec_id: str, vector: str, dimensions: int,
                   scale: int) -> DataFrame:
    """``vec_id`` and ``point`` (``scale`` times each component, rounded down), stored.

    Vectors of another length, or with a null, non-finite or too large
    component, are left out.
    """
    def unusable(x: Column) -> Column:  # NaN is larger than any number
        return x.isNull() | (F.abs(x.cast("double")) >= LARGEST / scale)

    usable = (F.size(vector) == dimensions) & ~F.exists(vector, unusable)
    point = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return stored(vectors.where(usable).select(F.col(vec_id).cast("long").alias("vec_id"),
                                               point.alias("point")), "integer-points")


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points whose ids have the smallest hashes, in the order of these."""
    chosen = points.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("vec_id").cast("string"), F.lit(""))), 256), "point").limit(clusters)
    return np.array([r["point"] for r in chosen.select("point").collect()], np.int64)


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its points, rounded down; unused ones stay."""
    game, shape = Tournament(centroids), centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            found = batch_points(batch.column(0), shape[1])
            winners = game.winners(found)
            for cluster in np.unique(winners):
                totals[cluster] += found[winners == cluster].sum(axis=0)
                members[cluster] += (winners == cluster).sum()
        cluster, axis = np.indices(shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.ravel()) for a in (cluster, axis, totals, members)],
            ["cluster", "axis", "total", "members"])

    # One row for each centroid and axis reaches the driver.
    sums = (points.select("point").mapInArrow(summed, "cluster long, axis long, total long, "
                                                      "members long")
            .groupBy("cluster", "axis").agg(F.sum("total").alias("total"),
                                            F.sum("members").alias("members")))
    moved = centroids.copy()
    for r in sums.where("members > 0").collect():
        moved[r["cluster"], r["axis"]] = r["total"] // r["members"]
    return moved


def fit_centroids(points: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                  seed: int = SEED) -> np.ndarray:
    """Centroids after some rounds of moving each to the mean of the points nearest to it."""
    centroids = first_centroids(points, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = moved_centroids(points, centroids)
        if (moved == centroids).all():  # all later rounds would repeat this one
            break
        centroids = moved
    return centroids


def assign_points(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` (number of the nearest centroid) and squared ``distance``."""
    game = Tournament(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch_points(batch.column(1), centroids.shape[1])
            winners = game.winners(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(winners.astype(np.int32)),
                 pa.array(game.distances(found, winners))], ["vec_id", "cluster", "distance"])

    return points.select("vec_id", "point").mapInArrow(
        assigned, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                    clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, scale: int = SCALE,
                    seed: int = SEED) -> DataFrame:
    """Cluster all vectors with the given number of components.

    Returns per vector ``vec_id``, ``cluster``, squared ``distance`` to its
    ``centroid``, and the distances' sums over its cluster (``cluster_inertia``)
    and over all (``inertia``), null beyond 64 bits. Components count
    ``scale`` times, rounded down. Vectors that are null, of another length, or
    hold a null, non-finite or too large component (2^27 after scaling) take no
    part. Repeated rows count each, with fewer vectors than clusters every
    vector starts one, and an empty table gives no rows.
    """
    points = integer_points(vectors, vec_id, vector, dimensions, scale)
    centroids = fit_centroids(points, clusters, rounds, seed).reshape(-1, dimensions)
    found = stored(assign_points(points, centroids), "assigned-points")
    centres = vectors.sparkSession.createDataFrame(
        list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = found.agg(F.try_sum("distance").alias("inertia"))
    # One row for each centroid.
    return (found.join(F.broadcast(centres.join(sums, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "centroid", "cluster_inertia",
                    whole.scalar().alias("inertia")))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each of the folder's embeddings, its spread, and a hash of its centroid."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
