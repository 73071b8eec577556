"""Clusters compared with a plain version in Python's own integers."""

import hashlib
import math

import numpy as np
import pytest

from tractlens.llm.centroids import LARGEST, Tournament, cluster_vectors, embedding_clusters


def plain_clusters(rows, clusters, rounds, dimensions, scale, seed):
    """(id, cluster, distance) of each usable vector, and the centroids."""
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v is not None and len(v) == dimensions
              and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(points, key=lambda p: (hashlib.sha256(
        f"{seed}:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in order[:clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), n)
                   for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, p in points:
            members[nearest(p)[1]].append(p)
        centroids = [[sum(axis) // len(m) for axis in zip(*m)] if m else c
                     for m, c in zip(members, centroids)]
    return [(i, *reversed(nearest(p))) for i, p in points], centroids


def test_clusters_equal_the_plain_version(spark):
    rng = np.random.default_rng(4)
    # Whole numbers, so that many points lie halfway between two centroids.
    rows = [(i, rng.integers(-2, 3, 5).astype(float).tolist()) for i in range(300)]
    rows += [(7, rows[7][1]), (None, [0.5] * 5), (400, None), (401, [1.0] * 4), (402, []),
             (403, [1.0, None, 0.0, 0.0, 0.0]), (404, [math.nan] + [0.0] * 4),
             (405, [-math.inf] + [0.0] * 4)]
    df = spark.createDataFrame(rows, "id long, v array<double>").selectExpr(
        "id", "v", "'x' as cluster", "1 as vec_id", "2 as distance").repartition(4)
    for rounds in (0, 1, 6):
        got = cluster_vectors(df, "id", "v", clusters=7, rounds=rounds, dimensions=5, scale=4,
                              seed=9).collect()
        want, centroids = plain_clusters(rows, 7, rounds, 5, 4, 9)
        assert sorted(((r["vec_id"], r["cluster"], r["distance"]) for r in got), key=str) == \
            sorted(want, key=str)
        for r in got:
            assert r["centroid"] == centroids[r["cluster"]]
            assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
            assert r["inertia"] == sum(d for _, _, d in want)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in
            cluster_vectors(df, dimensions=2).collect()] == [(0, 0, 0)] * 2
    assert cluster_vectors(df, dimensions=3).count() == 0
    assert cluster_vectors(df.limit(0), dimensions=2).count() == 0


@pytest.mark.parametrize("size", [1, LARGEST])
def test_tournament_finds_the_nearest_and_the_first_of_equals(size):
    rng = np.random.default_rng(size)
    centroids = rng.integers(-size, size, (9, 64), endpoint=True)
    centroids[5] = centroids[2]
    points = np.concatenate([centroids, rng.integers(-size, size, (500, 64), endpoint=True)])
    game = Tournament(centroids)
    winners = game.winners(points)
    exact = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, c)) for c in centroids] for p in points]
    assert winners.tolist() == [d.index(min(d)) for d in exact]
    assert game.distances(points, winners).tolist() == [min(d) for d in exact]


def test_every_stored_embedding_gets_a_cluster(spark, sf001):
    rows = embedding_clusters(spark, sf001).collect()
    want, centroids = plain_clusters(
        [(r["vec_id"], r["embedding"]) for r in
         spark.read.parquet(f"{sf001}/embeddings.parquet").collect()], 8, 10, 64, 1024, 3)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in rows) == sorted(want)
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert all(r["centroid_sha256"] == hashes[r["cluster"]] for r in rows)
