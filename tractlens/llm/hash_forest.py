"""Nearest neighbours by inner product from a forest of sorted hash strings.

The points are dealt into shards of bounded size. In each shard every tree
hashes the points with its own random rotations: a symbol names the rotated
axis that a point lies closest to, and a few symbols make a string. A query
finds the points that share the longest prefix with its own string in each
sorted array, then shortens the prefix in all trees together until enough
candidates have come up. Their inner products are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.llm.common import stored

NEIGHBOURS = 20
TREES = 40
SYMBOLS = 4
SHARD_POINTS = 16_384
BLOCK_QUERIES = 32_768
# Prefixes get shorter until the trees together list this many points. A shard
# of SHARD_POINTS then has about a third of its points scored.
CANDIDATES = 6_000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def hash_strings(points: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """For each tree and point, the symbols packed into one number, first symbol highest."""
    size = points.shape[1]
    bits = size.bit_length() + 1
    codes = np.zeros((len(rotations), len(points)), np.uint64)
    for tree, axes in enumerate(rotations):
        for rotation in axes:
            turned = points @ rotation
            axis = np.abs(turned).argmax(axis=1)
            side = turned[np.arange(len(points)), axis] > 0
            codes[tree] = codes[tree] << np.uint64(bits) | (2 * axis + side).astype(np.uint64)
    return codes


def search(points: np.ndarray, queries: np.ndarray, trees: int, candidates: int):
    """For each query, positions of the points that the forest lists."""
    size = points.shape[1]
    symbols = max(1, min(SYMBOLS, 63 // (size.bit_length() + 1)))
    rng = np.random.default_rng(size)
    rotations = np.array([[np.linalg.qr(rng.standard_normal((size, size)))[0]
                           for _ in range(symbols)] for _ in range(trees)])
    codes, asked = hash_strings(points, rotations), hash_strings(queries, rotations)
    order = np.argsort(codes, axis=1)
    codes = np.take_along_axis(codes, order, axis=1)
    depth = symbols * (size.bit_length() + 1)
    low, high = np.zeros((2, trees, len(queries)), np.int64)
    high[:] = len(points)
    pending = np.arange(len(queries))
    for cut in range(depth):  # the number of bits that the prefix leaves out
        width = np.uint64(cut)
        start = asked[:, pending] >> width << width
        last = start | np.uint64((1 << cut) - 1)
        left = np.array([np.searchsorted(c, s, "left") for c, s in zip(codes, start)])
        right = np.array([np.searchsorted(c, s, "right") for c, s in zip(codes, last)])
        enough = (right - left).sum(axis=0) >= candidates
        low[:, pending[enough]], high[:, pending[enough]] = left[:, enough], right[:, enough]
        pending = pending[~enough]
        if not len(pending):
            break
    listed = np.zeros(len(points), bool)
    for i in range(len(queries)):
        listed[:] = False
        for tree in range(trees):
            listed[order[tree, low[tree, i]:high[tree, i]]] = True
        yield np.flatnonzero(listed)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def nearest_in_shard(table: pa.Table, asked: pa.Table, k: int, trees: int,
                     candidates: int) -> pa.Table:
    """The k nearest points of one shard for each query, equal vectors looked at once."""
    ids, vectors = table["id"].to_numpy(), matrix(table["vector"])
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    points, which = np.unique(vectors, axis=0, return_inverse=True)
    copies = np.split(ids[np.argsort(which.ravel(), kind="stable")],
                      np.cumsum(np.bincount(which.ravel()))[:-1])
    first = np.array([c[0] for c in copies])
    query_ids, queries = asked["id"].to_numpy(), matrix(asked["vector"])
    found: list[tuple[int, int, float]] = []
    for query_id, query, near in zip(query_ids, queries,
                                     search(points, queries, trees, candidates)):
        scores = (points[near] * query).sum(axis=1)
        if len(near) > k + 1:  # one more, as the query itself may be among them
            limit = np.partition(scores, -k - 1)[-k - 1]
            near, scores = near[scores >= limit], scores[scores >= limit]
        rows = []
        for at in np.lexsort((first[near], -scores)):
            rows += [(scores[at], i) for i in copies[near[at]][:k + 1] if i != query_id]
            if len(rows) >= k and scores[at] < rows[k - 1][0]:
                break
        rows.sort(key=lambda r: (-r[0], r[1]))
        found += [(query_id, i, s) for s, i in rows[:k]]
    query_id, vec_id, score = zip(*found) if found else ((), (), ())
    return pa.table({"query_id": pa.array(query_id, pa.int64()),
                     "vec_id": pa.array(vec_id, pa.int64()),
                     "score": pa.array(score, pa.float64())})


def nearest_neighbours(points: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                       trees: int = TREES, candidates: int = CANDIDATES,
                       shard_points: int = SHARD_POINTS,
                       block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """For each query the k points found with the largest inner product, itself excluded.

    Both tables have an id and a vector column, in this order. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the
    smaller id. Rows without an id, null, zero and non-finite vectors take no
    part; an id given more than once stands for the smallest of its vectors.
    Vectors meet only those of their own length. Without usable rows the
    result is empty.
    """
    def clean(df: DataFrame, name: str) -> DataFrame:
        number, vector = df.columns[:2]
        rows = df.select(F.col(number).cast("long").alias("id"),
                         F.col(vector).cast("array<double>").alias("vector"))
        return stored(rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
                      .groupBy("id").agg(F.min("vector").alias("vector"))
                      .withColumn("size", F.size("vector")), name)

    points, queries = clean(points, "points"), clean(queries, "queries")
    shards = max(1, -(-points.count() // shard_points))
    blocks = max(1, -(-queries.count() // block_queries))

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))))

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            left, right = left.slice(0, 0), right.slice(0, 0)
            return pa.table({"query_id": pa.array([], pa.int64()),
                             "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return nearest_in_shard(left, right, k, trees, candidates)

    keys = ["size", "shard", "block"]
    found = (dealt(points, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(dealt(queries, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInArrow(nearest, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings for each one whose id is divisible by 20."""
    points = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(points, points.where(F.col("vec_id") % 20 == 0))
