"""Near duplicates and nearest neighbours against all pairs."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tractlens.llm.components import connected_components
from tractlens.llm.hash_forest import nearest_neighbours
from tractlens.llm.simhash import (covering_masks, fingerprint, keep_one_of_each_group, near_links,
                                   near_duplicates)


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_leave_out_any_few_bits():
    rng = np.random.default_rng(1)
    for distance in (1, 3, 4):
        masks = covering_masks(distance)
        for _ in range(500):
            bits = sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
            assert any(not m & bits for m in masks)


def test_components_equal_union_find(spark):
    rng = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in rng.integers(-300, 300, (280, 2))]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(5, 5), (-5000, 5)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = groups({n for p in links for n in p}, links)
    assert {n: r for n, r in want.items() if n != r} == got


def test_links_join_all_values_within_the_distance(spark):
    rng = np.random.default_rng(3)
    values = {int(v) for v in rng.integers(-2**63, 2**63 - 1, 200)}
    for v in list(values)[:40]:  # chains of steps within and just beyond the distance
        for _ in range(12):
            flips = rng.choice(63, int(rng.integers(2, 7)), replace=False)
            values.add(v := v ^ sum(1 << int(b) for b in flips))
    near = [(a, b) for a in values for b in values
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    want = groups(values, near)
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    for part_size in (4096, 3):
        links = near_links(frame, 4, part_size).collect()
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links)
        assert groups(values, links) == want


def test_near_duplicates_of_odd_and_real_documents(spark, odd_docs, no_docs, sf001):
    for docs in (odd_docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        texts = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
        prints = {t: plain_fingerprint(t) for _, t in texts}
        assert all(fingerprint((t or "").encode()) & (2**64 - 1) == p for t, p in prints.items())
        near = [(a, b) for a in prints.values() for b in prints.values()
                if (a ^ b).bit_count() <= 4]
        root = groups(set(prints.values()), near)
        smallest = {}
        for i, t in texts:
            if i is not None:
                r = root[prints[t]]
                smallest[r] = min(i, smallest.get(r, i))
        want = sorted(((i, prints[t], smallest.get(root[prints[t]])) for i, t in texts), key=str)
        got = near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
        assert want == sorted(((i, f & (2**64 - 1), c) for i, f, c in got), key=str)
        kept = keep_one_of_each_group(docs)
        assert kept.columns == docs.columns and kept.count() == len(set(root.values()))
    assert near_duplicates(no_docs).count() == keep_one_of_each_group(no_docs).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int, vector int")


def best(points, query_id, query, k=20):
    scores = [(-float(np.dot(np.float64(v), np.float64(query))), i) for i, v in points.items()
              if i != query_id]
    return [i for _, i in sorted(scores)[:k]]


def test_forest_finds_nine_of_ten_neighbours(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((12_000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    table = vectors(spark, [(i, p.tolist(), 0, 0) for i, p in enumerate(points)])
    got = nearest_neighbours(table, table.where("vec_id % 400 = 0")).groupBy("query_id").agg(
        F.collect_list("vec_id").alias("found")).collect()
    known = dict(enumerate(points))
    hits = [len(set(r["found"]) & set(best(known, r["query_id"], points[r["query_id"]])))
            for r in got]
    assert len(hits) == 30 and sum(hits) >= 0.9 * 20 * 30


def test_forest_takes_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-2, 3, 6).tolist()) for i in range(1, 300)]
    rows += [(i, [3.0, 1.0, 0.0, 0.0, 0.0, 1.0]) for i in range(300, 600)]
    good = {i: v for i, v in rows if any(v)}
    bad = [(900, None), (901, [0.0] * 6), (902, [float("nan")] + [1.0] * 5), (904, [None] * 6),
           (903, [float("inf")] + [1.0] * 5), (None, [1.0] * 6), (905, [])]
    table = vectors(spark, [(i, v and [x if x is None else float(x) for x in v], 0, 0)
                            for i, v in rows + rows[:5] + bad])
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), shard_points=100,
                                block_queries=7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == float(np.dot(good[r["query_id"]], good[r["vec_id"]]))
    assert got == {i: best(good, i, v) for i, v in good.items() if i % 20 == 0}
    few = vectors(spark, [(20, [1.0, 0.0], 0, 0), (1, [1.0, 1.0], 0, 0)])
    assert [tuple(r) for r in nearest_neighbours(few, few.where("vec_id = 20")).collect()] == [
        (20, 1, 1, 1.0)]
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0
