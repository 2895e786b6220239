"""Centroid clustering against a plain computation over all pairs."""

import hashlib
import math
import random

import numpy as np

from scorebook.llm import centroids

VECTORS = "vec_id long, embedding array<float>, cluster string"


def _plain_clusters(rows, clusters, rounds):
    kept = {i: [math.floor(64 * float(x)) for x in v] for i, v, _ in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    now = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(now))
    for _ in range(rounds):
        groups = [[] for _ in now]
        for v in kept.values():
            groups[nearest(v)[1]].append(v)
        now = [[sum(column) // len(g) for column in zip(*g, strict=True)] if g else c for g, c in zip(groups, now, strict=True)]
    return {i: nearest(v) for i, v in kept.items()}, now


def test_clusters_equal_those_of_a_plain_computation(spark):
    rng = random.Random(5)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [float(np.float32(m + rng.gauss(0, 0.3))) for m in middles[i % 6]], "x") for i in range(300)]
    rows += [(i + 300, rows[i][1], None) for i in range(40)]  # equal vectors
    rows += [(400, None, "x"), (401, [], "x"), (402, [1.0] * 63, "x"), (403, [None] + [1.0] * 63, "x"), (404, [float("nan")] + [1.0] * 63, "x"),
             (405, [float("inf")] + [1.0] * 63, "x"), (406, [0.0] * 64, "x"), (407, [1e30] + [0.0] * 63, "x")]
    expected, final = _plain_clusters([r for r in rows if r[0] != 407], 16, 3)
    found = {r.vec_id: r for r in centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()}
    assert {i: (r.distance, r.cluster) for i, r in found.items()} == expected
    assert {r.inertia for r in found.values()} == {sum(d for d, _ in expected.values())}
    for r in found.values():
        assert r.centroid == final[r.cluster] and r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)


def test_nearest_centroids_prefer_the_smaller_number_of_equally_near_ones():
    rng = np.random.default_rng(2)
    vectors, middles = rng.integers(-3, 4, (500, 4)), rng.integers(-3, 4, (40, 4))
    distances = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
    label, best = centroids.nearest_centroids(vectors, middles)
    assert (label == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0] * 64, "x"), (1, [1.0] * 64, "x"), (2, [0.5] * 64, "x")], VECTORS)
    assert sorted((r.vec_id, r.distance) for r in centroids.cluster_vectors(few).collect()) == [(1, 0), (1, 0), (2, 0)]
    assert centroids.cluster_vectors(few.where("vec_id > 5")).count() == 0
