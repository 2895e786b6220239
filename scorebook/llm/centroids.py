"""Centroid clustering in whole numbers, with an equal-average equal-variance search for the nearest centroid.

Centroids are sorted by the mean of their components. For each vector the search
starts at its own mean and goes outward. The squared distance is at least the
squared difference of the sums over the number of components, so the scan ends once
that passes the best distance so far. Adding the squared difference of the deviations
from the mean gives a closer bound that rejects single centroids. Only the others are
compared component by component, in exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.stored import stored

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64


def _deviation(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The length of what is left of each vector without its mean."""
    return np.sqrt(np.maximum((vectors * vectors).sum(axis=1) - sums.astype(float) ** 2 / vectors.shape[1], 0))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; of equally near ones, the smaller number."""
    sums = centroids.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    ranked, sums, deviation = centroids[order], sums[order], _deviation(centroids, centroids.sum(axis=1))[order]
    own_sum = vectors.sum(axis=1)
    own_deviation = _deviation(vectors, own_sum)
    best, label = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), len(centroids))
    above = np.searchsorted(sums, own_sum)
    below = above - 1
    rows = np.arange(len(vectors))
    while len(rows):
        down = np.where(below[rows] >= 0, own_sum[rows] - sums[below[rows]], np.inf)
        up = np.where(above[rows] < len(sums), sums[np.minimum(above[rows], len(sums) - 1)] - own_sum[rows], np.inf)
        bound = np.minimum(down, up) ** 2 / vectors.shape[1]
        # Distances are whole, so half of one leaves room for the rounding of the bounds.
        limit = best[rows] * (1 + 1e-9) + 0.5
        going = bound <= limit
        rows, bound, limit, lower = rows[going], bound[going], limit[going], (down <= up)[going]
        at = np.where(lower, below[rows], above[rows])
        below[rows] -= lower
        above[rows] += ~lower
        close = bound + (own_deviation[rows] - deviation[at]) ** 2 <= limit
        some, at = rows[close], at[close]
        distance = ((vectors[some] - ranked[at]) ** 2).sum(axis=1)
        better = (distance < best[some]) | ((distance == best[some]) & (order[at] < label[some]))
        best[some[better]], label[some[better]] = distance[better], order[at[better]]
    return label, best


def _matrix(column: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", dimensions: int = DIMENSIONS, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """Clusters of all vectors: (id, cluster, distance, cluster_inertia, inertia, centroid), a row for each vector kept.

    Components become floor(scale * x). Vectors of another length and those with a
    null, non-finite or too large component (whose distances would not fit 64 bits;
    for 64 components, from 2 million on) are left out. The first centroids are the
    vectors with the smallest SHA-256 of ``seed:id``. In each round every vector goes
    to its nearest centroid, and each centroid moves to the mean of its vectors,
    rounded down; one without vectors stays. ``distance`` is squared, and the
    inertias are its sums over the cluster and over all vectors. Repeated rows count
    each. With fewer vectors than clusters, each starts a cluster.
    """
    widest = math.isqrt(2**62 // dimensions) // 2

    def whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitting = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("v")), dimensions), False))
            values = np.floor(fitting.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(-1, dimensions)
            usable = (np.abs(values) < widest).all(axis=1)
            numbers = values[usable].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(numbers) + 1) * dimensions, pa.int32()), pa.array(numbers.ravel()))
            yield pa.record_batch([fitting.column("id").filter(pa.array(usable)), lists], ["id", "v"])

    kind = vectors.schema[id_column].dataType.simpleString()
    # Small whole numbers take a fraction of the space that the components took, and every round reads them.
    kept = stored(vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("v")).mapInArrow(whole_numbers, f"id {kind}, v array<int>"), "whole-vectors")
    first = kept.where("id is not null").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "v").limit(clusters)
    centroids = _matrix(first.select("v").toArrow().column("v"), dimensions)

    def totals(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The sum of every component and the number of vectors, by centroid, over a whole task."""
        total = np.zeros((len(centroids), dimensions + 1), np.int64)
        for batch in batches:
            numbers = _matrix(batch.column("v"), dimensions)
            label, _ = nearest_centroids(numbers, centroids)
            np.add.at(total, label, np.concatenate([numbers, np.ones((len(numbers), 1), np.int64)], axis=1))
        yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "total"])

    for _ in range(rounds if len(centroids) else 0):
        # One row for each component of each centroid.
        found = kept.mapInArrow(lambda batches, now=centroids: totals(batches, now), "cell int, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(centroids.shape[0] * (dimensions + 1), np.int64)
        total[found.column("cell").to_numpy()] = found.column("total").to_numpy()
        total = total.reshape(len(centroids), -1)
        count = total[:, -1:]
        centroids = np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_matrix(batch.column("v"), dimensions), centroids)
            yield pa.record_batch([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    labelled = stored(kept.mapInArrow(label, f"id {kind}, cluster int, distance long"), "labelled-vectors")
    inertia = {r.cluster: r.inertia for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # a row for each cluster
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), centroid.tolist()) for c, centroid in enumerate(centroids)]
    named = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return labelled.join(F.broadcast(named), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
