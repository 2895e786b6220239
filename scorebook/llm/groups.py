"""Connected components of a link table, for near-duplicate groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.session import checkpoint_root

_BUFFERED = 500_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the given ones: each node with the smallest of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, label[side], low)
            np.minimum.at(new, side, low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by forests, holding a bounded number at a time."""
    def reduced(kept: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        return forest(np.concatenate([k[0] for k in kept]), np.concatenate([k[1] for k in kept]))

    kept: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    for batch in batches:
        kept.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        held += batch.num_rows
        if held >= _BUFFERED:
            kept = [reduced(kept)]
            held = len(kept[0][0])
            if held >= _BUFFERED // 2:
                yield pa.record_batch([pa.array(x) for x in kept[0]], ["u", "v"])
                kept, held = [], 0
    if held:
        yield pa.record_batch([pa.array(x) for x in reduced(kept)], ["u", "v"])


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The group of every linked node: (node, component), the smallest node reachable.

    Nodes are 64-bit integers. Nodes whose only links lead to themselves are left
    out, as are links with a null end. Direction and repetition don't matter.

    Tasks first shrink their own links to forests, so dense groups cost little to
    shuffle. Then alternating star steps hang every node ever closer to the
    smallest of its group: larger neighbours move to a node's smallest neighbour,
    then smaller ones do. A group of any shape settles in logarithmically many steps.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).where("u <> v")
    edges = ends.mapInArrow(_forests, "u long, v long").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least"))
        # Larger neighbours v of u hang under the smallest node that u knows.
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
                 .distinct().checkpoint())
        # Now every link points from a node to a smaller one; those smaller nodes hang under their least.
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = (large.join(least, "u").select(F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("least").alias("v"))
                 .distinct().checkpoint())
        # Settled once no node has two parents and no parent has one itself.
        unsettled = (small.groupBy("u").count().where("count > 1").select("u")
                     .unionByName(small.select("v").distinct().join(small.select("u").distinct(), F.col("v") == F.col("u"), "left_semi").select(F.col("v").alias("u"))))
        edges = small
        if unsettled.isEmpty():
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
