"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.groups import components, forest
from scorebook.session import checkpoint_root

SAMPLE = 20_000
CELL = 6_000
MOST_CELLS = 1_024
_BLOCK = 8_192
_SLICE = 512  # rows of a block that are multiplied at a time
_ROUNDS = 10


def spherical_cells(sample: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors, by rounds of assigning and averaging."""
    picks = np.linspace(0, len(sample) - 1, min(cells, len(sample))).astype(int)
    centres = sample[picks]
    for _ in range(_ROUNDS):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1)
        centres = np.where(size[:, None] > 1e-9, sums / np.maximum(size, 1e-9)[:, None], centres)
    return centres


def widest_gap(threshold: float) -> float:
    """How far the nearer of two linked vectors can lie from the border between their cells, with room for rounding."""
    return math.sqrt(max(2 - 2 * threshold, 0)) / 2 + 1e-6


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors; null where a vector is null, zero, or holds a null or non-finite component."""
    for batch in batches:
        out = []
        for row in batch.column(1):
            values = row.values.to_numpy(zero_copy_only=False).astype(np.float64) if row.is_valid else np.zeros(0)
            most = np.abs(values).max() if len(values) else 0.0
            usable = np.isfinite(values).all() and most > 0
            # Dividing by the largest component first keeps squares in range; adding 0.0 turns -0.0 into 0.0.
            scaled = values / most if usable else values
            out.append(scaled / np.linalg.norm(scaled) + 0.0 if usable else None)
        yield pa.record_batch([batch.column(0), pa.array(out, pa.list_(pa.float64()))], ["id", "v"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _assigner(centres: dict[int, tuple[int, np.ndarray]], cells: int, margin: float):
    """``centres`` holds the first cell number and the centres for each vector length that has several cells; the others have one each."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give every vector its home cell and those whose border lies within the margin."""
        for batch in batches:
            lengths = pc.list_value_length(batch.column("v")).to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                first, middles = centres.get(length, (cells + length, np.ones((1, length))))
                between = np.sqrt(np.maximum(2 - 2 * middles @ middles.T, 1e-12))
                near = _matrix(part.column("v")) @ middles.T
                home = near.argmax(axis=1)
                gap = (near[np.arange(len(near)), home][:, None] - near) / between[home]
                held = pa.array([first + np.flatnonzero(row) for row in gap <= margin], pa.list_(pa.int32()))
                yield pa.record_batch([*part.columns, pa.array(first + home, pa.int32()), held], [*part.schema.names, "home", "cells"])
    return assign


def _linker(threshold: float, cells: int):
    def link(table: pa.Table) -> pa.Table:
        """Compare a block of a cell's residents with another block or itself: links and a smaller connected node per vector."""
        cell, first, second = (table.column(c)[0].as_py() for c in ("cell", "first", "second"))
        block = table.column("block").to_numpy()
        rows = np.flatnonzero(block == first), np.flatnonzero(block == second)
        vectors, node, copies, home = _matrix(table.column("v")), *(table.column(c).to_numpy() for c in ("node", "copies", "home"))
        held = table.column("cells").combine_chunks()
        # A vector in the only cell of its length has no other; all these count as the last column.
        member = np.zeros((len(node), cells + 1), bool)
        member[np.repeat(np.arange(len(node)), held.value_lengths().to_numpy()), np.minimum(held.flatten().to_numpy(), cells)] = True
        others = vectors[rows[1]].T
        links = np.zeros(len(node))
        trees = [(node[:0], node[:0])]
        for at in range(0, len(rows[0]), _SLICE):
            some = rows[0][at:at + _SLICE]
            a, b = np.nonzero(vectors[some] @ others >= threshold)
            a, b = some[a], rows[1][b]
            # Where both homes hold the pair, it counts in the first of them.
            keep = a < b if first == second else (home[b] >= cell) | ~member[a, np.minimum(home[b], cells)]
            a, b = a[keep], b[keep]
            links += np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
            trees.append(forest(node[a], node[b]))
        child, root = forest(*(np.concatenate(side) for side in zip(*trees, strict=True)))
        linked = np.flatnonzero(links)
        return pa.table({"node": np.concatenate([node[linked], child]), "links": np.concatenate([links[linked].astype(np.int64), np.zeros(len(child), np.int64)]),
                         "root": np.concatenate([node[linked], root])})
    return link


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                           margin: float | None = None, cell_size: int = CELL, sample: int = SAMPLE) -> DataFrame:
    """Links between all vectors with a cosine of ``threshold`` or more, in double precision.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links, itself included)
    and ``kept`` (whether it is that one).

    Spherical k-means on at most about ``sample`` vectors, picked by hash, sets
    the cells; every vector is compared. Each has a home cell and also visits the
    cells whose border is at most ``margin`` away. Linked vectors are at most
    sqrt(2 - 2 * threshold) apart, so one of them lies within half that of the
    border between their cells. That is the default, which finds every link; a
    smaller margin saves work but misses some.

    Null and zero vectors and those with null or non-finite components link with
    nothing, nor do rows without an id. Vectors link only with others of their length.
    Equal vectors are compared once and counted each. A cell of any size is
    compared in blocks, each block of its residents with every block in its own task.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    margin = widest_gap(threshold) if margin is None else margin
    rows = (vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("v"))
            .mapInArrow(_unit, f"id {vectors.schema[id_column].dataType.simpleString()}, v array<double>"))
    usable = F.col("id").isNotNull() & F.col("v").isNotNull()
    rows = rows.select("id", F.when(usable, F.xxhash64("v")).alias("node"), F.when(usable, F.col("v")).alias("v")).checkpoint()
    distinct = rows.where("node is not null").groupBy("node").agg(F.first("v").alias("v"), F.count("*").alias("copies"), F.min("id").alias("first_id"))
    # Each length with more vectors than a cell holds is divided on its own.
    centres: dict[int, tuple[int, np.ndarray]] = {}
    cells = 0
    for length, n in sorted(map(tuple, distinct.groupBy(F.size("v")).count().where(F.col("count") > cell_size).collect())):
        alike = distinct.where(F.size("v") == length)
        picked = alike.where(F.pmod("node", F.lit(math.ceil(n / sample))) == 0).select("v").toArrow()
        fit = _matrix((picked if picked.num_rows else alike.select("v").limit(1).toArrow()).column("v"))
        middles = spherical_cells(fit, min(MOST_CELLS, math.ceil(n / cell_size)))
        centres[length] = cells, middles
        cells += len(middles)

    placed = distinct.select("node", "v", "copies").mapInArrow(
        _assigner(centres, cells, margin), "node long, v array<double>, copies long, home int, cells array<int>").checkpoint()
    # A cell's residents fill its first blocks and its visitors the others; only pairs with a resident are compared.
    visits = placed.withColumn("cell", F.explode("cells")).withColumn("resident", F.col("home") == F.col("cell"))
    blocks = visits.groupBy("cell").agg(*[F.ceil(F.count(F.when(c, 1)) / _BLOCK).cast("int").alias(n) for c, n in ((F.col("resident"), "own"), (~F.col("resident"), "guests"))])
    own = F.pmod(F.xxhash64("node"), F.col("own")).cast("int")
    guest = (F.col("own") + F.pmod(F.xxhash64("node"), F.col("guests"))).cast("int")
    met = F.col("own") + F.when(F.col("resident"), F.col("guests")).otherwise(0)
    dealt = (visits.join(blocks, "cell").where("own > 0").withColumn("block", F.when(F.col("resident"), own).otherwise(guest))
             .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
             .select("cell", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "node", "v", "copies", "home", "cells"))
    found = dealt.groupBy("cell", "first", "second").applyInArrow(_linker(threshold, cells), "node long, links long, root long").checkpoint()

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found, "node", "root").withColumnRenamed("node", "member")
    nodes = (distinct.select("node", "copies", "first_id").join(links, "node", "left").join(groups, F.col("node") == F.col("member"), "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(smallest, "component").select(
        F.col("node").alias("known"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select("id", "node").join(named, F.col("node") == F.col("known"), "left")
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id"),
                      F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"))
