"""A Merkle manifest of a dataset: one root digest, and for every row a witness that ties it to the root.

Rows are leaves, in order, of one tree for each part of the dataset; the roots of
the parts are the leaves of the tree above. On each level two neighbours are hashed
into one, and a last one without a neighbour is hashed alone.

Witnesses grow while leaves are appended: subtrees stay open until their sibling is
complete, and then each side's leaves take the other's digest into their witnesses.
Tasks do so for blocks of leaves whose places are aligned, so a block's root is a
node of the whole tree. The roots of the blocks are appended in the same way, and
what they collect completes the witnesses of their leaves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.stored import stored

#: Levels of the tree that one task's block covers.
BLOCK_LEVELS = 9
_WITNESS = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


class GrowingTree:
    """Collects every leaf's witness, as (digest before, digest after) level by level, while leaves are appended."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self._open: list[tuple[int, int, str]] = []  # height, first leaf and digest of complete subtrees without their sibling

    def append(self, digest: str) -> None:
        self._open.append((0, len(self.witnesses), digest))
        self.witnesses.append([])
        while len(self._open) > 1 and self._open[-1][0] == self._open[-2][0]:
            self._join()

    def _join(self) -> None:
        """Hash the last two subtrees into one, and give each side's leaves the digest of the other."""
        _, middle, after = self._open.pop()
        height, first, before = self._open.pop()
        for witness in self.witnesses[first:middle]:
            witness.append(("", after))
        for witness in self.witnesses[middle:]:
            witness.append((before, ""))
        self._open.append((height + 1, first, hashlib.sha256((before + after).encode()).hexdigest()))

    def close(self, height: int) -> None:
        """Complete all subtrees up to ``height``, where one is left; a subtree without a sibling is hashed alone."""
        while len(self._open) > 1 or self._open[0][0] < height:
            if len(self._open) > 1 and self._open[-1][0] == self._open[-2][0]:
                self._join()
                continue
            level, first, digest = self._open.pop()
            for witness in self.witnesses[first:]:
                witness.append(("", ""))
            self._open.append((level + 1, first, hashlib.sha256(digest.encode()).hexdigest()))


def _append_block(block: pa.Table, levels: int) -> pa.Table:
    """Append the nodes of one block in order; every node gets a witness up to the block's root."""
    block = block.take(pa.array(np.argsort(block.column("position").to_numpy())))
    height = min(levels, (block.column("nodes")[0].as_py() - 1).bit_length())
    tree = GrowingTree()
    for digest in block.column("digest").to_pylist():
        tree.append(digest)
    tree.close(height)
    steps = [step for witness in tree.witnesses for step in witness]
    sides = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["before", "after"])
    witnesses = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * height, pa.int32()), sides)
    return block.append_column("witness", witnesses)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of every ``tree`` from 0 in ``order`` (position) and count them (nodes).

    Rows are dealt out in ranges, each sorted and written down by its own task; only the sizes of ranges are added up.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id())
    ranges = stored(ranges, "ordered-leaves").withColumn("range", F.shiftright("at", 33))  # the upper bits number the task
    sizes = ranges.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("nodes"))
    return ranges.join(offsets, ["tree", "range"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _witnessed(nodes: DataFrame, levels: int) -> DataFrame:
    """Add to all nodes (tree, position, nodes, digest) their witnesses up to the root of their tree."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in nodes.schema)}, witness {_WITNESS}"
    block = F.shiftright("position", levels)
    grown = stored(nodes.groupBy("tree", block).applyInArrow(lambda group: _append_block(group, levels), schema), "witnesses")
    if (grown.agg(F.max("nodes")).first()[0] or 0) <= 1 << levels:
        return grown
    roots = grown.where(F.col("position") % (1 << levels) == 0).select(
        "tree", block.alias("position"), (F.shiftright(F.col("nodes") - 1, levels) + 1).alias("nodes"), folded(F.col("digest"), F.col("witness")).alias("digest"))
    above = _witnessed(roots, levels).select("tree", F.col("position").alias("block"), F.col("witness").alias("rest"))
    return grown.withColumn("block", block).join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "rest")).drop("block", "rest")


def manifest(rows: DataFrame, columns: list[str], id_column: str = "doc_id", part: str = "lang", also: dict[str, Column] | None = None,
             block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of a table: (id, leaf, subroot, root, witness), a row for each input row.

    ``leaf`` is the digest of ``columns``. The rows of each ``part`` ascend by id,
    then by leaf, and lead to ``subroot``; parts ascend by their text's bytes, null
    first, and lead to ``root``. ``witness`` lists what stands before and after the
    row's node on each level up to the root. ``also`` names further columns to keep.
    Repeated rows are leaves of their own. An empty table gives no rows.
    """
    also = also or {}
    # Null sorts before every text, as the empty text does before those with a mark.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = stored(rows.select(F.col(id_column).alias("id"), tree.alias("tree"), row_digest(*[F.col(c) for c in columns]).alias("digest"),
                                F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in also.items()]).alias("also")), "leaves")
    grown = _witnessed(_placed(leaves, ["id", "digest"]), block_levels)
    subroots = stored(grown.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("part"), folded(F.col("digest"), F.col("witness")).alias("digest")), "subroots")
    top = _witnessed(_placed(subroots, ["part"]), block_levels).select(
        F.col("part").alias("tree"), F.col("digest").alias("subroot"), folded(F.col("digest"), F.col("witness")).alias("root"), F.col("witness").alias("rest"))
    return grown.join(top, "tree").select(F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", F.concat("witness", "rest").alias("witness"),
                                          *[F.col("also")[n].alias(n) for n in also])
