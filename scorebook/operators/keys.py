"""Surrogate keys: gapless integer ids for dimension members, stable across loads.

Parquet tables have no identity columns, so ids are computed. Two strategies:

- ``ordered_ids``: ids in a required sort order. Members are grouped by a coarse
  key that follows the order (the first letters of a name, the month of a date),
  numbered within each group in parallel, and offset by the sizes of the groups
  before. Only group sizes are ever ordered as a whole.
- ``bucketed_ids``: ids when the assignment order is free. Members are hashed
  into a fixed number of buckets, numbered within each bucket in parallel, and
  offset by the sizes of the preceding buckets (one row per bucket). Ids are
  deterministic, distinct and gapless, and no member set is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _offset(start_after: int | Column) -> Column:
    return F.coalesce(start_after if isinstance(start_after, Column) else F.lit(start_after), F.lit(0)).cast("bigint")


def ordered_ids(members: DataFrame, order: list[Column], id_col: str, split: Column, start_after: int | Column = 0) -> DataFrame:
    """Number distinct ``members`` 1, 2, ... (after ``start_after``) in ``order``.

    ``split`` must never fall while ``order`` rises; a null ``split`` comes last.
    """
    tagged = members.withColumn("_group", split)
    ranked = tagged.withColumn("_rank", F.row_number().over(Window.partitionBy("_group").orderBy(*order)))
    sizes = tagged.groupBy("_group").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(F.col("_group").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_group").alias("_of"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    numbered = ranked.join(offsets, F.col("_group").eqNullSafe(F.col("_of")))
    return numbered.select((_offset(start_after) + F.col("_before") + F.col("_rank")).cast("bigint").alias(id_col), *members.columns)


def bucketed_ids(members: DataFrame, keys: list[str], id_col: str, start_after: int | Column = 0,
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Number distinct ``members`` (unique on ``keys``) without a global ordering step."""
    tagged = members.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    ranked = tagged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(k).asc_nulls_last() for k in keys]))
    )
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most `buckets` rows: a running total over them is cheap and safe to broadcast.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    numbered = ranked.join(F.broadcast(offsets), "_bucket")
    return numbered.select(
        (_offset(start_after) + F.col("_before") + F.col("_rank")).cast("bigint").alias(id_col), *members.columns
    )


def max_id(table: DataFrame, id_col: str) -> Column:
    """The largest id of ``table`` as a scalar subquery (NULL when empty)."""
    return table.agg(F.max(id_col)).scalar()


def new_members(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct candidate rows absent from ``existing`` (same columns; NULL equals NULL)."""
    return candidates.distinct().subtract(existing)
