"""Data-quality checks that stand in for declared constraints.

Parquet tables do not enforce keys or NOT NULL, so each constraint is a query
that returns its violations. NOT NULL and type-bound checks gate a write;
primary and foreign key checks report. Every check is one aggregation pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """A write was blocked because a table breaks a declared constraint."""


def _long_form(df: DataFrame, table: str, label: str, counts: dict[str, F.Column]) -> DataFrame:
    """One aggregation producing one row per named count: (table_name, column_name, label)."""
    names = list(counts)
    agg = df.agg(*[c.alias(f"_c{i}") for i, c in enumerate(counts.values())])
    pairs = ", ".join(f"'{n}', _c{i}" for i, n in enumerate(names))
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(names)}, {pairs}) as (column_name, {label})"),
    )


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULLs per required column: (table_name, column_name, null_rows)."""
    return _long_form(df, table, "null_rows",
                      {c: F.count_if(F.col(c).isNull()).cast("bigint") for c in columns})


def digit_violations(df: DataFrame, table: str, digits: dict[str, int]) -> DataFrame:
    """Values whose absolute value reaches 10**p for a number(p) column."""
    return _long_form(df, table, "violations",
                      {c: F.count_if(F.abs(F.col(c)) >= F.lit(10 ** p)).cast("bigint") for c, p in digits.items()})


def length_violations(df: DataFrame, table: str, lengths: dict[str, int]) -> DataFrame:
    """Text values longer than n characters for a varchar(n) column."""
    return _long_form(df, table, "violations",
                      {c: F.count_if(F.length(F.col(c)) > F.lit(n)).cast("bigint") for c, n in lengths.items()})


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or repeated: (table_name, key_value, rows)."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    bad = counted.where(F.col(key).isNull() | (F.col("rows") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rows")


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str, fk: str) -> DataFrame:
    """Child rows whose non-NULL value is absent from the parent column: (fk, orphans)."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    values = child.select(F.col(column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    # Pre-aggregate the child side so the anti join sees each distinct value once.
    per_value = values.groupBy("_parent_key").agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_value.join(keys, "_parent_key", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans")).select(
        F.lit(fk).alias("fk"), "orphans"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def require_none(report: DataFrame, count_col: str, what: str) -> None:
    """Raise ``ConstraintViolation`` when any count of ``report`` is non-zero."""
    bad = report.where(F.col(count_col) > 0).limit(20).collect()
    if bad:
        raise ConstraintViolation(f"{what}: " + "; ".join(str(r.asDict()) for r in bad))
