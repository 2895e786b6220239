"""Small decision tables, written to the shared checkpoint location."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.session import new_run_folder


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write a table and read it back, so later steps see fixed rows and Spark knows their size.

    With a known size, Spark broadcasts the table in a join only while it is small.
    """
    folder = new_run_folder(table.sparkSession, label)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
