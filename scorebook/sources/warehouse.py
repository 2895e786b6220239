"""Layout of a warehouse folder: one Parquet table per name, ``<root>/<name>.parquet``.

The stage table ``match_files`` and the state an earlier load left behind
(``load_history`` and the five ``*_keys`` dimension tables) are read from here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import LOAD_HISTORY_SCHEMA, STAGE_SCHEMA
from scorebook.sources.stage import read_stage_table

STAGE_TABLE = "match_files"
LOAD_HISTORY_TABLE = "load_history"
TEAM_KEYS = "team_keys"
VENUE_KEYS = "venue_keys"
PLAYER_KEYS = "player_keys"
MATCH_TYPE_KEYS = "match_type_keys"
DATE_KEYS = "date_keys"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_stage(spark: SparkSession, root: str) -> DataFrame:
    """The staged files of the warehouse, one row per file."""
    return read_stage_table(spark, table_path(root, STAGE_TABLE))


def stage_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stage rows as they arrive: each new Parquet file named ``match_files*``, and each new part in a folder of that name."""
    reader = spark.readStream.schema(STAGE_SCHEMA).option("recursiveFileLookup", "true")
    return reader.parquet(f"{root.rstrip('/')}/{STAGE_TABLE}*.parquet")


def read_load_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOAD_HISTORY_SCHEMA).parquet(table_path(root, LOAD_HISTORY_TABLE))
