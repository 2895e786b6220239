"""Loads: staged files not yet loaded go into the raw table, once each.

A file is skipped when the load history holds its path with its current
content key, so a changed file loads again and a re-run adds nothing. Raw
rows, rejects and the history's new entries are published in one commit: a
load that stops halfway has loaded nothing, and the next one takes the same files.
Bulk loads and the streaming load both work this way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.schemas import LOAD_HISTORY_SCHEMA, RAW_SCHEMA
from scorebook.session import new_run_folder
from scorebook.sources import stage as stage_source
from scorebook.sources import tables

HISTORY_TABLE = "load_history"


def _keys(spark: SparkSession, folder: str, loaded: bool) -> DataFrame:
    path = f"{folder}/loaded={str(loaded).lower()}"
    schema = "path string, content_key string"
    return spark.read.schema(schema).parquet(path) if tables.exists(spark, path) else spark.createDataFrame([], schema)


def pending_files(files: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Files that the history lacks with their current content, and their keys (path, content_key).

    The keys are judged first and written down, loaded and pending ones apart. The
    files then meet the shorter of the two lists. That is the list of loaded files in a
    first load and that of pending ones later on, so Spark can send it to the files
    and doesn't shuffle any content.
    """
    spark = files.sparkSession
    folder = new_run_folder(spark, "file-keys")
    known = history.select(F.col("file_name").alias("path"), "content_key", F.lit(True).alias("loaded")).distinct()
    files.select("path", F.md5("content").alias("content_key")).join(known, ["path", "content_key"], "left").select(
        "path", "content_key", F.coalesce("loaded", F.lit(False)).alias("loaded")).write.partitionBy("loaded").parquet(folder)
    loaded, pending = _keys(spark, folder, True), _keys(spark, folder, False)
    first_load = loaded.count() < pending.count()
    keyed = files.withColumn("content_key", F.md5("content"))
    chosen = keyed.join(loaded, ["path", "content_key"], "left_anti") if first_load else keyed.join(pending, ["path", "content_key"], "left_semi")
    return chosen.select(*files.columns), pending


def load(files: DataFrame, history: DataFrame, target: str, version: int) -> None:
    """Load the files that ``history`` lacks into ``target`` as one commit; each is parsed once."""
    spark = files.sparkSession
    chosen, keys = pending_files(files, history)
    with tables.commit(spark, target, version) as staging:
        tables.write_split(stage_source.load_rows(chosen), staging)
        raw = f"{staging}/table={stage_source.RAW_TABLE}"
        rows = spark.read.schema(RAW_SCHEMA).parquet(raw) if tables.exists(spark, raw) else spark.createDataFrame([], RAW_SCHEMA)
        counts = rows.groupBy(F.col("stg_file_name").alias("path"), F.col("stg_file_hashkey").alias("content_key")).agg(F.count("*").alias("row_count"))
        now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")
        tables.write_part(keys.join(counts, ["path", "content_key"], "left").select(
            F.col("path").alias("file_name"), "content_key", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), now.alias("loaded_ts")), staging, HISTORY_TABLE)


def bulk_load(stage: DataFrame, history: DataFrame, target: str, prefix: str = stage_source.MATCH_PREFIX) -> None:
    """Load what neither ``history`` nor an earlier load into ``target`` has taken in."""
    spark = stage.sparkSession
    load(stage_source.match_files(stage, prefix), history.unionByName(load_history(spark, target)), target, max(tables.versions(spark, target), default=0) + 1)


def raw_table(spark: SparkSession, target: str) -> DataFrame:
    return tables.read_commits(spark, target, stage_source.RAW_TABLE, RAW_SCHEMA)


def load_history(spark: SparkSession, target: str) -> DataFrame:
    """What the loads into ``target`` have taken in."""
    return tables.read_commits(spark, target, HISTORY_TABLE, LOAD_HISTORY_SCHEMA)
