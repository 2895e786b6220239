"""Parquet tables in folders: replace, atomic append and read.

A table that is replaced as a whole has a folder per version, and readers take the newest.
Tables that grow together share a folder of commits, one per append, each with its
version. A commit is written to a hidden staging folder (names starting with ``_``
are ignored by readers) and published with a single folder rename, so a
reader sees all of an append or none of it, and a writer that dies mid-append
leaves only an invisible staging folder behind. This needs a file system with
atomic rename (HDFS, local disks; not plain object stores).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not publish {src} as {dst}")


def staging_folder(path: str) -> str:
    return f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same call."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


@contextmanager
def commit(spark: SparkSession, folder: str, version: int) -> Iterator[str]:
    """A folder to write tables into with ``write_part``; readers see all of them, or none, once the block has ended.

    Commits of one folder have rising versions. If the block fails, nothing of it stays.
    """
    staging, target = staging_folder(folder), f"{folder.rstrip('/')}/commit-{version:012d}"
    if exists(spark, target):
        raise FileExistsError(target)
    try:
        yield staging
        _rename(spark, staging, target)
    except BaseException:
        _delete_own(spark, staging)
        raise


@contextmanager
def _settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings under ``spark.sql`` that hold for one write."""
    names = {f"spark.sql.{name.replace('__', '.')}": value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _write(rows: DataFrame, path: str, by: tuple[str, ...] = (), **settings: str) -> None:
    """Write rows with variants whole: readers take most of each, and splitting them into columns costs more than it saves."""
    with _settings(rows.sparkSession, variant__inferShreddingSchema="false", **settings):
        rows.write.partitionBy(*by).parquet(path)


def write_part(rows: DataFrame, staging: str, name: str, check=None) -> DataFrame:
    """Write one table of a commit; ``check`` reads the written rows and raises to refuse them."""
    path = f"{staging}/table={name}"
    _write(rows, path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    if check is not None:
        check(written)
    return written


def write_split(rows: DataFrame, staging: str) -> None:
    """Write the rows into the tables that their column ``table`` names, in one pass over them."""
    # With a file open for each table, tasks needn't sort their rows by table.
    _write(rows, staging, ("table",), maxConcurrentOutputFileWriters="16")


def versions(spark: SparkSession, folder: str) -> list[int]:
    """The versions committed to a folder, in order."""
    fs, pattern = _fs(spark, f"{folder.rstrip('/')}/commit-*")
    return sorted(int(status.getPath().getName().split("-")[1]) for status in fs.globStatus(pattern) or [])


def read_commits(spark: SparkSession, folder: str, name: str, schema: T.StructType, only: list[int] | None = None) -> DataFrame:
    """All rows of a table that were committed, or those of some versions."""
    chosen = versions(spark, folder) if only is None else only
    paths = [f"{folder.rstrip('/')}/commit-{v:012d}/table={name}" for v in chosen]
    paths = [path for path in paths if exists(spark, path)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The published versions of a replaceable table, oldest first."""
    fs, pattern = _fs(spark, f"{path.rstrip('/')}/version-*")
    return sorted(status.getPath().toString() for status in fs.globStatus(pattern) or [])


def _publish(spark: SparkSession, staged: str, path: str) -> None:
    """Make a written table the newest version at ``path``, in one rename; earlier versions stay as they are."""
    before = _versions(spark, path)
    newest = int(before[-1].rsplit("-", 1)[1]) if before else 0
    _rename(spark, staged, f"{path.rstrip('/')}/version-{newest + 1:012d}")


def write_checked(df: DataFrame, path: str, check=None) -> int:
    """Write ``df`` as the table at ``path`` only if ``check`` accepts the written rows.

    The rows are written once to a staging folder; ``check`` (which raises to
    refuse) reads them there, so the data is computed once, and they become the
    table that ``read_table`` returns only after it passed. There is a whole table to
    read at any time, and queries that run on an earlier version go on with it. Earlier
    versions are left for their owner to delete. Returns the row count.
    """
    spark = df.sparkSession
    staging = staging_folder(path)
    try:
        _write(df, staging)
        staged = spark.read.parquet(staging)
        if check is not None:
            check(staged)
        rows = staged.count()
        _publish(spark, staging, path)
    except BaseException:
        _delete_own(spark, staging)
        raise
    return rows


def write_split_checked(rows: DataFrame, folder: str, parts: dict[str, tuple]) -> dict[str, int]:
    """Write several tables under ``folder`` in one pass, as ``write_split`` does, if the checks accept all of them.

    ``parts`` gives each table's schema and check. Returns the row counts.
    """
    spark = rows.sparkSession
    staging = staging_folder(folder)
    write_split(rows, staging)
    counts = {}
    for name, (schema, check) in parts.items():
        path = f"{staging}/table={name}"
        if not exists(spark, path):
            spark.createDataFrame([], schema).write.parquet(path)
        staged = spark.read.schema(schema).parquet(path)
        if check is not None:
            check(staged)
        counts[name] = staged.count()
    for name in parts:
        _publish(spark, f"{staging}/table={name}", f"{folder}/{name}")
    _delete_own(spark, staging)
    return counts


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest version of a table written by ``write_checked`` or ``write_split_checked``."""
    written = _versions(spark, path)
    if not written:
        raise FileNotFoundError(path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(written[-1])
