"""Loads of unusual stages: part files, long texts, repeated keys, trailing text, and tables written again."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorebook import jobs
from scorebook.functions.json import accept_duplicate_keys, parse_single_json
from scorebook.plans import bulk_load, curated
from scorebook.plans.full_build import full_refresh
from scorebook.sources import stage, tables, warehouse
from scorebook.streaming.refresh import IncrementalRefresh


def _as_part_files(spark, data_dir, scratch):
    """The smallest warehouse with its stage as a folder of part files."""
    source = f"{data_dir}/sf0.001"
    for name in ("load_history", "team_keys", "venue_keys", "player_keys", "match_type_keys", "date_keys"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{source}/match_files.parquet").repartition(3).write.parquet(f"{scratch}/match_files.parquet")
    return scratch


def test_stream_reads_every_part_file(spark, data_dir, scratch):
    root = _as_part_files(spark, data_dir, scratch)
    key = ["stg_file_name", "stg_file_row_number"]
    streamed = sorted(map(tuple, jobs.stream_ingest(spark, root).select(*key).collect()))
    loaded = sorted(map(tuple, jobs.bulk_load_raw(spark, root).select(*key).collect()))
    assert streamed == loaded and streamed


@pytest.mark.parametrize(("text", "valid"), [
    ('{"a": 1}', True), (' [1, 2]\n', True), ("null", True), ('{"a": 1, "a": 2}', True), (json.dumps({"notes": "x" * 20_500_000}), True),
    ("", False), ('{"a": 1} x', False), ('{"a": 1}{"b": 2}', False), ('{"a": 1},{"b": 2}', False), ('{"a": 1', False), ('1],["x"', False),
])
def test_one_complete_json_value(spark, text, valid):
    accept_duplicate_keys(spark)
    rows = spark.createDataFrame([(text,)], "text string")
    ok, _ = parse_single_json(F.col("text"))
    assert rows.select(ok.alias("ok")).first().ok is valid


def test_variants_are_written_whole(spark, data_dir, scratch):
    files = stage.match_files(warehouse.read_stage(spark, f"{data_dir}/sf0.001"))
    raw = tables.write_part(stage.loaded_records(files), scratch, "raw")
    loaded = spark.conf.get("spark.sql.variant.inferShreddingSchema")
    tables.write_split(stage.load_rows(files), f"{scratch}/split")
    assert spark.conf.get("spark.sql.variant.inferShreddingSchema") == loaded
    written = [f for folder in (f"{scratch}/table=raw", f"{scratch}/split/table=match_raw_table") for f in Path(folder).glob("*.parquet")]
    assert written and all("typed_value" not in str(pq.read_metadata(f).schema) for f in written) and raw.count()


def test_a_second_refresh_replaces_the_tables(spark, data_dir, scratch):
    out = f"{scratch}/out"
    full_refresh(spark, f"{data_dir}/sf0.001", out)
    second = {r.table_name: r.row_count for r in full_refresh(spark, f"{data_dir}/odd", out).collect()}
    assert tables.read_table(spark, f"{out}/match_raw_table").count() == second["match_raw_table"]
    assert second["match_raw_table"] == jobs.file_lineage(spark, f"{data_dir}/odd").count()


def test_a_refused_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    tables.write_checked(spark.range(3), path)

    def refuse(rows):
        raise ValueError("refused")
    with pytest.raises(ValueError, match="refused"):
        tables.write_checked(spark.range(5), path, refuse)
    assert tables.read_table(spark, path).count() == 3


def test_a_replaced_table_can_be_read_at_any_time(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    tables.write_checked(spark.range(3), path)
    reader = tables.read_table(spark, path)

    def stop(*_):
        raise OSError("stopped")
    with monkeypatch.context() as broken, pytest.raises(OSError, match="stopped"):
        broken.setattr(tables, "_rename", stop)
        tables.write_checked(spark.range(5), path)
    assert tables.read_table(spark, path).count() == 3
    for rows in range(4, 16):
        tables.write_checked(spark.range(rows), path)
        assert tables.read_table(spark, path).count() == rows
    assert reader.count() == 3


def test_a_stopped_bulk_load_is_repeated_once(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/odd"
    files, history = warehouse.read_stage(spark, root), warehouse.read_load_history(spark, root)

    def stop(*_):
        raise OSError("stopped")
    with monkeypatch.context() as broken, pytest.raises(OSError, match="stopped"):
        broken.setattr(tables, "_rename", stop)
        bulk_load.bulk_load(files, history, scratch)
    assert bulk_load.raw_table(spark, scratch).isEmpty() and bulk_load.load_history(spark, scratch).isEmpty()
    for _ in range(2):
        bulk_load.bulk_load(files, history, scratch)
        assert bulk_load.raw_table(spark, scratch).count() == jobs.bulk_load_raw(spark, root).count()


def test_both_loads_write_the_same_history(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    columns = ("file_name", "content_key", "row_count")
    expected = sorted(map(tuple, jobs.updated_load_history(spark, root).select(*columns).collect()))
    refresh = IncrementalRefresh(spark, root, f"{scratch}/state")
    refresh.run(through="raw")
    assert sorted(map(tuple, refresh.load_history().select(*columns).collect())) == expected
    files = warehouse.read_stage(spark, root)
    assert stage.unloaded_files(stage.match_files(files), refresh.load_history()).isEmpty()
    bulk_load.bulk_load(files, refresh.load_history(), f"{scratch}/bulk")
    assert bulk_load.raw_table(spark, f"{scratch}/bulk").isEmpty()
    per_file = {r.stg_file_name: r["count"] for r in refresh.read("match_raw_table").groupBy("stg_file_name").count().collect()}
    assert {r.file_name: r.row_count for r in refresh.read("load_history").collect() if r.row_count} == per_file


def test_a_copy_of_an_old_version_undoes_no_correction(spark):
    """Made-up arrivals: match 1 is corrected and its first version sent again; match 2 comes twice."""
    rows = [(1, "a", 1, "old", 1), (1, "b", 1, "new", 2), (1, "c", 1, "old", 3), (2, "d", 1, "same", 1), (2, "e", 1, "same", 2), (None, "f", 1, "x", 9)]
    matches = spark.createDataFrame(rows, "match_type_number long, stg_file_name string, stg_file_row_number long, stg_file_hashkey string, stg_modified_ts int")
    assert {(r.match_type_number, r.stg_file_name) for r in curated.current_rows(matches).collect()} == {(1, "b"), (2, "d")}
