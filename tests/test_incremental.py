"""Incremental refresh: re-runs append nothing, stops resume cleanly, waves equal one run."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorebook import jobs
from scorebook.streaming.refresh import APPENDED_TABLES, IncrementalRefresh
from scorebook.sources import warehouse

KEY_TABLES = [warehouse.LOAD_HISTORY_TABLE, warehouse.TEAM_KEYS, warehouse.VENUE_KEYS, warehouse.PLAYER_KEYS,
              warehouse.MATCH_TYPE_KEYS, warehouse.DATE_KEYS]


def named_facts(refresh: IncrementalRefresh):
    """Match fact rows with ids replaced by names, so runs that number differently compare equal."""
    teams = refresh.read("team_dim")
    f = refresh.read("match_fact")
    for col in ("team_a_id", "team_b_id", "toss_winner_team_id", "winner_team_id"):
        f = f.join(teams.select(F.col("team_id").alias(col), F.col("team_name").alias(col[:-3])), col).drop(col)
    f = f.join(refresh.read("venue_dim"), "venue_id").drop("venue_id")
    f = f.join(refresh.read("date_dim").select("date_id", "full_dt"), "date_id").drop("date_id")
    f = f.join(refresh.read("match_type_dim"), "match_type_id").drop("match_type_id")
    return sorted(tuple(sorted(r.asDict().items())) for r in f.collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_rerun_appends_nothing(spark, small):
    rows = {r.table_name: r.rows_appended for r in jobs.noop_refresh(spark, small).collect()}
    assert set(rows) == set(APPENDED_TABLES)
    assert all(v == 0 for v in rows.values())


def test_stopped_refresh_ends_like_one_run(spark, small, scratch):
    stopped = {r.table_name: r.row_count for r in jobs.refresh_after_stop(spark, small).collect()}
    one = IncrementalRefresh(spark, small, f"{scratch}/one")
    one.run()
    assert stopped == one.counts()


def test_waves_equal_one_run(spark, small, scratch):
    # Copy the prior state, then stage the files in three arrival waves by modification time.
    root = f"{scratch}/warehouse"
    os.makedirs(root)
    for name in KEY_TABLES:
        pq.write_table(pq.read_table(f"{small}/{name}.parquet"), f"{root}/{name}.parquet")
    stage = pq.read_table(f"{small}/match_files.parquet").to_pandas().sort_values(["modified_ts", "path"])
    waves = [stage.iloc[: len(stage) // 3], stage.iloc[len(stage) // 3: 2 * len(stage) // 3],
             stage.iloc[2 * len(stage) // 3:]]
    stepwise = IncrementalRefresh(spark, root, f"{scratch}/waves")
    for i, wave in enumerate(waves):
        pq.write_table(pa.Table.from_pandas(wave, preserve_index=False), f"{root}/match_files-{i:02d}.parquet")
        stepwise.run()
    once = IncrementalRefresh(spark, small, f"{scratch}/once")
    once.run()
    assert stepwise.counts() == once.counts()
    assert named_facts(stepwise) == named_facts(once)
    stage_rows = jobs.stream_ingest(spark, small).select("stg_file_name", "stg_file_row_number").collect()
    bulk_rows = jobs.bulk_load_raw(spark, small).select("stg_file_name", "stg_file_row_number").collect()
    assert sorted(stage_rows) == sorted(bulk_rows)
