"""Delivery reports choose the canonical document and sum it up in one scan of the stage."""

import pytest

from scorebook import jobs
from scorebook.sources import stage as stage_source
from scorebook.sources import warehouse
from tests.documents import golden, stage_frame


@pytest.fixture()
def stage(spark, scratch):
    """Made-up files: match 1 comes again with another batter, and match 2 first without innings."""
    again = golden()
    again["innings"][0]["overs"][0]["deliveries"][0]["batter"] = "A3"
    without = golden(match_type_number=2)
    without["innings"] = []
    files = {"odi/json/1.json": golden(), "odi/json/2.json": without, "odi/json/3.json": again, "odi/json/4.json": golden(match_type_number=2)}
    stage_frame(spark, files).write.parquet(warehouse.table_path(scratch, warehouse.STAGE_TABLE))
    return scratch


def test_later_documents_add_nothing(spark, stage):
    assert {(r.match_type_number, r.team, r.runs, r.deliveries) for r in jobs.team_match_scores(spark, stage).collect()} == {(1, "Avalon", 16, 5), (1, "Borea", 8, 3)}
    batters = {(r.match_type_number, r.batter): (r.runs, r.deliveries, r.dismissed) for r in jobs.batter_match_runs(spark, stage).collect()}
    assert batters == {(1, "A1"): (4, 3, False), (1, "A2"): (6, 2, True), (1, "B1"): (5, 3, True)}
    assert {(r.match_type_number, r.bowler, r.deliveries) for r in jobs.bowler_match_figures(spark, stage).collect()} == {(1, "B3", 3), (1, "B2", 2), (1, "A3", 3)}
    assert {(r.match_type_number, r.innings_no, r.over, r.runs) for r in jobs.over_run_progression(spark, stage).collect()} == {(1, 1, 1, 10), (1, 1, 2, 6), (1, 2, 1, 8)}
    assert {(r.match_type_number, r.player_1, r.player_2, r.runs) for r in jobs.partnership_runs(spark, stage).collect()} == {(1, "A1", "A2", 16), (1, "B1", "B2", 8)}


@pytest.mark.parametrize("job", [jobs.team_match_scores, jobs.batter_match_runs, jobs.bowler_match_figures, jobs.over_run_progression, jobs.partnership_runs,
                                 jobs.team_total_quantiles])
def test_one_scan(spark, stage, job):
    plan = job(spark, stage)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_partnerships_are_summed_up_within_documents(spark, stage):
    plan = jobs.partnership_runs(spark, stage)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("explode(") == 1  # of the records


def test_parts_of_records_are_read_once(spark, stage):
    records = stage_source.loaded_records(warehouse.read_stage(spark, stage))
    steps = [step for step in records._jdf.queryExecution().optimizedPlan().toString().splitlines() if "innings, ArrayType" in step]
    assert len(steps) == 1 and "explode(" in steps[0]
    assert records.count() == 4
