"""Jobs that join several layers parse the stage once and flatten deliveries once."""

import pytest

from scorebook import jobs
from scorebook.plans import chases
from scorebook.plans.model import Model
from scorebook.sources import warehouse
from tests.documents import golden, stage_frame


@pytest.fixture(scope="module")
def stage(spark, tmp_path_factory):
    """Two made-up matches."""
    root = str(tmp_path_factory.mktemp("shared-steps"))
    stage_frame(spark, {"odi/json/1.json": golden(), "odi/json/2.json": golden(match_type_number=2)}).write.parquet(warehouse.table_path(root, warehouse.STAGE_TABLE))
    return root


def steps(rows) -> str:
    return rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("fact", ["match_fact", "match_fact_corrected"])
def test_match_facts_flatten_deliveries_once(spark, stage, fact):
    assert steps(getattr(Model(spark, stage), fact)).count("posexplode(innings") == 1


@pytest.mark.parametrize("job", [
    jobs.match_fact_named,
    jobs.delivery_fact,
    jobs.delivery_fact_corrected,
    jobs.quality_type_bounds,
    jobs.quality_foreign_keys,
])
def test_written_deliveries_are_not_flattened_again(spark, stage, job):
    rows = job(spark, stage)
    assert "posexplode(innings" not in steps(rows)
    assert rows.count() > 0


def test_player_profiles_parse_the_stage_once(spark, stage):
    assert "content#" not in steps(jobs.player_profiles(spark, stage))


def test_over_progression_sums_up_overs_within_documents(spark, stage):
    assert steps(jobs.over_run_progression(spark, stage)).count("explode(") == 1  # of the records


def test_chases_sum_up_overs_within_documents(spark, stage):
    assert steps(chases.chase_overs(Model(spark, stage).raw)).count("explode(") == 1  # of the records


def test_dismissal_counts_parse_the_stage_once(spark, stage):
    assert steps(jobs.dismissal_kind_counts(spark, stage)).count("Relation [") == 1


@pytest.mark.parametrize("fact", ["match_fact", "match_fact_corrected"])
def test_match_facts_cast_each_innings_once(spark, stage, fact):
    plan = steps(getattr(Model(spark, stage), fact))
    assert plan.count("StructField(total") == 1 and "StructField(bowler" not in plan
