"""The invented golden match and its expected values in both fact modes."""

import pytest
from pyspark.sql import functions as F

from scorebook.plans import curated, dimensions, facts
from scorebook.sources import stage as stage_source
from tests.documents import golden, stage_frame


def build(spark, files):
    raw = stage_source.loaded_records(stage_source.match_files(stage_frame(spark, files)))
    matches, players = curated.match_detail(raw), curated.players(raw)
    canonical = curated.canonical_documents(raw).select("stg_file_name", "stg_file_row_number")
    c_raw = curated.canonical_only(raw, canonical)
    cm, cd, cp = curated.match_detail(c_raw), curated.deliveries(c_raw), curated.deliveries(c_raw, True)
    teams, venues = dimensions.team_dim(players), dimensions.venue_dim(matches)
    types, dates = dimensions.match_type_dim(matches), dimensions.date_dim(dimensions.date_spine(matches))
    player_ids = dimensions.player_dim(players, teams)
    mf = facts.match_fact(cm, cd, teams, venues, types, dates)
    mfc = facts.match_fact_corrected(cm, cp, teams, venues, types, dates)
    return {
        "raw": raw, "matches": matches, "players": players, "deliveries": curated.deliveries(raw),
        "teams": teams, "dates": dates, "match_fact": mf, "match_fact_corrected": mfc,
        "delivery_fact": facts.delivery_fact(cd, mf, teams, player_ids),
        "delivery_fact_corrected": facts.delivery_fact_corrected(cp, cm, mfc, teams, player_ids),
    }


@pytest.fixture(scope="module")
def golden_tables(spark):
    return build(spark, {"odi/json/1.json": golden()})


def test_row_counts(golden_tables):
    counts = {k: v.count() for k, v in golden_tables.items()}
    assert counts["raw"] == 1 and counts["matches"] == 1 and counts["players"] == 6
    assert counts["deliveries"] == 10 and counts["teams"] == 2
    assert counts["match_fact"] == 1 and counts["delivery_fact"] == 10


def test_match_row(golden_tables):
    m = golden_tables["matches"].first()
    assert (m.match_stage, m.season, m.match_result, m.margin, m.toss_decision) == \
        ("Final", "2023", "Result Declared", "8 runs", "Field")


def test_date_row(golden_tables):
    d = golden_tables["dates"].first()
    assert (d.date_id, d.quarter, d.dayofweek, d.dayofyear, d.dayofweekname, d.isweekend) == (1, 4, 7, 323, "Sun", True)


EXPECTED = {
    # measure: (A default, B default, A corrected, B corrected)
    "overs_played": (2, 1, 2, 1),
    "bowls_played": (6, 4, 5, 3),
    "extra_bowls_played": (11, 2, 2, 2),
    "extra_runs_scored": (3, 3, 6, 3),
    "fours": (1, 1, 1, 1),
    "sixes": (1, 0, 1, 0),
    "total_score": (16, 9, 16, 8),
    "wicket_lost": (1, 2, 1, 2),
}


@pytest.mark.parametrize("measure", sorted(EXPECTED))
def test_measures(golden_tables, measure):
    d = golden_tables["match_fact"].first().asDict()
    c = golden_tables["match_fact_corrected"].first().asDict()
    got = (d[f"{measure}_by_team_a"], d[f"{measure}_by_team_b"], c[f"{measure}_by_team_a"], c[f"{measure}_by_team_b"])
    assert got == EXPECTED[measure]


def test_total_overs(golden_tables):
    assert golden_tables["match_fact"].first().total_overs == 50
    assert golden_tables["match_fact_corrected"].first().total_overs == 20


def test_corrected_delivery_fact_sums_to_total(golden_tables):
    per_side = golden_tables["delivery_fact_corrected"].groupBy("team_id").agg(
        F.sum(F.col("runs") + F.col("extra_runs")).alias("s")).collect()
    teams = {r.team_name: r.team_id for r in golden_tables["teams"].collect()}
    sums = {r.team_id: r.s for r in per_side}
    assert sums[teams["Avalon"]] == 16 and sums[teams["Borea"]] == 8


def test_shared_name_multiplies_default_delivery_fact(spark):
    doc = golden(players={"Avalon": ["A1", "A2", "A3"], "Borea": ["B1", "B2", "B3", "A3"]})
    t = build(spark, {"odi/json/1.json": doc})
    assert t["delivery_fact"].count() == 14
    assert t["delivery_fact_corrected"].count() == 10


def test_tie_and_missing_city_leave_default_fact(spark):
    tie = golden(outcome={"result": "tie"})
    t = build(spark, {"odi/json/1.json": tie})
    m = t["matches"].first()
    assert (m.match_result, m.winner) == ("Tie", "NA")
    assert t["match_fact"].count() == 0 and t["match_fact_corrected"].count() == 1
    assert t["match_fact_corrected"].first().winner_team_id is None
    no_city = golden(city=None)
    t = build(spark, {"odi/json/1.json": no_city})
    assert t["match_fact"].count() == 0 and t["match_fact_corrected"].count() == 1


def test_only_second_over_gives_null_total_by_default(spark):
    doc = golden()
    doc["innings"] = [{"team": "Avalon", "overs": [doc["innings"][0]["overs"][1]]}]
    t = build(spark, {"odi/json/1.json": doc})
    assert t["match_fact"].first().total_score_by_team_a is None
    assert t["match_fact_corrected"].first().total_score_by_team_a == 6
