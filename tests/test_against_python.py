"""Spark builds compared with a brute-force Python model over the given stage tables."""

from collections import Counter

import pytest

from scorebook import jobs
from scorebook.sources import warehouse
from tests import python_model as pm

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    rows = [tuple(r) for r in warehouse.read_stage(spark, root).collect()]
    loaded, rejects = pm.records(rows)
    return root, loaded, rejects


def test_rejects(spark, case):
    root, _loaded, rejects = case
    got = sorted((r.path, r.record_number or 0, r.reason) for r in jobs.load_rejects(spark, root).collect())
    assert got == sorted((p, n or 0, reason) for p, n, reason in rejects)


def test_lineage(spark, case):
    root, loaded, _ = case
    got = sorted(tuple(r) for r in jobs.file_lineage(spark, root).collect())
    assert got == sorted((p, i, k, ts) for p, i, k, ts, _ in loaded)


def test_players(spark, case):
    root, loaded, _ = case
    got = Counter((r.match_type_number, r.country, r.player_name, r.stg_file_name, r.stg_file_row_number)
                  for r in jobs.player_clean(spark, root).collect())
    assert got == pm.players(loaded)


def test_delivery_positions(spark, case):
    root, loaded, _ = case
    got = Counter(tuple(r) for r in jobs.delivery_positions(spark, root).collect())
    assert got == pm.deliveries(loaded)
    assert jobs.delivery_clean(spark, root).count() == sum(pm.deliveries(loaded).values())


def test_canonical(spark, case):
    root, loaded, _ = case
    got = {r.match_type_number: (r.stg_file_name, r.stg_file_row_number, r.stg_file_hashkey, r.stg_modified_ts,
                                 r.documents, r.distinct_contents)
           for r in jobs.canonical_match_documents(spark, root).collect()}
    assert got == pm.canonical(loaded)


def test_team_match_scores(spark, case):
    root, loaded, _ = case
    got = {(r.match_type_number, r.team): (r.runs, r.wickets, r.deliveries)
           for r in jobs.team_match_scores(spark, root).collect()}
    assert got == pm.team_match_scores(loaded)


def test_corrected_fact_totals_match_deliveries(spark, case):
    root, loaded, _ = case
    scores = pm.team_match_scores(loaded)
    teams = {r.team_id: r.team_name for r in jobs.team_dim(spark, root).collect()}
    for f in jobs.match_fact_corrected(spark, root).collect():
        for side in ("a", "b"):
            name = teams[getattr(f, f"team_{side}_id")]
            expected = scores.get((f.match_id, name), (0, 0, 0))
            assert getattr(f, f"total_score_by_team_{side}") == expected[0]
            assert getattr(f, f"wicket_lost_by_team_{side}") == expected[1]
            assert getattr(f, f"bowls_played_by_team_{side}") == expected[2]
