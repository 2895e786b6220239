"""Analytic queries compared with plain counts over every canonical document."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook import jobs
from scorebook.plans import analytics, chases, ratings
from scorebook.plans.model import Model
from scorebook.sources import warehouse
from scorebook.sources.stage import loaded_records
from tests import python_model as pm
from tests.documents import golden, stage_frame


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    loaded, _ = pm.records([tuple(r) for r in warehouse.read_stage(spark, root).collect()])
    chosen = {(v[0], v[1]) for v in pm.canonical(loaded).values()}
    docs = [(doc, ts) for path, i, _key, ts, doc in loaded if (path, i) in chosen]
    return root, docs


def rows(table):
    return Counter(tuple(r) for r in table.collect())


def balls(docs):
    """(match, innings number, side, info, over, delivery) of every delivery."""
    for doc, _ in docs:
        for n, innings in enumerate(doc["innings"], start=1):
            for over in pm.get(innings, "overs") or []:
                for ball in pm.get(over, "deliveries") or []:
                    yield pm.get(doc, "info", "match_type_number"), n, pm.text(pm.get(innings, "team")), doc["info"], over["over"] + 1, ball


def number(value):
    return int(pm.text(value) or 0)


def wickets(ball):
    return [w for w in ball.get("wickets") or [] if pm.text(pm.get(w, "player_out"))]


def test_batter_match_runs(spark, case):
    root, docs = case
    scores, out = defaultdict(lambda: [0, 0, 0, 0]), set()
    for match, _, side, _, _, ball in balls(docs):
        runs = number(pm.get(ball, "runs", "batter"))
        score = scores[match, side, pm.text(ball["batter"])]
        for i, more in enumerate((runs, 1, runs == 4, runs == 6)):
            score[i] += more
        out |= {(match, side, pm.text(w["player_out"])) for w in wickets(ball)}
    assert rows(jobs.batter_match_runs(spark, root)) == Counter((*k, *v, k in out) for k, v in scores.items())


def test_bowler_match_figures(spark, case):
    root, docs = case
    figures = defaultdict(lambda: [0, 0, 0])
    for match, _, _, _, _, ball in balls(docs):
        for i, more in enumerate((1, number(pm.get(ball, "runs", "total")), len(wickets(ball)))):
            figures[match, pm.text(ball["bowler"])][i] += more
    assert rows(jobs.bowler_match_figures(spark, root)) == Counter((*k, *v) for k, v in figures.items())


def test_dismissals_and_extras(spark, case):
    root, docs = case
    kinds, extras = defaultdict(list), defaultdict(list)
    for match, _, _, _, _, ball in balls(docs):
        for w in wickets(ball):
            kinds[pm.text(w["kind"])].append(match)
        for kind, runs in (ball.get("extras") or {}).items():
            extras[kind].append(runs)
    assert rows(jobs.dismissal_kind_counts(spark, root)) == Counter((k, len(v), len(set(v))) for k, v in kinds.items())
    assert rows(jobs.extras_by_type(spark, root)) == Counter((k, len(v), sum(v)) for k, v in extras.items())


def test_split_deliveries(spark, case):
    root, docs = case
    expected = 0
    for *_, ball in balls(docs):
        expected += max(1, len(ball.get("extras") or {})) * max(1, len(ball.get("wickets") or [])) > 1
    assert jobs.multi_row_deliveries(spark, root).count() == expected


def test_top_team_totals(spark, case):
    root, docs = case
    totals = {}
    for doc, _ in docs:
        for n, innings in enumerate(doc["innings"], start=1):
            if not pm.get(innings, "super_over"):
                totals[pm.get(doc, "info", "match_type_number"), n, pm.text(pm.get(innings, "team"))] = 0
    for match, n, side, _, _, ball in balls(docs):
        if (match, n, side) in totals:
            totals[match, n, side] += number(pm.get(ball, "runs", "total"))
    ranks = {k: 1 + sum(other > v for other in totals.values()) for k, v in totals.items()}
    assert rows(jobs.top_team_totals(spark, root)) == Counter((*k, totals[k], r) for k, r in ranks.items() if r <= 10)


def test_season_batting_leaders(spark, case):
    root, docs = case
    scored = Counter()
    for _, _, side, info, _, ball in balls(docs):
        if pm.text(ball["batter"]):
            scored[pm.text(info.get("season")), side, pm.text(ball["batter"])] += number(pm.get(ball, "runs", "batter"))
    seasons = defaultdict(list)
    for (season, _, _), runs in scored.items():
        seasons[season].append(runs)
    ranks = {k: 1 + sum(other > v for other in seasons[k[0]]) for k, v in scored.items()}
    assert rows(jobs.season_batting_leaders(spark, root)) == Counter((*k, scored[k], r) for k, r in ranks.items() if r <= 10)


def test_partnership_runs(spark, case):
    root, docs = case
    added = defaultdict(lambda: [0, 0])
    for match, n, side, _, _, ball in balls(docs):
        names = sorted((pm.text(ball[role]) for role in ("batter", "non_striker")), key=lambda name: (name is None, name or ""))
        pair = added[match, n, *names, side]
        pair[0] += number(pm.get(ball, "runs", "total"))
        pair[1] += 1
    assert rows(jobs.partnership_runs(spark, root)) == Counter((*k, *v) for k, v in added.items())


def test_batter_bowler_matchups(spark, case):
    root, docs = case
    met = defaultdict(lambda: [0, 0, 0])
    for _, _, side, info, _, ball in balls(docs):
        first, second = (pm.text(pm.get(info, "teams", i)) for i in (0, 1))
        batter = pm.text(ball["batter"])
        score = met[side, batter, second if side == first else first, pm.text(ball["bowler"])]
        score[0] += 1
        score[1] += number(pm.get(ball, "runs", "batter"))
        score[2] += sum(pm.text(w["player_out"]) == batter for w in wickets(ball))
    assert rows(jobs.batter_bowler_matchups(spark, root)) == Counter((*k, *v) for k, v in met.items())


def innings_runs(doc):
    """(side, super over, runs) of every innings."""
    return [(pm.text(pm.get(i, "team")), bool(pm.get(i, "super_over")),
             sum(number(pm.get(ball, "runs", "total")) for over in pm.get(i, "overs") or [] for ball in pm.get(over, "deliveries") or []))
            for i in doc["innings"]]


def test_venue_scoring_profile(spark, case):
    root, docs = case
    grounds = defaultdict(list)
    for doc, _ in docs:
        winner, innings = pm.text(pm.get(doc, "info", "outcome", "winner")), innings_runs(doc)
        if winner and len(innings) >= 2:
            (a, _, first), (b, _, second) = innings[:2]
            grounds[pm.text(pm.get(doc, "info", "venue")), pm.text(pm.get(doc, "info", "city"))].append((first, second, winner == a, winner == b))
    expected = {k: (len(v), sum(x[0] for x in v) / len(v), sum(x[1] for x in v) / len(v), sum(x[2] for x in v), sum(x[3] for x in v)) for k, v in grounds.items()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.venue_scoring_profile(spark, root).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_side_name_usage(spark, case):
    root, docs = case
    used = defaultdict(lambda: [0] * 5)
    for doc, _ in docs:
        info = doc["info"]
        squads = {side for side, names in (info.get("players") or {}).items() if names}
        places = (squads, {pm.text(t) for t in info.get("teams") or []}, {side for side, _, _ in innings_runs(doc)},
                  {pm.text(pm.get(info, "toss", "winner"))}, {pm.text(pm.get(info, "outcome", "winner"))})
        for place, names in enumerate(places):
            for name in names - {None}:
                used[name][place] += 1
    teams = {r.team_name for r in jobs.team_dim(spark, root).collect()}
    assert rows(jobs.side_name_usage(spark, root)) == Counter((k, *v, k in teams) for k, v in used.items())


def test_result_score_mismatches(spark, case):
    root, docs = case
    expected = {}
    for doc, _ in docs:
        outcome = pm.get(doc, "info", "outcome") or {}
        winner, tie = pm.text(outcome.get("winner")), outcome.get("result") == "tie"
        if pm.text(outcome.get("method")) or not (winner or tie):
            continue
        sides = [pm.text(pm.get(doc, "info", "teams", i)) for i in (0, 1)]
        a, b = (sum(runs for team, extra, runs in innings_runs(doc) if team == side and not extra) for side in sides)
        by = pm.text(pm.get(outcome, "by", "runs"))
        won = {sides[1]: b > a, sides[0]: a > b}.get(winner, False)
        reason = "tie" if not winner and a != b else "winner" if winner and not won else "margin" if by and int(by) != abs(a - b) else None
        if reason:
            expected[pm.get(doc, "info", "match_type_number")] = (a, b, reason)
    found = {r.match_type_number: (r.first_team_runs, r.second_team_runs, r.reason) for r in jobs.result_score_mismatches(spark, root).collect()}
    assert found == expected


def test_player_profiles(spark, case):
    root, docs = case
    totals = defaultdict(lambda: [0] * 7)  # matches, runs, faced, dismissals, bowled, conceded, wickets
    for doc, _ in docs:
        for side, names in (doc["info"].get("players") or {}).items():
            for name in {pm.text(n) for n in names}:
                totals[side, name][0] += 1
    for _, _, side, info, _, ball in balls(docs):
        first, second = (pm.text(pm.get(info, "teams", i)) for i in (0, 1))
        events = [(side, pm.text(ball["batter"]), {1: number(pm.get(ball, "runs", "batter")), 2: 1}),
                  (second if side == first else first, pm.text(ball["bowler"]), {4: 1, 5: number(pm.get(ball, "runs", "total")), 6: len(wickets(ball))}),
                  *((side, pm.text(w["player_out"]), {3: 1}) for w in wickets(ball))]
        for team, name, more in events:
            for i, n in more.items():
                totals[team, name][i] += n
    expected = {k: v for k, v in totals.items() if None not in k and v[0] + v[2] + v[4]}
    found = {(r.team, r.player_name): r for r in jobs.player_profiles(spark, root).collect()}
    assert found.keys() == expected.keys()
    for k, (matches, runs, faced, out, bowled, conceded, taken) in expected.items():
        r = found[k]
        assert (r.matches, r.runs, r.deliveries_faced, r.dismissals, r.deliveries_bowled, r.runs_conceded, r.wickets) == (matches, runs, faced, out, bowled, conceded, taken)
        assert r.batting_average == (runs / out if out else None) and r.bowling_average == (conceded / taken if taken else None)


def registry(docs):
    seen = defaultdict(lambda: (set(), set(), set(), set()))
    for doc in docs:
        info = doc["info"]
        for name, key in (pm.get(info, "registry", "people") or {}).items():
            sides = {side for side, squad in (info.get("players") or {}).items() if name in [pm.text(p) for p in squad or []]}
            if pm.text(key) and sides:
                for held, more in zip(seen[pm.text(key)], ({name}, sides, {info["match_type_number"]}, {pm.text(pm.get(info, "dates", 0))} - {None})):
                    held |= more
    return {key: (sorted(names), sorted(sides), len(matches), min(dates, default=None), max(dates, default=None)) for key, (names, sides, matches, dates) in seen.items()}


def found_players(table):
    text = lambda day: day and day.isoformat()
    return {r.registry_id: (r.names, r.teams, r.matches, text(r.first_date), text(r.last_date)) for r in table.collect()}


def test_registered_players(spark, case):
    root, docs = case
    assert found_players(jobs.registered_players(spark, root)) == registry([doc for doc, _ in docs])


def test_registered_players_with_shared_names_and_several_spellings(spark):
    first = golden(registry={"people": {"A1": "x1", "B1": "x2", "Umpire": "x3", "A2": "null", "A3": None}})
    second = golden(match_type_number=2, dates=["2023-11-21"], players={"Avalon": ["A. One", "B1", "B1"], "Borea": ["B1"], "Caldria": []},
                    registry={"people": {"A. One": "x1", "B1": "x4"}})
    unlisted, later_copy = golden(match_type_number=3), golden(match_type_number=3, registry={"people": {"A1": "x9"}})
    undated = golden(match_type_number=4, dates=None, registry={"people": {"B2": 7}})
    files = {f"odi/json/{i}.json": doc for i, doc in enumerate((first, second, unlisted, later_copy, undated))}
    found = found_players(analytics.registered_players(loaded_records(stage_frame(spark, files))))
    assert found == {"x1": (["A. One", "A1"], ["Avalon"], 2, "2023-11-19", "2023-11-21"), "x2": (["B1"], ["Borea"], 1, "2023-11-19", "2023-11-19"),
                     "x4": (["B1"], ["Avalon", "Borea"], 1, "2023-11-21", "2023-11-21"), "7": (["B2"], ["Borea"], 1, None, None)}


def test_innings_total_forecast(spark):
    """Made-up innings whose totals are twice their runs after 20 overs, and ten more, less five for each wicket."""
    learnt = [(i, f"201{i}-05-01", "A", 2 * r + 10 - 5 * w, r, w) for i, (r, w) in enumerate([(50, 1), (80, 0), (110, 4), (70, 2)])]
    later = [(10, "2021-05-01", "B", 300, 90, 2), (11, "2020-01-01", None, 0, 0, 0)]

    def forecast(rows):
        table = spark.createDataFrame(rows, "match_type_number long, event_date string, team string, total long, runs_after_20 long, wickets_after_20 long")
        return {r.match_type_number: r.forecast_total for r in analytics.innings_total_forecast(table.withColumn("event_date", F.to_date("event_date"))).collect()}
    assert forecast(learnt + later) == pytest.approx({10: 180, 11: 10})
    assert forecast([(*r[:5], 1) for r in learnt[:2]] + later) == pytest.approx({10: 170 + 10 * 65 / 30, 11: 105 - 50 * 65 / 30})
    assert forecast(later) == {10: None, 11: None}
    assert forecast(learnt[:1] + later) == {10: 105, 11: 105}


def test_backdated_matches(spark, case):
    root, docs = case
    arrived = [(pm.get(doc, "info", "match_type_number"), pm.text(pm.get(doc, "info", "dates", 0)), ts) for doc, ts in docs]
    arrived = [a for a in arrived if a[1]]
    expected = {}
    for match, date, ts in arrived:
        before = sum(other > date and (ts - at).total_seconds() > 24 * 3600 for _, other, at in arrived)
        if before:
            expected[match] = before
    assert {r.match_type_number: r.later_dated_before for r in jobs.backdated_matches(spark, root).collect()} == expected


def test_no_plan_moves_whole_documents(spark, case):
    root, _ = case
    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.venue_match_counts, jobs.dismissal_kind_counts, jobs.partnership_runs, jobs.team_match_scores):
            plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
            for part in plan.split("Exchange hashpartitioning")[1:]:
                carried = part.split("\n")[1]
                assert not any(f"{name}#" in carried for name in ("info", "innings", "content")), carried
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)


def test_side_ratings(spark, case):
    root, docs = case
    played = []
    for doc, _ in docs:
        info = doc["info"]
        date, winner = pm.text(pm.get(info, "dates", 0)), pm.text(pm.get(info, "outcome", "winner"))
        a, b = (pm.text(pm.get(info, "teams", i)) for i in (0, 1))
        tied = not winner and pm.get(info, "outcome", "result") == "tie"
        if date and a and b and a != b and (tied or winner in (a, b)):
            played.append((date, info["match_type_number"], a, b, 0.5 if tied else float(winner == a)))
    ratings_, expected = defaultdict(lambda: 1500.0), {}
    for _, match, a, b, score in sorted(played):
        before = ratings_[a], ratings_[b]
        change = 20 * (score - 1 / (1 + 10 ** ((before[1] - before[0]) / 400)))
        ratings_[a] += change
        ratings_[b] -= change
        expected[match, a], expected[match, b] = (before[0], ratings_[a]), (before[1], ratings_[b])
    matches = Model(spark, root).canonical_matches
    for table in (jobs.side_ratings(spark, root), ratings.side_ratings(matches, block=max(1, len(played) // 3))):
        found = {(r.match_type_number, r.team): (r.rating_before, r.rating_after) for r in table.collect()}
        assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in expected)
    assert ratings.side_ratings(matches.limit(0)).count() == 0


def test_adjusted_player_ratings(spark, case):
    """Compared with a direct solution of the same least squares."""
    root, docs = case
    rows_ = []
    for _, _, side, info, _, ball in balls(docs):
        first, second = (pm.text(pm.get(info, "teams", i)) for i in (0, 1))
        batter, bowler = (side, pm.text(ball["batter"])), (second if side == first else first, pm.text(ball["bowler"]))
        runs = pm.text(pm.get(ball, "runs", "batter"))
        if all((*batter, *bowler, runs)):
            rows_.append((("batting", *batter), ("bowling", *bowler), int(runs)))
    place = {player: i for i, player in enumerate(sorted({p for row in rows_ for p in row[:2]}))}
    mean = np.mean([runs for *_, runs in rows_])
    left, right, faced = np.eye(len(place)) * 100, np.zeros(len(place)), defaultdict(list)
    for batter, bowler, runs in rows_:
        pair = [place[batter], place[bowler]]
        left[np.ix_(pair, pair)] += 1
        right[pair] += runs - mean
        faced[batter].append(runs)
        faced[bowler].append(runs)
    numbers = np.linalg.solve(left, right)
    found = {(r.role, r.team, r.player_name): (r.deliveries, r.runs_per_100, r.adjusted_per_100) for r in jobs.adjusted_player_ratings(spark, root).collect()}
    assert found.keys() == place.keys()
    for player, values in found.items():
        assert values == pytest.approx((len(faced[player]), 100 * np.mean(faced[player]), 100 * (mean + numbers[place[player]])))


def test_chase_overs(spark, case):
    root, docs = case
    scores, sides, infos = defaultdict(lambda: [0, 0, 0]), {}, {}
    for doc, _ in docs:
        match = pm.get(doc, "info", "match_type_number")
        infos[match] = doc["info"]
        sides |= {(match, n): pm.text(pm.get(innings, "team")) for n, innings in enumerate(doc["innings"], start=1)}
    for match, n, _, _, over, ball in balls(docs):
        score = scores[match, n, over]
        for i, more in enumerate((number(pm.get(ball, "runs", "total")), len(wickets(ball)), 1)):
            score[i] += more
    expected = {}
    for match, n, over in scores:
        winner = pm.text(pm.get(infos[match], "outcome", "winner"))
        if n != 2 or pm.text(pm.get(infos[match], "outcome", "method")) or not winner or winner not in (sides[match, 1], sides[match, 2]):
            continue
        first = sum(s[0] for (m, i, _), s in scores.items() if (m, i) == (match, 1))
        upto = [s for (m, i, o), s in scores.items() if (m, i) == (match, 2) and o <= over]
        expected[match, over] = (sides[match, 2], first + 1 - sum(s[0] for s in upto), sum(s[1] for s in upto), winner == sides[match, 2])
    found = chases.chase_overs(Model(spark, root).raw).collect()
    assert {(r.match_type_number, r.over): (r.team, r.runs_needed, r.wickets, r.won) for r in found} == expected


def test_win_probability_by_over(spark):
    """Made-up chases that are won where fewer than six runs an over are needed."""
    kind = "match_type_number long, over long, team string, event_date string, runs_needed long, wickets long, overs_left double, won boolean"
    made = [(year * 1000 + needed, over, "A", f"{year}-05-01", needed, 3, 50.0 - over, needed < 6 * (50 - over))
            for year in (2015, 2021) for needed in range(5, 300, 7) for over in (10, 30, 45)]
    undated = (1, 1, "A", None, 10, 0, 49.0, True)

    def chances(rows_):
        table = spark.createDataFrame(rows_, kind).withColumn("event_date", F.to_date("event_date"))
        return chases.win_probability_by_over(table).collect()
    found = chances([*made, undated])
    assert len(found) == len(made) // 2
    assert np.mean([(r.win_probability - r.won) ** 2 for r in found]) < 0.05
    assert {r.win_probability for r in chances([m for m in made if m[3] > "2020"])} == {None}
    # Learnt from wins alone, every chase looks won.
    assert all(r.win_probability > 0.99 for r in chances([m for m in made if m[3] > "2020" or m[-1]]))
