"""Analytic queries over canonical matches: results, venues, players, innings and overs.

Every aggregation here groups on small keys with partial aggregation before
the shuffle, so a dominant side or ground adds rows to a map-side buffer, not
to a single reduce task. Per-innings windows are bounded by one innings.

``positions`` holds the deliveries of all documents. Those per match are summed up by
document first, and then the sums of each match's canonical document are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.text import variant_long, variant_text
from scorebook.plans.curated import of_canonical_documents
from scorebook.schemas import DOC_KEY, LINEAGE


def _ball() -> Column:
    """The one row of each delivery (no extras entry or wicket beyond the first)."""
    return (F.col("extra_pos") == 0) & (F.col("wicket_pos") == 0) & F.col("ball_no").isNotNull()


def _wicket() -> Column:
    """Each wicket entry once."""
    return (F.col("extra_pos") == 0) & F.col("player_out").isNotNull()


def _runs() -> Column:
    return F.col("runs").cast("bigint")


def _total() -> Column:
    return F.col("total").cast("bigint")


def _bowling_side() -> Column:
    """The side of a match that isn't batting."""
    return F.when(F.col("country") == F.col("first_team"), F.col("second_team")).otherwise(F.col("first_team"))


# Relative accuracy of the approximate aggregates (rsd for distinct counts,
# 1/accuracy for percentiles): well inside the 5% and 1% tolerances promised.
DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10000
TOP_INNINGS = 10
LEADERS = 10
# A first innings is forecast from its state after this over, by innings before this date.
FORECAST_OVER = 20
FORECAST_FROM = "2020-01-01"


def team_results_by_season(matches: DataFrame) -> DataFrame:
    sides = matches.select(
        "season", "winner", "match_result",
        F.explode(F.array(
            F.struct(F.col("first_team").alias("team"), F.col("second_team").alias("other")),
            F.struct(F.col("second_team").alias("team"), F.col("first_team").alias("other")),
        )).alias("s"),
    ).where(F.col("s.team").isNotNull())
    return sides.groupBy(F.col("s.team").alias("team"), "season").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("winner") == F.col("s.team")).alias("won"),
        F.count_if(F.col("winner") == F.col("s.other")).alias("lost"),
        F.count_if(F.col("match_result") == "Tie").alias("tied"),
        F.count_if(F.col("match_result") == "No Result").alias("no_result"),
    )


def venue_match_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("venue", "city").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count_if(F.col("match_result") == "Result Declared").alias("decided"),
    )


def toss_decision_outcomes(matches: DataFrame) -> DataFrame:
    decided = matches.where(F.col("match_result") == "Result Declared")
    return decided.groupBy("toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("toss_winner") == F.col("winner")).alias("toss_winner_won"),
    )


def player_appearances(players: DataFrame) -> DataFrame:
    return players.groupBy("country", "player_name").agg(F.count_distinct("match_type_number").alias("matches"))


def dismissal_kind_counts(positions: DataFrame) -> DataFrame:
    per_match = of_canonical_documents(positions.groupBy("match_type_number", *LINEAGE, "player_out_kind").agg(F.count_if(_wicket()).alias("wickets")))
    return per_match.where("wickets > 0").groupBy("player_out_kind").agg(
        F.sum("wickets").alias("wickets"), F.count_distinct("match_type_number").alias("matches"),
    )


def extras_by_type(positions: DataFrame) -> DataFrame:
    entries = positions.where((F.col("wicket_pos") == 0) & F.col("extra_type").isNotNull())
    return entries.groupBy("extra_type").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("extra_runs").cast("bigint").alias("runs"),
    )


def batter_match_runs(positions: DataFrame) -> DataFrame:
    """One grouping over two kinds of rows: a ball counts for its batter, a wicket for whoever is out."""
    ball = F.struct(F.col("batter"), F.coalesce(_runs(), F.lit(0)).alias("runs"), F.lit(True).alias("faced"))
    wicket = F.struct(F.col("player_out").alias("batter"), F.lit(0).cast("bigint").alias("runs"), F.lit(False).alias("faced"))
    events = positions.select("match_type_number", *LINEAGE, F.col("country").alias("team"), F.explode_outer(F.array_compact(F.array(
        F.when(_ball(), ball), F.when(_wicket(), wicket)))).alias("e")).select("match_type_number", *LINEAGE, "team", "e.*")
    return of_canonical_documents(events.groupBy("match_type_number", *LINEAGE, "team", "batter").agg(
        F.sum("runs").alias("runs"),
        F.count_if("faced").alias("deliveries"),
        F.count_if(F.col("runs") == 4).alias("fours"),
        F.count_if(F.col("runs") == 6).alias("sixes"),
        F.bool_or(~F.col("faced")).alias("dismissed"),
    )).where("deliveries > 0")


def bowler_match_figures(positions: DataFrame) -> DataFrame:
    return of_canonical_documents(positions.groupBy("match_type_number", *LINEAGE, "bowler").agg(
        F.count_if(_ball()).alias("deliveries"),
        F.coalesce(F.sum(F.when(_ball(), _total())), F.lit(0)).cast("bigint").alias("runs_conceded"),
        F.count_if(_wicket()).alias("wickets"),
    )).where("deliveries > 0")


def team_head_to_head(matches: DataFrame) -> DataFrame:
    met = matches.where(
        F.col("first_team").isNotNull() & F.col("second_team").isNotNull() & (F.col("first_team") != F.col("second_team"))
    ).select(
        F.least("first_team", "second_team").alias("team_1"),
        F.greatest("first_team", "second_team").alias("team_2"),
        "winner",
    )
    counted = met.groupBy("team_1", "team_2").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("team_1")).alias("team_1_wins"),
        F.count_if(F.col("winner") == F.col("team_2")).alias("team_2_wins"),
    )
    return counted.withColumn("no_winner", F.col("matches") - F.col("team_1_wins") - F.col("team_2_wins"))


def over_run_progression(overs: DataFrame) -> DataFrame:
    """Runs and wickets of every over with deliveries, and their running totals through the innings."""
    overs = overs.where("deliveries > 0").withColumnRenamed("side", "team")
    through = Window.partitionBy("match_type_number", "innings_no").orderBy("over") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return overs.select(
        "match_type_number", "innings_no", "over", "team", "runs", "wickets",
        F.sum("runs").over(through).alias("cumulative_runs"),
        F.sum("wickets").over(through).alias("cumulative_wickets"),
    )


def innings_totals(innings: DataFrame) -> DataFrame:
    """Every innings that is not a super over, with the sum of its deliveries' totals (0 if none)."""
    return innings.where(~F.col("super_over")).select("match_type_number", "innings_no", "team", F.col("runs").alias("total"))


def top_team_totals(innings: DataFrame, k: int = TOP_INNINGS) -> DataFrame:
    """Innings ranked in the top ``k`` by total, ties at the boundary included.

    The k-th largest total comes from a distributed top-k (per-task top k, then
    a merge of k rows per task); only innings at or above it are ranked, and
    their distinct totals (at most k) are ranked in one small step.
    """
    kth = innings.orderBy(F.col("total").desc()).limit(k).agg(F.min("total")).scalar()
    top = innings.where(F.col("total") >= kth)
    higher = Window.orderBy(F.col("total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top.groupBy("total").agg(F.count(F.lit(1)).alias("_n")).select(
        "total", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("bigint").alias("rank"),
    )
    return top.join(F.broadcast(ranks), "total").where(F.col("rank") <= k).select(
        "match_type_number", "innings_no", "team", "total", "rank",
    )


def team_total_quantiles(innings: DataFrame) -> DataFrame:
    return innings.groupBy("team").agg(
        F.count(F.lit(1)).alias("innings"),
        F.percentile_approx("total", 0.5, PERCENTILE_ACCURACY).cast("bigint").alias("median_total"),
        F.percentile_approx("total", 0.9, PERCENTILE_ACCURACY).cast("bigint").alias("p90_total"),
    )


def approx_distinct_batters_per_season(positions_with_season: DataFrame) -> DataFrame:
    balls = positions_with_season.where(_ball())
    return balls.groupBy("season").agg(
        F.approx_count_distinct("batter", DISTINCT_RSD).alias("batters"),
        F.count(F.lit(1)).alias("deliveries"),
    )



def team_match_scores(innings: DataFrame) -> DataFrame:
    """Runs, wickets and deliveries per batting side of each match, each delivery once."""
    return innings.groupBy("match_type_number", "team").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("runs", "wickets", "deliveries")])


def season_batting_leaders(balls: DataFrame, k: int = LEADERS) -> DataFrame:
    """The top ``k`` run scorers of each season, ties included, from deliveries with their season."""
    scored = balls.where(_ball() & F.col("batter").isNotNull()).groupBy("season", F.col("country").alias("team"), "batter").agg(
        F.coalesce(F.sum(_runs()), F.lit(0)).cast("bigint").alias("runs"))
    by_runs = Window.partitionBy("season").orderBy(F.col("runs").desc())
    return scored.withColumn("rank", F.rank().over(by_runs).cast("bigint")).where(F.col("rank") <= k)


def batter_bowler_matchups(positions: DataFrame, matches: DataFrame) -> DataFrame:
    """Deliveries, runs and dismissals of every batter against every bowler, over all matches.

    Deliveries are summed per document first, and only the sums meet the matches
    that name the bowling side.
    """
    out = _wicket() & (F.col("player_out") == F.col("batter"))
    met = positions.groupBy(*DOC_KEY, "country", "batter", "bowler").agg(
        F.count_if(_ball()).alias("deliveries"), F.sum(F.when(_ball(), _runs())).alias("runs"), F.count_if(out).alias("dismissals"))
    sides = matches.select(*DOC_KEY, "first_team", "second_team")
    return met.join(sides, DOC_KEY).groupBy(F.col("country").alias("batting_team"), "batter", _bowling_side().alias("bowling_team"), "bowler").agg(
        F.sum("deliveries").alias("deliveries"), F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"), F.sum("dismissals").alias("dismissals"))


def venue_scoring_profile(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """What sides score batting first and second at each ground, and which of them wins.

    Counts decided matches with two innings at least; later innings play no part.
    """
    def of(n: int, column: str) -> Column:
        return F.max(F.when(F.col("innings_no") == n, F.col(column)))

    both = innings.where("innings_no <= 2").groupBy(*DOC_KEY).agg(
        of(1, "runs").alias("first_total"), of(2, "runs").alias("second_total"), of(1, "team").alias("first_side"), of(2, "team").alias("second_side"),
        F.max("innings_no").alias("innings")).where("innings = 2")
    return matches.where(F.col("match_result") == "Result Declared").join(both, DOC_KEY).groupBy("venue", "city").agg(
        F.count("*").alias("matches"), F.avg("first_total").alias("avg_first_total"), F.avg("second_total").alias("avg_second_total"),
        F.count_if(F.col("winner") == F.col("first_side")).alias("won_batting_first"),
        F.count_if(F.col("winner") == F.col("second_side")).alias("won_batting_second"))


def side_name_usage(matches: DataFrame, players: DataFrame, innings: DataFrame, teams: DataFrame) -> DataFrame:
    """In how many matches each side name is used, place by place, and whether the team dimension holds it."""
    def used(place: str, name: Column) -> Column:
        return F.struct(F.lit(place).alias("place"), name.alias("team_name"))

    winner = F.when(F.col("match_result") == "Result Declared", F.col("winner"))
    header = matches.select("match_type_number", F.explode(F.array(
        used("side", F.col("first_team")), used("side", F.col("second_team")), used("toss", F.col("toss_winner")), used("won", winner))).alias("u"))
    names = header.select("match_type_number", "u.*").unionByName(
        players.select("match_type_number", F.lit("squad").alias("place"), F.col("country").alias("team_name"))).unionByName(
        innings.select("match_type_number", F.lit("innings").alias("place"), F.col("team").alias("team_name")))
    counted = names.where("team_name is not null").distinct().groupBy("team_name").agg(
        *[F.count_if(F.col("place") == place).alias(f"{column}_matches")
          for column, place in (("squad", "squad"), ("side", "side"), ("innings", "innings"), ("toss", "toss"), ("won", "won"))])
    known = teams.select("team_name", F.lit(True).alias("known")).distinct()
    return counted.join(known, "team_name", "left").withColumn("in_team_dim", F.coalesce("known", F.lit(False))).drop("known")


def result_score_mismatches(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Matches whose declared result contradicts the runs of their deliveries, a sign of damaged documents.

    ``matches`` also has ``method`` and ``by_runs`` of the outcome. Results by a
    method are left out: a revised target lets the lower score win. So are super overs.
    """
    judged = matches.where(F.col("match_result").isin("Result Declared", "Tie") & F.col("method").isNull())
    scores = innings.where(~F.col("super_over")).groupBy(*DOC_KEY, "team").agg(F.sum("runs").alias("runs"))
    header = ["match_type_number", "match_result", "winner", "first_team", "second_team", "by_runs"]

    def runs_of(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("team") == F.col(side), F.col("runs"))), F.lit(0)).cast("bigint").alias(f"{side}_runs")

    both = judged.join(scores, DOC_KEY, "left").groupBy(*header).agg(runs_of("first_team"), runs_of("second_team"))
    lead = F.col("first_team_runs") - F.col("second_team_runs")
    won = F.when(F.col("winner") == F.col("first_team"), lead > 0).when(F.col("winner") == F.col("second_team"), lead < 0).otherwise(F.lit(False))
    reason = (F.when((F.col("match_result") == "Tie") & (lead != 0), "tie")
              .when((F.col("match_result") == "Result Declared") & ~won, "winner")
              .when(F.col("by_runs") != F.abs(lead), "margin"))
    return both.select("match_type_number", "match_result", "winner", "first_team_runs", "second_team_runs", reason.alias("reason")).where("reason is not null")


def player_profiles(positions: DataFrame, matches: DataFrame, players: DataFrame) -> DataFrame:
    """Matches, batting and bowling totals and averages of every player of every side.

    Deliveries are summed per document first; the sums then meet the matches that
    name the bowling side.
    """
    measures = ("runs", "deliveries_faced", "dismissals", "deliveries_bowled", "runs_conceded", "wickets")

    def event(bowling: bool, name: str, **values: Column) -> Column:
        return F.struct(F.lit(bowling).alias("bowling"), F.col(name).alias("player_name"),
                        *[F.coalesce(values.get(m, F.lit(0)), F.lit(0)).cast("bigint").alias(m) for m in measures])

    one = F.lit(1)
    events = F.array_compact(F.array(
        F.when(_ball(), event(False, "batter", runs=_runs(), deliveries_faced=one)),
        F.when(_wicket(), event(False, "player_out", dismissals=one)),
        F.when(_ball(), event(True, "bowler", runs_conceded=_total(), deliveries_bowled=one)),
        F.when(_wicket(), event(True, "bowler", wickets=one))))
    played = positions.select(*DOC_KEY, "country", F.explode(events).alias("e")).select(*DOC_KEY, "country", "e.*")
    sums = played.groupBy(*DOC_KEY, "country", "bowling", "player_name").agg(*[F.sum(m).alias(m) for m in measures])
    team = F.when(F.col("bowling"), _bowling_side()).otherwise(F.col("country"))
    sums = sums.join(matches.select(*DOC_KEY, "first_team", "second_team"), DOC_KEY).select(
        team.alias("team"), "player_name", F.lit(0).cast("bigint").alias("matches"), *measures)
    squads = players.select(F.col("country").alias("team"), "player_name", "match_type_number").distinct().select(
        "team", "player_name", F.lit(1).cast("bigint").alias("matches"), *[F.lit(0).cast("bigint").alias(m) for m in measures])
    totals = sums.unionByName(squads).where("team is not null and player_name is not null").groupBy("team", "player_name").agg(
        *[F.sum(m).alias(m) for m in ("matches", *measures)])
    # Who was only ever dismissed, without a squad, a ball faced or a ball bowled, has no profile.
    return totals.where("matches + deliveries_faced + deliveries_bowled > 0").select(
        "team", "player_name", "matches", "runs", "deliveries_faced", "dismissals", F.try_divide("runs", "dismissals").alias("batting_average"),
        "deliveries_bowled", "runs_conceded", "wickets", F.try_divide("runs_conceded", "wickets").alias("bowling_average"))


def first_innings(positions: DataFrame, matches: DataFrame, over: int = FORECAST_OVER) -> DataFrame:
    """First innings of decided matches that went on after ``over``: runs and wickets up to it, and the total."""
    total = F.when(_ball(), _total())
    scored = positions.where(F.col("innings_no") == 1).groupBy(*DOC_KEY).agg(
        F.max("country").alias("team"), F.coalesce(F.sum(total), F.lit(0)).alias("total"), F.max("over").alias("last_over"),
        F.coalesce(F.sum(F.when(F.col("over") <= over, total)), F.lit(0)).alias("runs_after_20"),
        F.count_if(_wicket() & (F.col("over") <= over)).alias("wickets_after_20")).where(F.col("last_over") > over)
    decided = matches.where((F.col("match_result") == "Result Declared") & F.col("event_date").isNotNull())
    return decided.select(*DOC_KEY, "match_type_number", "event_date").join(scored, DOC_KEY).drop(*DOC_KEY, "last_over")


def innings_total_forecast(innings: DataFrame, since: str = FORECAST_FROM) -> DataFrame:
    """Forecast the totals of innings from ``since`` on by their runs and wickets so far.

    A plane of least squares through all earlier innings gives the forecast. If
    those don't vary in both measures it is a line by runs, else their mean
    total; without earlier innings there is no forecast.
    """
    runs, wickets = "runs_after_20", "wickets_after_20"
    spread_r, spread_w, both = F.var_pop(runs), F.var_pop(wickets), F.covar_pop(runs, wickets)
    total_r, total_w = F.covar_pop("total", runs), F.covar_pop("total", wickets)
    apart = spread_r * spread_w - both * both
    plane = F.when(apart > 1e-9 * spread_r * spread_w, F.struct(
        ((total_r * spread_w - total_w * both) / apart).alias("run"), ((total_w * spread_r - total_r * both) / apart).alias("wicket")))
    line = F.struct(F.coalesce(F.regr_slope("total", runs), F.lit(0.0)).alias("run"), F.lit(0.0).alias("wicket"))
    start = F.lit(since).cast("date")
    learnt = innings.where(F.col("event_date") < start).agg(F.struct(
        F.coalesce(plane, line).alias("by"), F.avg("total").alias("total"), F.avg(runs).alias("runs"), F.avg(wickets).alias("wickets"))).scalar()
    forecast = (F.col("m.total") + F.col("m.by.run") * (F.col(runs) - F.col("m.runs")) + F.col("m.by.wicket") * (F.col(wickets) - F.col("m.wickets")))
    return innings.where(F.col("event_date") >= start).withColumn("m", learnt).select(
        "match_type_number", "team", runs, forecast.alias("forecast_total"), "total")


def registered_players(raw: DataFrame) -> DataFrame:
    """Every registry id with the names, sides and matches it was seen with.

    A registry lists umpires too, so an entry counts only if a squad of the same
    document holds its name. Names are matched within the document's own row, and
    only the entries found leave the scan.
    """
    squads = F.map_entries(F.try_variant_get("info", "$.players", "map<string,variant>"))
    members = F.flatten(F.transform(squads, lambda squad: F.transform(
        F.coalesce(F.try_variant_get(squad["value"], "$", "array<variant>"), F.array().cast("array<variant>")),
        lambda p: F.struct(squad["key"].alias("team"), variant_text(p, "$").alias("name")))))
    people = F.map_entries(F.try_variant_get("info", "$.registry.people", "map<string,variant>"))
    listed = raw.select(variant_long("info", "$.match_type_number").alias("match_type_number"), *LINEAGE,
                        variant_text("info", "$.dates[0]").cast("date").alias("event_date"), members.alias("members"), people.alias("people"))
    entries = F.transform("people", lambda person: F.struct(
        variant_text(person["value"], "$").alias("registry_id"), person["key"].alias("name"),
        F.transform(F.filter("members", lambda m: m["name"] == person["key"]), lambda m: m["team"]).alias("teams")))
    # A document without entries keeps its row: it may be the canonical one.
    found = listed.select("match_type_number", *LINEAGE, "event_date",
                          F.filter(entries, lambda e: e["registry_id"].isNotNull() & (F.size(e["teams"]) > 0)).alias("entries"))
    seen = of_canonical_documents(found).select("match_type_number", "event_date", F.inline("entries"))
    names = seen.select("registry_id", "match_type_number", "event_date", "name", F.explode("teams").alias("team"))
    return names.groupBy("registry_id").agg(
        F.sort_array(F.collect_set("name")).alias("names"), F.sort_array(F.collect_set("team")).alias("teams"),
        F.count_distinct("match_type_number").alias("matches"), F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
