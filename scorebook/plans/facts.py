"""Facts: the match fact and the delivery fact, as defined and corrected.

Inputs are the curated rows of canonical documents (one document per match).

The match fact aggregates deliveries per (document, batting side) first; the
partial aggregation runs before the shuffle, so only one small row per side
and document is exchanged, however skewed the sides are. Dimension lookups
then join one row per match.

The defining build keeps the original semantics: every curated row counts
(a delivery with several extras entries or wickets counts several times),
team A's extra-ball and extra-run measures are swapped relative to team B's,
a match whose winner, city or any other lookup fails is dropped, and total
overs is fixed at 50. The corrected build counts each ball, extra and wicket
once, keeps matches without winner or city, and reads the overs limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.schemas import DELIVERY_FACT_COLUMNS, DOC_KEY, MATCH_FACT_COLUMNS, SIDE_MEASURES

NOMINAL_OVERS = 50
BALLS_PER_OVER = 6
NONE_TEXT = "None"



def _runs() -> Column:
    return F.col("runs").cast("bigint")


def _extras() -> Column:
    return F.col("extras").cast("bigint")


def _ids(dim: DataFrame, id_col: str, key_col: str, id_alias: str, key_alias: str) -> DataFrame:
    return dim.select(F.col(id_col).alias(id_alias), F.col(key_col).alias(key_alias))


def _lookups(matches: DataFrame, teams: DataFrame, venues: DataFrame, types: DataFrame,
             dates: DataFrame, corrected: bool) -> DataFrame:
    """Dimension ids of each match row: inner lookups, winner and city relaxed when corrected."""
    m = matches
    m = m.join(_ids(dates, "date_id", "full_dt", "date_id", "event_date"), "event_date")
    m = m.join(_ids(teams, "team_id", "team_name", "team_a_id", "first_team"), "first_team")
    m = m.join(_ids(teams, "team_id", "team_name", "team_b_id", "second_team"), "second_team")
    m = m.join(_ids(types, "match_type_id", "match_type", "match_type_id", "match_type"), "match_type")
    v = venues.select("venue_id", F.col("venue_name").alias("_venue"), F.col("city").alias("_city"))
    if corrected:
        venue_on = (m["venue"] == v["_venue"]) & m["city"].eqNullSafe(v["_city"])
    else:
        venue_on = (m["venue"] == v["_venue"]) & (m["city"] == v["_city"])
    m = m.join(v, venue_on).drop("_venue", "_city")
    m = m.join(_ids(teams, "team_id", "team_name", "toss_winner_team_id", "toss_winner"), "toss_winner")
    winner = _ids(teams, "team_id", "team_name", "winner_team_id", "winner")
    return m.join(winner, "winner", "left" if corrected else "inner")


def _per_side(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    return rows.groupBy(*DOC_KEY, "country").agg(*[c.alias(n) for n, c in measures.items()])


def _attach_sides(matches: DataFrame, sides: DataFrame) -> DataFrame:
    """Matches with deliveries, each with the sums of its first and second team (``_a``, ``_b``) and its ``match_rows``.

    A document's few sides are packed into one row first, so deliveries are read
    once and matches are joined once.
    """
    names = [c for c in sides.columns if c not in (*DOC_KEY, "country")]
    packed = sides.groupBy(*DOC_KEY).agg(F.sum("rows").alias("match_rows"), F.collect_list(F.struct("country", *names)).alias("_sides"))

    def of(team: str) -> Column:
        return F.get(F.filter("_sides", lambda side: side["country"] == F.col(team)), F.lit(0))

    both = matches.join(packed, DOC_KEY).withColumns({"_a": of("first_team"), "_b": of("second_team")})
    return both.select(*matches.columns, "match_rows", *[F.col(f"_{s}.{n}").alias(f"{n}_{s}") for s in ("a", "b") for n in names])


def _sum_over_match(value: Column, other_rows: Column) -> Column:
    """SUM(CASE WHEN side THEN x ELSE 0 END) from the side's own sum and the other rows."""
    return F.when(value.isNotNull(), value).when(other_rows > 0, F.lit(0)).cast("bigint")


def match_fact(matches: DataFrame, deliveries: DataFrame, teams: DataFrame, venues: DataFrame,
               types: DataFrame, dates: DataFrame) -> DataFrame:
    """The match fact with the original measure definitions and inner lookups."""
    sides = _per_side(deliveries, {
        "rows": F.count(F.lit(1)),
        "max_over": F.max("over"),
        "sum_extras": F.sum(_extras()),
        "extras_rows": F.count_if(_extras() != 0),
        "fours": F.count_if(_runs() == 4),
        "sixes": F.count_if(_runs() == 6),
        "sum_runs": F.sum(_runs()),
        "sum_extra_runs": F.sum("extra_runs"),
        "wickets": F.count_if(F.col("player_out").isNotNull()),
    })
    m = _attach_sides(matches, sides)

    def measures(s: str) -> dict[str, Column]:
        rows = F.coalesce(F.col(f"rows_{s}"), F.lit(0))
        other = F.col("match_rows") - rows
        over = F.col(f"max_over_{s}")
        total = _sum_over_match(F.col(f"sum_runs_{s}"), other) + _sum_over_match(F.col(f"sum_extra_runs_{s}"), other)
        if s == "a":
            extra_balls = _sum_over_match(F.col("sum_extras_a"), other)
            extra_runs = F.coalesce(F.col("extras_rows_a"), F.lit(0))
        else:
            extra_balls = F.coalesce(F.col("extras_rows_b"), F.lit(0))
            extra_runs = _sum_over_match(F.col("sum_extra_runs_b"), other)
        return {
            "overs_played": F.when(other > 0, F.greatest(over, F.lit(0))).otherwise(over),
            "bowls_played": rows,
            "extra_bowls_played": extra_balls,
            "extra_runs_scored": extra_runs,
            "fours": F.coalesce(F.col(f"fours_{s}"), F.lit(0)),
            "sixes": F.coalesce(F.col(f"sixes_{s}"), F.lit(0)),
            "total_score": total,
            "wicket_lost": F.coalesce(F.col(f"wickets_{s}"), F.lit(0)),
        }

    return _fact_row(m, measures, F.lit(NOMINAL_OVERS), teams, venues, types, dates, corrected=False)


def match_fact_corrected(matches: DataFrame, positions: DataFrame, teams: DataFrame, venues: DataFrame,
                         types: DataFrame, dates: DataFrame) -> DataFrame:
    """The match fact counting each ball, extra and wicket once and keeping every match."""
    ball = (F.col("extra_pos") == 0) & (F.col("wicket_pos") == 0)
    sides = _per_side(positions, {
        "rows": F.count(F.lit(1)),
        "max_over": F.max("over"),
        "balls": F.count_if(ball),
        "extra_balls": F.count_if(ball & (_extras() != 0)),
        "extra_runs": F.sum(F.when(F.col("wicket_pos") == 0, F.col("extra_runs"))),
        "fours": F.count_if(ball & (_runs() == 4)),
        "sixes": F.count_if(ball & (_runs() == 6)),
        "bat_runs": F.sum(F.when(ball, _runs())),
        "wickets": F.count_if((F.col("extra_pos") == 0) & F.col("player_out").isNotNull()),
    })
    m = _attach_sides(matches, sides)

    def measures(s: str) -> dict[str, Column]:
        def z(name: str) -> Column:
            return F.coalesce(F.col(f"{name}_{s}"), F.lit(0)).cast("bigint")
        return {
            "overs_played": z("max_over"),
            "bowls_played": z("balls"),
            "extra_bowls_played": z("extra_balls"),
            "extra_runs_scored": z("extra_runs"),
            "fours": z("fours"),
            "sixes": z("sixes"),
            "total_score": z("bat_runs") + z("extra_runs"),
            "wicket_lost": z("wickets"),
        }

    overs = F.coalesce(F.col("overs").try_cast("bigint"), F.lit(NOMINAL_OVERS))
    return _fact_row(m, measures, overs, teams, venues, types, dates, corrected=True)


def _fact_row(m: DataFrame, measures, total_overs: Column, teams: DataFrame, venues: DataFrame,
              types: DataFrame, dates: DataFrame, corrected: bool) -> DataFrame:
    side_cols = [c.cast("bigint").alias(f"{n}_by_team_{s}") for s in ("a", "b") for n, c in measures(s).items()]
    per_match = m.select(
        "match_type_number", "event_date", "first_team", "second_team", "match_type", "venue", "city",
        "toss_winner", "winner", "toss_decision", "match_result",
        total_overs.cast("bigint").alias("total_overs"), *side_cols,
    )
    looked_up = _lookups(per_match, teams, venues, types, dates, corrected)
    return looked_up.select(
        F.col("match_type_number").alias("match_id"), "date_id", "team_a_id", "team_b_id", "match_type_id",
        "venue_id", "total_overs", F.lit(BALLS_PER_OVER).cast("bigint").alias("balls_per_over"),
        *[f"{n}_by_team_{s}" for s in ("a", "b") for n in SIDE_MEASURES],
        "toss_winner_team_id", "toss_decision", "match_result", "winner_team_id",
    ).select(*MATCH_FACT_COLUMNS)


def _fill(col: str, default) -> Column:
    return F.coalesce(F.col(col), F.lit(default))


def delivery_fact(deliveries: DataFrame, fact: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Curated delivery rows of fact matches with names swapped for ids by name alone.

    A name held by several sides multiplies rows; a name or side not found drops
    the row. NULL extra runs become 0 and NULL texts 'None'.
    """
    d = deliveries.join(fact.select(F.col("match_id").alias("match_type_number")), "match_type_number", "left_semi")
    d = d.join(_ids(teams, "team_id", "team_name", "team_id", "country"), "country")
    for role in ("bowler", "batter", "non_striker"):
        d = d.join(_ids(players, "player_id", "player_name", f"{role}_id", role), role)
    return d.select(
        F.col("match_type_number").alias("match_id"), "team_id", "bowler_id", "batter_id", "non_striker_id",
        "over", _runs().alias("runs"), _fill("extra_runs", 0).cast("bigint").alias("extra_runs"),
        _fill("extra_type", NONE_TEXT).alias("extra_type"), _fill("player_out", NONE_TEXT).alias("player_out"),
        _fill("player_out_kind", NONE_TEXT).alias("player_out_kind"),
    ).select(*DELIVERY_FACT_COLUMNS)


def delivery_fact_corrected(positions: DataFrame, matches: DataFrame, fact: DataFrame, teams: DataFrame,
                            players: DataFrame) -> DataFrame:
    """One row per curated row; ids looked up by (side, name); each value carried once.

    Batter and non-striker belong to the batting side, the bowler to the other
    side of the match. Ball values stay on the row with extra_pos 0 and
    wicket_pos 0, extras where wicket_pos is 0, and wickets where extra_pos is 0.
    """
    sides = matches.join(fact.select(F.col("match_id").alias("match_type_number")), "match_type_number", "left_semi") \
        .select(*DOC_KEY, "first_team", "second_team")
    d = positions.join(sides, DOC_KEY)
    bowling = F.when(F.col("country") == F.col("first_team"), F.col("second_team")) \
        .when(F.col("country") == F.col("second_team"), F.col("first_team"))
    d = d.withColumn("_bowling_side", bowling)
    d = d.join(_ids(teams, "team_id", "team_name", "team_id", "country"), "country", "left")
    d = d.join(_ids(teams, "team_id", "team_name", "_bowling_team_id", "_bowling_side"), "_bowling_side", "left")
    p = players.select("player_id", "team_id", "player_name")
    for role, team_col in (("batter", "team_id"), ("non_striker", "team_id"), ("bowler", "_bowling_team_id")):
        ids = p.select(F.col("player_id").alias(f"{role}_id"), F.col("team_id").alias(team_col),
                       F.col("player_name").alias(role))
        d = d.join(ids, [team_col, role], "left")
    ball = (F.col("extra_pos") == 0) & (F.col("wicket_pos") == 0)
    keep_extra = F.col("wicket_pos") == 0
    keep_wicket = F.col("extra_pos") == 0
    return d.select(
        F.col("match_type_number").alias("match_id"), "team_id", "bowler_id", "batter_id", "non_striker_id", "over",
        F.coalesce(F.when(ball, _runs()), F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce(F.when(keep_extra, F.col("extra_runs")), F.lit(0)).cast("bigint").alias("extra_runs"),
        F.coalesce(F.when(keep_extra, F.col("extra_type")), F.lit(NONE_TEXT)).alias("extra_type"),
        F.coalesce(F.when(keep_wicket, F.col("player_out")), F.lit(NONE_TEXT)).alias("player_out"),
        F.coalesce(F.when(keep_wicket, F.col("player_out_kind")), F.lit(NONE_TEXT)).alias("player_out_kind"),
    ).select(*DELIVERY_FACT_COLUMNS)


def match_fact_named(fact: DataFrame, teams: DataFrame, venues: DataFrame, types: DataFrame,
                     dates: DataFrame) -> DataFrame:
    """The match fact with names in place of ids, one row per fact row."""
    f = fact
    f = f.join(_ids(dates, "date_id", "full_dt", "date_id", "full_dt"), "date_id", "left")
    for role, id_col in (("team_a", "team_a_id"), ("team_b", "team_b_id"), ("toss_winner", "toss_winner_team_id"),
                         ("winner", "winner_team_id")):
        f = f.join(_ids(teams, "team_id", "team_name", id_col, role), id_col, "left")
    f = f.join(_ids(types, "match_type_id", "match_type", "match_type_id", "match_type"), "match_type_id", "left")
    f = f.join(venues.select("venue_id", "venue_name", "city"), "venue_id", "left")
    return f.select(
        "match_id", "full_dt", "team_a", "team_b", "match_type", "venue_name", "city", "toss_winner", "winner",
        "total_score_by_team_a", "total_score_by_team_b", "match_result",
    )


def fact_dropped_matches(matches: DataFrame, deliveries: DataFrame, fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Canonical matches missing from the defining match fact, with the first reason that applies."""
    dropped = matches.join(fact.select(F.col("match_id").alias("match_type_number")), "match_type_number", "left_anti")
    has_rows = deliveries.select(*DOC_KEY).distinct().withColumn("_has_rows", F.lit(True))
    d = dropped.join(has_rows, DOC_KEY, "left")
    names = teams.select("team_name").distinct()
    for role in ("first_team", "second_team", "toss_winner", "winner"):
        known = names.select(F.col("team_name").alias(role), F.lit(True).alias(f"_{role}_known"))
        d = d.join(known, role, "left")
    known = {r: F.coalesce(F.col(f"_{r}_known"), F.lit(False)) for r in ("first_team", "second_team", "toss_winner", "winner")}
    reason = (
        F.when(F.col("_has_rows").isNull(), F.lit("no deliveries"))
        .when((F.col("winner") == "NA") | ~known["winner"], F.lit("no winner"))
        .when(F.col("city").isNull(), F.lit("no city"))
        .when(~known["first_team"] | ~known["second_team"] | ~known["toss_winner"], F.lit("no team"))
        .otherwise(F.lit("other"))
    )
    return d.select("match_type_number", reason.alias("reason"))
