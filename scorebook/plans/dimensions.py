"""Dimensions: venue, team, player, match type and date, built fresh or extended.

Each dimension is the distinct set of a natural key taken from the curated
tables plus a generated integer id. Building one is a partial aggregation
(``distinct``) followed by key assignment over the distinct members only.
Extending one appends the members not seen before, numbered after the current
largest id, so existing ids never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.calendar import calendar_columns
from scorebook.operators.keys import bucketed_ids, max_id, new_members, ordered_ids

def _venue_order() -> list:
    return [F.col("venue_name").asc(), F.col("city").asc_nulls_last()]


def venue_members(matches: DataFrame) -> DataFrame:
    """Distinct (venue_name, city) pairs with a venue; a NULL city is a value of its own."""
    return (
        matches.where(F.col("venue").isNotNull())
        .select(F.col("venue").alias("venue_name"), "city")
        .distinct()
    )


def venue_dim(matches: DataFrame) -> DataFrame:
    """Venues numbered 1..n by venue name, then city, NULL city last."""
    return ordered_ids(venue_members(matches), _venue_order(), "venue_id", F.substring("venue_name", 1, 3))


def team_members(players: DataFrame) -> DataFrame:
    return players.select(F.col("country").alias("team_name")).where(F.col("team_name").isNotNull()).distinct()


def team_dim(players: DataFrame) -> DataFrame:
    """One id per distinct squad name (exact text) of the curated player table."""
    return bucketed_ids(team_members(players), ["team_name"], "team_id")


def player_members(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct (team_id, player_name) pairs; team_id is the id of the row's side."""
    keyed = players.join(teams, players["country"] == teams["team_name"], "inner")
    return keyed.where(F.col("player_name").isNotNull()).select("team_id", "player_name").distinct()


def player_dim(players: DataFrame, teams: DataFrame) -> DataFrame:
    return bucketed_ids(player_members(players, teams), ["team_id", "player_name"], "player_id")


def match_type_members(matches: DataFrame) -> DataFrame:
    return matches.select("match_type").where(F.col("match_type").isNotNull()).distinct()


def match_type_dim(matches: DataFrame) -> DataFrame:
    return bucketed_ids(match_type_members(matches), ["match_type"], "match_type_id")


def date_spine(matches: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last match date (empty without dates)."""
    bounds = matches.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))


def with_calendar(dates: DataFrame) -> DataFrame:
    """Add the calendar attributes of ``full_dt``."""
    d = F.col("full_dt")
    return dates.select("date_id", "full_dt", *calendar_columns(d))


def date_dim(spine: DataFrame) -> DataFrame:
    """Spine dates with ids in date order (1 for the earliest) and calendar parts.

    The spine holds one row per calendar day; each month is numbered on its own.
    """
    numbered = ordered_ids(spine.select(F.col("date").alias("full_dt")), [F.col("full_dt")], "date_id", F.trunc("full_dt", "month"))
    return with_calendar(numbered)


# Extending dimensions that an earlier load left behind.

def extend_team_dim(existing: DataFrame, players: DataFrame) -> DataFrame:
    """New teams only, with ids after the largest existing id."""
    fresh = new_members(team_members(players), existing.select("team_name"))
    return bucketed_ids(fresh, ["team_name"], "team_id", max_id(existing, "team_id"))


def extend_venue_dim(existing: DataFrame, matches: DataFrame) -> DataFrame:
    """New (venue, city) pairs; a pair with NULL city already present is not added again."""
    fresh = new_members(venue_members(matches), existing.select("venue_name", "city"))
    return bucketed_ids(fresh, ["venue_name", "city"], "venue_id", max_id(existing, "venue_id"))


def extend_player_dim(existing: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """New (team_id, player_name) pairs; ``teams`` must already hold every side."""
    fresh = new_members(player_members(players, teams), existing.select("team_id", "player_name"))
    return bucketed_ids(fresh, ["team_id", "player_name"], "player_id", max_id(existing, "player_id"))


def extend_match_type_dim(existing: DataFrame, matches: DataFrame) -> DataFrame:
    fresh = new_members(match_type_members(matches), existing.select("match_type"))
    return bucketed_ids(fresh, ["match_type"], "match_type_id", max_id(existing, "match_type_id"))


def extend_date_dim(existing: DataFrame, matches: DataFrame) -> DataFrame:
    """Dates of the match-date span that the dimension lacks, numbered in date order.

    Dates earlier than the existing range get ids above it, so ids are not in
    date order across loads; sort by ``full_dt``.
    """
    fresh = date_spine(matches).select(F.col("date").alias("full_dt")).join(
        existing.select("full_dt"), "full_dt", "left_anti"
    )
    numbered = ordered_ids(fresh, [F.col("full_dt")], "date_id", F.trunc("full_dt", "month"), max_id(existing, "date_id"))
    return with_calendar(numbered)


def extended(existing: DataFrame, additions: DataFrame) -> DataFrame:
    """The dimension after an extension: existing rows unchanged plus the additions."""
    return existing.unionByName(additions.select(*existing.columns))
