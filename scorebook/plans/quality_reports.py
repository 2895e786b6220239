"""Constraint reports over the warehouse tables, one row per declared constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebook.operators import quality as Q
from scorebook.schemas import DATE_DIM_LENGTHS, DELIVERY_FACT_LENGTHS, MATCH_FACT_DIGITS, REQUIRED_COLUMNS


def not_null_report(raw: DataFrame, players: DataFrame, deliveries: DataFrame) -> DataFrame:
    return Q.union_all([
        Q.null_counts(raw, "match_raw_table", REQUIRED_COLUMNS["match_raw_table"]),
        Q.null_counts(players, "player_clean_tbl", REQUIRED_COLUMNS["player_clean_tbl"]),
        Q.null_counts(deliveries, "delivery_clean_tbl", REQUIRED_COLUMNS["delivery_clean_tbl"]),
    ])


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    keys = {
        "match_detail_clean": "match_type_number", "venue_dim": "venue_id", "team_dim": "team_id",
        "player_dim": "player_id", "match_type_dim": "match_type_id", "date_dim": "date_id",
        "match_fact": "match_id",
    }
    return Q.union_all([Q.duplicate_keys(tables[t], t, k) for t, k in keys.items()])


FOREIGN_KEYS = [
    ("player_clean", "match_type_number", "match_detail_clean", "match_type_number"),
    ("delivery_clean", "match_type_number", "match_detail_clean", "match_type_number"),
    ("player_dim", "team_id", "team_dim", "team_id"),
    ("match_fact", "date_id", "date_dim", "date_id"),
    ("match_fact", "team_a_id", "team_dim", "team_id"),
    ("match_fact", "team_b_id", "team_dim", "team_id"),
    ("match_fact", "toss_winner_team_id", "team_dim", "team_id"),
    ("match_fact", "winner_team_id", "team_dim", "team_id"),
    ("match_fact", "match_type_id", "match_type_dim", "match_type_id"),
    ("match_fact", "venue_id", "venue_dim", "venue_id"),
    ("delivery_fact", "match_id", "match_fact", "match_id"),
    ("delivery_fact", "team_id", "team_dim", "team_id"),
    ("delivery_fact", "bowler_id", "player_dim", "player_id"),
    ("delivery_fact", "batter_id", "player_dim", "player_id"),
    ("delivery_fact", "non_striker_id", "player_dim", "player_id"),
]


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return Q.union_all([
        Q.orphan_count(tables[child], col, tables[parent], pcol, f"{child}.{col}")
        for child, col, parent, pcol in FOREIGN_KEYS
    ])


def type_bounds_report(match_fact: DataFrame, delivery_fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    return Q.union_all([
        Q.digit_violations(match_fact, "match_fact", MATCH_FACT_DIGITS),
        Q.length_violations(delivery_fact, "delivery_fact", DELIVERY_FACT_LENGTHS),
        Q.length_violations(date_dim, "date_dim", DATE_DIM_LENGTHS),
    ])
