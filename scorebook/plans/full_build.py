"""Full refresh: rebuild raw, curated and consumption tables from every staged file.

Layers are written in order, each read back by the next, so every JSON file is
parsed exactly once and later layers start from columnar tables. Each table is
staged, checked and only then published: NOT NULL and type-bound violations
block the write, while key and foreign-key violations are reported in tables
of their own. Ids are deterministic, so repeated runs give identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import quality as Q
from scorebook.plans import curated, dimensions, facts, quality_reports
from scorebook.schemas import (
    DATE_DIM_LENGTHS, DELIVERY_FACT_LENGTHS, DOC_KEY, LINEAGE, MATCH_FACT_DIGITS, RAW_SCHEMA, REJECT_SCHEMA, REQUIRED_COLUMNS,
)
from scorebook.sources import stage as stage_source
from scorebook.sources import tables, warehouse

WRITTEN_TABLES = (
    "match_raw_table", "load_rejects", "match_detail_clean", "player_clean_tbl", "delivery_clean_tbl", "venue_dim",
    "team_dim", "player_dim", "match_type_dim", "date_spine", "date_dim", "match_fact", "delivery_fact",
)


def not_null_check(table: str):
    """A check that refuses rows with a NULL in a required column; tables without such columns take all."""
    def check(df: DataFrame) -> None:
        if table in REQUIRED_COLUMNS:
            Q.require_none(Q.null_counts(df, table, REQUIRED_COLUMNS[table]), "null_rows", f"NOT NULL on {table}")
    return check


def bounds_check(table: str, digits: dict | None = None, lengths: dict | None = None):
    def check(df: DataFrame) -> None:
        reports = []
        if digits:
            reports.append(Q.digit_violations(df, table, digits))
        if lengths:
            reports.append(Q.length_violations(df, table, lengths))
        Q.require_none(Q.union_all(reports), "violations", f"type bounds on {table}")
    return check


def full_refresh(spark: SparkSession, warehouse_root: str, out_folder: str,
                 prefix: str = stage_source.MATCH_PREFIX) -> DataFrame:
    """Build every table under ``out_folder``; returns (table_name, row_count) per table."""
    out = out_folder.rstrip("/")

    def path(name: str) -> str:
        return f"{out}/{name}"

    def read(name: str) -> DataFrame:
        return tables.read_table(spark, path(name))

    counts: dict[str, int] = {}
    files = stage_source.match_files(warehouse.read_stage(spark, warehouse_root), prefix)

    # Raw layer and rejects (history ignored: everything staged is loaded), from one parse.
    parts = {"match_raw_table": (RAW_SCHEMA, not_null_check("match_raw_table")), "load_rejects": (REJECT_SCHEMA, None)}
    counts |= tables.write_split_checked(stage_source.load_rows(files), out, parts)
    raw = tables.read_table(spark, path("match_raw_table"), RAW_SCHEMA)

    # Curated layer.
    counts["match_detail_clean"] = tables.write_checked(curated.match_detail(raw), path("match_detail_clean"))
    counts["player_clean_tbl"] = tables.write_checked(
        curated.players(raw), path("player_clean_tbl"), not_null_check("player_clean_tbl"))
    counts["delivery_clean_tbl"] = tables.write_checked(
        curated.deliveries(raw), path("delivery_clean_tbl"), not_null_check("delivery_clean_tbl"))
    matches, players, deliveries = read("match_detail_clean"), read("player_clean_tbl"), read("delivery_clean_tbl")

    # Dimensions.
    counts["venue_dim"] = tables.write_checked(dimensions.venue_dim(matches), path("venue_dim"))
    counts["team_dim"] = tables.write_checked(dimensions.team_dim(players), path("team_dim"))
    teams = read("team_dim")
    counts["player_dim"] = tables.write_checked(dimensions.player_dim(players, teams), path("player_dim"))
    counts["match_type_dim"] = tables.write_checked(dimensions.match_type_dim(matches), path("match_type_dim"))
    counts["date_spine"] = tables.write_checked(dimensions.date_spine(matches), path("date_spine"))
    counts["date_dim"] = tables.write_checked(
        dimensions.date_dim(read("date_spine")), path("date_dim"), bounds_check("date_dim", lengths=DATE_DIM_LENGTHS))
    venues, types, dates, player_ids = read("venue_dim"), read("match_type_dim"), read("date_dim"), read("player_dim")

    # Facts, from the canonical document of each match.
    canonical = curated.pick_canonical(matches.select("match_type_number", *LINEAGE)).select(*DOC_KEY)
    c_matches = matches.join(canonical, DOC_KEY, "left_semi")
    c_deliveries = deliveries.join(canonical, DOC_KEY, "left_semi")
    counts["match_fact"] = tables.write_checked(
        facts.match_fact(c_matches, deliveries, teams, venues, types, dates), path("match_fact"),
        bounds_check("match_fact", digits=MATCH_FACT_DIGITS))
    match_fact = read("match_fact")
    counts["delivery_fact"] = tables.write_checked(
        facts.delivery_fact(c_deliveries, match_fact, teams, player_ids), path("delivery_fact"),
        bounds_check("delivery_fact", lengths=DELIVERY_FACT_LENGTHS))

    # Key reports: written, never blocking.
    built = {
        "match_detail_clean": matches, "player_clean": players, "delivery_clean": deliveries, "venue_dim": venues,
        "team_dim": teams, "player_dim": player_ids, "match_type_dim": types, "date_dim": dates,
        "match_fact": match_fact, "delivery_fact": read("delivery_fact"),
    }
    tables.write_checked(quality_reports.primary_key_report(built), path("report_primary_keys"))
    tables.write_checked(quality_reports.foreign_key_report(built), path("report_foreign_keys"))

    return spark.createDataFrame([(t, counts[t]) for t in WRITTEN_TABLES], "table_name string, row_count bigint")
