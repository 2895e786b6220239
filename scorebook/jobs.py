"""Job entry points: each takes a session and a warehouse folder and returns a DataFrame.

The folder holds the stage table ``match_files`` and the prior state tables
(``load_history`` and the ``*_keys`` dimensions), one Parquet table each.
Jobs that write (loads, refreshes, streams) write under a fresh folder in the
session's checkpoint location and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.text import variant_text
from scorebook.plans import analytics, bulk_load, chases, corrections, curated, facts, fields, full_build, profiling, quality_reports, ratings
from scorebook.plans.model import Model
from scorebook.schemas import DOC_KEY, LINEAGE
from scorebook.session import checkpoint_root, new_run_folder
from scorebook.sources import stage as stage_source
from scorebook.sources import tables, warehouse
from scorebook.streaming.refresh import IncrementalRefresh


def _shared(spark: SparkSession, root: str) -> Model:
    """A model whose records are parsed once, for jobs joining several layers."""
    return Model(spark, root, reuse_raw=True)


def _flattened(spark: SparkSession, root: str) -> Model:
    """A shared model whose deliveries are flattened once as well, for jobs that read them several times."""
    return Model(spark, root, reuse_raw=True, reuse_deliveries=True)


# Stage, scanning and lineage.

def stage_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return stage_source.stage_inventory(warehouse.read_stage(spark, root))


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    return stage_source.json_scan(Model(spark, root).files)


def strip_outer_array(spark: SparkSession, root: str) -> DataFrame:
    scanned = stage_source.scan_files(Model(spark, root).files)
    return stage_source.split_records(scanned).select("path", "record_number", "doc")


def null_if_tokens_city(spark: SparkSession, root: str) -> DataFrame:
    return stage_source.record_cities(Model(spark, root).files)


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).raw.select(*LINEAGE)


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    return stage_source.load_rejects(Model(spark, root).files)


def unloaded_files(spark: SparkSession, root: str) -> DataFrame:
    files = stage_source.match_files(warehouse.read_stage(spark, root))
    return stage_source.unloaded_files(files, warehouse.read_load_history(spark, root))


def updated_load_history(spark: SparkSession, root: str) -> DataFrame:
    """The load history as it stands after loading every file that it lacks."""
    history = warehouse.read_load_history(spark, root)
    target = new_run_folder(spark, "bulk-load")
    bulk_load.bulk_load(warehouse.read_stage(spark, root), history, target)
    return history.unionByName(bulk_load.load_history(spark, target))


def raw_sample_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` loaded records with their lineage, for a look after a load."""
    return Model(spark, root).raw.select(*LINEAGE).limit(n)


def single_file_preview(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    stage = warehouse.read_stage(spark, root)
    target = path if path is not None else stage_source.default_preview_path(stage)
    return stage_source.single_file_preview(stage, target)


# Curated tables.

def match_detail_clean(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).matches


def player_clean(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).players


def delivery_clean(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).deliveries


def delivery_positions(spark: SparkSession, root: str) -> DataFrame:
    p = Model(spark, root).positions
    return p.select(
        *DOC_KEY, "innings_no", "over", "ball_no", "extra_pos", "wicket_pos", "match_type_number", "country",
        "bowler", "batter", "non_striker", "runs", "extras", "total", "extra_type", "extra_runs", "player_out",
        "player_out_kind",
    )


def canonical_match_documents(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).canonical


def match_lookup(spark: SparkSession, root: str, match_number: int | None = None) -> DataFrame:
    model = Model(spark, root)
    number = F.lit(match_number) if match_number is not None else \
        model.matches.agg(F.min("match_type_number")).scalar()
    return profiling.match_lookup(model.deliveries, number)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    m = _shared(spark, root)
    return profiling.layer_row_counts(m.raw, m.matches, m.players, m.deliveries)


def info_field_completeness(spark: SparkSession, root: str) -> DataFrame:
    return profiling.info_field_completeness(Model(spark, root).raw)


def multi_row_deliveries(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return profiling.multi_row_deliveries(curated.balls(m.raw), m.canonical)


def dismissal_fielders(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dismissal_fielders(Model(spark, root).canonical_positions)


# Dimensions.

def venue_dim(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).venue_dim


def team_dim(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).team_dim


def player_dim(spark: SparkSession, root: str) -> DataFrame:
    return _shared(spark, root).player_dim


def match_type_dim(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).match_type_dim


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).date_spine


def date_dim(spark: SparkSession, root: str) -> DataFrame:
    return Model(spark, root).date_dim


def shared_player_names(spark: SparkSession, root: str) -> DataFrame:
    return profiling.shared_player_names(Model(spark, root).players)


def unmatched_player_names(spark: SparkSession, root: str) -> DataFrame:
    m = _shared(spark, root)
    return profiling.unmatched_player_names(m.deliveries, m.player_dim)


# Facts.

def match_fact(spark: SparkSession, root: str) -> DataFrame:
    return _shared(spark, root).match_fact


def match_fact_corrected(spark: SparkSession, root: str) -> DataFrame:
    return _shared(spark, root).match_fact_corrected


def delivery_fact(spark: SparkSession, root: str) -> DataFrame:
    return _flattened(spark, root).delivery_fact


def delivery_fact_corrected(spark: SparkSession, root: str) -> DataFrame:
    return _flattened(spark, root).delivery_fact_corrected


def match_fact_named(spark: SparkSession, root: str) -> DataFrame:
    m = _shared(spark, root)
    return facts.match_fact_named(m.match_fact, m.team_dim, m.venue_dim, m.match_type_dim, m.date_dim)


def fact_dropped_matches(spark: SparkSession, root: str) -> DataFrame:
    m = _flattened(spark, root)
    return facts.fact_dropped_matches(m.canonical_matches, m.canonical_deliveries, m.match_fact, m.team_dim)


def team_match_scores(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_match_scores(_canonical_innings(Model(spark, root)))


# Data quality.

def quality_not_null(spark: SparkSession, root: str) -> DataFrame:
    m = _shared(spark, root)
    return quality_reports.not_null_report(m.raw, m.players, m.deliveries)


def _tables(m: Model) -> dict[str, DataFrame]:
    return {
        "match_detail_clean": m.matches, "player_clean": m.players, "delivery_clean": m.deliveries,
        "venue_dim": m.venue_dim, "team_dim": m.team_dim, "player_dim": m.player_dim,
        "match_type_dim": m.match_type_dim, "date_dim": m.date_dim, "match_fact": m.match_fact,
        "delivery_fact": m.delivery_fact,
    }


def quality_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality_reports.primary_key_report(_tables(_shared(spark, root)))


def quality_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    m = _flattened(spark, root)
    # Five of the keys are columns of the delivery fact.
    return quality_reports.foreign_key_report(_tables(m) | {"delivery_fact": m.written(m.delivery_fact, "delivery-fact")})


def quality_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    m = _flattened(spark, root)
    return quality_reports.type_bounds_report(m.match_fact, m.delivery_fact, m.date_dim)


# Analytics over canonical matches.

def team_results_by_season(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_results_by_season(Model(spark, root).canonical_matches)


def venue_match_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.venue_match_counts(Model(spark, root).canonical_matches)


def toss_decision_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.toss_decision_outcomes(Model(spark, root).canonical_matches)


def player_appearances(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_appearances(Model(spark, root).canonical_players)


def dismissal_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dismissal_kind_counts(Model(spark, root).every_position)


def extras_by_type(spark: SparkSession, root: str) -> DataFrame:
    return analytics.extras_by_type(Model(spark, root).canonical_positions)


def batter_match_runs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.batter_match_runs(Model(spark, root).every_position)


def bowler_match_figures(spark: SparkSession, root: str) -> DataFrame:
    return analytics.bowler_match_figures(Model(spark, root).every_position)


def team_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_head_to_head(Model(spark, root).canonical_matches)


def over_run_progression(spark: SparkSession, root: str) -> DataFrame:
    return analytics.over_run_progression(curated.canonical_overs(Model(spark, root).raw))


def _canonical_innings(m: Model) -> DataFrame:
    return curated.of_canonical_documents(curated.innings_scores(m.raw, every_document=True)).where("innings_no is not null")


def _innings_totals(m: Model) -> DataFrame:
    return analytics.innings_totals(_canonical_innings(m))


def top_team_totals(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    # A few numbers per innings, kept because they are read twice.
    return analytics.top_team_totals(_innings_totals(Model(spark, root)).checkpoint())


def team_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_total_quantiles(_innings_totals(Model(spark, root)))


def _with_season(m: Model) -> DataFrame:
    """Canonical deliveries with the season of their match."""
    records = m.raw.withColumn("season", variant_text("info", "$.season"))
    return curated.canonical_only(curated.deliveries(records, True, carry=("season",)), m.canonical)


def approx_distinct_batters_per_season(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_batters_per_season(_with_season(Model(spark, root)))


def season_batting_leaders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.season_batting_leaders(_with_season(Model(spark, root)))


def partnership_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that each pair of batters added in each innings, whoever was on strike."""
    return curated.canonical_pairs(Model(spark, root).raw)


def batter_bowler_matchups(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return analytics.batter_bowler_matchups(m.positions, m.canonical_matches)


def venue_scoring_profile(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return analytics.venue_scoring_profile(m.canonical_matches, curated.innings_scores(m.raw))


def side_name_usage(spark: SparkSession, root: str) -> DataFrame:
    m = _shared(spark, root)
    return analytics.side_name_usage(m.canonical_matches, m.canonical_players, _canonical_innings(m), m.team_dim)


def result_score_mismatches(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    outcome = (variant_text("info", "$.outcome.method").alias("method"), F.try_variant_get("info", "$.outcome.by.runs", "bigint").alias("by_runs"))
    matches = curated.canonical_rows(curated.match_detail(m.raw, outcome))
    return analytics.result_score_mismatches(matches, curated.innings_scores(m.raw))


def player_profiles(spark: SparkSession, root: str) -> DataFrame:
    m = _shared(spark, root)
    return analytics.player_profiles(m.positions, m.canonical_matches, m.canonical_players)


def registered_players(spark: SparkSession, root: str) -> DataFrame:
    return analytics.registered_players(Model(spark, root).raw)


def document_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    return fields.field_inventory(Model(spark, root).raw)


def innings_total_forecast(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    m = Model(spark, root)
    # One row per match, kept because it is read twice.
    return analytics.innings_total_forecast(analytics.first_innings(m.positions, m.canonical_matches).checkpoint())


def win_probability_by_over(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    # A few numbers per over, kept because they are read several times.
    return chases.win_probability_by_over(chases.chase_overs(Model(spark, root).raw).checkpoint())


def side_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.side_ratings(Model(spark, root).canonical_matches)


def adjusted_player_ratings(spark: SparkSession, root: str) -> DataFrame:
    sides = {"first_team": variant_text("info", "$.teams[0]"), "second_team": variant_text("info", "$.teams[1]")}
    records = Model(spark, root).raw.withColumns(sides)
    return ratings.adjusted_player_ratings(curated.deliveries(records, with_positions=True, carry=tuple(sides), every_document=True))


# Copies, corrections and arrival order.

def apply_late_corrections(spark: SparkSession, root: str) -> DataFrame:
    return corrections.apply_late_corrections(spark, root, new_run_folder(spark, "corrections"))


def late_corrections(spark: SparkSession, root: str) -> DataFrame:
    m = Model(spark, root)
    return profiling.late_corrections(m.matches, m.canonical)


def correction_changes(spark: SparkSession, root: str) -> DataFrame:
    m = _shared(spark, root)
    return fields.correction_changes(profiling.late_corrections(m.matches, m.canonical), m.canonical, m.files)


def backdated_matches(spark: SparkSession, root: str) -> DataFrame:
    return profiling.backdated_matches(Model(spark, root).canonical_matches)


# Loads and refreshes that write; each run writes under a fresh folder.

def bulk_load_raw(spark: SparkSession, root: str) -> DataFrame:
    """Load the stage once against the prior history; the raw rows that load appended."""
    target = new_run_folder(spark, "bulk-load")
    bulk_load.bulk_load(warehouse.read_stage(spark, root), warehouse.read_load_history(spark, root), target)
    return bulk_load.raw_table(spark, target)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    return full_build.full_refresh(spark, root, new_run_folder(spark, "full-refresh"))


def _refresh(spark: SparkSession, root: str) -> IncrementalRefresh:
    return IncrementalRefresh(spark, root, new_run_folder(spark, "incremental"))


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    r = _refresh(spark, root)
    r.run(through="raw")
    return r.read("match_raw_table")


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    r = _refresh(spark, root)
    r.run(through="raw")
    return r.read("load_rejects")


def raw_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each curated consumer's own feed over the raw table: the raw rows it read."""
    r = _refresh(spark, root)
    r.run(through="raw")
    seen = []
    for consumer in ("match", "player", "delivery"):
        feed = f"{consumer}_feed"
        r.follow_loads(feed, lambda raw, name=consumer: raw.select(F.lit(name).alias("consumer"), *DOC_KEY))
        seen.append(tables.read_commits(spark, r.commits(feed), feed, "consumer string, stg_file_name string, stg_file_row_number long"))
    return seen[0].unionByName(seen[1]).unionByName(seen[2])


def _incremental_table(spark: SparkSession, root: str, through: str, table: str) -> DataFrame:
    r = _refresh(spark, root)
    r.run(through=through)
    return r.read(table)


def incremental_match_detail(spark: SparkSession, root: str) -> DataFrame:
    return _incremental_table(spark, root, "curated", "match_detail_clean")


def incremental_players(spark: SparkSession, root: str) -> DataFrame:
    return _incremental_table(spark, root, "curated", "player_clean_tbl")


def incremental_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _incremental_table(spark, root, "curated", "delivery_clean_tbl")


def incremental_team_dim(spark: SparkSession, root: str) -> DataFrame:
    return _incremental_table(spark, root, "teams", "team_dim")


def incremental_venue_dim(spark: SparkSession, root: str) -> DataFrame:
    return _incremental_table(spark, root, "dimensions", "venue_dim")


def incremental_player_dim(spark: SparkSession, root: str) -> DataFrame:
    return _incremental_table(spark, root, "dimensions", "player_dim")


def incremental_match_type_dim(spark: SparkSession, root: str) -> DataFrame:
    return _incremental_table(spark, root, "dimensions", "match_type_dim")


def incremental_date_dim(spark: SparkSession, root: str) -> DataFrame:
    return _incremental_table(spark, root, "dimensions", "date_dim")


def incremental_match_fact(spark: SparkSession, root: str) -> DataFrame:
    return _incremental_table(spark, root, "match_fact", "match_fact")


def incremental_delivery_fact(spark: SparkSession, root: str) -> DataFrame:
    return _incremental_table(spark, root, "delivery_fact", "delivery_fact")


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    return _refresh(spark, root).run()


def noop_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A second refresh over unchanged files: rows appended per table (all zero)."""
    r = _refresh(spark, root)
    r.run()
    return r.run()


def refresh_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop a refresh between steps and inside an append, resume it, and report table sizes.

    The first run stops after the curated step; the match fact append is then
    interrupted after writing its staging folder and before publishing it, as
    a lost driver would leave it. The next run completes every step.
    """
    r = _refresh(spark, root)
    r.run(through="curated")
    r.run(through="dimensions")
    interrupted = r.read("match_detail_clean").limit(1)
    interrupted.write.parquet(tables.staging_folder(r.commits("match_fact")))
    r.run()
    return r.table_counts()
