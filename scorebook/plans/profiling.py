"""Profiling and diagnostic queries: completeness, splits, names, copies and arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.text import variant_text
from scorebook.operators.quality import union_all
from scorebook.plans.curated import canonical_only
from scorebook.schemas import DOC_KEY

# Info fields read by the curated match build, in the order they are reported.
PROFILED_INFO_FIELDS = [
    "info.city", "info.event.name", "info.event.match_number", "info.event.stage", "info.outcome.winner",
    "info.outcome.result", "info.outcome.by.runs", "info.outcome.by.wickets", "info.toss.winner",
    "info.toss.decision", "info.overs", "info.season", "info.venue",
]

BACKDATE_HOURS = 24
_DATE_LEVELS = 22  # dyadic levels over day numbers; 2**22 days span the calendar


def info_field_completeness(raw: DataFrame) -> DataFrame:
    """Loaded records lacking each profiled info field, in one pass over the records."""
    counts = [F.count_if(variant_text("info", "$" + f[len("info"):]).isNull()).alias(f"_n{i}")
              for i, f in enumerate(PROFILED_INFO_FIELDS)]
    agg = raw.agg(F.count(F.lit(1)).alias("loaded_records"), *counts)
    pairs = ", ".join(f"'{f}', _n{i}" for i, f in enumerate(PROFILED_INFO_FIELDS))
    return agg.select(
        F.expr(f"stack({len(PROFILED_INFO_FIELDS)}, {pairs}) as (field, null_records)"), "loaded_records",
    ).select("field", "loaded_records", F.col("null_records").cast("bigint"))


def multi_row_deliveries(ball_rows: DataFrame, canonical: DataFrame) -> DataFrame:
    """Deliveries of canonical documents that the curated table splits into several rows."""
    e = F.coalesce(F.size(F.map_keys("extras_map")), F.lit(0))
    w = F.coalesce(F.size("wickets"), F.lit(0))
    sized = ball_rows.select(
        *DOC_KEY, "match_type_number", "innings_no", "over", "ball_no",
        e.cast("bigint").alias("extras_entries"), w.cast("bigint").alias("wicket_entries"),
    )
    rows = F.greatest(F.col("extras_entries"), F.lit(1)) * F.greatest(F.col("wicket_entries"), F.lit(1))
    split = sized.withColumn("curated_rows", rows.cast("bigint")).where(F.col("curated_rows") > 1)
    return canonical_only(split, canonical).drop(*DOC_KEY)


def dismissal_fielders(positions: DataFrame) -> DataFrame:
    """One row per fielder credited in each wicket (each wicket taken once)."""
    wickets = positions.where((F.col("extra_pos") == 0) & F.col("w").isNotNull())
    fielders = wickets.select(
        "match_type_number", "innings_no", "over", "ball_no", "wicket_pos", "country",
        variant_text("w", "$.player_out").alias("player_out"),
        variant_text("w", "$.kind").alias("kind"),
        F.posexplode(F.try_variant_get("w", "$.fielders", "array<variant>")).alias("fielder_pos", "f"),
    )
    return fielders.select(
        "match_type_number", "innings_no", "over", "ball_no", "wicket_pos",
        F.col("fielder_pos").cast("bigint").alias("fielder_pos"), "country", "player_out", "kind",
        variant_text("f", "$.name").alias("fielder_name"),
        F.coalesce(F.try_variant_get("f", "$.substitute", "boolean"), F.lit(False)).alias("substitute"),
    )


def shared_player_names(players: DataFrame) -> DataFrame:
    counted = players.groupBy("player_name").agg(
        F.count_distinct("country").alias("teams"), F.count_distinct("match_type_number").alias("matches"),
    )
    return counted.where(F.col("teams") >= 2)


def unmatched_player_names(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """(role, name) pairs on deliveries that no player dimension row carries.

    Names are counted per role first (partial aggregation), so the anti join
    sees one row per distinct name instead of one per delivery.
    """
    roles = deliveries.select(F.explode(F.array(
        *[F.struct(F.lit(r).alias("role"), F.col(r).alias("player_name")) for r in ("bowler", "batter", "non_striker")]
    )).alias("r")).select("r.role", "r.player_name")
    counted = roles.groupBy("role", "player_name").agg(F.count(F.lit(1)).alias("rows"))
    known = players.select("player_name").distinct()
    return counted.join(known, "player_name", "left_anti").select("role", "player_name", "rows")


def late_corrections(matches: DataFrame, canonical: DataFrame) -> DataFrame:
    """Documents for a match number whose content differs from the canonical document's."""
    c = canonical.select(
        "match_type_number", F.col("stg_file_name").alias("canonical_file_name"),
        F.col("stg_file_hashkey").alias("_canonical_key"), F.col("stg_modified_ts").alias("_canonical_ts"),
    )
    late = matches.where(F.col("match_type_number").isNotNull()).join(c, "match_type_number")
    late = late.where(F.col("stg_file_hashkey") != F.col("_canonical_key"))
    return late.select(
        "match_type_number", "stg_file_name", "stg_file_row_number", "stg_modified_ts", "canonical_file_name",
        F.timestamp_diff("SECOND", F.col("_canonical_ts"), F.col("stg_modified_ts")).cast("bigint").alias("lag_seconds"),
    )


def backdated_matches(matches: DataFrame, hours: int = BACKDATE_HOURS) -> DataFrame:
    """Matches with canonical later-dated matches whose files arrived over ``hours`` earlier.

    Counting, for each match M, the matches N with a later event date and an
    arrival time more than ``hours`` before M's is a two-dimensional dominance
    count. Day numbers are decomposed into dyadic ranges: each M queries the
    ranges that exactly cover the dates after its own (at most one per level, all
    with odd numbers), and each N is inserted into the odd range of each level
    that holds its date, if there is one. Within a range, a running count in
    arrival order answers the query, so the work is O(n log days) rows and no
    pair of matches is ever formed. Ranges are counted hour by hour, each hour on
    top of those before it, so that a range with half of all matches is shared out.
    """
    dated = matches.where(F.col("event_date").isNotNull()).select("match_type_number", "event_date", "stg_modified_ts")
    first, last = (dated.agg(pick("event_date")).scalar() for pick in (F.min, F.max))
    m = dated.select("match_type_number", "event_date", "stg_modified_ts", F.datediff("event_date", first).cast("bigint").alias("_day"),
                     F.datediff(last, first).cast("bigint").alias("_last"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(_DATE_LEVELS - 1))).alias("_level")
    node_at = F.expr("shiftright(_day, _level)")
    inserts = m.select("_day", "stg_modified_ts", levels).where(F.pmod(node_at, F.lit(2)) == 1).select(
        "_level", node_at.alias("_node"), F.col("stg_modified_ts").alias("_time"),
        F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_query"),
    )
    queries = m.select("match_type_number", "_day", "_last", "stg_modified_ts", levels).where(
        (F.pmod(node_at, F.lit(2)) == 0) & (node_at + 1 <= F.expr("shiftright(_last, _level)"))
    ).select(
        "_level", (node_at + 1).alias("_node"),
        (F.col("stg_modified_ts") - F.expr(f"INTERVAL {int(hours)} HOURS")).alias("_time"),
        F.lit(0).alias("_kind"), F.col("match_type_number").alias("_query"),
    )
    events = inserts.unionByName(queries).withColumn("_hour", F.date_trunc("hour", "_time"))
    # Queries sort before inserts at the same instant: arrival must be strictly earlier.
    within = Window.partitionBy("_level", "_node", "_hour").orderBy("_time", "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_level", "_node").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours_before = events.groupBy("_level", "_node", "_hour").agg(F.sum("_kind").alias("_count")).select(
        "_level", "_node", "_hour", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_carried"))
    answered = events.withColumn("_within", F.sum("_kind").over(within)).where(F.col("_kind") == 0).join(
        hours_before, ["_level", "_node", "_hour"])
    counts = answered.groupBy(F.col("_query").alias("match_type_number")).agg(
        F.sum(F.col("_within") + F.col("_carried")).cast("bigint").alias("later_dated_before")
    )
    return m.join(counts.where(F.col("later_dated_before") > 0), "match_type_number").select(
        "match_type_number", "event_date", "stg_modified_ts", "later_dated_before",
    )


def layer_row_counts(raw: DataFrame, matches: DataFrame, players: DataFrame, deliveries: DataFrame) -> DataFrame:
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
    return union_all([
        count(raw, "match_raw_table"), count(matches, "match_detail_clean"),
        count(players, "player_clean_tbl"), count(deliveries, "delivery_clean_tbl"),
    ])


def match_lookup(deliveries: DataFrame, match_number: Column) -> DataFrame:
    """Curated delivery rows of one match number, from every document carrying it."""
    return deliveries.where(F.col("match_type_number") == match_number).select(
        "match_type_number", "country", "over", "bowler", "batter", "non_striker", "runs", "extras", "total",
        "extra_type", "extra_runs", "player_out", "player_out_kind", "stg_file_name", "stg_file_row_number",
    )
