"""Curated layer: typed match, player and delivery tables from raw records.

All three builders are narrow: field extraction and generators (explode) over
the variant columns of the raw table, so they run in the scan's stage with no
shuffle. Canonical documents (one per match number) need one aggregation over
the small lineage columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.text import capitalize_first, null_if_tokens, variant_long, variant_text
from scorebook.schemas import DOC_KEY, LINEAGE


def match_detail(raw: DataFrame, also: tuple[Column, ...] = ()) -> DataFrame:
    """One typed row per raw record: stage, dates, teams, result, margin and toss.

    ``also`` names further columns, taken from ``info``.
    """
    info = F.col("info")
    event_date = variant_text(info, "$.dates[0]").cast("date")
    winner = variant_text(info, "$.outcome.winner")
    result = variant_text(info, "$.outcome.result")
    by_runs = variant_text(info, "$.outcome.by.runs")
    by_wickets = variant_text(info, "$.outcome.by.wickets")
    stage = F.coalesce(variant_text(info, "$.event.match_number"), variant_text(info, "$.event.stage"), F.lit("NA"))
    match_result = (
        F.when(winner.isNotNull(), F.lit("Result Declared"))
        .when(result == "tie", F.lit("Tie"))
        .when(result == "no result", F.lit("No Result"))
        .otherwise(result)
    )
    margin = (
        F.when(by_runs.isNotNull(), F.concat(by_runs, F.lit(" runs")))
        .when(by_wickets.isNotNull(), F.concat(by_wickets, F.lit(" wickets")))
        .otherwise(F.lit("NA"))
    )
    typed = raw.select(
        variant_long(info, "$.match_type_number").alias("match_type_number"),
        variant_text(info, "$.event.name").alias("event_name"),
        stage.alias("match_stage"),
        event_date.alias("event_date"),
        *LINEAGE,
        info,
    )
    d = F.col("event_date")
    return typed.select(
        "match_type_number",
        "event_name",
        "match_stage",
        "event_date",
        F.year(d).cast("bigint").alias("event_year"),
        F.month(d).cast("bigint").alias("event_month"),
        F.dayofmonth(d).cast("bigint").alias("event_day"),
        *[variant_text(info, f"$.{name}").alias(name)
          for name in ("match_type", "season", "team_type", "overs", "city", "venue", "gender")],
        variant_text(info, "$.teams[0]").alias("first_team"),
        variant_text(info, "$.teams[1]").alias("second_team"),
        match_result.alias("match_result"),
        F.coalesce(winner, F.lit("NA")).alias("winner"),
        margin.alias("margin"),
        variant_text(info, "$.toss.winner").alias("toss_winner"),
        capitalize_first(variant_text(info, "$.toss.decision")).alias("toss_decision"),
        *LINEAGE,
        *also,
    )


def players(raw: DataFrame) -> DataFrame:
    """One row per (record, squad entry of info.players, name in that squad)."""
    squads = raw.select(
        variant_long("info", "$.match_type_number").alias("match_type_number"),
        *LINEAGE,
        F.explode(F.try_variant_get("info", "$.players", "map<string,variant>")).alias("country", "squad"),
    )
    names = squads.select(
        "match_type_number", "country", *LINEAGE,
        F.explode(F.try_variant_get("squad", "$", "array<variant>")).alias("p"),
    )
    return names.select(
        "match_type_number", "country", variant_text("p", "$").alias("player_name"), *LINEAGE,
    )


# The shape of one innings as the delivery builders read it. Casting each
# innings once to this type is about twice as fast as walking the variant level
# by level; a value that does not fit the type fails the build.
INNINGS_TYPE = (
    "struct<team:string, overs:array<struct<over:bigint, deliveries:array<struct<"
    "batter:string, bowler:string, non_striker:string, "
    "runs:struct<batter:string, extras:string, total:string>, "
    "extras:map<string,variant>, wickets:array<variant>>>>>>"
)
# The same without the players' names, which takes about half the time.
_NAMES = ("bowler", "batter", "non_striker")
SCORES_TYPE = INNINGS_TYPE.replace("batter:string, bowler:string, non_striker:string, ", "")


def innings_scores(raw: DataFrame, every_document: bool = False) -> DataFrame:
    """One row per innings: side, super over mark, and runs, wickets and deliveries, 0 if none.

    Each innings is summed up within its own row, so only these few numbers
    leave the scan. With ``every_document`` a document without innings has a row
    as well, whose ``innings_no`` is NULL.
    """
    numbered = F.posexplode_outer if every_document else F.posexplode
    innings = raw.select(
        variant_long("info", "$.match_type_number").alias("match_type_number"), *LINEAGE, numbered("innings").alias("pos", "i"),
    ).select(
        "match_type_number", *LINEAGE, (F.col("pos") + 1).cast("bigint").alias("innings_no"), variant_text("i", "$.team").alias("team"),
        F.coalesce(F.try_variant_get("i", "$.super_over", "boolean"), F.lit(False)).alias("super_over"),
        F.variant_get("i", "$", INNINGS_TYPE).alias("t"),
    )
    overs = F.filter(F.transform("t.overs", lambda o: o["deliveries"]), lambda d: d.isNotNull())
    scored = innings.withColumn("balls", F.transform(F.flatten(overs), lambda d: F.struct(
        F.coalesce(null_if_tokens(d["runs"]["total"]).cast("bigint"), F.lit(0)).alias("runs"),
        F.coalesce(F.size(F.filter(d["wickets"], lambda w: variant_text(w, "$.player_out").isNotNull())), F.lit(0)).alias("wickets"),
    )))

    def total(field: str):
        return F.coalesce(F.aggregate("balls", F.lit(0).cast("bigint"), lambda so_far, ball: so_far + ball[field]), F.lit(0)).alias(field)

    return scored.select("match_type_number", *LINEAGE, "innings_no", "team", "super_over", total("runs"), total("wickets"),
                         F.coalesce(F.array_size("balls"), F.lit(0)).cast("bigint").alias("deliveries"))


def canonical_overs(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Side, runs, wickets and deliveries of each over of each match's canonical document, with its columns to ``carry``.

    Each document's overs are summed up within its own row, so a task never holds
    its deliveries, only one row of sums per document. An innings without overs has
    one row whose ``over`` is NULL.
    """
    def sums(team: Column, position: Column, over: Column) -> Column:
        deliveries = over["deliveries"]
        out = F.flatten(F.transform(deliveries, lambda d: F.coalesce(d["wickets"], F.array().cast("array<variant>"))))
        return F.struct(
            (position + 1).cast("bigint").alias("innings_no"), (over["over"] + 1).alias("over"), null_if_tokens(team).alias("side"),
            F.coalesce(F.aggregate(deliveries, F.lit(0).cast("bigint"), lambda so_far, d: so_far + F.coalesce(
                null_if_tokens(d["runs"]["total"]).cast("bigint"), F.lit(0))), F.lit(0)).alias("runs"),
            F.coalesce(F.array_size(F.filter(out, lambda w: variant_text(w, "$.player_out").isNotNull())), F.lit(0)).cast("bigint").alias("wickets"),
            F.coalesce(F.array_size(deliveries), F.lit(0)).cast("bigint").alias("deliveries"))

    def overs(innings: Column, position: Column) -> Column:
        known = innings["overs"]
        return F.transform(F.when(F.size(known) > 0, known).otherwise(F.array(F.get(known, F.lit(0)))), lambda over: sums(innings["team"], position, over))

    typed = raw.select(variant_long("info", "$.match_type_number").alias("match_type_number"), *LINEAGE, *carry,
                       F.transform("innings", lambda i: F.variant_get(i, "$", INNINGS_TYPE)).alias("t"))
    documents = typed.where("match_type_number is not null").select(
        "match_type_number", *LINEAGE, F.struct(*carry, F.flatten(F.transform("t", overs)).alias("overs")).alias("document"))
    order = F.struct("stg_modified_ts", "stg_file_name", "stg_file_row_number", "stg_file_hashkey")
    picked = documents.groupBy("match_type_number").agg(F.min_by("document", order).alias("document"))
    rows = picked.select("match_type_number", *[F.col(f"document.{c}").alias(c) for c in carry], F.inline("document.overs"))
    # A document may hold an over in several parts.
    return rows.groupBy("match_type_number", *carry, "innings_no", "over").agg(
        F.max("side").alias("side"), *[F.sum(c).alias(c) for c in ("runs", "wickets", "deliveries")])


def canonical_pairs(raw: DataFrame) -> DataFrame:
    """Runs and deliveries of each pair of batters in each innings of each match's canonical document.

    Each document's deliveries are summed up within its own row, as in ``canonical_overs``.
    """
    def of_innings(innings: Column, position: Column) -> Column:
        overs = F.filter(F.transform(innings["overs"], lambda o: o["deliveries"]), lambda d: d.isNotNull())
        faced = F.transform(F.flatten(overs), lambda d: F.struct(
            _pair(null_if_tokens(d["batter"]), null_if_tokens(d["non_striker"])).alias("pair"),
            F.coalesce(null_if_tokens(d["runs"]["total"]).cast("bigint"), F.lit(0)).alias("runs")))

        def sums(faced: Column) -> Column:
            def of_pair(pair: Column) -> Column:
                own = F.filter(faced, lambda ball: ball["pair"].eqNullSafe(pair))
                return F.struct(
                    (position + 1).cast("bigint").alias("innings_no"), pair["player_1"].alias("player_1"), pair["player_2"].alias("player_2"),
                    null_if_tokens(innings["team"]).alias("team"),
                    F.aggregate(own, F.lit(0).cast("bigint"), lambda so_far, ball: so_far + ball["runs"]).alias("runs"),
                    F.array_size(own).cast("bigint").alias("deliveries"))
            return F.transform(F.array_distinct(F.transform(faced, lambda ball: ball["pair"])), of_pair)

        # As the only element of a list, the deliveries are worked out once for all pairs.
        return F.coalesce(F.flatten(F.transform(F.array(faced), sums)), F.array())

    typed = raw.select(variant_long("info", "$.match_type_number").alias("match_type_number"), *LINEAGE,
                       F.transform("innings", lambda i: F.variant_get(i, "$", INNINGS_TYPE)).alias("t"))
    documents = typed.where("match_type_number is not null").select(
        "match_type_number", *LINEAGE, F.flatten(F.transform("t", of_innings)).alias("pairs"))
    order = F.struct("stg_modified_ts", "stg_file_name", "stg_file_row_number", "stg_file_hashkey")
    return documents.groupBy("match_type_number").agg(F.min_by("pairs", order).alias("pairs")).select("match_type_number", F.inline("pairs"))


def _pair(one: Column, other: Column) -> Column:
    """Two names in order, whoever comes first; a missing name comes second."""
    both = one.isNotNull() & other.isNotNull()
    return F.struct(F.least(one, other).alias("player_1"), F.when(both, F.greatest(one, other)).alias("player_2"))


def balls(raw: DataFrame, carry: tuple[str, ...] = (), every_document: bool = False, names: bool = True) -> DataFrame:
    """One row per delivery: positions, side, over, players, runs, extras map and wickets.

    ``carry`` names extra record-level columns of ``raw`` to keep on every row. With
    ``every_document`` those without deliveries have a row as well, whose ``ball_no`` is NULL.
    Without ``names`` the three players are left out.
    """
    # Before an inner generator, Spark tests for empty lists, and would cast each innings again for that.
    carried = [*LINEAGE, *carry]
    innings = raw.select(
        variant_long("info", "$.match_type_number").alias("match_type_number"),
        *carried,
        F.posexplode_outer("innings").alias("innings_pos", "i"),
    ).select("match_type_number", *carried, "innings_pos", F.variant_get("i", "$", INNINGS_TYPE if names else SCORES_TYPE).alias("t"))
    overs = innings.select(
        "match_type_number", *carried, "innings_pos",
        null_if_tokens(F.col("t.team")).alias("country"),
        F.explode_outer("t.overs").alias("o"),
    )
    deliveries_ = overs.select(
        "match_type_number", *carried, "innings_pos", "country",
        (F.col("o.over") + 1).alias("over"),
        F.posexplode_outer("o.deliveries").alias("ball_pos", "d"),
    )
    if not every_document:
        deliveries_ = deliveries_.where("ball_pos is not null")
    return deliveries_.select(
        "match_type_number", *carried, "country", "over",
        (F.col("innings_pos") + 1).cast("bigint").alias("innings_no"),
        (F.col("ball_pos") + 1).cast("bigint").alias("ball_no"),
        *[null_if_tokens(F.col(f"d.{name}")).alias(name) for name in _NAMES if names],
        null_if_tokens(F.col("d.runs.batter")).alias("runs"),
        null_if_tokens(F.col("d.runs.extras")).alias("extras"),
        null_if_tokens(F.col("d.runs.total")).alias("total"),
        F.col("d.extras").alias("extras_map"),
        F.col("d.wickets").alias("wickets"),
    )


def deliveries(raw: DataFrame, with_positions: bool = False, carry: tuple[str, ...] = (), every_document: bool = False,
               names: bool = True) -> DataFrame:
    """Every delivery of every innings, crossed with its extras entries and wickets.

    A delivery yields ``max(1, extras entries) x max(1, wickets)`` rows. With
    ``with_positions`` the rows also carry ``innings_no`` and ``ball_no``
    (1-based) and ``extra_pos`` and ``wicket_pos`` (0-based, 0 when none), which
    identify each row and let every ball, extra and wicket be counted once;
    extras entries are numbered in ascending key order.
    """
    with_extras = balls(raw, carry, every_document, names).select(
        "*", F.posexplode_outer(F.sort_array(F.map_keys("extras_map"))).alias("extra_pos", "extra_type"),
    )
    with_wickets = with_extras.select(
        "*",
        F.variant_get(F.col("extras_map")[F.col("extra_type")], "$", "bigint").alias("extra_runs"),
        F.posexplode_outer("wickets").alias("wicket_pos", "w"),
    )
    base = [
        "match_type_number", "country", "over", *[name for name in _NAMES if names], "runs", "extras",
        "total", "extra_type", "extra_runs",
        variant_text("w", "$.player_out").alias("player_out"),
        variant_text("w", "$.kind").alias("player_out_kind"),
        F.variant_get("w", "$.fielders", "variant").alias("player_out_fielders"),
        *LINEAGE,
        *carry,
    ]
    if not with_positions:
        return with_wickets.select(*base)
    positions = [
        "innings_no",
        "ball_no",
        F.coalesce("extra_pos", F.lit(0)).cast("bigint").alias("extra_pos"),
        F.coalesce("wicket_pos", F.lit(0)).cast("bigint").alias("wicket_pos"),
        F.col("w"),
    ]
    return with_wickets.select(*base, *positions)


def canonical_documents(raw: DataFrame) -> DataFrame:
    """One document per match number among raw records (see ``pick_canonical``)."""
    keyed = raw.select(variant_long("info", "$.match_type_number").alias("match_type_number"), *LINEAGE)
    return pick_canonical(keyed)


def pick_canonical(keyed: DataFrame) -> DataFrame:
    """The earliest document per match number by (modified time, file, record).

    ``keyed`` holds ``match_type_number`` and the lineage columns of each
    document. Only these small columns are aggregated, partially per task before
    the shuffle, so a match number with many copies never gathers its documents
    in one place. Also counts the documents and distinct contents per number.
    """
    first = F.min(F.struct("stg_modified_ts", "stg_file_name", "stg_file_row_number", "stg_file_hashkey"))
    picked = (
        keyed.where(F.col("match_type_number").isNotNull())
        .groupBy("match_type_number")
        .agg(
            first.alias("c"),
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("stg_file_hashkey").alias("distinct_contents"),
        )
    )
    return picked.select(
        "match_type_number",
        F.col("c.stg_file_name").alias("stg_file_name"),
        F.col("c.stg_file_row_number").alias("stg_file_row_number"),
        F.col("c.stg_file_hashkey").alias("stg_file_hashkey"),
        F.col("c.stg_modified_ts").alias("stg_modified_ts"),
        "documents",
        "distinct_contents",
    )


def canonical_rows(matches: DataFrame) -> DataFrame:
    """The curated match row of each canonical document, in one aggregation over the narrow typed rows."""
    order = F.struct("stg_modified_ts", "stg_file_name", "stg_file_row_number", "stg_file_hashkey")
    row = F.min_by(F.struct(*matches.columns), order).alias("row")
    return matches.where(F.col("match_type_number").isNotNull()).groupBy("match_type_number").agg(row).select("row.*")


def of_canonical_documents(sums: DataFrame) -> DataFrame:
    """The rows of each match's canonical document, from a few rows of every document with its lineage.

    Each document's rows are packed into one, and the earliest is kept as in
    ``pick_canonical``. So one scan serves both the choice and the sums, and a match
    with many copies is thinned out before the shuffle.
    """
    rest = [c for c in sums.columns if c not in ("match_type_number", *LINEAGE)]
    packed = sums.where(F.col("match_type_number").isNotNull()).groupBy("match_type_number", *LINEAGE).agg(F.collect_list(F.struct(*rest)).alias("rows"))
    order = F.struct("stg_modified_ts", "stg_file_name", "stg_file_row_number", "stg_file_hashkey")
    return packed.groupBy("match_type_number").agg(F.min_by("rows", order).alias("rows")).select("match_type_number", F.inline("rows"))


def current_rows(matches: DataFrame) -> DataFrame:
    """The curated match row of each match's latest version.

    Records with equal content and record number are one version, which the
    earliest of them stands for. So a copy of an old version that is sent again
    after a correction doesn't undo it.
    """
    order = F.struct("stg_modified_ts", "stg_file_name", "stg_file_row_number", "stg_file_hashkey")
    numbered = matches.where(F.col("match_type_number").isNotNull())
    versions = numbered.groupBy("match_type_number", "stg_file_hashkey", "stg_file_row_number").agg(
        F.min_by(F.struct(*matches.columns), order).alias("row")).select("row.*")
    return versions.groupBy("match_type_number").agg(F.max_by(F.struct(*matches.columns), order).alias("row")).select("row.*")


def canonical_only(rows: DataFrame, canonical: DataFrame) -> DataFrame:
    """Rows (raw or curated) that come from a canonical document."""
    return rows.join(canonical.select(*DOC_KEY), DOC_KEY, "left_semi")
