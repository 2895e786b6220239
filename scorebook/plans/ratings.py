"""Ratings of sides and players that take the strength of their opponents into account."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.keys import bucketed_ids, ordered_ids
from scorebook.plans.curated import of_canonical_documents
from scorebook.schemas import LINEAGE
from scorebook.session import new_run_folder

START_RATING = 1500.0
# The most points a match can move, and the lead that makes a win ten times as likely as a loss.
STEP = 20.0
TENFOLD_LEAD = 400.0
# Matches rated by one task before the ratings are handed on to the next.
BLOCK = 1_000_000
# How many deliveries at the mean count for every player beside the real ones.
PRIOR_DELIVERIES = 100.0
# Player numbers are exact to about this part of their size.
PRECISION = 1e-10

_RATED = "place long, match_type_number long, event_date date, first string, second string, score double, first_before double, second_before double, change double"


def _stored(table: DataFrame, label: str) -> DataFrame:
    folder = new_run_folder(table.sparkSession, label)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rate matches in the order they come in; rows without a second side set the rating of the first."""
    ratings: dict[str, float] = {}
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in ("first", "second", "score", "first_before")}
        firsts, seconds, changes = [], [], []
        for first, second, score, given in zip(*columns.values(), strict=True):
            if second is None:
                ratings[first] = given
                firsts.append(given)
                seconds.append(None)
                changes.append(0.0)
                continue
            a, b = ratings.get(first, START_RATING), ratings.get(second, START_RATING)
            # Beyond a lead of some hundred times the scale the weaker side's chance is 0 in any case.
            change = STEP * (score - 1 / (1 + 10 ** min(300.0, (b - a) / TENFOLD_LEAD)))
            ratings[first], ratings[second] = a + change, b - change
            firsts.append(a)
            seconds.append(b)
            changes.append(change)
        kept = [batch.column(name) for name in ("place", "match_type_number", "event_date", "first", "second", "score")]
        rated = [pa.array(values, pa.float64()) for values in (firsts, seconds, changes)]
        yield pa.record_batch([*kept, *rated], [field.split()[0] for field in _RATED.split(", ")])


def side_ratings(matches: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every side's rating before and after each of its matches, from curated rows with one row per match.

    A rating depends on all earlier matches of both sides, so matches are rated in
    order. A task rates one block of them, as they stream by, and hands each side's
    last rating on to the next block; it holds one number per side. Matches without
    a date, two different sides or a result for one of them or both are left out.
    """
    one, other = F.least("first_team", "second_team"), F.greatest("first_team", "second_team")
    won = F.when(F.col("match_result") == "Tie", 0.5).when(F.col("match_result") == "Result Declared", F.when(
        F.col("winner") == one, 1.0).when(F.col("winner") == other, 0.0))
    played = matches.where("event_date is not null and first_team is not null and second_team is not null and first_team != second_team").select(
        "match_type_number", "event_date", one.alias("first"), other.alias("second"), won.alias("score")).where("score is not null")
    order = [F.col("event_date"), F.col("match_type_number")]
    # Stored, as each block reads its own part.
    placed = _stored(ordered_ids(_stored(played, "rated-matches"), order, "place", F.trunc("event_date", "month")), "match-order")
    spark, last = matches.sparkSession, placed.agg(F.max("place")).first()[0] or 0
    nothing = F.lit(None)
    known, done = None, []
    for start in range(0, last, block):
        rows = placed.where((F.col("place") > start) & (F.col("place") <= start + block)).withColumn("first_before", nothing.cast("double"))
        if known is not None:
            rows = rows.unionByName(known.select(
                F.lit(0).cast("long").alias("place"), nothing.cast("long").alias("match_type_number"), nothing.cast("date").alias("event_date"),
                F.col("team").alias("first"), nothing.cast("string").alias("second"), nothing.cast("double").alias("score"), F.col("rating").alias("first_before")))
        rated = _stored(rows.repartition(1).sortWithinPartitions("place").mapInArrow(_rate, _RATED), "side-ratings")
        done.append(rated.where("second is not null"))
        ends = rated.select("place", F.inline(F.array(
            F.struct(F.col("first").alias("team"), (F.col("first_before") + F.col("change")).alias("rating")),
            F.struct(F.col("second").alias("team"), (F.col("second_before") - F.col("change")).alias("rating")))))
        known = ends.where("team is not null").groupBy("team").agg(F.max_by("rating", "place").alias("rating"))
    rated = done[0] if done else spark.createDataFrame([], _RATED)
    for more in done[1:]:
        rated = rated.unionByName(more)

    def side(team: str, opponent: str, sign: int):
        before = F.col(f"{team}_before")
        return F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"), F.col("event_date"),
                        before.alias("rating_before"), (before + sign * F.col("change")).alias("rating_after"))

    return rated.select("match_type_number", F.inline(F.array(side("first", "second", 1), side("second", "first", -1))))


def adjusted_player_ratings(positions: DataFrame, prior: float = PRIOR_DELIVERIES) -> DataFrame:
    """Runs per 100 deliveries of every batter and bowler, as they are and corrected for the opponents faced.

    ``positions`` also has each document's ``first_team`` and ``second_team``. Runs off
    the bat are explained as the overall mean, a number of the batter and one of the
    bowler, by least squares with ``prior`` deliveries at the mean for everyone. So who
    has faced few deliveries stays near the mean.

    Only sums per pair of players take part, and the equations are solved by
    conjugate gradients: each round joins the pairs with the players' present
    numbers, and a few sums over all players reach the session.
    """
    runs = F.col("runs").cast("bigint")
    ball = F.col("ball_no").isNotNull() & (F.col("extra_pos") == 0) & (F.col("wicket_pos") == 0)
    bowling = F.when(F.col("country") == F.col("first_team"), F.col("second_team")).otherwise(F.col("first_team"))
    met = of_canonical_documents(positions.select("*", bowling.alias("bowling")).groupBy(
        "match_type_number", *LINEAGE, "country", "batter", "bowling", "bowler").agg(
            F.count_if(ball & runs.isNotNull()).alias("n"), F.sum(F.when(ball, runs)).alias("runs")))
    pairs = _stored(met.where("n > 0 and country is not null and batter is not null and bowling is not null and bowler is not null").groupBy(
        F.struct(F.lit("batting").alias("role"), F.col("country").alias("team"), F.col("batter").alias("player_name")).alias("one"),
        F.struct(F.lit("bowling").alias("role"), F.col("bowling").alias("team"), F.col("bowler").alias("player_name")).alias("other"),
    ).agg(F.sum("n").alias("n"), F.sum("runs").alias("runs")), "player-pairs")
    both = pairs.select(F.inline(F.array(F.struct("one", "other", "n", "runs"), F.struct(
        F.col("other").alias("one"), F.col("one").alias("other"), "n", "runs"))))
    sums = both.groupBy("one").agg(F.sum("n").alias("deliveries"), F.sum("runs").alias("runs")).select("one.*", "deliveries", "runs")
    players = _stored(bucketed_ids(sums, ["role", "team", "player_name"], "id"), "players")
    mean = pairs.agg(F.sum("runs") / F.sum("n")).first()[0] or 0.0

    named = players.select("id", F.struct("role", "team", "player_name").alias("player"))
    links = _stored(both.join(named.select(F.col("id").alias("a"), F.col("player").alias("one")), "one").join(
        named.select(F.col("id").alias("b"), F.col("player").alias("other")), "other").select("a", "b", "n"), "player-links")

    weight = F.col("deliveries") + prior
    left = F.col("runs") - mean * F.col("deliveries")
    # x is the solution so far, r what it leaves unexplained, p the direction of the next step.
    state = players.select("id", weight.alias("d"), F.lit(0.0).alias("x"), left.alias("r"), (left / weight).alias("p"))
    first = left_over = state.agg(F.sum(F.col("r") * F.col("r") / F.col("d"))).first()[0] or 0.0
    while left_over > PRECISION ** 2 * first:
        pushed = links.join(state.select(F.col("id").alias("b"), "p"), "b").groupBy(F.col("a").alias("id")).agg(F.sum(F.col("n") * F.col("p")).alias("q"))
        moved = _stored(state.join(pushed, "id").withColumn("q", F.col("q") + F.col("d") * F.col("p")), "player-numbers")
        s = moved.agg(*[F.sum(value).alias(name) for name, value in (
            ("pq", F.col("p") * F.col("q")), ("rr", F.col("r") * F.col("r") / F.col("d")),
            ("rq", F.col("r") * F.col("q") / F.col("d")), ("qq", F.col("q") * F.col("q") / F.col("d")))]).first()
        step = s.rr / s.pq
        left_over = max(0.0, s.rr - 2 * step * s.rq + step * step * s.qq)
        r = F.col("r") - step * F.col("q")
        state = moved.select("id", "d", (F.col("x") + step * F.col("p")).alias("x"), r.alias("r"), (r / F.col("d") + left_over / s.rr * F.col("p")).alias("p"))
    return players.join(state.select("id", "x"), "id").select(
        "role", "team", "player_name", "deliveries", (100 * F.col("runs") / F.col("deliveries")).alias("runs_per_100"),
        (100 * (mean + F.col("x"))).alias("adjusted_per_100"))
