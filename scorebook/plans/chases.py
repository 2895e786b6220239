"""The chasing side's chance of winning, over by over, learnt from earlier chases."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.text import variant_text
from scorebook.plans.curated import canonical_overs

# Chases before this date are learnt from; those since then are judged.
JUDGED_FROM = "2020-01-01"
FULL_OVERS = 50
WICKETS = 10
_PENALTY = 1e-4


def chase_overs(raw: DataFrame) -> DataFrame:
    """One row per over of every second innings whose match one of its two sides won, without a revised target.

    Holds what is known after the over (runs still needed, wickets lost, overs left),
    the date, and whether the chasing side won.
    """
    about = {
        "event_date": variant_text("info", "$.dates[0]").cast("date"), "winner": variant_text("info", "$.outcome.winner"),
        "method": variant_text("info", "$.outcome.method"),
        "most_overs": F.coalesce(variant_text("info", "$.overs").try_cast("double"), F.lit(float(FULL_OVERS))),
    }
    overs = canonical_overs(raw.withColumns(about), carry=tuple(about)).where("innings_no <= 2")
    match = Window.partitionBy("match_type_number")
    so_far = Window.partitionBy("match_type_number", "innings_no").orderBy("over").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.col("innings_no") == 1
    chased = overs.withColumnRenamed("wickets", "fallen").select(
        "*", F.max(F.when(first, F.col("side"))).over(match).alias("first_side"), F.coalesce(F.sum(F.when(first, F.col("runs"))).over(match), F.lit(0)).alias("first_total"),
        F.sum("runs").over(so_far).alias("scored"), F.sum("fallen").over(so_far).alias("wickets"))
    won = F.col("winner").eqNullSafe(F.col("side"))
    decided = won | (F.col("winner") == F.col("first_side"))
    return chased.where((F.col("innings_no") == 2) & (F.col("deliveries") > 0) & F.col("method").isNull() & F.col("winner").isNotNull() & decided).select(
        "match_type_number", "over", F.col("side").alias("team"), "event_date", (F.col("first_total") + 1 - F.col("scored")).alias("runs_needed"),
        "wickets", F.greatest(F.col("most_overs") - F.col("over"), F.lit(0.0)).alias("overs_left"), won.alias("won"))


def _with_features(overs: DataFrame) -> DataFrame:
    """What decides a chase: the runs needed against the overs and wickets left, and whether it is over."""
    needed, left = F.greatest("runs_needed", F.lit(0)).cast("double"), F.coalesce("overs_left", F.lit(0.0))
    in_hand = F.greatest(F.lit(WICKETS) - F.col("wickets"), F.lit(0)).cast("double")
    # The spread of the runs still to come grows with the root of what is left to bat.
    spread = F.sqrt(left + 1)
    features = {
        "reached": (F.col("runs_needed") <= 0).cast("double"), "all_out": ((in_hand == 0) & (needed > 0)).cast("double"),
        "short": ((left == 0) & (needed > 0)).cast("double"),
        "needed": needed / spread, "overs": left / spread, "in_hand": in_hand, "per_wicket": needed / (in_hand + 1) / spread, "late_wickets": in_hand / spread,
    }
    named = overs.withColumns({f"feature_{name}": value for name, value in features.items()})
    return VectorAssembler(inputCols=[f"feature_{name}" for name in features], outputCol="features").transform(named)


def win_probability_by_over(overs: DataFrame, since: str = JUDGED_FROM) -> DataFrame:
    """The chance of a win after each over of the chases from ``since`` on, by a logistic regression on all earlier ones.

    ``overs`` is read several times. Without earlier chases the chance is NULL.
    """
    start = F.lit(since).cast("date")
    known = _with_features(overs.where("event_date is not null"))
    earlier = known.where(F.col("event_date") < start).withColumn("label", F.col("won").cast("double"))
    judged = known.where(F.col("event_date") >= start)
    if earlier.isEmpty():
        chance = F.lit(None).cast("double")
    else:
        judged = LogisticRegression(regParam=_PENALTY).fit(earlier.select("features", "label")).transform(judged)
        chance = vector_to_array("probability")[1]
    return judged.select("match_type_number", "over", "team", "runs_needed", "wickets", chance.alias("win_probability"), "won")
