"""Mixing sources to target shares with Pareto order sampling.

Each source has a target in words. A document is taken as many whole times as its
share of the target surely holds; the remaining fraction is its inclusion
probability in a Pareto sample: documents are ranked by random odds divided by
inclusion odds and taken in this order until the source's target is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorebook.llm.stored import stored
from scorebook.operators.keys import ordered_ids

MOST_COPIES = 3
_WORD = r"[^\x20\x09-\x0D]+"
_STEPS = (1 << 9, 1 << 19)


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for distinct sources in code point order, null last."""
    numbered = ordered_ids(sources.select(source).distinct(), [F.col(source).asc_nulls_last()], "place", F.substring(source, 1, 4))
    return numbered.select(source, ((F.col("place") - 1) % cycle + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Targets by weight for a table (source, source_size, weight): adds column ``target``.

    Targets add up to all sizes and stop at ``most`` times their source's size;
    what a source can't take is shared among the others by weight, until none is
    above. Null and negative weights count as 0, and get a target only of 0.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, 0
    while True:
        # A source that is full at one share stays full at any greater one.
        above = (weight > 0) & (weight * share >= most * F.col("source_size"))
        now = sizes.agg(F.count(F.when(above, 1)).alias("full"), F.sum(F.when(above, most * F.col("source_size")).otherwise(0)).alias("held"),
                        F.sum(F.when(above, 0.0).otherwise(weight)).alias("rest")).first()
        if share and now.full == full or not now.rest:
            break
        share, full = (total - now.held) / now.rest, now.full
    return sizes.withColumn("target", F.least(weight * share, most * F.col("source_size").cast("double")))


def _rank_key(id_column: Column, probability: Column, seed: int) -> Column:
    """Random odds divided by inclusion odds; null where nothing is left to chance."""
    chance = (F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.when(probability > 0, (chance / (1 - chance)) / (probability / (1 - probability)))


def _range(key: Column, step: int) -> Column:
    return F.floor(F.log2(key) * step)


def _same(left: str, right: str) -> Column:
    return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))


def _borders(keyed: DataFrame, left: DataFrame) -> DataFrame:
    """Where each source's sample ends: (source, border, cut), the last key range and the last key within it.

    Sizes are first summed over coarse, then over fine ranges of keys, so only the
    few documents around a source's border are ever put in order. A source whose
    documents don't reach their target has no row.
    """
    rows = keyed
    running = F.sum("words").over(Window.partitionBy("source").orderBy("at"))
    for step in _STEPS:
        sums = rows.groupBy("source", _range(F.col("key"), step).alias("at")).agg(F.sum("size").alias("words")).withColumn("until", running)
        left = (sums.alias("s").join(left.alias("l"), _same("s", "l")).where("until >= left").groupBy("s.source")
                .agg(F.min(F.struct("at", (F.col("left") - F.col("until") + F.col("words")).alias("left"))).alias("first"))
                .select("source", F.col("first.at").alias("border"), F.col("first.left").alias("left")))
        rows = rows.alias("r").join(left.alias("l"), _same("r", "l") & (_range(F.col("key"), step) == F.col("border"))).select("r.*")
    sums = rows.groupBy("source", F.col("key").alias("at")).agg(F.sum("size").alias("words")).withColumn("until", running)
    # The document at the border is taken if that comes closer to the target.
    cuts = (sums.alias("s").join(left.alias("l"), _same("s", "l")).where(F.col("until") - F.col("words") / 2 <= F.col("left"))
            .groupBy("s.source").agg(F.max("at").alias("cut")))
    return left.alias("l").join(cuts.alias("c"), _same("l", "c"), "left").select("l.source", "border", "cut")


def plan_mix(sized: DataFrame, weights: DataFrame, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """What each source contributes, from a table (id, source, size) and weights (source, weight).

    The result has a row per source; ``with_copies`` applies it to documents. A
    source without a weight gets weight 0. It is written to the checkpoint
    location, so that later steps see the same plan and know its size.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = (totals.alias("t").join(weights.alias("w"), _same("t", "w"), "left")
              .select("t.source", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")))
    targets = stored(source_targets(stored(totals, "mix-sizes"), most).withColumn(
        "expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "mix-targets")
    whole = F.floor("expected")
    keyed = (sized.alias("d").join(targets.alias("t"), _same("d", "t"))
             .select("d.source", "size", _rank_key(F.col("d.id"), F.col("expected") - whole, seed).alias("key")).where("key is not null"))
    borders = _borders(keyed, targets.select("source", (F.col("target") - whole * F.col("source_size")).alias("left")))
    return stored(targets.alias("t").join(borders.alias("b"), _same("t", "b"), "left").select(
        "t.source", "source_size", "target", "expected", "border", "cut"), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row), replacing columns of these names.

    The decision depends on the id, the source and the seed of the plan alone, so
    reruns agree, and rows that repeat an id within a source are taken equally
    often. Documents of sources that the plan lacks are taken 0 times.
    """
    own = [c for c in docs.columns if c.lower() not in ("source_size", "target", "copies")]
    both = docs.alias("d").join(plan.alias("p"), F.col(f"d.`{source}`").eqNullSafe(F.col("p.source")), "left")
    whole = F.floor("p.expected")
    key = _rank_key(F.col(f"d.`{id_column}`"), F.col("p.expected") - whole, seed)
    place = _range(key, _STEPS[-1])
    drawn = F.col("p.border").isNull() | (place < F.col("p.border")) | ((place == F.col("p.border")) & (key <= F.col("p.cut")))
    copies = F.coalesce(whole, F.lit(0)) + F.when(key.isNotNull() & drawn, 1).otherwise(0)
    return both.select(*[F.col(f"d.`{c}`") for c in own], "p.source_size", "p.target", copies.cast("long").alias("copies"))


def mix_sizes(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The table (id, source, size in words) that a plan is made from; null texts have size 0."""
    return stored(docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size")), "mix-words")


def mixed_documents(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: every row as often as the plan takes it, with its own columns."""
    counted = with_copies(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("id"), F.col(source).alias("from")),
                          plan, "id", "from", seed)
    repeated = counted.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
