"""Document quality: a classifier's evidence, tempered by what is known of the site.

A logistic classifier judges each text by its characters and words. Its verdicts
on all documents add up to a quality rate per host and per path of a host. Both
are shrunk by empirical Bayes, the path towards its host and the host towards the
rate of all documents, the more the fewer documents a site has. A document's
quality is its own evidence with its site's rate in place of the overall one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.stored import stored
from scorebook.llm.words import Splitter, array_slices, words_of

SAMPLE = 20_000
#: Documents of at least this quality are kept: losing a good one costs more than keeping a poor one.
ACCEPTED = 0.3
_SURE = 12.0


def _byte_classes() -> np.ndarray:
    """Small letters, capitals, digits, white space, common marks, other marks, bytes of other letters."""
    kinds = np.full(256, 5)
    kinds[128:] = 6
    for kind, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \n\t\r", b".,;:'\"()-")):
        kinds[list(members)] = kind
    return kinds


_CLASSES = _byte_classes()
_FEATURES = 10


def text_features(text: Column) -> Column:
    """Shares of character classes, of distinct words and of words in capitals, word length and text length."""
    splitter = Splitter.by_white_space(fold_case=True)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        out = []
        for part in array_slices(texts):
            words = words_of(part, splitter)
            for i, size in enumerate(np.diff(words.bounds)):
                a, b = words.first[i], words.first[i + 1]
                if a == b:
                    out.append([0.0] * _FEATURES)
                    continue
                shares = np.bincount(_CLASSES[words.data[words.bounds[i]:words.bounds[i + 1]]], minlength=7) / size
                out.append([*shares.tolist(), len(np.unique(words.hashes[a:b])) / (b - a) ** 0.8, float(size) / (b - a) / 10, math.log1p(b - a) / 10])
        return pa.array(out, pa.list_(pa.float64()))

    return features(text)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the classifier (the last is the constant), the overall rate, and a table of site rates."""

    weights: list[float]
    rate: float
    sites: DataFrame


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _evidence(features: Column, weights: list[float]) -> Column:
    """The classifier's log odds, within a range that a site's rate can still move."""
    terms = F.zip_with(features, F.lit(weights[:-1]).cast("array<double>"), lambda x, w: x * w)
    total = F.aggregate(terms, F.lit(weights[-1]), lambda a, b: a + b)
    return F.greatest(F.lit(-_SURE), F.least(F.lit(_SURE), total))


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30, penalty: float = 1e-3) -> list[float]:
    """Newton steps of a lightly penalised logistic regression; the constant comes last."""
    centre, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    z = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (y - p) - penalty * len(y) * w
        bend = (z * (p * (1 - p))[:, None]).T @ z + penalty * len(y) * np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    return [*(w[:-1] / scale).tolist(), float(w[-1] - (w[:-1] * centre / scale).sum())]


def _shrunk(groups: DataFrame, toward: Column) -> tuple[float, Column]:
    """How many documents the prior is worth, by the spread of rates between groups, and the shrunk rates.

    ``groups`` has ``n`` and ``good`` per group and, in ``toward``, the rate it is shrunk to.
    """
    spread = groups.select(F.col("n"), (F.col("good") / F.col("n") - toward).alias("off"), (toward * (1 - toward)).alias("noise")).agg(
        F.sum(F.col("n") * F.col("off") ** 2).alias("squares"), F.sum("noise").alias("noise"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("noise")).alias("level")).first()
    between = max((spread.squares - spread.noise) / spread.n, 1e-6) if spread.n else 1.0
    worth = max(1.0, (spread.level / spread.n) / between - 1) if spread.n else 1.0
    return worth, (F.col("good") + worth * toward) / (F.col("n") + worth)


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", host: str = "source", path: str = "lang",
                  label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit the classifier on labelled documents and the site rates on all documents.

    ``labels`` has the id and a label of 1 (good) or 0. About ``sample`` labelled
    documents, picked by a hash of their id, fit the classifier; where labels are of
    one kind only, or missing, it holds every document as good as the rest. Null
    hosts and paths are sites of their own. Rows with null labels are ignored.
    """
    judged = stored(docs.select(F.col(id_column).alias("id"), F.col(host).alias("host"), F.col(path).alias("path"), text_features(F.col(text)).alias("features")), "quality-features")
    known = labels.select(F.col(id_column).alias("labelled"), F.col(label).cast("double").alias("good")).where("good is not null")
    share = F.pmod(F.xxhash64("labelled"), F.lit(max(1, math.ceil(known.count() / sample)))) == 0
    rows = judged.join(known.where(share), F.col("id") == F.col("labelled")).select("id", "features", "good").toPandas().sort_values(["id", "good"])
    weights = [0.0] * (_FEATURES + 1)
    if rows["good"].nunique() == 2:
        weights = fit_logistic(np.array(rows["features"].tolist()), rows["good"].to_numpy())

    chance = 1 / (1 + F.exp(-_evidence(F.col("features"), weights)))
    paths = stored(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(chance).alias("good")), "quality-paths")
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    rate = min(max(total.good / total.n, 1e-3), 1 - 1e-3) if total.n else 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    _, host_rate = _shrunk(hosts, F.lit(rate))
    hosts = hosts.select(F.col("host").alias("known_host"), host_rate.alias("host_rate"))
    nested = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("known_host"))).drop("known_host"), "quality-hosts")
    _, path_rate = _shrunk(nested, F.col("host_rate"))
    return QualityModel(weights, rate, stored(nested.select("host", "path", "n", "host_rate", path_rate.alias("path_rate")), "quality-sites"))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", host: str = "source", path: str = "lang") -> DataFrame:
    """Add ``evidence`` (the classifier's log odds), ``site_rate`` and ``quality`` (0 to 1), replacing columns of these names.

    A site that the model doesn't know has the overall rate. Null and empty texts
    have no words to judge: their evidence is the least possible, so their quality
    is near 0.
    """
    own = [c for c in docs.columns if c.lower() not in ("evidence", "site_rate", "quality")]
    features = text_features(F.col(text))
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), features.alias("features"))
    sites = model.sites.select(F.struct("host", "path").alias("site"), "path_rate")
    site = F.struct(F.col("row").getField(host).alias("host"), F.col("row").getField(path).alias("path"))
    evidence = F.when(F.col("features")[_FEATURES - 1] > 0, _evidence(F.col("features"), model.weights)).otherwise(-_SURE)
    both = marked.join(sites, site.eqNullSafe(F.col("site")), "left").select(
        "row", evidence.alias("evidence"), F.coalesce("path_rate", F.lit(model.rate)).alias("site_rate"))
    odds = F.col("evidence") + _logit(F.col("site_rate")) - math.log(model.rate / (1 - model.rate))
    return both.select(*[F.col("row").getField(c).alias(c) for c in own], "evidence", "site_rate", (1 / (1 + F.exp(-odds))).alias("quality"))
