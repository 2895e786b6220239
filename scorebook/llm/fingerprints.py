"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint is the ``size`` smallest distinct shingle hashes of a text, as
fixed-width hexadecimal text in ascending order. Sketches of parts merge into
the sketch of the whole, and two sketches estimate resemblance, containment and
distinct shingle counts without the texts.

Null and empty texts, and texts of white space only, have the empty fingerprint
``''``. A text with fewer than ``words`` words has one shingle, its whole word
sequence. Repeated shingles count once. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorebook.llm.words import Splitter, array_slices, shingles_of, words_of

SIZE = 128
WORDS = 5
_DIGITS = 16


def fingerprint(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The bottom-k sketch of each text."""
    splitter = Splitter.by_white_space()

    @F.arrow_udf("string")
    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for part in array_slices(texts):
            hashes, first = shingles_of(words_of(part, splitter), words)
            for i in range(len(part)):
                smallest = np.unique(hashes[first[i]:first[i + 1]])[:size]
                out.append(smallest.astype(">u8").tobytes().hex())
        return pa.array(out, pa.string())

    return sketch(text)


def _hashes(text: str | None) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text or ""), ">u8").astype(np.uint64)


def _resemblance(a: np.ndarray, b: np.ndarray, size: int) -> float:
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    # Below the smaller sketch's reach, both sketches know every hash of their text.
    union = np.union1d(a, b)[:size]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def _distinct(a: np.ndarray, size: int) -> float:
    return float(len(a)) if len(a) < size else (size - 1) / ((float(a[-1]) + 1) / 2.0**64)


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard likeness of two fingerprints' shingle sets; two empty ones are alike (1)."""
    @F.arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_resemblance(_hashes(x), _hashes(y), size) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())
    return estimate(left, right)


def containment(part: Column, whole: Column, size: int = SIZE) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` holds too; 1 for an empty part."""
    @F.arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
            p, w = _hashes(x), _hashes(y)
            like = _resemblance(p, w, size)
            both = like / (1 + like) * (_distinct(p, size) + _distinct(w, size))
            out.append(min(1.0, both / _distinct(p, size)) if len(p) else 1.0)
        return pa.array(out, pa.float64())
    return estimate(part, whole)


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    full = F.length(sketch) >= size * _DIGITS
    last = F.conv(F.substring(sketch, (size - 1) * _DIGITS + 1, _DIGITS), 16, 10).cast("double")
    return F.when(full, (size - 1) / ((last + 1) / 2.0**64)).otherwise((F.length(sketch) / _DIGITS).cast("double"))


def merge_fingerprints(parts: DataFrame, key: str, sketch: str, size: int = SIZE) -> DataFrame:
    """One fingerprint per key from the fingerprints of its parts: (key, fingerprint).

    Each task keeps at most ``size`` hashes per key before the shuffle, so one
    key may hold any share of the rows. Null sketches count as empty.
    """
    places = F.sequence(F.lit(0), (F.length(sketch) / _DIGITS).cast("int") - 1)
    piece = lambda i: F.substring(F.col(sketch), i * _DIGITS + 1, F.lit(_DIGITS))
    hashes = parts.select(F.col(key).alias("k"), F.explode(F.when(F.length(sketch) > 0, F.transform(places, piece))).alias("h"))
    ranked = hashes.withColumn("r", F.dense_rank().over(Window.partitionBy("k").orderBy("h"))).where(F.col("r") <= size)
    merged = ranked.groupBy("k").agg(F.array_join(F.array_sort(F.collect_set("h")), "").alias("s"))
    keys = parts.select(F.col(key).alias("k")).distinct()
    return (keys.alias("a").join(merged.alias("b"), F.expr("a.k <=> b.k"), "left")
            .select(F.col("a.k").alias(key), F.coalesce("s", F.lit("")).alias("fingerprint")))
