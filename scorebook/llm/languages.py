"""Language identification with hyperdimensional letter profiles.

Every character has a random vector of +1 and -1. The vectors of three
neighbouring characters, rotated by their place and multiplied, make the vector
of that trigram; the sum over a text is the text's profile. Profiles of all
training texts of a language add up to its prototype, and a text gets the
language whose prototype has the greatest cosine with its own profile.

Texts count in lower case; whatever isn't a letter separates words, and a word
break is a character of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.words import array_slices, text_slices

DIMENSIONS = 512
UNKNOWN = "und"
_BREAKS = re.compile(r"[\W\d_]+")


def _words(texts: list[str | None]) -> list[str]:
    """The letters of each text in lower case, with a space between words."""
    plain = [_BREAKS.sub(" ", (t or "").lower()).strip() for t in texts]
    # Fractions, superscripts and number signs count as word characters in patterns, but they are no letters.
    numbers = "".join(c for c in set("".join(plain)) if c != " " and not c.isalpha())
    if numbers:
        signs = re.compile(f"[{numbers} ]+")
        plain = [signs.sub(" ", t).strip() for t in plain]
    return plain


@lru_cache(maxsize=100_000)
def _letter(point: int) -> np.ndarray:
    return np.random.default_rng([7, point]).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


class _Profiles:
    """Trigrams of several texts and the vectors of the distinct ones."""

    def __init__(self, texts: list[str | None]) -> None:
        plain = _words(texts)
        points = [np.frombuffer(f" {t} ".encode("utf-32-le", "replace"), np.uint32) if t else np.zeros(0, np.uint32) for t in plain]
        joined = np.concatenate([*points, np.zeros(0, np.uint32)])
        present = np.zeros(0x110000, bool)
        present[joined] = True
        letters = np.flatnonzero(present)
        place = np.zeros(0x110000, np.int64)
        place[letters] = np.arange(len(letters))
        ids = place[joined]
        codes = (ids[:-2] * len(letters) + ids[1:-1]) * len(letters) + ids[2:]
        self.distinct, at = self._numbered(codes, len(letters) ** 3)
        ends = np.cumsum([len(p) for p in points])
        self.trigrams = [at[e - len(p):e - 2] if len(p) else at[:0] for p, e in zip(points, ends, strict=True)]
        table = np.array([_letter(int(x)) for x in letters], np.float32).reshape(-1, DIMENSIONS)
        n = max(1, len(letters))
        self.vectors = (np.roll(table, 2, axis=1)[self.distinct // (n * n)] * np.roll(table, 1, axis=1)[self.distinct // n % n] * table[self.distinct % n]
                        if len(self.distinct) else np.zeros((0, DIMENSIONS), np.float32))

    @staticmethod
    def _numbered(codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        if most > 1 << 24:  # many scripts at once: sorting needs less memory than a table
            return np.unique(codes, return_inverse=True)
        seen = np.zeros(most, bool)
        seen[codes] = True
        distinct = np.flatnonzero(seen)
        number = np.zeros(most, np.int64)
        number[distinct] = np.arange(len(distinct))
        return distinct, number[codes]

    def bundle(self, trigrams: np.ndarray) -> np.ndarray:
        counts = np.bincount(trigrams, minlength=len(self.vectors))
        held = np.flatnonzero(counts)
        return counts[held].astype(np.float32) @ self.vectors[held]


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summed profile per language and slice of texts."""
    for batch in text_slices(batches, "text"):
        profiles = _Profiles(batch.column("text").to_pylist())
        of: dict[str, list[np.ndarray]] = {}
        for lang, trigrams in zip(batch.column("lang").to_pylist(), profiles.trigrams, strict=True):
            of.setdefault(lang, []).append(trigrams)
        sums = [np.rint(profiles.bundle(np.concatenate(x))).astype(np.int64) for x in of.values()]
        yield pa.record_batch([pa.array(list(of), pa.string()), pa.array(sums, pa.list_(pa.int64()))], ["lang", "profile"])


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """The unit prototype of each language, from all rows with a text and a language.

    Tasks add profiles up, so what reaches the shuffle and the session is one
    vector per language and slice, and then one per language. Languages whose
    texts hold no letter are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sums = (rows.mapInArrow(_bundles, "lang string, profile array<long>").select("lang", F.posexplode("profile"))
            .groupBy("lang", "pos").agg(F.sum("col").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("profile")).orderBy("lang").collect())
    found = {r.lang: np.array([x.value for x in r.profile], np.float64) for r in sums}
    return {k: (v / np.linalg.norm(v)).tolist() for k, v in found.items() if v.any()}


def identify_language(text: Column, prototypes: dict[str, list[float]]) -> Column:
    """The likeliest language of each text: struct(lang, score).

    ``score`` is the cosine, from 0 to 1. Texts that are null or hold no letter,
    and all texts where no prototype is known, have language ``und`` and score 0.
    Of equal cosines the first language in alphabetical order wins.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        langs: list[str] = []
        scores: list[float] = []
        for part in array_slices(texts):
            profiles = _Profiles(part.to_pylist())
            for trigrams in profiles.trigrams:
                profile = profiles.bundle(trigrams)
                size = float(np.linalg.norm(profile))
                if not len(trigrams) or not names:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                near = matrix @ profile / max(size, 1e-9)
                best = int(near.argmax())
                langs.append(names[best])
                scores.append(min(1.0, max(0.0, float(near[best]))))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], fields=list(kind))

    # Spark repeats a deterministic function for a filter on its result; this one costs more than the rest of a query.
    return identify.asNondeterministic()(text)
