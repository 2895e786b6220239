"""License scans: known license statements inside texts of any length.

Texts and templates are cut into overlapping windows of word shingles. Windows
whose MinHash signatures agree in one band retrieve a template, and the exact
share of the template's shingles that stand at that place decides.

A long template is met by windows of eight shingles, one every four, so any
unchanged run of eleven shingles holds a whole window, which meets its equal
without fail; a window that shares half its shingles with one of the template
still meets it with a probability of 0.97, one that shares 0.8 with over 0.99999.
Shorter templates are met by each of their shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.license_templates import TEMPLATES
from scorebook.llm.words import Splitter, Words, mixed, shingles_of, text_slices, words_of

WORDS = 5
LEAST = 0.8
_WINDOW, _STRIDE = 8, 4
_BANDS, _ROWS = 12, 2
_LONG = _WINDOW + _STRIDE
#: Templates of about so many words are looked for at a time; longer lists take several passes.
_WORDS_AT_ONCE = 200_000
_SPLITTER = Splitter.letters_and_digits()


def _least(hashes: np.ndarray, permutation: int, stride: int) -> np.ndarray:
    """The smallest permuted hash of every window; windows start every ``stride`` shingles."""
    permuted = mixed(hashes + np.uint64(0x9E3779B97F4A7C15 * (permutation + 1) % (1 << 64)))
    if stride == 1:
        return np.lib.stride_tricks.sliding_window_view(permuted, _WINDOW).min(axis=1)
    blocks = np.minimum.reduceat(permuted, np.arange(0, len(permuted) - stride + 1, stride))
    return np.minimum(blocks[:-1], blocks[1:])


def _bands(hashes: np.ndarray, stride: int) -> Iterator[np.ndarray]:
    """The key of every window, band by band."""
    for band in range(_BANDS):
        signature = [_least(hashes, band * _ROWS + row, stride) for row in range(_ROWS)]
        yield mixed(reduce(lambda a, b: a * np.uint64(3) + b, signature) + np.uint64(band))


def _word_texts(words: Words, a: int, b: int) -> list[str]:
    return [words.text(i).translate(_FOLD) for i in range(a, b)]


_FOLD = {c: c + 32 for c in range(65, 91)}


def _runs(tokens: list[str]) -> list[tuple[str, ...]]:
    return [tuple(tokens[i:i + WORDS]) for i in range(len(tokens) - WORDS + 1)]


def _placed(here: list[tuple[str, ...]], runs: list[tuple[str, ...]]) -> tuple[int, list[int]]:
    """Where a template most likely begins among the shingles, and those that it meets, each at the nearest place."""
    at: dict[tuple[str, ...], list[int]] = {}
    for i, run in enumerate(here):
        at.setdefault(run, []).append(i)
    shifts = Counter(i - offset for offset, run in enumerate(runs) for i in at.get(run, ()))
    begin = max(shifts, key=lambda shift: (shifts[shift], -shift), default=0)
    return begin, sorted({min(at[run], key=lambda i: abs(i - offset - begin)) for offset, run in enumerate(runs) if run in at})


class _Index:
    """Where the keys of template windows, and the shingles of short templates, occur."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in templates]
        words = words_of(pa.array([text for _, text in templates], pa.string()), _SPLITTER)
        hashes, first = shingles_of(words, WORDS)
        self.runs = [_runs(_word_texts(words, a, b)) for a, b in zip(words.first, words.first[1:], strict=False)]
        self.hashes = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:], strict=False)]
        singles: list[tuple[np.ndarray, int]] = []
        banded: list[list[tuple[np.ndarray, int]]] = [[] for _ in range(_BANDS)]
        for t, runs in enumerate(self.runs):
            own = hashes[first[t]:first[t + 1]]
            if len(runs) < _LONG:
                singles.append((own, t))
            else:
                for band, keys in enumerate(_bands(own, 1)):
                    banded[band].append((keys, t))
        self.singles, self.banded = self._sorted(singles), [self._sorted(b) for b in banded]

    @staticmethod
    def _sorted(entries: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in entries)])
        places = np.concatenate([np.zeros((0, 2), np.int64), *(np.stack([np.full(len(k), t), np.arange(len(k))], axis=1) for k, t in entries)])
        order = np.argsort(keys, kind="stable")
        return keys[order], places[order]

    @staticmethod
    def _meet(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray], stride: int) -> Iterator[tuple[int, int, int]]:
        known, entries = table
        low = np.searchsorted(known, keys, "left")
        hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == keys) if len(known) else []
        for i in hit:
            for template, offset in entries[low[i]:np.searchsorted(known, keys[i], "right")]:
                yield int(template), int(i) * stride, int(offset)

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """Templates with a shingle of the texts and the template's shingle that it may be."""
        found = set(self._meet(hashes, self.singles, 1))
        if len(hashes) >= 2 * _STRIDE and len(self.banded[0][0]):
            for keys, table in zip(_bands(hashes, _STRIDE), self.banded, strict=True):
                found.update(self._meet(keys, table, _STRIDE))
        return found


def _scanner(templates: list[tuple[str, str]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(templates)
        for batch in text_slices(batches, "text"):
            words = words_of(batch.column("text"), _SPLITTER)
            hashes, first = shingles_of(words, WORDS)
            places = sorted((t, at - offset, at) for t, at, offset in index.candidates(hashes))
            found: list[tuple[int, int, float, int, list[int]]] = []  # text, minus shingles met, minus share, template, places met
            done: tuple[int, int, int] = (-1, -1, -1)  # the last match: template, text, end
            failed: tuple[int, int, int] = (-1, -1, -1)  # the last stretch without a match: template, text, start
            for template, start, at in places:
                doc = int(np.searchsorted(first, at, "right")) - 1
                shingles = first[doc + 1] - first[doc]
                if words.first[doc + 1] - words.first[doc] < WORDS or failed == (template, doc, start):
                    continue
                runs = index.runs[template]
                slack = len(runs) // 4
                low = max(start - slack - first[doc], 0)
                if done[:2] == (template, doc):
                    if at - first[doc] < done[2]:
                        continue
                    low = max(low, done[2])
                high = min(start + len(runs) + slack - first[doc], shingles)
                known = index.hashes[template]
                # Equal shingles have equal hashes, so most stretches are ruled out without reading their words.
                if len(np.intersect1d(hashes[first[doc] + low:first[doc] + high], known)) < LEAST * len(known):
                    failed = (template, doc, start)
                    continue
                word = words.first[doc] + low
                here = _runs(_word_texts(words, word, words.first[doc] + high + WORDS - 1))
                begin, hits = _placed(here, runs)
                if low + begin != start - first[doc]:
                    # A repeated passage led here; look again from where the template really begins.
                    low, high = max(low + begin - slack, done[2] if done[:2] == (template, doc) else 0, 0), min(low + begin + len(runs) + slack, shingles)
                    word = words.first[doc] + low
                    here = _runs(_word_texts(words, word, words.first[doc] + high + WORDS - 1))
                    hits = _placed(here, runs)[1]
                wanted = set(runs)
                met = len({here[i] for i in hits})
                if met < LEAST * len(wanted):
                    failed = (template, doc, start)
                    continue
                found.append((doc, -met, -met / len(wanted), template, [int(word) + i for i in hits]))
                done = (template, doc, low + hits[-1] + 1)
            rows: list[tuple[int, str, float, int, int, str]] = []
            taken: set[int] = set()
            for doc, _, share, template, hits in sorted(found):
                # A place belongs to the template that meets most of it.
                if 2 * sum(i in taken for i in hits) > len(hits):
                    continue
                taken.update(hits)
                a, b = hits[0], hits[-1] + WORDS
                text = words.data[words.bounds[doc]:words.starts[a]]
                begin = int(((text & 0xC0) != 0x80).sum())
                match = words.text(a, b - 1)
                rows.append((doc, index.names[template], -share, begin, begin + len(match), match))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
            yield pa.record_batch([batch.column("id").take(pa.array(columns[0], pa.int64())), *(pa.array(c, t) for c, t in zip(columns[1:], types, strict=True))],
                                  ["id", "license", "containment", "start", "end", "match"])
    return scan


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """All places in whole texts that hold at least 0.8 of a template's five-word shingles.

    Returns (id, license, containment, start, end, match), with positions in code
    points. Words are runs of letters and digits in lower case, so punctuation and
    line breaks don't matter. Templates (name, text) need five words at least.
    Texts without a match, null and empty ones among them, have no row; repeated
    rows have theirs each. Where several templates fit one place, the one with the
    most shingles there is reported. Lists of over 200,000 words are looked for in
    parts, each of which reports its own best.
    """
    templates = TEMPLATES if templates is None else templates
    short = [t for _, t in templates if len("".join(c if c.isalnum() or ord(c) > 127 else " " for c in t).split()) < WORDS]
    if short:
        raise ValueError(f"a template needs {WORDS} words: {short[0]!r}")
    parts: list[list[tuple[str, str]]] = [[]]
    held = 0
    for template in templates:
        held += len(template[1].split())
        if held > _WORDS_AT_ONCE and parts[-1]:
            parts.append([])
            held = len(template[1].split())
        parts[-1].append(template)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, license string, containment double, start long, end long, match string"
    found = reduce(DataFrame.unionByName, [rows.mapInArrow(_scanner(p), schema) for p in parts])
    return found.withColumnRenamed("id", id_column)
