"""Words and word hashes of whole Arrow text columns, computed with numpy.

A text column arrives as one byte buffer plus offsets, so splitting and hashing
run over all texts of a batch at once. Hashes are 64 bits wide and depend only
on the bytes of a word: they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SLICE_BYTES = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass(frozen=True)
class Splitter:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    word_bytes: bytes
    fold_case: bool

    @staticmethod
    def by_white_space(fold_case: bool = False) -> Splitter:
        return Splitter(bytes(b for b in range(256) if b not in _WHITE_SPACE), fold_case)

    @staticmethod
    def letters_and_digits() -> Splitter:
        """Words are runs of ASCII letters, digits and non-ASCII characters, case folded."""
        return Splitter(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()), True)


@lru_cache(maxsize=8)
def _tables(splitter: Splitter) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(256, bool)
    inside[list(splitter.word_bytes)] = True
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if splitter.fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[~inside] = 0
    return inside, values


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """Words of several texts: text ``i`` has bytes ``bounds[i]`` to ``bounds[i + 1]`` and words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text(self, word: int, last: int | None = None) -> str:
        """The text from one word to the end of another (itself by default)."""
        return self.data[self.starts[word]:self.ends[word if last is None else last]].tobytes().decode("utf-8", "replace")


def words_of(texts: pa.Array, splitter: Splitter) -> Words:
    """Split and hash every text; a null text has no words."""
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    _, offset_buffer, value_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(value_buffer or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside, values = _tables(splitter)
    member = inside[data]
    begins, finishes = member.copy(), member.copy()
    begins[1:] &= ~member[:-1]
    finishes[:-1] &= ~member[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = member[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    finishes[tails] = member[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    if len(starts):
        size = max(_SLICE_BYTES, 1 << int(len(data) - 1).bit_length())
        forward, back = _powers(size)
        hashes = mixed(np.add.reduceat(values[data] * forward[:len(data)], starts) * back[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n = np.diff(words.first)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.zeros(max(0, len(words.hashes) - size + 1), np.uint64)
    for k in range(size if len(whole) else 0):
        whole += words.hashes[k:k + len(whole)] * factors[k]
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    long = np.flatnonzero(n >= size)
    out = np.zeros(first[-1], np.uint64)
    source = np.repeat(words.first[:-1][long] - first[:-1][long], count[long])
    target = np.ones(len(out), bool)
    short = np.flatnonzero((n > 0) & (n < size))
    target[first[:-1][short]] = False
    at = np.flatnonzero(target)
    out[at] = whole[at + source]
    for i in short:
        run = words.hashes[words.first[i]:words.first[i + 1]]
        out[first[i]] = (run * factors[:len(run)]).sum(dtype=np.uint64) + np.uint64(len(run))
    return mixed(out), first


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about a megabyte of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        yield from (batch.slice(a, b - a) for a, b in _cuts(sizes))


def array_slices(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    return (texts.slice(a, b - a) for a, b in _cuts(sizes))


def number_slices(lists: pa.ListArray) -> Iterator[pa.ListArray]:
    """Cut a column of lists of 32-bit numbers so that each slice holds about a megabyte, or one list."""
    return (lists.slice(a, b - a) for a, b in _cuts(lists.value_lengths().to_numpy(zero_copy_only=False) * 4))


def _cuts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + _SLICE_BYTES, side="right")))
        yield start, end
        start = end
