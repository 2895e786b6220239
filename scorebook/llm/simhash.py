"""Near-duplicate documents by SimHash, with candidates from Golay-code keys.

A fingerprint has one bit for each bit position of the 64-bit hashes of a text's
shingles: set if over half of them set it. Texts that differ little have
fingerprints that differ in few bits.

Finding them: a fingerprint is cut into three segments of at most 22 bits. If two
fingerprints differ in at most three bits, at least two of their three segments
differ in at most one. The binary Golay code of length 23 has a codeword within
three bits of every word, so each segment is named by the number of the nearest
codeword, and whatever differs from it in one bit has that codeword among those
within four bits of it: one or six in all. So one side of the join offers the
nearest codewords of each pair of segments, the other side all close ones, and no
pair within three bits is missed. The bit distance then confirms each candidate.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.groups import components
from scorebook.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Generator polynomial of the binary Golay code [23, 12]: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011
_CHECK_BITS = 11
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _fingerprint(text: str | None, words: int) -> int:
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    span = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip((ends - lengths)[:len(tokens) - span + 1].tolist(), ends[span - 1:].tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_535):
        bits = np.unpackbits(hashes[part:part + 65_535].view(np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    # Bytes lie in little-endian order, the bits of each from the highest down.
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "little", signed=True)


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of each text, as a signed long; 0 for null, empty and blank texts."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), words) for t in texts], pa.int64())
    return fingerprints(text)


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper and lower word halves, and per remainder the bit changes that lead to close codewords."""
    def remainder(word: int) -> int:
        for bit in range(22, _CHECK_BITS - 1, -1):
            if word >> bit & 1:
                word ^= _GENERATOR << bit - _CHECK_BITS
        return word
    single = [remainder(1 << bit) for bit in range(23)]
    upper, lower = np.zeros(2048, np.int64), np.zeros(4096, np.int64)
    for table, shift, width in ((upper, 12, 11), (lower, 0, 12)):
        for bit in range(width):
            table[np.arange(len(table)) >> bit & 1 == 1] ^= single[shift + bit]
    changes: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            rest = 0
            for bit in bits:
                rest ^= single[bit]
            changes[rest].append(sum(1 << bit for bit in bits))
    # Where one codeword alone is within four bits, it fills the row.
    return upper, lower, np.array([(c * 6)[:6] for c in changes], np.int64)


def close_codewords(words: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within four bits of each 23-bit word, the nearest first; six columns, repeats included."""
    upper, lower, changes = _golay()
    return (words[:, None] ^ changes[upper[words >> 12] ^ lower[words & 4095]]) >> _CHECK_BITS


def _keys(close: bool) -> Column:
    @F.arrow_udf("array<long>")
    def keys(fingerprints: pa.Array) -> pa.Array:
        bits = fingerprints.to_numpy(zero_copy_only=False).view(np.uint64)
        numbers = [close_codewords((bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in _SEGMENTS]
        if not close:
            numbers = [n[:, :1] for n in numbers]
        pairs = [(n << 24) + ((numbers[a][:, :, None] << 12) + numbers[b][:, None, :]).reshape(len(bits), -1)
                 for n, (a, b) in enumerate(combinations(range(3), 2))]
        table = np.concatenate(pairs, axis=1)
        if close:  # a key once per fingerprint
            table.sort(axis=1)
            first = np.ones(table.shape, bool)
            first[:, 1:] = table[:, 1:] != table[:, :-1]
            return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(first.sum(axis=1))]).astype(np.int32)), pa.array(table[first]))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]), pa.array(table.ravel()))
    return keys("fingerprint")


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b) of different values of column ``fingerprint`` that differ in at most ``max_bits`` bits, up to 3."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    offered = distinct.select(F.col("fingerprint").alias("a"), F.explode(_keys(close=False)).alias("offered_key"))
    asked = distinct.select(F.col("fingerprint").alias("b"), F.explode(_keys(close=True)).alias("asked_key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # The keys take far more room than the fingerprints, from which Spark would guess that they can be broadcast.
    pairs = offered.hint("merge").join(asked, (F.col("offered_key") == F.col("asked_key")) & (F.col("a") != F.col("b")) & near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's fingerprint and group: (id, fingerprint, component_id).

    ``component_id`` is the smallest id among all documents that a chain of
    fingerprints within ``max_bits`` bits of each other reaches, the row itself
    included. Copies are joined by their equal fingerprints and never paired.
    Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Repeated ids keep their rows; a null id keeps its row and names no group
    unless all ids of the group are null. Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(id_column).alias("id"), simhash(F.col(text), words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = components(close_fingerprints(distinct.select("fingerprint"), max_bits), "a", "b")
    of_fingerprint = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = of_fingerprint.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = of_fingerprint.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest id. All columns stay.

    A row that repeats both the id and the text of another is the same document
    and stays once. In groups without any id, one row for each text stays.
    """
    groups = near_duplicates(docs, id_column, text, words, max_bits)
    kept = groups.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias("kept_id")).distinct()
    return docs.join(kept, docs[id_column].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates([id_column, text])
