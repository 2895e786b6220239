"""Packing by powers of two: training sequences that hold one document each and need no padding.

A document's ids are cut into the longest sequences allowed, then into one piece
for every binary digit of what is left. Each piece is a sequence of its own, so no
sequence crosses documents, and sequences of equal length form a bucket from which
batches of one shape are drawn.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.words import text_slices

LONGEST = 2048
END_ID = 1
#: How the vocabulary's own tokenizer splits a text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: The library refuses texts with about a million white space characters in a row before a word.
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{1000,}")
_END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-pairs", pat_str=_PATTERN, mergeable_ranks=merges, special_tokens={_END_OF_TEXT: len(merges)})


def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The last character of a gap always goes with the word after it, so texts can be cut before it.
        cuts = [0, *(gap.end() - 1 for gap in _LONG_GAP.finditer(text) if gap.end() < len(text)), len(text)]
        return np.concatenate([encoding.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, cuts[1:], strict=False)])


def binary_pieces(lengths: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """Cut documents into powers of two, longest first: which document each piece belongs to, and its length."""
    powers = longest >> np.arange(longest.bit_length())
    counts = (lengths[:, None] & powers) > 0
    counts = np.concatenate([(lengths // longest)[:, None], counts[:, 1:]], axis=1)
    return np.repeat(np.arange(len(lengths)), counts.sum(axis=1)), np.repeat(np.tile(powers, len(lengths)), counts.ravel())


def pack_documents(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text: str = "text", longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """Sequences of all documents: (id, start, length, doc_tokens, ids, sequence_id, offset), a row for each.

    ``ranks`` is the content of a byte-pair rank file. Every text is encoded whole
    and ends with ``end_id``, which ``doc_tokens`` counts too; a null text counts as
    empty and gives that id alone. ``start`` is the piece's place in its document and
    ``ids`` holds little-endian 32-bit numbers. ``longest`` must be a power of two.
    Repeated rows are packed one by one. Every sequence is full, so ``offset`` is 0.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        end = np.array([end_id], "<u4")
        for batch in text_slices(batches, "text"):
            parts = [part for t in batch.column("text").to_pylist() for part in (_ids(encoding, t or ""), end)]
            ids = np.concatenate(parts).astype("<u4")
            tokens = np.array([len(p) for p in parts[::2]], np.int64) + 1
            owner, length = binary_pieces(tokens, longest)
            starts = np.concatenate([[0], np.cumsum(length)])
            held = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(ids)])
            first = np.cumsum(tokens) - tokens
            yield pa.record_batch([batch.column("id").take(pa.array(owner)), pa.array(starts[:-1] - first[owner]), pa.array(length), pa.array(tokens[owner]), held],
                                  ["id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    packed = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        pack, f"id {kind}, start long, length long, doc_tokens long, ids binary")
    return packed.select(F.col("id").alias(id_column), "start", "length", "doc_tokens", "ids",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write packed sequences as one Parquet folder for each length, ready for batches of one shape."""
    sequences.write.partitionBy("length").parquet(folder)
