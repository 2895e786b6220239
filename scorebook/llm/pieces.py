"""SentencePiece encoding and decoding in time linear in the text.

Byte-pair merging has a property that makes a table of text prefixes possible:
the pieces of a prefix end in exactly one last piece, whatever follows. So for
each position the encoder stores the one vocabulary piece that ends there and is
compatible with the last piece before it, then reads the ids off backwards. An
automaton lists the pieces that end at a position; two neighbours are compatible
if merging the text of both would never join characters across their border.

Merging never crosses from a word into the next one's leading space, so words
are encoded one at a time, and a task remembers the ids of words it has seen, as
packed 32-bit numbers, which take little memory and join quickly. Results leave a
task a megabyte or so at a time, as several share an executor's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.llm.words import array_slices

_SPACE = "▁"
_REMEMBERED = 300_000  # pairs of pieces
_REMEMBERED_BYTES = 16 << 20  # an executor may run several encoders, and each keeps twice that
_LONG_WORD = 64
_LISTS = 200
_NEVER = 1 << 60


class _Words(dict):
    """Packed ids by word. It starts anew when it is full, but words in use outlive the change of generations."""

    def __init__(self, encode) -> None:
        super().__init__()
        self._encode, self._older, self._room = encode, {}, _REMEMBERED_BYTES

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word if word[:2] == _SPACE + _SPACE else _SPACE + word)
        if len(word) > _LONG_WORD:
            return ids
        if self._room <= 0:
            self._older, self._room = dict(self), _REMEMBERED_BYTES
            self.clear()
        self[word] = ids
        self._room -= 200 + 4 * len(word) + len(ids)  # about what Python takes for an entry
        return ids


class PrefixEncoder:
    """Encodes with a byte-pair model of the sentencepiece library."""

    def __init__(self, model: bytes) -> None:
        self.library = _library(model)
        size = len(self.library)
        special = [i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i)]
        skipped = set(special)
        self.ids = {self.library.id_to_piece(i): i for i in range(size) if i not in skipped}
        #: Earlier merges have smaller ranks.
        self.ranks = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = self.library.eos_id()
        if any(_SPACE in p.lstrip(_SPACE) for p in self.ids):
            raise ValueError("the model has pieces that reach over the space before a word")
        self._gaps = re.compile(f"({_SPACE}{{2,}}[^{_SPACE}]*)")
        #: How a piece comes about: the two pieces whose merge makes it. Pieces that merging never makes are left out.
        self.parts: dict[str, tuple[str, str]] = {}
        #: By piece, whether it is compatible with the pieces it was met after.
        self._agreed: dict[str, dict[str, bool]] = {}
        self._pairs = 0
        automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                halves = self._last_merge(piece)
                if halves is None:
                    continue
                self.parts[piece] = halves
                self._agreed[piece] = {}
                automaton.add_word(piece, (piece, len(piece), self._agreed[piece]))
        automaton.make_automaton()
        self._right_edges = {piece: self._edge(piece, 1) for piece in self.parts}
        self._left_edges = {piece: self._edge(piece, 0) for piece in self.parts}
        self._pieces_ending = automaton.iter
        self._packed = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self._end = self.end.to_bytes(4, "little")
        self.forget_words()

    def forget_words(self) -> None:
        self._words = _Words(self._encode_word)

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        symbols = list(piece)
        while len(symbols) > 2:
            rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == _NEVER:
                return None
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols[0], symbols[1]

    def _edge(self, piece: str, side: int) -> tuple[tuple[str, ...], tuple[float, ...]]:
        """The pieces that stand at one edge while ``piece`` takes shape, smallest first, and when each grows into the next."""
        edge = [piece]
        while edge[-1] in self.parts:
            edge.append(self.parts[edge[-1]][side])
        edge.reverse()
        return tuple(edge), (*(self.ranks[p] for p in edge[1:]), _NEVER)

    def _compatible(self, left: str, right: str) -> bool:
        """Whether no merge joins the end of ``left`` with the start of ``right`` while both take shape."""
        before, grows_before = self._right_edges.get(left) or self._edge(left, 1)
        after, grows_after = self._left_edges.get(right) or self._edge(right, 0)
        i = j = 0
        while True:
            across = self.ranks.get(before[i] + after[j])
            # Of equal merges the leftmost comes first.
            if across is not None and across < grows_before[i] and across <= grows_after[j]:
                agreed = False
                break
            if grows_before[i] == grows_after[j] == _NEVER:
                agreed = True
                break
            if grows_before[i] <= grows_after[j]:
                i += 1
            else:
                j += 1
        if self._pairs >= _REMEMBERED:
            self._pairs = 0
            for known in self._agreed.values():
                known.clear()
        self._pairs += 1
        self._agreed[right][left] = agreed
        return agreed

    def _encode_word(self, word: str) -> bytes:
        if word in self.parts:
            return self._packed[word]
        last = list(word)  # by position, the last piece of the text up to there
        found = -1
        for end, (piece, length, agreed) in self._pieces_ending(word):
            if end == found:
                continue
            if end >= length:
                before = last[end - length]
                fits = agreed.get(before)
                if not (self._compatible(before, piece) if fits is None else fits):
                    continue
            last[end] = piece
            found = end
        out: list[bytes] = []
        at = len(word) - 1
        while at >= 0:
            piece = last[at]
            known = self._packed.get(piece)
            out.append(b"".join(self.bytes[b].to_bytes(4, "little") for b in piece.encode()) if known is None else known)
            at -= len(piece)
        out.reverse()
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text and the end id, packed; a null text counts as empty."""
        out: list[bytes] = []
        # Every other part is a word after several spaces; between these, single spaces separate words.
        for i, part in enumerate(self._gaps.split(self.library.normalize(text or ""))):
            if i % 2:
                out.append(self._words[part])
            elif part:
                first, *words = part.split(_SPACE)
                if first:
                    out.append(self._encode_word(first))
                out += map(self._words.__getitem__, words)
        out.append(self._end)
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PrefixEncoder:
    return PrefixEncoder(model)


@lru_cache(maxsize=1)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def id_lists(texts: pa.Array, encoder: PrefixEncoder) -> Iterator[pa.ListArray]:
    """The ids of a whole column of texts, in order, for about a megabyte of text at a time."""
    for part in array_slices(texts):
        ids = [encoder.encode(text) for text in part.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode_pieces(text: Column, model: bytes) -> Column:
    """The ids of each whole text, then the end id; null texts count as empty."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for texts in batches:
            yield from id_lists(texts, encoder)
        # The process may wait long for its next task, or only decode in it.
        encoder.forget_words()
    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each id list; control ids add nothing, and a null list gives null."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = _library(model)
        for lists in batches:
            for start in range(0, len(lists), _LISTS):
                part = lists.slice(start, _LISTS)
                # Whole columns become Python numbers much faster than list by list.
                numbers = part.flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)).tolist()
                spans = zip([0, *ends], ends, part.is_valid().to_pylist(), strict=False)
                yield pa.array([library.decode(numbers[a:b]) if known else None for a, b, known in spans], pa.string())
    # Given the bare column of encode_pieces, Spark would encode every text once more just to decode it.
    return decode(F.when(ids.isNotNull(), ids))
