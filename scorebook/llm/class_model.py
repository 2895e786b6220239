"""Language-model scores from Brown word classes.

The probability of a word is that of its class after the class before it, times
that of the word within its class. Classes come from exchange clustering:
each word moves to the class where the neighbouring classes are predicted best,
round after round. The first classes are those of the most frequent words and of
the last bytes of all others; from there every training word moves by its own
neighbours. Frequent words do so round after round. All other words follow once
these have settled, and count by their last bytes where they are neighbours. A
word unseen in training takes the usual class of its last bytes.

Counts cover all training texts. The counts of the most frequent words go along
with the scoring tasks, up to a fixed number; all other words meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.stored import stored
from scorebook.llm.words import Splitter, mixed, number_slices, text_slices, words_of

CLASSES = 64
FREQUENT = 1 << 18
UNIT_WORDS = 1_024
ENDINGS = 512
ROUNDS = 3
_UNIT_ROUNDS = 12
_BLOCKS = 64  # groups of frequent words that move in one task each
_AT_ONCE = 500
_HELD = 4_000_000
_ROW_CODES = 1 << 13
_PRIOR = 5.0
_END = np.uint64(0)  # the hash that stands for the end of a text
_SPLITTER = Splitter.by_white_space(fold_case=True)
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the ending of each word, and where each text begins."""
    words = words_of(texts, _SPLITTER)
    tail = np.zeros(len(words.starts), np.uint64)
    for back in (3, 2, 1):
        at = words.ends - back
        tail = tail * np.uint64(257) + np.where(at >= words.starts, _FOLD[words.data[np.maximum(at, 0)]] + np.uint64(1), np.uint64(0))
    endings = (mixed(tail) % np.uint64(ENDINGS)).astype(np.int32)
    return np.insert(words.hashes, words.first[1:], _END), np.insert(endings, words.first[1:], 0), words.first + np.arange(len(words.first))


def _summed(codes: np.ndarray, n: np.ndarray, *further: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each code once, in order, with the sum of ``n``; ``further`` values are the same wherever a code occurs."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[:len(codes)])
    return codes[first], np.add.reduceat(n[order], first), *(values[order[first]] for values in further)


def _counted(codes: np.ndarray, *further: np.ndarray) -> tuple[np.ndarray, ...]:
    return _summed(codes, np.ones(len(codes), np.int64), *further)


def _grouped(found: Iterator[tuple[np.ndarray, ...]], rows_of) -> Iterator[pa.RecordBatch]:
    """Sum up the counted codes of many texts at a time, so that tasks send few rows."""
    kept: list[tuple[np.ndarray, ...]] = []
    held = 0
    for counted in found:
        kept.append(counted)
        held += len(counted[0])
        if held >= _HELD:
            yield rows_of(*_added(kept))
            kept, held = [], 0
    if kept:
        yield rows_of(*_added(kept))


def _added(kept: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return _summed(*(np.concatenate(values) for values in zip(*kept, strict=True)))


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in the column ``text``, with its ending: (word, ending, n)."""
    found = (_tokens(batch.column("text")) for batch in text_slices(batches, "text"))
    return _grouped((_counted(hashes, endings) for hashes, endings, _ in found), lambda word, n, ending: pa.record_batch(
        [pa.array(word.view(np.int64)), pa.array(ending), pa.array(n)], ["word", "ending", "n"]))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = _UNIT_ROUNDS) -> np.ndarray:
    """A class for every unit, from the table of how often one unit follows another."""
    f = lambda x: x * np.log(np.maximum(x, 1.0))
    pairs = pairs.astype(np.float64)
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-weight, kind="stable")
    of = np.empty(len(pairs), np.int64)
    of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    right, left = pairs @ member, pairs.T @ member  # by unit, how often each class follows and precedes it
    table = member.T @ right
    for _ in range(rounds):
        moved = 0
        for u in order:
            if not weight[u]:
                continue
            own, after, before, self_pairs = of[u], right[u].copy(), left[u].copy(), pairs[u, u]
            after[own] -= self_pairs
            before[own] -= self_pairs
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= self_pairs
            # What each class's row, column, corner and totals would add to the likelihood with the unit in it.
            both = after + before + self_pairs
            corner = np.diagonal(table)
            gain = ((f(table + after) - f(table)).sum(axis=1) + (f(table + before[:, None]) - f(table)).sum(axis=0)
                    - f(corner + after) - f(corner + before) + f(corner) + f(corner + both))
            rows, columns = table.sum(axis=1) + before, table.sum(axis=0) + after
            gain -= f(rows + after.sum() + self_pairs) - f(rows) + f(columns + before.sum() + self_pairs) - f(columns)
            best = int(gain.argmax())
            table[best] += after
            table[:, best] += before
            table[best, best] += self_pairs
            if best != own:
                moved += 1
                of[u] = best
                for side, pair in ((right, pairs[:, u]), (left, pairs[u])):
                    side[:, own] -= pair
                    side[:, best] += pair
        if not moved:
            break
    return of


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def best_classes(table: np.ndarray, own: np.ndarray, word: np.ndarray, side: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The class where each word adds most to the likelihood of the table of class pairs.

    Entries (word, side, n) are sorted by word. Side c is class c after the word,
    side K + c class c before it, and side 2K the word itself.
    """
    k, m, each = len(table), len(own), np.arange(len(own))
    seen = np.zeros((m, 2 * k + 1))
    seen[word, side] = n
    after, before, itself = seen[:, :k], seen[:, k:2 * k], seen[:, 2 * k:]
    gain = np.zeros((m, k))
    for part, cells in ((side < k, table.T), ((side >= k) & (side < 2 * k), table)):
        w, c, count = word[part], side[part] % k, n[part].astype(float)
        if not len(w):
            continue
        entry, mine = np.arange(len(w)), own[w]
        added = _f(cells[c] + count[:, None]) - _f(cells)[c]
        added[entry, mine] = _f(cells[c, mine]) - _f(cells[c, mine] - count)
        added[entry, c] = 0
        starts = np.flatnonzero(np.diff(w, prepend=-1))
        gain[w[starts]] += np.add.reduceat(added, starts)
    follow, precede = after.sum(axis=1, keepdims=True) + itself, before.sum(axis=1, keepdims=True) + itself
    for total, mine, sign in ((np.diagonal(table), after + before + itself, 1), (table.sum(axis=1), follow, -1), (table.sum(axis=0), precede, -1)):
        mine = np.broadcast_to(mine, (m, k))
        rest = np.tile(total.astype(float), (m, 1))
        rest[each, own] -= mine[each, own]
        gain += sign * (_f(rest + mine) - _f(rest))
    gain[each, own] += 1e-6
    return gain.argmax(axis=1)


def _moved(table: np.ndarray, own: np.ndarray, cells: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Best classes of many words, a few at a time; cells are word * (2K + 1) + side, in order."""
    sides = 2 * len(table) + 1
    parts = []
    for at in range(0, len(own), _AT_ONCE):
        a, b = np.searchsorted(cells, [at * sides, (at + _AT_ONCE) * sides])
        parts.append(best_classes(table, own[at:at + _AT_ONCE], cells[a:b] // sides - at, cells[a:b] % sides, n[a:b]))
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _summed_cells(counted: DataFrame, classes: int) -> np.ndarray:
    """The table of class pairs from partial counts (cell, n): at most one row per pair of classes."""
    cells = counted.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(classes * classes)
    table[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return table.reshape(classes, classes)


def _cell_rows(total: np.ndarray) -> pa.RecordBatch:
    cell = np.flatnonzero(total)
    return pa.record_batch([pa.array(cell.astype(np.int32)), pa.array(total[cell].astype(np.int64))], ["cell", "n"])


class CodedTexts:
    """Texts as numbers: frequent words by their place in ``words``, all others by their ending after these.

    Each row of ``table`` holds one or more whole texts: ``codes``, and in ``others`` the
    hashes of the words that have none of their own. Rows stay short, as Parquet's writer
    keeps at least a hundred of them in memory.
    """

    def __init__(self, rows: DataFrame, words: np.ndarray):
        self.words, self.end = words, int(np.searchsorted(words, _END))

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                hashes, endings, begins = _tokens(batch.column("text"))
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = words[at] == hashes
                codes = np.where(known, at, len(words) + endings).astype(np.int32)
                others = hashes[~known].view(np.int64)
                rows = begins[np.unique(np.searchsorted(begins, [*range(0, len(codes), _ROW_CODES), len(codes)]))]
                others_before = np.concatenate([[0], np.cumsum(~known)])[rows]
                yield pa.record_batch([_lists(codes, np.diff(rows)), _lists(others, np.diff(others_before))], ["codes", "others"])
        self.table = stored(rows.mapInArrow(code, "codes array<int>, others array<long>"), "coded-texts")

    def class_pairs(self, of: np.ndarray, classes: int, frequent_only: bool = False) -> np.ndarray:
        """How often one class follows another, with the class of every code in ``of``."""
        end, most = self.end, len(self.words)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(classes * classes)
            for before, after in _neighbours(batches, end):
                if frequent_only:
                    both = (before < most) & (after < most)
                    before, after = before[both], after[both]
                total += np.bincount(of[before] * classes + of[after], minlength=len(total))
            yield _cell_rows(total)
        return _summed_cells(self.table.select("codes").mapInArrow(count, "cell int, n long"), classes)

    def move_frequent(self, of: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Move every frequent word to its best class, all at once."""
        end, most, classes = self.end, len(self.words), len(table)
        sides = 2 * classes + 1

        def cells(before: np.ndarray, after: np.ndarray) -> np.ndarray:
            same, ahead, back = before == after, before < most, after < most
            return np.concatenate([before[ahead & ~same] * sides + of[after[ahead & ~same]], before[ahead & same] * sides + 2 * classes,
                                   after[back & ~same] * sides + classes + of[before[back & ~same]]])

        def by_block(cell: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            block = cell // sides % _BLOCKS
            order = np.argsort(block, kind="stable")
            sizes = np.bincount(block, minlength=_BLOCKS)
            return pa.record_batch([pa.array(np.arange(_BLOCKS, dtype=np.int32)), _lists(cell[order].astype(np.int32), sizes), _lists(n[order].astype(np.int32), sizes)], ["block", "cells", "counts"])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _grouped((_counted(cells(*pair)) for pair in _neighbours(batches, end)), by_block)

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: dict[int, np.ndarray] = {}
            for batch in batches:
                for row, block in enumerate(batch.column("block").to_pylist()):
                    total = seen.setdefault(block, np.zeros(-(-most // _BLOCKS) * sides, np.int64))
                    cell = batch.column("cells")[row].values.to_numpy().astype(np.int64)
                    total[cell // sides // _BLOCKS * sides + cell % sides] += batch.column("counts")[row].values.to_numpy()
            for block, total in seen.items():
                words = np.arange(block, most, _BLOCKS)
                cell = np.flatnonzero(total)
                yield pa.record_batch([pa.array(words.astype(np.int32)), pa.array(_moved(table, of[words], cell, total[cell]).astype(np.int32))], ["code", "class"])

        found = self.table.select("codes").mapInArrow(count, "block int, cells array<int>, counts array<int>").repartition(_BLOCKS, "block")
        moved = found.mapInArrow(move, "code int, class int").toArrow()  # a row per frequent word
        now = of.copy()
        now[moved.column("code").to_numpy()] = moved.column("class").to_numpy()
        return now

    def place_others(self, of: np.ndarray, table: np.ndarray) -> DataFrame:
        """The best class of every other word: (word, ending, n, class, places).

        None of these words is frequent, so each one's places fit a row. A place is
        the class before, the class after, and whether the next word is frequent.
        """
        most, classes = len(self.words), len(table)

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                others = batch.column("others").flatten()
                codes = batch.column("codes").flatten().to_numpy()
                # Each row closes with the end of a text, which so comes before the first word too.
                at = np.flatnonzero(codes >= most)
                before, after = codes[at - 1], codes[at + 1]
                place = (of[before] * classes + of[after]) * 2 + (after < most)
                yield pa.record_batch([others, pa.array((codes[at] - most).astype(np.int32)), pa.array(place.astype(np.int32))], ["word", "ending", "place"])

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sides = 2 * classes + 1
            for batch in batches:
                place = batch.column("places").flatten().to_numpy() // 2
                word = np.repeat(np.arange(len(batch)), batch.column("places").value_lengths().to_numpy(zero_copy_only=False))
                cells, n = np.unique(np.concatenate([word * sides + place % classes, word * sides + classes + place // classes]), return_counts=True)
                own = of[most + batch.column("ending").to_numpy()]
                yield pa.record_batch([batch.column("word"), batch.column("ending"), pa.array(np.bincount(word, minlength=len(batch)).astype(np.int64)),
                                       pa.array(_moved(table, own, cells, n).astype(np.int32)), batch.column("places")], ["word", "ending", "n", "class", "places"])

        met = self.table.mapInArrow(places, "word long, ending int, place int").groupBy("word").agg(F.first("ending").alias("ending"), F.collect_list("place").alias("places"))
        return stored(met.mapInArrow(choose, "word long, ending int, n long, class int, places array<int>"), "other-words")


def _neighbours(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of neighbouring words in many texts at a time; the end of a text comes before the first."""
    for batch in batches:
        for codes in number_slices(batch.column("codes")):
            after = codes.flatten().to_numpy().astype(np.int64)
            yield np.concatenate([[end], after[:-1]])[:len(after)], after


def _class_pairs_of_others(others: DataFrame, classes: int) -> np.ndarray:
    """Class pairs that hold a word of ``place_others``; of two such neighbours, the first counts by its ending."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes)
        for batch in batches:
            place = batch.column("places").flatten().to_numpy()
            own = np.repeat(batch.column("class").to_numpy(), batch.column("places").value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            before, after, frequent = place // 2 // classes, place // 2 % classes, place % 2 == 1
            total += np.bincount(before * classes + own, minlength=len(total)) + np.bincount(own[frequent] * classes + after[frequent], minlength=len(total))
        yield _cell_rows(total)
    return _summed_cells(others.select("class", "places").mapInArrow(count, "cell int, n long"), classes)


def exchange_all(texts: CodedTexts, start: np.ndarray, classes: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all codes, and their table of class pairs, after moving the frequent words.

    Words move at once in each round. Rounds end early when the likelihood no
    longer rises, and the best classes count.
    """
    best, best_table, highest, now = start, None, -np.inf, start
    for left in range(rounds, -1, -1):
        table = texts.class_pairs(now, classes)
        likelihood = _f(table).sum() - _f(table.sum(axis=0)).sum() - _f(table.sum(axis=1)).sum()
        if likelihood <= highest:
            break
        best, best_table, highest = now, table, likelihood
        if left:
            now = texts.move_frequent(now, table)
    return best, best_table


@dataclass(frozen=True)
class ClassModel:
    """Counts and classes of all training words (word, n, class) and what tasks need of them."""

    vocabulary: DataFrame
    tokens: int
    types: int
    discount: float
    frequent: np.ndarray
    frequent_counts: np.ndarray
    frequent_classes: np.ndarray
    class_of_ending: np.ndarray
    end_class: int
    log_after: np.ndarray
    class_tokens: np.ndarray
    class_types: np.ndarray

    def base(self, count):
        """Smoothed log10 probability of single words."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.types + 1)))


def _units(hashes: np.ndarray, endings: np.ndarray, unit_words: np.ndarray) -> np.ndarray:
    """Unit 0 is the end of a text, then come the frequent words, then the endings."""
    at = np.minimum(np.searchsorted(unit_words, hashes), max(0, len(unit_words) - 1))
    known = unit_words[at] == hashes if len(unit_words) else np.zeros(len(hashes), bool)
    return np.where(hashes == _END, 0, np.where(known, at + 1, endings + 1 + len(unit_words)))


def learn_classes(texts: DataFrame, text: str = "text", classes: int = CLASSES, frequent: int = FREQUENT, rounds: int = ROUNDS) -> ClassModel:
    """Count all words, cluster them and measure the classes. Null texts count as empty.

    ``rounds`` bounds how often the frequent words move; they stop once settled.
    """
    rows = texts.select(F.col(text).alias("text"))

    counted = rows.mapInArrow(word_counts, "word long, ending int, n long")
    vocabulary = stored(counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "vocabulary")
    by_ending = vocabulary.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types"), F.count(F.when(F.col("n") == 1, 1)).alias("once"),
                                                 F.count(F.when(F.col("n") == 2, 1)).alias("twice")).toPandas()
    tokens, types, once, twice = (int(by_ending[c].sum()) for c in ("n", "types", "once", "twice"))

    # The most frequent words: whole ranges of counts, as long as they fit.
    level = F.floor(F.log2("n") * 32).cast("int")
    levels = vocabulary.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    held, lowest = 0, 1 << 30
    for row in levels:
        held += row["count"]
        if held > frequent:
            break
        lowest = row.level
    top = vocabulary.where(level >= lowest).select("word", "n").toPandas().sort_values(["n", "word"], ascending=[False, True])
    named = top[top["word"] != 0].head(UNIT_WORDS)
    unit_words = np.sort(named["word"].to_numpy(np.int64).view(np.uint64))
    units = 1 + len(unit_words) + ENDINGS

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def codes(column: pa.Array) -> np.ndarray:
            hashes, endings, _ = _tokens(column)
            own = _units(hashes, endings, unit_words)
            return np.concatenate([[0], own[:-1]])[:len(own)] * units + own
        return _grouped((_counted(codes(b.column("text"))) for b in text_slices(batches, "text")), lambda c, n: pa.record_batch([pa.array(c.astype(np.int32)), pa.array(n)], ["pair", "n"]))

    # At most one row per pair of units.
    found = rows.mapInArrow(neighbours, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(units * units, np.int64)
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    pairs = pairs.reshape(units, units)
    class_of = exchange_classes(pairs, classes)

    known = vocabulary.where((level >= lowest) | (F.col("word") == 0))
    held_words = known.select("word", "n", "ending").toPandas()
    order = np.argsort(held_words["word"].to_numpy(np.int64).view(np.uint64))
    top_words, top_counts, top_endings = (held_words[c].to_numpy(np.int64)[order] for c in ("word", "n", "ending"))
    top_words = top_words.view(np.uint64)
    table, of = np.zeros((classes, classes)), np.zeros(0, np.int64)
    words = vocabulary.select("word", "ending", "n", F.lit(0).alias("class"))
    if len(top_words):
        coded = CodedTexts(rows, top_words)
        start = class_of[np.concatenate([_units(top_words, top_endings, unit_words), 1 + len(unit_words) + np.arange(ENDINGS)])]
        of, table = exchange_all(coded, start, classes, rounds)
        others = coded.place_others(of, table)
        table = coded.class_pairs(of, classes, frequent_only=True) + _class_pairs_of_others(others, classes)

        def with_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = np.searchsorted(top_words, batch.column("word").to_numpy().view(np.uint64))
                yield pa.record_batch([*batch.columns, pa.array(of[at].astype(np.int32))], [*batch.schema.names, "class"])
        words = known.select("word", "ending", "n").mapInArrow(with_class, "word long, ending int, n long, class int").unionByName(others.drop("places"))
    vocabulary = stored(words, "classed-vocabulary")

    class_tokens = table.sum(axis=0)
    overall = (class_tokens + 0.5) / (class_tokens + 0.5).sum()
    log_after = np.log10((table + _PRIOR * overall) / (table.sum(axis=1, keepdims=True) + _PRIOR))
    # At most one row per ending and class.
    spread = vocabulary.groupBy("ending", "class").count().toPandas()
    types_of = np.zeros((ENDINGS, classes), np.int64)
    types_of[spread["ending"].to_numpy(np.int64), spread["class"].to_numpy(np.int64)] = spread["count"].to_numpy(np.int64)
    class_types = types_of.sum(axis=0)
    class_of_ending = np.where(types_of.any(axis=1), types_of.argmax(axis=1), class_types.argmax())
    discount = once / (once + 2 * twice) if once and twice else 0.5
    return ClassModel(vocabulary.select("word", "n", "class"), tokens, types, discount, top_words, top_counts, of[:len(top_words)],
                      class_of_ending, int(of[0]) if len(of) else 0, log_after, class_tokens, class_types)


def score_texts(docs: DataFrame, model: ClassModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts: (id, n_tokens, n_known, base_score, score, perplexity), a row for each input row.

    Tokens are the words and one end. ``n_known`` of them occur in the training
    texts. ``score`` is the log10 probability of the text by classes; within a
    class, a discount on every known word leaves room for one unknown word.
    ``base_score`` is that of single words with half a count added to each. A null
    text counts as empty. Repeated rows are scored one by one.
    """
    local = {k: getattr(model, k) for k in ("tokens", "types", "discount", "frequent", "frequent_counts", "frequent_classes", "class_of_ending", "end_class", "log_after", "class_tokens", "class_types")}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = ClassModel(None, **local)
        inside = np.log10(np.maximum(m.class_tokens, 1.0))
        for batch in text_slices(batches, "text"):
            hashes, endings, first = _tokens(batch.column("text"))
            at = np.minimum(np.searchsorted(m.frequent, hashes), max(0, len(m.frequent) - 1))
            known = m.frequent[at] == hashes if len(m.frequent) else np.zeros(len(hashes), bool)
            counts = np.where(known, m.frequent_counts[at] if len(m.frequent) else 0, 0)
            cls = np.where(known, m.frequent_classes[at] if len(m.frequent) else 0, m.class_of_ending[endings])
            before = np.concatenate([[m.end_class], cls[:-1]])[:len(cls)]
            before_known = np.concatenate([[True], known[:-1]])[:len(cls)]
            settled = known & before_known
            by_class = np.where(settled, m.log_after[before, cls], 0.0)
            by_class[known] += np.log10(counts[known] - m.discount) - inside[cls[known]]
            doc = np.repeat(np.arange(len(batch)), np.diff(first))
            keys, n = batch.column("row_id").to_numpy(), len(batch)
            sums = [np.bincount(doc, w, n) for w in (np.where(known, m.base(counts), 0.0), by_class)]
            # Pairs with a word whose class isn't at hand; a known word gets a key that meets nothing.
            open_ = np.flatnonzero(~settled)
            blank, owner = np.zeros(len(open_)), keys[doc[open_]]
            words = hashes.view(np.int64)
            earlier = np.concatenate([[0], words[:-1]])[:len(words)]
            column = lambda own, rest: pa.array(np.concatenate([own, rest]))
            yield pa.record_batch([
                pa.concat_arrays([batch.column("id"), pa.nulls(len(open_), batch.column("id").type)]), column(keys, owner),
                column(~keys, np.where(known[open_], ~owner, words[open_])), column(~keys, np.where(before_known[open_], ~owner, earlier[open_])),
                column(np.zeros(n, np.int32), cls[open_].astype(np.int32)), column(np.zeros(n, np.int32), before[open_].astype(np.int32)),
                column(np.zeros(n, bool), ~known[open_]), column(np.diff(first).astype(np.int64), blank.astype(np.int64)),
                column(np.bincount(doc, known, n).astype(np.int64), blank.astype(np.int64)), column(sums[0], blank), column(sums[1], blank)],
                ["id", "row_id", "word", "earlier", "class", "earlier_class", "rare", "n_tokens", "n_known", "base_score", "score"])

    # The row number is taken from the scan, so a repeated task gives the same one.
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row_id"))
    kind = docs.schema[id_column].dataType.simpleString()
    parts = rows.mapInArrow(score, f"id {kind}, row_id long, word long, earlier long, class int, earlier_class int, rare boolean, "
                                   "n_tokens long, n_known long, base_score double, score double")
    # Rows with tokens are the texts' own; the others are pairs of words that still need a class or a count.
    own = model.vocabulary.select(F.col("word").alias("known_word"), "n", F.col("class").alias("known_class"))
    left = model.vocabulary.select(F.col("word").alias("known_earlier"), F.col("class").alias("known_earlier_class"))
    found = (parts.join(own, F.col("word") == F.col("known_word"), "left").join(left, F.col("earlier") == F.col("known_earlier"), "left")
             .withColumn("class", F.coalesce("known_class", "class")).withColumn("earlier_class", F.coalesce("known_earlier_class", "earlier_class")))
    single, rare = F.col("n_tokens") == 0, F.col("rare")
    count = F.coalesce("n", F.lit(0))
    base = F.log10((count + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
    of_class = lambda values, at: F.element_at(F.lit(np.asarray(values, float).ravel()), at + 1)
    inside = of_class(np.log10(np.maximum(model.class_tokens, 1.0)), F.col("class"))
    # Within a class without room, an unknown word counts half a time.
    room = of_class(np.log10(np.maximum(model.discount * model.class_types, 0.5)), F.col("class"))
    after = of_class(model.log_after, F.col("earlier_class") * len(model.log_after) + F.col("class"))
    within = F.when(rare, F.when(count > 0, F.log10(count - model.discount)).otherwise(room) - inside).otherwise(0.0)
    summed = found.groupBy("row_id").agg(
        F.max("id").alias("id"),
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.when(rare & (count > 0), 1).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(rare, base).otherwise(F.col("base_score"))).alias("base_score"),
        F.sum(F.when(single, after + within).otherwise(F.col("score"))).alias("score"))
    return summed.select(F.col("id").alias(id_column), "n_tokens", "n_known", "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
