"""Benchmark decontamination by the q-gram lemma.

A passage of m characters within k edits of a benchmark window shares at least
m + 1 - q (k + 1) of the window's q-grams with it, all of them on diagonals
(text position less window position) that differ by at most k.  So shared
q-grams are counted in overlapping diagonal bands, bands below that bound are
ruled out, and the rest are verified by an alignment confined to the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import fold, utf8

Q = 12
_SEGMENT = 1 << 12


@dataclass(frozen=True)
class Settings:
    """A text is contaminated if it holds ``words`` consecutive words of an item
    (or a whole shorter one of at least ``shortest`` characters) with at most
    ``edits`` edits per character.  A window starts at every word, and every
    ``step`` characters within longer ones, and ends after ``words`` words or
    ``window`` characters, so any such run and any passage of ``window + step``
    characters holds one whole."""

    words: int = 13
    window: int = 96
    step: int = 32
    shortest: int = 24
    edits: float = 0.05


def plain(raw: bytes) -> bytes:
    """Words in lower case, joined by single spaces."""
    return b" ".join(fold(raw).split())


def qgrams(line: bytes) -> np.ndarray:
    """A hash of the ``Q`` bytes from each position on: two overlapping reads of
    eight bytes, combined."""
    n = len(line) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    read = np.ndarray((n + Q - 8,), "<u8", line, strides=(1,))
    return read[:n] * np.uint64(0x9E3779B97F4A7C15) + read[Q - 8:]


def window_bounds(line: bytes, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of an item start and end; both increase."""
    space = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    first, last = np.append(0, space + 1), np.append(space, len(line))
    tail = max(0, len(line) - settings.window, first[-settings.words] if len(first) >= settings.words else 0)
    pieces = (last - first) // settings.step + 1
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(first, pieces) + within * settings.step
    start = np.append(start[start < tail], tail)
    word = np.searchsorted(first, start, "right") - 1
    end = last[np.minimum(word + settings.words, len(last)) - 1]
    return start, np.minimum(end, start + settings.window)


class WindowIndex:
    """The q-grams of a block of benchmark items, and the windows over them.

    The items stand one after the other.  Each q-gram is held once, by its
    position; the windows that cover a position follow one another.
    """

    def __init__(self, items: list[tuple[int, bytes]], settings: Settings) -> None:
        self.items: list[int] = []
        lines, grams, positions, starts, ends, owners = [], [], [], [], [], []
        size = 0
        for item, raw in items:
            line = plain(raw)
            if len(line) < settings.shortest:
                continue
            start, end = window_bounds(line, settings)
            # Equal windows of an item, as in a grid of zeros, count as one.
            once = sorted({line[a:b]: i for i, (a, b) in enumerate(zip(start.tolist(), end.tolist()))}.values())
            start, end = start[once], end[once]
            starts.append(start + size)
            ends.append(end + size)
            owners.append(np.full(len(start), len(self.items)))
            grams.append(qgrams(line))
            positions.append(np.arange(len(grams[-1])) + size)
            self.items.append(item)
            lines.append(line)
            size += len(line)
        joined = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
        self.text = b"".join(lines)
        self.start, self.end, self.owner = joined(starts), joined(ends), joined(owners)
        lengths = self.end - self.start
        self.budget = (lengths * settings.edits).astype(np.int64)
        self.bound = np.maximum(1, lengths + 1 - Q * (self.budget + 1))
        self.width = int(self.budget.max(initial=0)) + 1
        self.longest = int(lengths.max(initial=0)) + self.width
        keys, position = np.concatenate([np.empty(0, np.uint64), *grams]), joined(positions)
        covered = np.searchsorted(self.start, position, "right") > np.searchsorted(self.end, position + Q)
        order = np.flatnonzero(covered)[np.argsort(keys[covered], kind="stable")]
        self.keys, self.position = keys[order], position[order]
        self.present = np.zeros(1 << 20, bool)
        self.present[self._slot(self.keys)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)

    def regions(self, line: bytes) -> Iterator[tuple[int, int]]:
        """Window and smallest diagonal of each band that reaches the bound.

        Bands are twice as wide as the edit budget allows and overlap by half,
        so the diagonals of one match always lie in one band together.
        """
        grams = qgrams(line)
        at = self._dense(np.flatnonzero(self.present[self._slot(grams)]))
        low = np.searchsorted(self.keys, grams[at])
        count = np.searchsorted(self.keys, grams[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        if not len(at):
            return
        position = self.position[_runs(low, count)]
        at = np.repeat(at, count)
        low = np.searchsorted(self.end, position + Q)
        count = np.maximum(0, np.searchsorted(self.start, position, "right") - low)
        window, at, position = _runs(low, count), np.repeat(at, count), np.repeat(position, count)
        offset = position - self.start[window]
        band = (at - offset + len(line)) // self.width
        span = 2 * len(line) // self.width + 3
        cell = np.concatenate([window * span + band, window * span + band - 1])
        # A position of the window counts once, however often it recurs in the band.
        own = np.unique(cell * self.longest + np.tile(offset, 2)) // self.longest
        keys, shared = np.unique(own, return_counts=True)
        for key in keys[shared >= self.bound[keys // span]].tolist():
            yield key // span, key % span * self.width - len(line)

    def _dense(self, at: np.ndarray) -> np.ndarray:
        """Those of the text positions with a shared q-gram that have enough
        others within the length of a match to meet the smallest bound."""
        least = int(self.bound.min())
        if len(at) < least:
            return at[:0]
        start = np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] <= self.longest)
        covered = np.zeros(len(at) + 1, np.int64)
        np.add.at(covered, start, 1)
        np.add.at(covered, start + least, -1)
        return at[np.cumsum(covered[:-1]) > 0]

    def matches(self, raw: bytes) -> set[int]:
        """The items of which a window stands in the text within its edit budget.

        Long texts are worked off in pieces that overlap by more than a match.
        Equal pieces, as in a text that repeats itself, are looked at once.
        """
        line, found = plain(raw), set()
        if not self.items:
            return found
        overlap = 2 * self.longest
        starts = range(0, max(1, len(line) - overlap), _SEGMENT)
        for piece in dict.fromkeys(line[start:start + _SEGMENT + overlap] for start in starts):
            for w, diagonal in self.regions(piece):
                item, window = self.items[self.owner[w]], self.text[self.start[w]:self.end[w]]
                if item not in found and banded_distance(window, piece, diagonal, 2 * self.width,
                                                         int(self.budget[w])):
                    found.add(item)
        return found


def _runs(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each ``low`` on."""
    return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())


def banded_distance(window: bytes, line: bytes, diagonal: int, width: int, budget: int) -> bool:
    """Whether ``window`` aligns within ``budget`` edits with a passage of
    ``line`` whose path stays on ``width`` diagonals from ``diagonal`` on,
    widened by the budget on either side.

    Row i of the table holds the costs at text positions i + diagonal + j.
    The passage may start and end anywhere in the band.
    """
    if window in line[max(0, diagonal):max(0, diagonal + width + len(window))]:
        return True
    low, size = diagonal - budget, width + 2 * budget
    steps = np.arange(size)
    padded = np.full(len(window) + size + 1, 0, np.uint8)
    first, last = max(0, low), min(len(line), low + len(padded))
    if last <= first:
        return False
    padded[first - low:last - low] = np.frombuffer(line, np.uint8, last - first, first)
    far = len(window) + 1
    cost = np.zeros(size, np.int64)
    for i, char in enumerate(window):
        replaced = cost + (padded[i:i + size] != char)
        dropped = np.append(cost[1:], far) + 1
        cost = np.minimum(replaced, dropped)
        cost = np.minimum.accumulate(cost - steps) + steps  # extra characters in the text
        if cost.min() > budget:
            return False
    return True


def lowered(text_col: str) -> Column:
    """The text as bytes, letters of all alphabets in lower case."""
    return utf8(F.lower(text_col))


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str,
                     block_bytes: int) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark in blocks of about ``block_bytes`` of text, read through
    the driver one partition at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col(id_col), lowered(text_col)).toLocalIterator():
        block.append((row[0], bytes(row[1])))
        size += len(row[1])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings(),
                 id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """One row per row of ``docs`` with ``<id_col>`` and ``items``, the sorted
    ids of the benchmark items of which it holds a passage (empty if none).

    The benchmark is a query set held against all rows: each block of it, of
    bounded size, goes to all tasks and adds its own matches to the column, so
    a larger benchmark costs more passes over a text but no more memory.
    Missing and empty texts hold nothing; items shorter than the settings'
    ``shortest`` match nothing.
    """
    items = F.array().cast("array<bigint>")
    for block in benchmark_blocks(benchmark, item_col, item_text_col, block_bytes):
        items = F.concat(items, _matcher(docs, block, settings)(lowered(text_col)))
    return docs.select(F.col(id_col), F.array_sort(F.array_distinct(items)).alias("items"))


def _matcher(docs: DataFrame, block: list[tuple[int, bytes]], settings: Settings):
    shared = docs.sparkSession.sparkContext.broadcast(block)
    index: list[WindowIndex] = []

    def match(texts: pa.Array) -> pa.Array:
        if not index:
            index.append(WindowIndex(shared.value, settings))
        return pa.array([sorted(index[0].matches(t.as_py())) for t in texts], pa.list_(pa.int64()))

    return F.arrow_udf(match, "array<bigint>")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings(),
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                      block_bytes: int = 4 << 20) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no passage of ``benchmark``."""
    for block in benchmark_blocks(benchmark, item_col, item_text_col, block_bytes):
        docs = docs.where(F.size(_matcher(docs, block, settings)(lowered(text_col))) == 0)
    return docs
