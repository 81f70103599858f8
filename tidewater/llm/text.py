"""Words and word hashes of whole texts, computed on UTF-8 bytes.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with
ASCII letters in lower case.  Columns are handed over as binary, so bytes that
are not valid UTF-8 never stop a job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IS_WORD = [c >= 0x80 or chr(c).isalnum() for c in range(256)]
#: Lower-cases A-Z and turns every ASCII character outside words into a space.
FOLD = bytes(ord(chr(c).lower()) if c < 0x80 and _IS_WORD[c] else c if c >= 0x80 else 0x20
             for c in range(256))

_SEGMENT = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def utf8(col: str | Column) -> Column:
    """The text as bytes, a missing one as an empty one."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")).cast("binary")


def has_words(text_col: str) -> Column:
    """Whether the text holds a word; false for a missing one."""
    return F.coalesce(F.col(text_col).rlike(r"[0-9A-Za-z]|[^\x00-\x7f]"), F.lit(False))


def sampled_texts(docs: DataFrame, size: int, id_col: str, text_col: str,
                  group: Column | None = None) -> DataFrame:
    """``part, hash, raw``: about ``size`` texts with words from each ``group``, or
    all of a smaller one, chosen by a hash of id and text.

    Rows with equal id and text count as one, so neither they nor missing texts
    take the place of others.
    """
    texts = docs.where(has_words(text_col)).select(
        (F.lit("") if group is None else group).alias("part"), F.xxhash64(id_col, text_col).alias("hash"),
        utf8(text_col).alias("raw"))
    shares = texts.groupBy("part").agg((size / F.approx_count_distinct("hash")).alias("share"))
    place = F.shiftrightunsigned("hash", 11) / float(1 << 53)
    # The count is approximate, so small groups get some room to be taken whole.
    return texts.join(F.broadcast(shares), "part").where(place < F.col("share") * 1.2) \
                .groupBy("part", "hash").agg(F.first("raw").alias("raw"))


def different_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> tuple[DataFrame, int]:
    """``hash, copies, raw`` for every text with words, and the number of these rows.
    Rows with equal id and text are one row here, with their number as ``copies``."""
    texts = docs.where(has_words(text_col)).select(
        F.xxhash64(id_col, text_col).alias("hash"), F.lit(1).cast("long").alias("copies"), utf8(text_col).alias("raw"))
    size = texts.groupBy("hash").count().agg(F.count("*").alias("texts"), F.max("count").alias("copies")).first()
    if (size["copies"] or 0) > 1:  # else the texts need not be shuffled
        texts = texts.groupBy("hash").agg(F.sum("copies").alias("copies"), F.first("raw").alias("raw"))
    return texts, size["texts"]


def fold(raw: bytes) -> bytes:
    """Words in lower case, everything between them as spaces; same length."""
    return raw.translate(FOLD)


def segments(folded: bytes, size: int = _SEGMENT) -> Iterator[bytes]:
    """The text in pieces of about ``size`` bytes, cut at spaces only, so that
    the words of a very long text need not be in memory at once."""
    start = 0
    while start < len(folded):
        cut = folded.find(b" ", start + size)
        end = cut if cut >= 0 else len(folded)
        yield folded[start:end]
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` each."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def word_hashes(raw: bytes) -> np.ndarray:
    """One 64-bit hash per word of the whole text, in order.

    Long texts are worked off in pieces cut between words, so memory stays
    bounded by the longest word and not by the text.
    """
    folded, parts, start = fold(raw), [], 0
    while start < len(folded):
        end = len(folded)
        if end - start > _SEGMENT:
            cut = folded.find(b" ", start + _SEGMENT)
            end = cut if cut >= 0 else end
        a = np.frombuffer(folded, np.uint8, end - start, start)
        inside = np.zeros(len(a) + 2, np.int8)
        inside[1:-1] = a != 0x20
        edges = np.diff(inside)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        up, down = _power_tables(len(a) + 1)
        sums = np.zeros(len(a) + 1, np.uint64)
        np.cumsum(a * up[:len(a)], out=sums[1:])
        parts.append(mix((sums[last] - sums[first]) * down[first]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of ``size`` consecutive words.  A text with
    fewer words is one shingle; a text without words has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _BASE + words[i:i + n]
    return np.unique(mix(total))
