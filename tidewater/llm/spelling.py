"""Grouping spelling variants: words one letter apart, under their commonest form.

Words are looked up in a bit-sliced index: for every position and letter one bit
per word that has this letter there.  Reading a word letter by letter, a few
operations on whole bitsets keep the words that agree so far, and those that do
so but for one replaced, missing or extra letter, which read the index at the
same or a neighbouring position.

One error leaves either the first half of two words equal or the second.  So the
vocabulary is dealt out by these halves, and every task indexes a bounded part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import session
from tidewater.llm.text import segments, utf8

#: Words that one task indexes together, and words looked up at once.
BLOCK, QUERIES = 4096, 512
#: Rows that share a page on average, over all word lengths.
PAGE = 16_384
_HELD = 100_000

#: Latin-1 bytes: letters A-Z as a-z, U+00C0 to U+00FF as they are, others as spaces.
_LETTERS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0xC0 else 0x20 for c in range(256))


def vocabulary(docs: DataFrame, text_col: str = "text", shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word, n``: words of at least ``shortest`` letters that occur at least
    ``fewest`` times in all texts together.

    A word is an unbroken run of A-Z, a-z and the characters U+00C0 to U+00FF;
    only A-Z are lower-cased.  Missing texts have no words.
    """
    def emit(held: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()),
                                           pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for raw in batch.column(0):
                text = raw.as_py().decode("utf-8", "replace").encode("latin-1", "replace").translate(_LETTERS)
                for piece in segments(text):
                    held.update(w for w in piece.split() if len(w) >= shortest)
                if len(held) > _HELD:
                    yield emit(held)
                    held.clear()
        yield emit(held)

    return docs.select(utf8(text_col)).mapInArrow(run, "word string, n long") \
               .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


class LetterIndex:
    """Bitsets of the words (rows of letters, padded with zeros) by position and
    letter, and by length."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        self.width = -(-len(letters) // 64)
        self.codes = np.zeros(256, np.intp)
        used = np.flatnonzero(np.bincount(letters.ravel(), minlength=256)[1:]) + 1
        self.codes[used] = np.arange(1, len(used) + 1)
        # Row 0 of each position stands for letters that no word has.
        self.slices = np.zeros((letters.shape[1], len(used) + 1, self.width), np.uint64)
        for position, column in enumerate(letters.T):
            self.slices[position, 1:] = self._packed(column == used[:, None])
        self.lengths = {int(n): self._packed((lengths == n)[None])[0] for n in np.unique(lengths)}

    def _packed(self, rows: np.ndarray) -> np.ndarray:
        packed = np.zeros((len(rows), self.width * 8), np.uint8)
        bits = np.packbits(rows, axis=1, bitorder="little")
        packed[:, :bits.shape[1]] = bits
        return packed.view("<u8")

    def one_error_away(self, queries: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query, a row of letters without padding: the words that one
        replaced, missing or extra letter turns into it, and the words that
        start with its first ``half`` letters."""
        none = np.zeros((len(queries), self.width), np.uint64)
        exact, replaced, extra, missing = ~none, none, none, none
        same_half, length = exact, queries.shape[1]
        codes = self.codes[queries]

        def having(position: int, letter: np.ndarray) -> np.ndarray:
            return self.slices[position, letter] if 0 <= position < len(self.slices) else none

        for i in range(length):
            here = having(i, codes[:, i])
            replaced = replaced & here | exact & ~here
            extra = (extra | exact) & having(i + 1, codes[:, i])
            missing = missing & having(i - 1, codes[:, i]) | exact
            exact = exact & here
            if i + 1 == half:
                same_half = exact
        of_length = lambda n: self.lengths.get(n, np.uint64(0))
        return (replaced & of_length(length) | (extra | exact) & of_length(length + 1)
                | missing & of_length(length - 1)), same_half


def near_words(words: np.ndarray, counts: np.ndarray, queries: np.ndarray, shorter: int,
               first_half: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``queries`` the number of ``words`` one error away and the
    position of the commonest (ties: the first in code-point order), and which
    queries have any.

    Only pairs whose shorter word has ``shorter`` letters count, and of these,
    as ``first_half`` says, those that agree in their first half or the others.
    """
    order = np.lexsort((words, -counts))
    letters = words[order].view(np.uint8).reshape(len(words), -1)
    index = LetterIndex(letters, (letters != 0).sum(axis=1))
    asked = queries.view(np.uint8).reshape(len(queries), -1)
    sizes = (asked != 0).sum(axis=1)
    number, best = np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
    for length in (shorter, shorter + 1):
        rows = np.flatnonzero(sizes == length)
        for part in (rows[i:i + QUERIES] for i in range(0, len(rows), QUERIES)):
            near, same_half = index.one_error_away(asked[part, :length], shorter // 2)
            near &= same_half if first_half else ~same_half
            if length > shorter:
                near &= index.lengths.get(shorter, np.uint64(0))
            number[part] = np.bitwise_count(near).sum(axis=1)
            word = (near != 0).argmax(axis=1)
            bits = near[np.arange(len(part)), word]
            # The words are in order of preference, so the lowest bit is the best.
            lowest = np.bitwise_count(~bits & bits - np.uint64(1)).astype(np.int64)
            best[part] = word * 64 + np.minimum(lowest, 63)
    found = number > 0
    best[found] = order[best[found]]
    return number, best, found


def _dealt(words: DataFrame) -> DataFrame:
    """Every word with each half that an error may leave equal, by the length of
    the shorter word of the pair: ``shorter, first_half, page, low, high, word, n, own``."""
    pages = -(-4 * words.count() // PAGE) or 1
    length = F.length("word")
    rows = words.withColumn("shorter", F.explode(F.array(length, length - 1))) \
                .withColumn("first_half", F.explode(F.array(F.lit(True), F.lit(False))))
    head = F.floor(F.col("shorter") / 2).cast("int")
    half = F.when(F.col("first_half"), F.substring("word", F.lit(1), head)) \
            .otherwise(F.substring("word", length - F.col("shorter") + head + 1, length))
    rows = rows.withColumn("page", F.pmod(F.xxhash64(half), F.lit(pages)))
    group = ["shorter", "first_half", "page"]
    # Long words take as much room as several of 64 letters.
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.min(length).alias("least")) \
        .withColumn("blocks", F.ceil(F.col("rows") * F.ceil(F.col("shorter") / 64) / BLOCK)) \
        .where((F.col("rows") > 1) & (F.col("least") == F.col("shorter"))).select(*group, "blocks")
    return rows.join(sizes, group) \
        .withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select(*group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "word", "n", "own")


def _neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best, best_n`` per word and part of the vocabulary in which
    it has near words."""
    def run(table: pa.Table) -> pa.Table:
        shorter, first_half, low, high = (table[c][0].as_py() for c in ("shorter", "first_half", "low", "high"))
        text = table["word"].to_pylist()
        letters = np.array([w.encode("latin-1") for w in text], f"S{shorter + 1}")
        counts, own = table["n"].to_numpy(), table["own"].to_numpy()
        parts = []
        for asked, indexed in {(low, high), (high, low)}:
            members, queries = np.flatnonzero(own == indexed), np.flatnonzero(own == asked)
            if len(members) and len(queries):
                number, best, found = near_words(letters[members], counts[members], letters[queries], shorter, first_half)
                parts.append((queries[found], number[found], members[best[found]]))
        rows, number, best = (np.concatenate(c) for c in zip(*parts)) if parts else np.zeros((3, 0), np.int64)
        return pa.table({"word": pa.array([text[i] for i in rows], pa.string()), "n_near": pa.array(number),
                         "best": pa.array([text[i] for i in best], pa.string()), "best_n": pa.array(counts[best])})

    return _dealt(words).groupBy("shorter", "first_half", "page", "low", "high") \
                        .applyInArrow(run, "word string, n_near long, best string, best_n long")


def spelling_variants(words: DataFrame) -> DataFrame:
    """One row per row of ``words`` (``word, n``; distinct words of Latin-1
    letters): ``word, form, root, n, n_near, form_n``.

    Two words are near if they differ by exactly one inserted, deleted or
    replaced letter; ``n_near`` counts them.  A word's ``form`` is its commonest
    near word (ties: the first in code-point order) if that is at least twice as
    common, else NULL.  ``root`` is where forms lead in the end, the word itself
    if it has none.  Intermediate tables are written to the shared folder.
    """
    spark = words.sparkSession
    folder = session.run_folder(spark, "spelling-variants")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = written(words.select("word", "n"), "words")
    near = _neighbours(words).groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("best_n")).alias("order"), F.col("best").alias("word"))).alias("best"))
    common = -F.col("best.order") >= 2 * F.col("n")
    forms = written(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.order")).alias("form_n")), "forms")

    # Every round doubles the steps behind a root.  Counts double with each
    # step, so chains are short.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for number in range(64):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = written(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{number}")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
