"""Turning texts into fill-in-the-middle training examples.

A text is cut at two units into prefix, middle and suffix, which are written
in another order between markers, so that a model learns to fill a gap from
both sides.  A unit is a word with the white space before it, or white space at
the end of the text.  One full match of repeated units keeps the end of every
repetition; their number and both cuts are read from that list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import utf8

#: Possessive repeats: a text of any length is matched without backtracking.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class Settings:
    """Percentage of texts to cut, and of these the percentage that start with
    the suffix.  The same seed gives the same examples."""

    cut: int = 50
    suffix_first: int = 80
    seed: int = 42


@dataclass(frozen=True)
class Example:
    units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def example(key: str, text: str, settings: Settings = Settings()) -> Example:
    """The training example of one text, whose ``key`` draws cuts and form.

    Forms: ``plain`` (the text itself), ``psm`` (prefix, suffix, middle) and
    ``spm`` (suffix, prefix, middle).  Empty texts and those that hold a marker
    stay plain.
    """
    ends = UNITS.fullmatch(text).ends(1)
    digest = sha256(f"{settings.seed}:{key}".encode()).hexdigest()
    first, second, cut, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(ends)
    if not text or cut % 100 >= settings.cut or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return Example(n, "plain", None, None, text)
    start, stop = (ends[units - 1] if units else 0 for units in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:stop], SUFFIX + text[stop:]
    if order % 100 < settings.suffix_first:
        return Example(n, "spm", start, stop - start, suffix + prefix + middle)
    return Example(n, "psm", start, stop - start, prefix + suffix + middle)


def examples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             settings: Settings = Settings()) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, n, form, prefix_chars,
    middle_chars, output``.

    ``n`` counts units, ``*_chars`` count code points and are NULL in plain
    examples.  Missing texts count as empty.  The id alone draws the cuts, so
    repeated rows give equal examples; rows without an id draw as the empty
    key.  Bytes that are not valid UTF-8 are kept, each as one code point.
    Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                made = [example(key.as_py(), raw.as_py().decode("utf-8", "surrogateescape"), settings)
                        for key, raw in zip(part["key"], part["raw"])]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([e.units for e in made], pa.int64()), pa.array([e.form for e in made]),
                     pa.array([e.prefix_chars for e in made], pa.int64()),
                     pa.array([e.middle_chars for e in made], pa.int64()),
                     pa.array([e.output.encode("utf-8", "surrogateescape") for e in made], pa.binary())],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
                       utf8(text_col).alias("raw"))
    return rows.mapInArrow(run, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, "
                                "output binary") \
               .withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_col)


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text of an example, from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(first: str, second: str) -> tuple[Column, Column]:
        return F.substring_index(F.substring_index(head, second, 1), first, -1), F.substring_index(head, second, -1)

    prefix, suffix = parts(PREFIX, SUFFIX)
    late_suffix, late_prefix = parts(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)) \
            .when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output)
