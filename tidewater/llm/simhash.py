"""Near copies by SimHash fingerprints, found with Golay-code keys.

A text's fingerprint has 64 bits; similar texts differ in few of them.  It is
cut into three segments, and each segment gets the numbers of the Golay code
words near it.  Of three or fewer differing bits, at least two segments hold at
most one each.  So two linked fingerprints always share a key made of a code
word for each of two segments, of which one side only needs its nearest words.

Fingerprints with a common key meet in one task, which verifies their distance
and returns one row per linked fingerprint, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import session
from tidewater.llm.components import connected_components, merge_links
from tidewater.llm.golay import word_numbers
from tidewater.llm.text import segments, utf8

WORDS_PER_SHINGLE = 3
MOST_BITS = 3
#: First bit and length of each segment of the fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints that others are compared with in one task, per key.
BLOCK = 4096

_SPACES = b" \t\n\x0b\x0c\r"
_FOLD = bytes(0x20 if c in _SPACES else c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_PAIRS = 1 << 21


def fingerprint(raw: bytes) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the
    hashes of its three-word sequences, repeats included.

    Words are separated by ASCII white space; A-Z count as a-z.  A text with
    fewer words is one sequence; one without words has fingerprint 0.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []

    def add(shingles: list[bytes]) -> int:
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        ones[:] += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        return len(shingles)

    for piece in segments(raw.translate(_FOLD)):
        words = words[1 - WORDS_PER_SHINGLE:] + piece.split()
        shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(WORDS_PER_SHINGLE)))]
        total += add(shingles) if shingles else 0
    if words and not total:
        total = add([b" ".join(words)])
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > total))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, print``: the fingerprint of every row as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(raw.as_py()) for raw in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "print"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("raw")) \
               .mapInArrow(run, f"id {id_type}, print long").withColumnRenamed("id", id_col)


def segment_keys(prints: np.ndarray, nearest: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints as (position of the fingerprint, key, whether the
    key is made of the nearest code words); only such keys if ``nearest``."""
    numbers, used = [], []
    for start, bits in SEGMENTS:
        found, count = word_numbers(prints >> np.uint64(start) & np.uint64((1 << bits) - 1))
        numbers.append(found[:, :1] if nearest else found)
        used.append(np.arange(numbers[-1].shape[1]) < count[:, None])
    owners, keys, firsts = [], [], []
    for which, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        key = which << 24 | numbers[i].astype(np.int64)[:, :, None] << 12 | numbers[j].astype(np.int64)[:, None, :]
        owner, a, b = np.nonzero(used[i][:, :, None] & used[j][:, None, :])
        owners.append(owner)
        keys.append(key[owner, a, b])
        firsts.append(a + b == 0)
    return np.concatenate(owners), np.concatenate(keys), np.concatenate(firsts)


def _keyed(prints: DataFrame, nearest: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                values = part["print"].to_numpy(zero_copy_only=False)
                owner, key, first = segment_keys(values.view(np.uint64), nearest)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[owner]), pa.array(first)],
                                                 names=["key", "print", "member"])

    return prints.select("print").mapInArrow(run, "key long, print long, member boolean")


def linked_rows(bucket: np.ndarray, prints: np.ndarray, member: np.ndarray) -> np.ndarray:
    """For each row the smallest position connected with it by links between a
    member and another row of its bucket.  Rows are sorted by bucket, members
    first."""
    roots = np.arange(len(bucket))
    ends = np.searchsorted(bucket, bucket, "right")
    first = np.flatnonzero(member & (ends > roots + 1))
    spans = ends[first] - first - 1
    start, reach = 0, np.cumsum(spans)
    while start < len(first):
        done = reach[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(reach, done + _PAIRS, "right")))
        size = spans[start:stop]
        left = np.repeat(first[start:stop], size)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(size) - size, size)
        near = np.bitwise_count(prints[left] ^ prints[right]) <= MOST_BITS
        roots = merge_links(roots, left[near], right[near])
        start = stop
    return roots


def _links(prints: DataFrame) -> DataFrame:
    """``a, b``: links that connect the distinct ``prints`` as all pairs within
    three bits would, at most one per fingerprint and key."""
    blocks = _keyed(prints, nearest=True).groupBy("key").count().where(F.col("count") > BLOCK) \
        .select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    # Every row meets every block of its key's members; few keys have more than one.
    rows = _keyed(prints, nearest=False).join(blocks, "key", "left") \
        .withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")) == F.col("block")
    dealt = rows.select((F.shiftleft("block", 26) + F.col("key")).alias("bucket"), "print",
                        (F.col("member") & own).alias("member")) \
                .repartition("bucket").sortWithinPartitions("bucket", F.desc("member"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, values, member = (np.concatenate([before, column.to_numpy(zero_copy_only=False)])
                                      for before, column in zip(held, batch.columns))
            roots = linked_rows(bucket, values.view(np.uint64), member)
            linked = roots != np.arange(len(roots))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[roots[linked]])],
                                             names=["a", "b"])
            # A bucket may go on in the next batch, whose rows need its members.
            last = member & (bucket == bucket[-1])
            held = bucket[last], values[last], member[last]

    return dealt.mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, fingerprint, component_id``.

    Texts are linked if their fingerprints differ in at most three bits.
    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is the
    smallest id that links connect with the row, itself included.

    Missing texts, empty ones and those without words have fingerprint 0 and are
    linked like any other.  Rows without an id take part; the component is NULL
    where no row has an id.  Other columns are not read.  Intermediate tables
    are written to the shared folder, so a lost executor costs one stage.
    """
    spark = docs.sparkSession
    folder = session.run_folder(spark, "near-copies")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = written(fingerprints(docs, id_col, text_col).withColumnRenamed(id_col, "_id"), "rows")
    distinct = written(rows.groupBy("print").agg(F.min("_id").alias("least")), "distinct")
    roots = connected_components(_links(distinct), f"{folder}/components")
    members = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left") \
                      .withColumn("root", F.coalesce("root", "print"))
    smallest = members.groupBy("root").agg(F.min("least").alias("component_id"))
    found = written(members.join(smallest, "root").select("print", "component_id"), "found")
    return rows.join(found, "print").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
