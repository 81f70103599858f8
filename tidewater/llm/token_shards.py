"""Training-order materialisation: documents as token ids in fixed-stride shards.

A keyed Feistel permutation with cycle-walking gives every document a global
slot, so the order is random but needs no sort of random numbers and can be
computed for any single document.  Each task takes one range of slots,
tokenises its documents in order and writes them as one shard.

A shard is a sequence of records of ``length`` little-endian 16-bit token ids
and a closing :data:`MARK`.  Documents follow each other without gaps, each
ended by the end-of-text id; the last record is filled up with marks.  Record n
starts at byte 2 n (length + 1), so a reader can resume anywhere.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import mix

#: Closes every record and fills the last one; no token has this id.
MARK = 0xFFFF

#: How byte-level vocabularies of this kind cut a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@dataclass(frozen=True)
class Settings:
    """``documents`` is the number of documents per shard, ``key`` the order's key."""

    length: int = 2048
    documents: int = 8192
    key: int = 20_240_301
    rounds: int = 6


def slots(index: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """The places of 0 <= ``index`` < ``count`` in the order of ``key``.

    The permutation works on the smallest even number of bits that holds
    ``count``; a value that lands beyond ``count`` is permuted again until it
    does not, which keeps the map one to one.
    """
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               + np.uint64(key))
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def with_slots(docs: DataFrame, settings: Settings = Settings()) -> tuple[DataFrame, int]:
    """``docs`` with the column ``_slot``, and the number of rows.

    A row's index is its place in its file plus the rows of the files before.
    It does not depend on how a scan cuts the files into tasks, which changes
    when executors come or go.  ``docs`` must be Parquet files as read, without
    filters or shuffles.  Only one count per file reaches the driver.
    """
    file, row = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    files = sorted(docs.select(file.alias("file"), row.alias("row")).groupBy("file")
                       .agg(F.count(F.lit(1)).alias("n"), F.max("row").alias("last")).collect())
    if any(f["last"] + 1 != f["n"] for f in files):
        raise ValueError("documents must be whole Parquet files")
    names = np.array([f["file"] for f in files], np.int64)
    ends = np.cumsum([f["n"] for f in files], dtype=np.int64)
    before = np.concatenate([np.zeros(1, np.int64), ends])
    total, key, rounds = int(before[-1]), settings.key, settings.rounds

    def place(file: pa.Array, row: pa.Array) -> pa.Array:
        index = before[np.searchsorted(names, file.to_numpy())] + row.to_numpy()
        return pa.array(slots(index, total, key, rounds))

    return docs.withColumn("_slot", F.arrow_udf(place, "long")(file, row)), total


def load_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack(documents: Iterator[np.ndarray], length: int, end: int) -> Iterator[np.ndarray]:
    """Records of ``length`` ids from documents that follow each other, each
    closed by ``end``; the last record is filled with marks."""
    held, size = [], 0
    for ids in documents:
        held += [ids, np.array([end], np.uint16)]
        size += len(ids) + 1
        if size >= length:
            joined = np.concatenate(held)
            whole = size // length * length
            yield from joined[:whole].reshape(-1, length)
            held, size = [joined[whole:]], size - whole
    if size:
        yield np.concatenate([*held, np.full(length - size, MARK, np.uint16)])


def write_shards(docs: DataFrame, count: int, folder: str, vocabulary: str, text_col: str = "text",
                 settings: Settings = Settings()) -> int:
    """Write ``docs`` (its rows and their ``count`` as :func:`with_slots` returns them)
    as shards to the new ``folder``; shard n holds the slots from n times ``documents`` on and is the
    file whose name starts with ``part-n``.  Returns the end-of-text id.

    The vocabulary is read once and sent to the tasks.  Spark's text writer puts
    the files in place, on any file system and safely under retries: a record is
    a line, and the closing mark is the line separator.
    """
    ranks = load_ranks(vocabulary)
    end = len(ranks)
    if end >= MARK:
        raise ValueError("token ids must fit in 16 bits")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    length = settings.length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value,
                                     special_tokens={})
        texts = (np.array(encoding.encode_ordinary(text.as_py()), np.uint16)
                 for batch in batches for text in batch.column(0))
        records = pack(texts, length, end)
        while rows := [r.astype("<u2").tobytes() for r in islice(records, 256)]:
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["value"])

    shards = max(1, -(-count // settings.documents))
    (docs.select((F.col("_slot") / settings.documents).cast("int").alias("shard"), "_slot",
                 F.coalesce(F.col(text_col), F.lit("")).alias("text"))
         .repartitionById(shards, "shard").sortWithinPartitions("_slot").select("text")
         .mapInArrow(run, "value binary").select(F.col("value").cast("string"))
         .write.option("encoding", "ISO-8859-1")
         .option("lineSep", MARK.to_bytes(2, "little").decode("latin-1")).text(folder))
    return end


def read_records(path: str, first: int, count: int, length: int) -> np.ndarray:
    """``count`` records of a local shard file from record ``first`` on."""
    size = 2 * (length + 1)
    with open(path, "rb") as f:
        f.seek(first * size)
        raw = f.read(count * size)
    return np.frombuffer(raw, "<u2").reshape(-1, length + 1)[:, :-1]


def shard_contents(spark: SparkSession, folder: str, end: int,
                   settings: Settings = Settings()) -> DataFrame:
    """Read shards back: ``slot, shard, first_token, n_tokens`` per document."""
    length, documents = settings.length, settings.documents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                shard = int(re.match(r"part-(\d+)", os.path.basename(path.as_py()))[1])
                records = np.frombuffer(content.as_buffer(), "<u2").reshape(-1, length + 1)
                if (records[:, -1] != MARK).any():
                    raise ValueError(f"torn record in {path}")
                ends = np.flatnonzero(records[:, :-1].ravel() == end)
                starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard * documents + np.arange(len(ends))),
                     pa.array(np.full(len(ends), shard, np.int32)), pa.array(starts.astype(np.int64)),
                     pa.array((ends - starts).astype(np.int64))],
                    names=["slot", "shard", "first_token", "n_tokens"])

    return spark.read.format("binaryFile").load(folder).select("path", "content") \
                .mapInArrow(run, "slot long, shard int, first_token long, n_tokens long")


def materialised(docs: DataFrame, folder: str, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Write the shards of ``docs`` to ``folder`` and return, as read back from
    them, one row per document: ``<id_col>, slot, shard, first_token, n_tokens``.

    ``first_token`` counts from the start of the shard, marks left out.  Missing
    texts are empty documents with no tokens; a table without rows gives one
    shard without records.
    """
    placed, count = with_slots(docs.select(id_col, text_col), settings)
    end = write_shards(placed, count, folder, vocabulary, text_col, settings)
    ids = with_slots(docs.select(id_col), settings)[0].withColumnRenamed("_slot", "slot")
    return ids.join(shard_contents(docs.sparkSession, folder, end, settings), "slot") \
              .select(id_col, "slot", "shard", "first_token", "n_tokens")
