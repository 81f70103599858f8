"""WARC archives: writing pages as records, and reading damaged archives.

Every record is a gzip member of its own.  The reader checks each member and
record; where a check fails, it searches for the next valid member or version
line, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import utf8

_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_END = b"\r\n\r\n"
#: A gzip member without content.  It stands between records as the text
#: writer's line separator and leaves the file a valid gzip file.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_CHUNK = 1 << 16


# Writing ---------------------------------------------------------------------

def _sha1(raw: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(raw).digest()).decode()


def record_id(key: int | None) -> str:
    """The identifier of a page's record."""
    return f"<urn:page:{'' if key is None else key}>"


def make_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """One gzip member with a response, or with a revisit of the record of page
    ``refers_to``, which keeps the payload's length and digest but not its bytes."""
    revisit = refers_to is not None
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if revisit else http + payload
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(key),
               "WARC-Date": date, "WARC-Payload-Digest": _sha1(payload),
               "WARC-Block-Digest": _sha1(block), "Content-Type": "application/http; msgtype=response"}
    if url:
        headers["WARC-Target-URI"] = re.sub(r"\s+", "%20", url)
    if revisit:
        headers["WARC-Refers-To"] = record_id(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + _END, 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html", least: int = 1000,
                   records_per_file: int = 4096) -> None:
    """Write one record per row of ``pages`` to archives in the new ``folder``.

    Of equal payloads of at least ``least`` bytes, the one with the largest id
    becomes a response and the others revisit it.  Missing payloads are empty.
    Only payloads that repeat meet by digest; the list of them is written first
    and joined, by broadcast where Spark finds it small.
    """
    raw = pages.select(F.col(id_col).alias("key"), F.col(url_col).cast("string").alias("url"),
                       utf8(html_col).alias("payload"))
    digest = F.when(F.length("payload") >= least, F.sha2("payload", 256))
    repeated = f"{folder.rstrip('/')}-repeated-{uuid.uuid4().hex[:8]}"
    raw.select("key", digest.alias("digest")).where("digest IS NOT NULL").groupBy("digest") \
       .agg(F.max("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1") \
       .select("digest", "first").write.parquet(repeated)
    joined = raw.withColumn("digest", digest) \
                .join(pages.sparkSession.read.parquet(repeated), "digest", "left") \
                .select("key", "url", "payload",
                        F.when(~F.col("first").eqNullSafe(F.col("key")), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [make_record(*(c.as_py() for c in row), date) for row in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])

    joined.mapInArrow(run, "value binary").select(F.col("value").cast("string")) \
          .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")) \
          .option("maxRecordsPerFile", records_per_file).text(folder)


# Reading ---------------------------------------------------------------------

def _inflate(data: memoryview, start: int) -> tuple[bytes, int | None]:
    """Content and end of the gzip member at ``start``.

    The end is None if the member is cut off, or its checksum, length or format is
    wrong; the content is then all that comes out before that.  After an error, the
    last bytes are read again in ever smaller pieces to get as near to it as possible.
    """
    stream, parts, position, step = zlib.decompressobj(31), [], start, _CHUNK
    while not stream.eof:
        if position >= len(data) or not step:
            return b"".join(parts), None
        before = stream.copy() if position > start else None
        try:
            parts.append(stream.decompress(data[position:position + step]))
            position += step
        except zlib.error:
            stream, step = before or zlib.decompressobj(31), step // 16
    return b"".join(parts), min(position, len(data)) - len(stream.unused_data)


def _parse(data: bytes, start: int, doubtful: bool) -> tuple[dict, int] | None:
    """The record at ``start`` and its end, or None if it is incomplete or its
    block does not match its digest.  Records in ``doubtful`` data need a digest."""
    if not _VERSION.match(data, start):
        return None
    head_end = data.find(_END, start)
    if head_end < 0:
        return None
    headers = {}
    for line in data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    block_start = head_end + len(_END)
    end = block_start + int(length)
    block = data[block_start:end]
    if data[end:end + 4] != _END or headers.get("warc-block-digest", "" if doubtful else _sha1(block)) != _sha1(block):
        return None
    return {"headers": headers, "block": block}, end + 4


def salvage(data: bytes, doubtful: bool = False) -> Iterator[tuple[int, int, dict | None]]:
    """``start, end, record`` of everything in an archive, compressed or plain;
    the record is None for a gap.

    Offsets of records inside a gzip member are those of the member.  A damaged
    member is a gap, and its complete records that match their digest are returned
    besides.  ``doubtful`` data comes from such a member.
    """
    view, position, gap = memoryview(data), 0, None
    candidate = re.compile(re.escape(_MEMBER) + rb"|" + _VERSION.pattern)
    while position < len(data):
        found: list[tuple[int, int, dict | None]] = []
        content, end = b"", None
        if data[position:position + 3] == _MEMBER:
            content, end = _inflate(view, position)
            if end is not None:
                # Plain records within; their own gaps count for the whole member.
                found = [(position, end, record) for _, _, record in salvage(content, doubtful)]
        else:
            record = _parse(data, position, doubtful)
            if record:
                end = record[1]
                found = [(position, end, record[0])]
        if end is None:
            gap = position if gap is None else gap
            following = candidate.search(data, position + 1)
            end = following.start() if following else len(data)
            yield from ((position, end, record) for _, _, record in salvage(content, True) if record)
            position = end
            continue
        if gap is not None:
            yield gap, position, None
            gap = None
        yield from found
        position = end
    if gap is not None:
        yield gap, len(data), None


def _described(path: str, start: int, end: int, record: dict | None) -> dict:
    row = {"path": path, "start": start, "end": end, "record_type": None if record else "gap"}
    if record:
        headers, block = record["headers"], record["block"]
        kind = headers.get("warc-type")
        http, _, payload = block.partition(_END) if "application/http" in headers.get("content-type", "") \
            else (b"", b"", block)
        length = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if kind == "revisit":
            stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
            length = int(stated[1]) if stated else None
            try:
                digest = base64.b32decode(headers.get("warc-payload-digest", "")[5:]).hex() or None
            except ValueError:
                digest = None
            payload = None
        row |= {"record_type": kind, "record_id": headers.get("warc-record-id"),
                "url": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
                "payload_bytes": length, "payload_digest": digest, "payload": payload}
    return row


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """One row per record and per gap of all archives in ``folder``: ``path,
    start, end, record_type, record_id, url, refers_to, payload_bytes,
    payload_digest`` and, on request, ``payload``.

    A gap has the type ``gap`` and only a path and offsets: these rows are the
    quarantine log.  Length and digest (SHA-1, hexadecimal) of a revisit are
    those stated for the full payload.  A task holds one archive at a time.
    """
    fields = [("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
              ("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string()),
              ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    schema = pa.schema(fields + [("payload", pa.binary())] * payloads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows = (_described(path.as_py(), *item) for item in salvage(content.as_py()))
                while part := [row for row in islice(rows, 1000)]:
                    yield pa.RecordBatch.from_pylist(part, schema=schema)

    names = {"int64": "long", "string": "string", "binary": "binary"}
    return spark.read.format("binaryFile").load(folder).select("path", "content") \
                .mapInArrow(run, ", ".join(f"`{f.name}` {names[str(f.type)]}" for f in schema))


def page_key(column: str) -> F.Column:
    """The page id in a record identifier written by :func:`write_archives`."""
    return F.nullif(F.regexp_extract(column, "^<urn:page:(-?[0-9]*)>$", 1), F.lit("")).cast("long")
