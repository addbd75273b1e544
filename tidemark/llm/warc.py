"""Web archives (WARC 1.1): writing pages, and reading them back.

Long records are written in segments, and page bodies in the chunked transfer
coding, as crawlers store them. Reading gathers the segments of a record by
the id of the first one, orders them by number, checks the total length, and
decodes the body. A page whose body equals an earlier one (smallest key) is
stored as a revisit without a body.

Archives are gzip files written and read by Spark, in any file system it
knows. A file is read by one task as a stream, so only one record at a time is
in memory. The record's opening line may also occur inside a body: lengths
decide where a record ends.

Null bodies are written as empty ones. Keys may repeat or be null; null keys
count as the largest. A record with missing segments or a wrong length has
``complete`` false. An empty table gives archives without records.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import keep, read
from tidemark.sources.sink import new_output_path

OPENING = b"WARC/1.1\r\n"
BETWEEN = "\r\n\r\n"
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

RECORD = ("record_id string, record_type string, uri string, digest string, refers_to string, origin string, "
          "segment int, total_length bigint, body binary")


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for i in range(0, len(body), size) if (c := body[i : i + size])]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(framed: bytes) -> bytes | None:
    """The body inside chunked framing; None if the framing is broken."""
    parts, at = [], 0
    while (end := framed.find(b"\r\n", at)) >= 0:
        digits = framed[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]+", digits):
            return None
        size = int(digits, 16)
        if size == 0:
            return b"".join(parts)
        chunk = framed[end + 2 : end + 2 + size]
        if len(chunk) < size:
            return None
        parts.append(chunk)
        at = end + 2 + size + 2
    return None


def base32_sha1(body: bytes) -> str:
    return base64.b32encode(hashlib.sha1(body).digest()).decode()


def header(fields: list[tuple[str, object]]) -> bytes:
    """A record's head; fields without a value are left out, line ends in values are escaped."""
    lines = [f"{k}: {re.sub(r'[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', str(v))}" for k, v in fields if v is not None]
    return OPENING + "\r\n".join(lines).encode() + b"\r\n\r\n"


def page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end each."""
    body = page["body"] or b""
    common = [("WARC-Date", "2026-01-01T00:00:00Z"), ("WARC-Target-URI", page["uri"]), ("WARC-Payload-Digest", f"sha1:{base32_sha1(body)}")]
    if page["record_id"] != page["response_id"]:
        block = HTTP_HEAD
        yield header([("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{page['record_id']}>"), *common,
                      ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                      ("WARC-Refers-To", f"<{page['response_id']}>"), ("Content-Length", len(block))]) + block
        return
    block = HTTP_HEAD + chunked(body)
    pieces = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for n, piece in enumerate(pieces, 1):
        origin = f"<{page['record_id']}>"
        yield header([("WARC-Type", "response" if n == 1 else "continuation"),
                      ("WARC-Record-ID", origin if n == 1 else f"<{page['record_id']}:{n}>"), *common,
                      ("WARC-Segment-Number", n if len(pieces) > 1 else None),
                      ("WARC-Segment-Origin-ID", origin if n > 1 else None),
                      ("WARC-Segment-Total-Length", len(block) if n == len(pieces) > 1 else None),
                      ("Content-Length", len(piece))]) + piece


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, least_revisit: int = 0) -> None:
    """Write rows of (key, uri, body) to ``path``.

    Rows are told apart by their place in ``pages``, so it must give the same
    rows in the same order when read again, as a stored table does. Bodies
    under ``least_revisit`` bytes are always written out.
    """
    c = F.col
    rows = pages.select("key", "uri", F.coalesce(c("body").cast("binary"), F.lit(b"")).alias("body")).withColumn(
        "place", F.monotonically_increasing_id()).withColumn("digest", F.sha1("body"))
    firsts = rows.where(F.length("body") >= least_revisit).groupBy("digest").agg(
        F.min(F.struct(c("key").isNull(), c("key"), c("place"))).alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = firsts.where("copies > 1").select("digest", c("first.key").alias("first_key"), c("first.place").alias("first_place"))
    name = lambda key, place: F.concat_ws(":", F.lit("urn:page"), F.coalesce(key.cast("string"), F.lit("-")), place.cast("string"))
    own = name(c("key"), c("place"))
    copied = c("first_place").isNotNull() & (F.length("body") >= least_revisit)
    rows = rows.join(firsts, "digest", "left").select(
        "uri", "body", own.alias("record_id"), F.when(copied, name(c("first_key"), c("first_place"))).otherwise(own).alias("response_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                records = list(page_records(b.slice(i, 1).to_pylist()[0], segment_bytes))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = rows.mapInArrow(run, "record binary").select(c("record").cast("string"))
    records.write.option("lineSep", BETWEEN).option("compression", "gzip").text(path)


def parse_record(record: bytes, head_end: int, length: int) -> dict:
    fields = {k.strip().lower(): v.strip() for line in record[:head_end].decode("utf-8", "replace").split("\r\n") for k, _, v in [line.partition(":")]}
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    number = lambda name: int(fields[name]) if fields.get(name, "").isdigit() else None
    digest = fields.get("warc-payload-digest")
    return {"record_id": bare("warc-record-id"), "record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
            "digest": digest and digest.rpartition(":")[2], "refers_to": bare("warc-refers-to"), "origin": bare("warc-segment-origin-id"),
            "segment": number("warc-segment-number") or 0, "total_length": number("warc-segment-total-length"),
            "body": record[head_end + 4 : head_end + 4 + length]}


def split_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[dict]:
    """Records from the (file, text between opening lines) pieces of whole files."""
    file, held = None, b""
    for name, piece in pieces:
        held = held + OPENING + piece if held and name == file else piece
        file = name
        end = held.find(b"\r\n\r\n")
        size = re.search(rb"(?im)^content-length:[ \t]*(\d+)", held[:end]) if end >= 0 else None
        if not size:
            held = b""  # what stands before a file's first record
        elif len(held) >= end + 4 + int(size[1]):
            yield parse_record(held, end, int(size[1]))
            held = b""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip archives under ``path``, one row for each segment (0 for a record in one piece)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((f, v) for b in batches for f, v in zip(b.column("file").to_pylist(), b.column("value").to_pylist(), strict=True))
        held, size = [], 0
        for r in split_records(pieces):
            held.append(r)
            size += len(r["body"])
            if size > 1 << 24 or len(held) >= 5000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema([("record_id", text), ("record_type", text), ("uri", text), ("digest", text), ("refers_to", text),
                        ("origin", text), ("segment", pa.int32()), ("total_length", number), ("body", pa.binary())])
    lines = spark.read.option("lineSep", OPENING.decode()).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary")).mapInArrow(run, RECORD)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page: its record, and the size and digest of its whole body.

    ``digest`` is computed from the body, for revisits from the body of the
    page they refer to; ``complete`` tells whether the body is there in full.
    """
    c = F.col
    whole = read_records(spark, path).groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *(F.max(F.when(c("segment") <= 1, c(k))).alias(k) for k in ("record_type", "uri", "refers_to")),
        F.max("total_length").alias("total_length"), F.collect_list(F.struct("segment", "body")).alias("segments"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                parts = sorted(row.pop("segments"), key=lambda s: s["segment"])
                block, total = b"".join(s["body"] for s in parts), row.pop("total_length")
                head, _, body = block.partition(b"\r\n\r\n")
                if row["record_type"] != "revisit" and b"transfer-encoding: chunked" in head.lower():
                    body = unchunked(body)
                numbers = [s["segment"] for s in parts]
                fits = numbers == [0] or (numbers == list(range(1, len(parts) + 1)) and total == len(block))
                out.append(row | {"payload_bytes": len(body or b""), "digest": base32_sha1(body or b""), "complete": fits and body is not None})
            yield pa.RecordBatch.from_pylist(out, schema)

    text = pa.string()
    schema = pa.schema([("record_id", text), ("record_type", text), ("uri", text), ("refers_to", text),
                        ("payload_bytes", pa.int64()), ("digest", text), ("complete", pa.bool_())])
    found = keep(whole.mapInArrow(run, "record_id string, record_type string, uri string, refers_to string, "
                                       "payload_bytes bigint, digest string, complete boolean"), "archive-records")
    revisits, others = found.where("record_type = 'revisit'"), found.where("record_type IS DISTINCT FROM 'revisit'")
    bodies = others.select(c("record_id").alias("refers_to"), "payload_bytes", "digest", "complete")
    visited = revisits.drop("payload_bytes", "digest", "complete").join(bodies, "refers_to", "left")
    return others.unionByName(visited.withColumn("complete", F.coalesce("complete", F.lit(False))))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives and report what they hold."""
    path = new_output_path(spark, "archives")
    write_archives(read(spark, folder, "pages").select(F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").alias("body")), path)
    key = lambda c: F.try_element_at(F.split(c, ":"), F.lit(3)).try_cast("bigint")
    return read_pages(spark, path).select(key(F.col("record_id")).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                                          "record_type", key(F.col("refers_to")).alias("refers_to"), "uri", "complete")
