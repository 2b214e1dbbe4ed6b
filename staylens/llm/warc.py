"""WARC archives: writing captures, reading them back, reassembling segmented records.

Captures are HTTP responses with chunked transfer framing.  A long one is cut
into segments: a ``response`` record and ``continuation`` records that name it
as their origin, spread over any files of the archive.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.work import column, written

#: Bytes of content in a record, in a transfer chunk, and records in a file.
SEGMENT_BYTES, CHUNK_BYTES, FILE_RECORDS = 4096, 2048, 2000
#: Shorter payloads are always stored; only longer ones refer to an equal one.
LEAST_REVISIT_BYTES = 1000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_ID = "urn:page:"
_RECORD = "kind string, record_id string, origin string, segment int, total long, refers_to string, digest string, block binary"
_PAYLOAD = "record_id string, payload binary, whole boolean"


def _cuts(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of at most ``size`` bytes that end between UTF-8 characters."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and end > start + 1 and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[start:end]
        start = end


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in _cuts(payload, CHUNK_BYTES)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None where the framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end > 0 else -1
        except ValueError:
            return None
        if size <= 0:
            return b"".join(out) if size == 0 else None
        piece = body[end + 2 : end + 2 + size]
        at = end + 4 + size
        if len(piece) < size or body[at - 2 : at] != b"\r\n":
            return None
        out.append(piece)


def payload_of(block: bytes) -> bytes | None:
    """The decoded payload of an HTTP response; None where it is broken."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(kind: str, length: int, **fields: object) -> str:
    named = "".join(f"WARC-{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\n{named}Content-Length: {length}\r\n\r\n"


def capture(name: str, url: str | None, payload: bytes, refers_to: str | None) -> Iterator[str]:
    """The records of one capture: a revisit, or a response and its continuations."""
    common = {
        "Target_URI": " ".join((url or "").split()) or None, "Date": "1970-01-01T00:00:00Z",
        "Payload_Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
    }
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", 0, Record_ID=f"<{name}>", Refers_To=f"<{refers_to}>", Profile=profile, **common)
        return
    block = _HTTP + chunked(payload)
    pieces = list(_cuts(block, SEGMENT_BYTES))
    for i, piece in enumerate(pieces, 1):
        last = len(block) if 1 < i == len(pieces) else None
        own = {"Record_ID": f"<{name}>", **common} if i == 1 else {
            "Record_ID": f"<{name}#{i}>", "Segment_Origin_ID": f"<{name}>", "Segment_Total_Length": last,
        }
        number = i if len(pieces) > 1 else None
        yield _record("response" if i == 1 else "continuation", len(piece), Segment_Number=number, **own) + piece.decode()


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [
            record
            for row in batch.to_pylist()
            for record in capture(row["name"], row["url"], (row["payload"] or "").encode(), row["refers_to"])
        ]
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["value"])


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> None:
    """Write a capture of every page as gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` the one with
    the largest id is stored in full and the others refer to it.  A null payload
    is empty.  A record's name holds its payload's digest, so that rows that
    repeat an id with other payloads stay apart.  A page of any length is cut into
    segments of ``SEGMENT_BYTES``; an empty table gives an archive without records.
    """
    rows = pages.select(
        column(pages, id_col).cast("long").alias("id"),
        column(pages, url_col).cast("string").alias("url"),
        F.coalesce(column(pages, payload_col).cast("string"), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    )
    name = lambda c: F.concat(F.lit(_ID), "digest", F.lit(":"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    other = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    records = (
        rows.join(shared, "digest", "left")
        .select(name("id").alias("name"), "url", "payload", F.when(other, name("first")).alias("refers_to"))
        .mapInArrow(_captures, "value string")
    )
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip")


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of an archive file, plain or gzipped in one or more members."""
    if data[:2] == b"\x1f\x8b":
        parts = []
        while data:
            member = zlib.decompressobj(31)
            parts.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(parts)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(head["content-length"])
        total = head.get("warc-segment-total-length")
        yield {
            "kind": head["warc-type"],
            "record_id": head.get("warc-record-id", "").strip("<>"),
            "origin": head.get("warc-segment-origin-id", "").strip("<>") or None,
            "segment": int(head.get("warc-segment-number", 0)),
            "total": int(total) if total else None,
            "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
            "digest": head.get("warc-payload-digest", "").partition(":")[2] or None,
            "block": data[end + 4 : at],
        }


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string()] * 3 + [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    names = [f.split()[0] for f in _RECORD.split(", ")]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    for batch in batches:
        for content in batch.column("content"):
            yield pa.RecordBatch.from_pylist(list(parse_records(content.as_py())), schema=schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(_parse, _RECORD)


def join_segments(parts: list[dict]) -> bytes | None:
    """A record's content from its segments; None where one is missing or the total length is off."""
    by_number = {part["segment"]: part for part in parts}
    numbers = sorted(by_number)
    block = b"".join(by_number[n]["block"] for n in numbers)
    totals = [by_number[n]["total"] for n in numbers if by_number[n]["total"] is not None]
    return block if numbers == list(range(1, len(numbers) + 1)) and totals == [len(block)] else None


def _decoded(names: list[str], blocks: list[bytes | None]) -> pa.RecordBatch:
    payloads = [None if b is None else payload_of(b) for b in blocks]
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array(payloads, pa.binary()), pa.array([p is not None for p in payloads], pa.bool_())],
        names=["record_id", "payload", "whole"],
    )


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _decoded(batch.column("record_id").to_pylist(), batch.column("block").to_pylist())


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, blocks = [], []
        for name, parts in zip(batch.column("name").to_pylist(), batch.column("parts").to_pylist(), strict=True):
            copies = max(1, sum(part["segment"] == 1 for part in parts))
            names += [name] * copies
            blocks += [join_segments(parts)] * copies
        yield _decoded(names, blocks)


def payloads(records: DataFrame) -> DataFrame:
    """``record_id``, decoded ``payload`` and ``whole`` of every response in ``records``.

    Only segments are shuffled, to their origin; a record in one piece is
    decoded where it is.  ``whole`` is false, and the payload null, where a
    segment is missing, the length is off or the framing is broken.  A record
    that the archive holds several times comes back as often.
    """
    single = records.where("kind = 'response' and segment = 0").select("record_id", "block")
    parts = records.where("segment > 0").select(
        F.coalesce("origin", "record_id").alias("name"), F.struct("segment", "total", "block").alias("part")
    )
    joined = parts.groupBy("name").agg(F.collect_list("part").alias("parts")).mapInArrow(_join, _PAYLOAD)
    return single.mapInArrow(_decode, _PAYLOAD).unionAll(joined)


def captured_pages(records: DataFrame) -> DataFrame:
    """Each capture's page_id, payload size and SHA-1, record_type and the page it refers to."""
    page = lambda c: F.nullif(F.substring_index(F.col(c), ":", -1), F.lit("")).cast("long")
    records = written(records, "records")
    stored = written(payloads(records).select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    ), "payloads")
    revisits = records.where("kind = 'revisit'").select(F.col("record_id").alias("own"), F.col("refers_to").alias("record_id"))
    resolved = revisits.join(stored.dropDuplicates(["record_id"]), "record_id", "left")
    columns = ["payload_bytes", "payload_digest"]
    return stored.select(
        page("record_id").alias("page_id"), *columns, F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")
    ).unionAll(resolved.select(page("own"), *columns, F.lit("revisit"), page("record_id")))
