"""Web archives: pages written as WARC records, and a reader that salvages damaged files.

Each record is one gzip member. A payload that another page has as well is stored once; the other
records only refer to it. The reader checks every record. Where a check fails, it searches for the
next valid member or version line, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import utf8

#: Shorter payloads, in bytes, are stored again with each page.
LEAST_SHARED = 1_000
#: A gzip member without content. It ends, as any member of less than 16 MB does, with a zero byte.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
#: The end of headers, and a version line after other lines: no headers reach beyond one.
BLANK_LINE, NEXT_VERSION = b"\r\n\r\n", b"\n" + VERSION
SECOND_RECORD = re.compile(rb"(?is)WARC/1\.[0-9]\r\n(?:.*\n)?WARC-Type:")
STEP = 65_536
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COLUMNS = ("kind string, start long, length long, record_id string, target_uri string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``refers_to``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    block_digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    uri = re.sub(r"\s", "%20", url or "")
    headers = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
               f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
               f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{block_digest}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write a record for each page to gzip-compressed archives in the new folder ``path``.

    Of pages with equal payloads, the one with the largest ``page_id`` keeps the payload. A null
    ``html`` is an empty payload.
    """
    sized = pages.select(F.col("page_id").cast("long").alias("page_id"),
                         F.col("url").cast("string").alias("url"), utf8("html").alias("payload"))
    sized = sized.withColumn("digest", F.when(F.length("payload") >= LEAST_SHARED, F.sha1("payload")))
    digests = sized.where(F.col("digest").isNotNull()).select("page_id", "digest")
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    # Ids and digests only: payloads take part in no join on a digest that many pages may have.
    revisits = (digests.join(kept.where("n > 1"), "digest").where("page_id < refers_to")
                .select("page_id", "digest", "refers_to").dropDuplicates(["page_id", "digest"]))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, size = [], 0
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                member = gzip.compress(record(*row, date), 6, mtime=0)
                member += EMPTY_MEMBER if member[-1] else b""
                made.append(member[:-1])
                size += len(member)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["member"])
                    made, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["member"])

    # Every member ends with a zero byte, which the text writer puts back as its line separator.
    (sized.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
     .mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").text(path))


class Places:
    """Where marks come next in an archive; each is searched once, as long as the reader goes forward."""

    def __init__(self, data: bytes):
        self.data, self.known = data, {}

    def next(self, mark: bytes, at: int) -> int:
        """The first place of a mark from ``at`` on; the archive's end if there is none."""
        if self.known.get(mark, -1) < at:
            found = self.data.find(mark, at)
            self.known[mark] = len(self.data) if found < 0 else found
        return self.known[mark]


def _plain_record(data: bytes, at: int, places: Places) -> tuple[dict, int] | None:
    """The uncompressed record at a place and where it ends; None if any check fails."""
    if not data.startswith(VERSION, at):
        return None
    end = places.next(BLANK_LINE, at)
    if end == len(data) or places.next(NEXT_VERSION, at) < end:
        return None
    # A second version line tells that the rest of a cut record was lost, and another one begins. Its
    # type follows; after a URL that only ends like a version line, none does.
    if SECOND_RECORD.search(data, at + len(VERSION), end):
        return None
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,15}", length):
        return None
    start, stop = end + 4, end + 4 + int(length)
    if data[stop:stop + 4] != b"\r\n\r\n":
        return None
    block, stated = data[start:stop], headers.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != base64.b32encode(
            hashlib.sha1(block).digest()).decode():
        return None
    return _described(headers, block), stop + 4


def _described(headers: dict[str, str], block: bytes) -> dict:
    """A record's columns. The size of a revisited payload is the one its HTTP headers state."""
    kind, payload = headers.get("warc-type", ""), block
    size = None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*([0-9]{1,15})\s*$", http)
        size = int(stated[1]) if stated else None
    digest = hashlib.sha1(payload).hexdigest()
    if kind == "revisit":
        payload, known = None, headers.get("warc-payload-digest", "")
        digest = base64.b32decode(known[5:]).hex() if re.fullmatch(
            "sha1:[A-Z2-7]{32}", known) else None
    else:
        size = len(payload)
    return {"kind": kind, "record_id": headers.get("warc-record-id"), "payload_bytes": size,
            "target_uri": headers.get("warc-target-uri"), "payload_digest": digest,
            "refers_to": headers.get("warc-refers-to"), "payload": payload}


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Content of the gzip member at a place and where it ends; None if it is damaged."""
    reader, parts, fed = zlib.decompressobj(31), [], at
    try:
        while not reader.eof:
            if fed >= len(data):
                return None
            parts.append(reader.decompress(data[fed:fed + STEP]))
            fed += STEP
    except zlib.error:
        return None
    return b"".join(parts), min(fed, len(data)) - len(reader.unused_data)


def _valid_at(data: bytes, at: int, places: Places) -> tuple[list[dict], int] | None:
    """Records of the member, or the one uncompressed record, at a place; None if not all valid."""
    if not data.startswith(MEMBER, at):
        found = _plain_record(data, at, places)
        return found and ([found[0]], found[1])
    member = _member(data, at)
    if member is None:
        return None
    content, end = member
    records, inner, within = [], 0, Places(content)
    while inner < len(content):
        found = _plain_record(content, inner, within)
        if found is None:
            return None
        records.append(found[0])
        inner = found[1]
    return records, end


def salvaged(data: bytes) -> Iterator[dict]:
    """All valid records of an archive in order, and a row of kind ``gap`` for bytes between them.

    ``start`` and ``length`` are places in the file; records of one member share them.
    """
    at, damaged, places = 0, None, Places(data)
    while at < len(data):
        found = _valid_at(data, at, places)
        if found is None:
            damaged = at if damaged is None else damaged
            at = min(places.next(MEMBER, at + 1), places.next(VERSION, at + 1))
            continue
        if damaged is not None:
            yield {"kind": "gap", "start": damaged, "length": at - damaged}
            damaged = None
        records, end = found
        yield from (r | {"start": at, "length": end - at} for r in records)
        at = end
    if damaged is not None:
        yield {"kind": "gap", "start": damaged, "length": len(data) - damaged}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives in a folder, with the ``file`` each lies in."""
    schema = pa.schema([("file", pa.string()), ("kind", pa.string()), ("start", pa.int64()),
                        ("length", pa.int64()), ("record_id", pa.string()),
                        ("target_uri", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for row in salvaged(content.as_py()):
                    rows.append(row | {"file": file})
                    size += len(row.get("payload") or b"") + 500
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(records, f"file string, {COLUMNS}")
