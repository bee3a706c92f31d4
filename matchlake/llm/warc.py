"""Web archives (WARC 1.1): written from pages, read back with segments reassembled.

Long records are written in segments. The reader groups a record's continuations by the
identifier of its first segment, puts them in order, checks their total length and takes the
payload out of its chunked transfer framing.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.staging import new_folder, shuffle_files_dropped, staged

SEGMENT_CHARS = 32_000  # longest part of a record's content in one segment
CHUNK_CHARS = 8_000
RECORDS_PER_FILE = 2_000  # keeps each archive small enough to be read by one task
ARCHIVE_DATE = "2000-01-01T00:00:00Z"  # for pages without a crawl date
_END = "\r\n\r\n"
_NEXT = b"\r\n\r\nWARC/"  # between one record and the next
BROKEN = "broken"  # type of records that can't be read
_READ_BYTES = 1 << 20

_RECORDS = (
    "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
    "origin_id string, segment int, total_length bigint, content binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(text: str) -> str:
    """``text`` in chunked transfer framing; no chunk splits a character."""
    parts = [text[i : i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS)]
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in [*parts, ""])


def unchunked(body: bytes) -> bytes | None:
    """The payload inside chunked transfer framing; None if the framing is broken."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size == 0:
            return b"".join(out)
        end = line + 2 + size
        if size < 0 or body[end : end + 2] != b"\r\n":
            return None
        out.append(body[line + 2 : end])
        at = end + 2


def _record(headers: dict[str, str | None], content: str) -> str:
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(content.encode())}"]) + _END + content


def page_records(page_id: int, url: str | None, html: str | None, refers_to: int | None) -> list[str]:
    """A page as one record, or as several segments; a revisit refers to an equal page."""
    html = html or ""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": ARCHIVE_DATE,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(html.encode())}",
        "Content-Type": "application/http;msgtype=response",
    }
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\n"
    if refers_to is not None:
        headers |= {
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
        return [_record(headers, status + "\r\n")]
    content = f"{status}Transfer-Encoding: chunked{_END}{chunked(html)}"
    if len(content) <= SEGMENT_CHARS:
        return [_record(headers, content)]
    parts = [content[i : i + SEGMENT_CHARS] for i in range(0, len(content), SEGMENT_CHARS)]
    records = [_record(headers | {"WARC-Segment-Number": "1"}, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:page:{page_id}:{n}>",
            "WARC-Date": ARCHIVE_DATE,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": str(n),
            "WARC-Segment-Total-Length": str(len(content.encode())) if n == len(parts) else None,
        }
        records.append(_record(continuation, part))
    return records


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files.

    Of pages with equal content, the one with the smallest id is stored and the others refer
    to it. NULL ``html`` is an empty page, pages whose id is NULL are left out.
    """
    pages = pages.select("page_id", "url", "html").where("page_id IS NOT NULL")
    digests = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(repeated, "digest").where("page_id != refers_to").select("page_id", "refers_to")

    @F.arrow_udf("array<string>")
    def records(ids: pa.Array, urls: pa.Array, html: pa.Array, refers_to: pa.Array) -> pa.Array:
        columns = (c.to_pylist() for c in (ids, urls, html, refers_to))
        return pa.array([page_records(*row) for row in zip(*columns)], pa.list_(pa.string()))

    with shuffle_files_dropped(pages.sparkSession):
        (
            pages.join(revisits, "page_id", "left")
            .select(F.explode(records("page_id", "url", "html", "refers_to")).alias("value"))
            .write.option("lineSep", _END)
            .option("compression", "gzip")
            .option("maxRecordsPerFile", RECORDS_PER_FILE)
            .text(folder)
        )


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() else None


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and content of each record of a gzipped or plain archive.

    A record whose length is no number gets the type ``broken`` and no content; reading goes on at the next one.
    """
    pending, data, end = b"", memoryview(content), False
    zipped = content[:2] == b"\x1f\x8b"
    inflater = zlib.decompressobj(31) if zipped else None

    def more() -> bytes:
        nonlocal data, inflater
        part, data = bytes(data[:_READ_BYTES]), data[_READ_BYTES:]
        if inflater is None:
            return part
        out = inflater.decompress(part)
        while inflater.eof and inflater.unused_data:  # archives hold one gzip member or many
            rest, inflater = inflater.unused_data, zlib.decompressobj(31)
            out += inflater.decompress(rest)
        return out

    while True:
        while (at := pending.find(b"\r\n\r\n")) < 0 and len(data):
            pending += more()
        if at < 0:
            return
        lines = pending[:at].decode("utf-8", "replace").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        length = _number(headers.get("content-length", "0"))
        if length is None:
            while (next_one := pending.find(_NEXT, at)) < 0 and len(data):
                pending += more()
            yield headers | {"warc-type": BROKEN}, b""
            pending = pending[next_one + 4 :] if next_one >= 0 else b""
            continue
        end = at + 4 + length
        parts, have = [pending], len(pending)
        while have < end + 4 and len(data):
            parts.append(more())
            have += len(parts[-1])
        pending = b"".join(parts)
        yield headers, pending[at + 4 : end]
        pending = pending[end + 4 :]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "payload_digest", "refers_to", "origin_id")]
        + [("segment", pa.int32()), ("total_length", pa.int64()), ("content", pa.binary())]
    )
    names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-payload-digest", "warc-refers-to", "warc-segment-origin-id")
    for batch in batches:
        for file in batch.column(0):
            rows, size = [], 0
            for headers, content in parse_records(file.as_buffer().to_pybytes()):
                numbers = [_number(headers.get(f"warc-segment-{n}")) for n in ("number", "total-length")]
                rows.append([*(headers.get(n) for n in names), *numbers, content])
                size += len(content)
                if size > 8 * _READ_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def http_payload(segments: list[tuple[int, bytes]], total_length: int | None) -> bytes | None:
    """The payload of an HTTP response kept in ordered segments; None if any part is missing.

    ``total_length`` is None for a record that was not segmented.
    """
    content = b"".join(part for _, part in segments)
    if [n for n, _ in segments] != list(range(1, len(segments) + 1)) or total_length not in (None, len(content)):
        return None
    head, _, body = content.partition(b"\r\n\r\n")
    fields = [line.lower().replace(b" ", b"") for line in head.split(b"\r\n")]
    return unchunked(body) if b"transfer-encoding:chunked" in fields else body


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in ``folder``, continuations joined to their first segment.

    Returns ``(record_id, record_type, target_uri, payload_digest, refers_to, payload)``.
    ``payload`` is NULL where a segment is missing or repeated, the total length is wrong or
    the framing is broken. Records that can't be read have the ``record_type`` ``broken``.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInArrow(_parse, _RECORDS)
    described = ["record_type", "target_uri", "payload_digest", "refers_to"]
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "content")
    whole = records.where("segment IS NULL").select("record_id", *described, "total_length", F.array(part).alias("segments"))
    first = F.col("origin_id").isNull()
    segmented = (
        records.where("segment IS NOT NULL")
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            *[F.max(F.when(first, F.col(c))).alias(c) for c in described],
            # Only the last segment names the length; without it the record is incomplete.
            F.coalesce(F.max("total_length"), F.lit(-1)).alias("total_length"),
            F.sort_array(F.collect_list(part)).alias("segments"),
        )
    )

    @F.arrow_udf("binary")
    def payload(segments: pa.Array, total_length: pa.Array) -> pa.Array:
        rows = ([(s["segment"], s["content"]) for s in r] for r in segments.to_pylist())
        return pa.array([http_payload(r, n) for r, n in zip(rows, total_length.to_pylist())], pa.binary())

    return whole.union(segmented).select("record_id", *described, payload("segments", "total_length").alias("payload"))


def archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the ``pages`` table and say what the archives hold for each page."""
    folder = new_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    page = partial(F.regexp_extract, pattern=r"^<urn:page:(-?\d+)>$", idx=1)

    @F.arrow_udf("string")
    def digest(payloads: pa.Array) -> pa.Array:
        return pa.array([None if p is None else payload_digest(p) for p in payloads.to_pylist()], pa.string())

    records = staged(
        read_archives(spark, folder).select(
            page("record_id").cast("bigint").alias("page_id"),
            "record_type",
            F.when(F.col("refers_to").isNotNull(), page("refers_to")).cast("bigint").alias("refers_to"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            digest("payload").alias("payload_digest"),
        ),
        "warc-records",
    )
    stored = records.where("record_type = 'response'").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    originals = stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(originals, "refers_to")
    return stored.union(revisits.select(*stored.columns))
