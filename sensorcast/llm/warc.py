"""Write web pages as WARC archives and read archives record by record.

Every record is a gzip member of its own.  The reader goes through a file from front to
back with an incremental decompressor, takes each block by its Content-Length and checks
its digests, so it holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import stored
from sensorcast.llm.files import new_file, open_file
from sensorcast.session import run_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECE = 1 << 18


@dataclass
class Record:
    headers: dict[str, str]  # names in lower case
    http: dict[str, str]
    payload: bytes


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(key: object, url: str | None, payload: bytes, refers_to: object = None, date: str = "2000-01-01T00:00:00Z") -> bytes:
    """One compressed record: a response, or a revisit without payload if ``refers_to`` is
    the key of the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if key is None else key}>", f"WARC-Date: {date}"]
    if url:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers += [f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(member: bytes) -> Record:
    head, split, rest = member.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    headers = _fields(lines[1:])
    if not split or not lines[0].startswith(b"WARC/") or not headers.get("content-length", "").isdigit():
        raise ValueError("not a WARC record")
    length = int(headers["content-length"])
    block, after = rest[:length], rest[length:]
    if len(block) != length or after != b"\r\n\r\n":
        raise ValueError(f"{headers.get('warc-record-id')}: the block does not have the length that it states")
    http, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(top.split(b"\r\n")[1:])
    checks = [("warc-block-digest", block)]
    if headers.get("warc-type") != "revisit":
        checks.append(("warc-payload-digest", payload))
    for name, data in checks:
        stated = headers.get(name, "")
        if stated.startswith("sha1:") and stated[5:] != digest(data):
            raise ValueError(f"{headers.get('warc-record-id')}: {name} does not match")
    return Record(headers, http, payload)


def read_records(stream) -> Iterator[Record]:
    """The records of an archive with one gzip member per record.

    An empty archive has none.  A record that is cut off, framed wrongly or changed since
    it was written is a ValueError.
    """
    data = stream.read(_PIECE)
    while data:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            try:
                parts.append(unpacker.decompress(data))
            except zlib.error as e:
                raise ValueError(f"damaged gzip member: {e}") from e
            data = unpacker.unused_data if unpacker.eof else stream.read(_PIECE)
        yield _parse(b"".join(parts))
        data = data or stream.read(_PIECE)


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", revisit_bytes: int = 0, folder: str | None = None, file_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per page; returns the archives as rows of file and records.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the least
    key is a response and the others revisit it.  Null html is an empty payload, a page
    without url has no target URI, and rows that repeat a response's key and payload are
    responses too.  A new archive begins after ``file_bytes`` bytes.
    """
    folder = folder or run_folder(pages.sparkSession, "archives")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (
        rows.filter(F.octet_length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min("key").alias("original"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1")
        .select("digest", "original")
    )
    revisits = F.when(~F.col("key").eqNullSafe(F.col("original")), F.col("original"))
    planned = rows.join(repeated, "digest", "left").select("key", "url", "payload", revisits.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for b in batches for i in range(0, b.num_rows, 500) for r in b.slice(i, 500).to_pylist())
        record = next(records, None)
        while record is not None:
            written = count = 0
            with new_file(folder, ".warc.gz") as (uri, stream):
                while record is not None and written < file_bytes:
                    written += stream.write(record_bytes(record["key"], record["url"], record["payload"], record["refers_to"]))
                    count += 1
                    record = next(records, None)
            yield pa.RecordBatch.from_pydict({"file": [uri], "records": [count]})

    return stored(planned.mapInArrow(write, "file string, records long"), "archive_list")


def _key(urn: str | None) -> str | None:
    found = re.fullmatch(r"<urn:page:(.+)>", urn or "")
    return found[1] if found else None


def read_archives(archives: DataFrame, key: str = "page_id") -> DataFrame:
    """Every record of the archives in column ``file``: key (null if it has none), url,
    record_type, refers_to, payload (null for revisits), payload_bytes and payload_digest,
    the last two of the whole payload also for revisits.  Keys are text."""
    names = ["key", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                with open_file(uri) as stream:
                    rows = []
                    for r in read_records(stream):
                        kind, h = r.headers.get("warc-type"), r.headers
                        size = int(r.http.get("content-length", 0)) if kind == "revisit" else len(r.payload)
                        rows.append((_key(h.get("warc-record-id")), h.get("warc-target-uri"), kind, _key(h.get("warc-refers-to")), None if kind == "revisit" else r.payload, size, h.get("warc-payload-digest", "").removeprefix("sha1:")))
                        if len(rows) == 500:
                            yield pack(rows)
                            rows = []
                    if rows:
                        yield pack(rows)

    one_each = archives.select("file").coalesce(1).repartition(max(1, archives.count()))
    return one_each.mapInArrow(read, "key string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string").withColumnRenamed("key", key)
