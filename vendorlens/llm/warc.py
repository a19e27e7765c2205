"""Web archives: writing page records as WARC files and reading them back in sequence.

Every record is a gzip member of its own, so a reader can start at any record. Records with equal
payloads are stored once: one is the response, the others are revisits that name it. Archives go
to a folder that all executors share, through a file system client that is chosen by the
folder's scheme. Each task writes under a name of its own and renames the finished file, so a
repeated task replaces its file and no reader sees half a file.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

GZIP = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 18
ARCHIVE_BYTES = 256 << 20
RECORD_END = b"\r\n\r\n"


def digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def now() -> str:
    """The time in UTC, as records state it."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def record(page_id, url: str | None, payload: bytes, payload_digest: str, refers_to=None, written: str | None = None) -> bytes:
    """One record as a gzip member. With ``refers_to`` it is a revisit and leaves the payload out.

    The payload stands behind the head of a web server's response. Page ids stand in record ids and
    in fields of their own. Line ends in a url are escaped.
    """
    revisit = refers_to is not None
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = b"" if revisit else answer.encode() + payload
    name = uuid.uuid5(uuid.NAMESPACE_OID, f"page {page_id} {url}")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:uuid:{name}>",
              "WARC-Date": written or now(), "Content-Type": "application/http;msgtype=response",
              "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
              "WARC-Payload-Digest": f"sha1:{payload_digest}", "WARC-Block-Digest": f"sha1:{digest(block)}",
              "WARC-Page-ID": "" if page_id is None else page_id, "WARC-Payload-Length": len(payload)}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To-Page-ID": refers_to}
    fields["Content-Length"] = len(block)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(head.encode() + block + RECORD_END) + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one after the other, read piece by piece."""
    waiting = stream.read(READ_BYTES)
    while waiting:
        unpacker, parts = zlib.decompressobj(GZIP), []
        while not unpacker.eof:
            if not waiting and not (waiting := stream.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(waiting))
            waiting = unpacker.unused_data
        yield b"".join(parts)
        waiting = waiting or stream.read(READ_BYTES)


def _as_stated(stated: str, block: bytes) -> bool:
    """Whether a block has the SHA-1 digest stated for it, in base32 or hexadecimal; other kinds aren't checked."""
    kind, _, value = stated.partition(":")
    return kind.lower() != "sha1" or value.upper() in (digest(block), hashlib.sha1(block).hexdigest().upper())


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(fields, payload)`` of every record, with field names in lower case.

    Of a web server's response the payload is what follows its head, as stored: nothing is unpacked.
    Raises if a record's length is not as it says, or its digest, where it has one.
    """
    for member in members(stream):
        head, _, rest = member.partition(RECORD_END)
        version, *lines = head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        block = rest[:length]
        if not version.startswith("WARC/") or rest[length:] != RECORD_END:
            raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its length")
        if not _as_stated(fields.get("warc-block-digest", ""), block):
            raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
        web = fields.get("content-type", "").startswith("application/http") and block.startswith(b"HTTP/")
        yield fields, block.partition(RECORD_END)[2] if web else block


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, url, payload, refers_to)``: revisits name the smallest page_id with their payload.

    Payloads under ``least_bytes`` are all stored. A row without page_id refers to the smallest
    one, too; rows that share the smallest page_id are all stored.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("key", F.unhex(F.sha1("payload")))
    first = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("key")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return (rows.join(first, "key", "left")
            .select("page_id", "url", "payload", F.when(revisit, F.col("first")).alias("refers_to")))


def write_archives(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows(page_id, url, payload, refers_to)`` to new archives in ``folder``.

    Returns the list of archives, ``(path, records)``, itself stored in the folder.
    """
    written = now()  # once, so that a repeated task writes the same records

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        out, number, size, count = None, 0, 0, 0
        for part in parts:
            for page_id, url, payload, refers_to in part.itertuples(index=False):
                if out is None:
                    name = f"{root}/pages-{task.partitionId():05d}-{number:05d}.warc.gz"
                    draft = f"{name}.{task.taskAttemptId()}"
                    out, size, count = target.open_output_stream(draft, compression=None), 0, 0
                size += out.write(data := record(page_id, url, payload, digest(payload), refers_to, written)) or len(data)
                count += 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    target.move(draft, name)
                    yield pd.DataFrame({"path": [name], "records": [count]})
                    out, number = None, number + 1
        if out is not None:
            out.close()
            target.move(draft, name)
            yield pd.DataFrame({"path": [name], "records": [count]})

    target, root = fs.FileSystem.from_uri(folder)
    target.create_dir(root)
    texts = rows.select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    texts.mapInPandas(write, "path string, records long").write.parquet(f"{folder}/archives")
    return rows.sparkSession.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read archives listed by ``path`` from the file system of ``folder``, each in sequence.

    Returns ``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)``;
    ``payload`` is null for revisits. Lengths, framing and digests are verified. Archives by other
    writers can be read, too: their pages have no page_id, and records about the crawl are left out.
    """
    number = lambda text: int(text) if text else None

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, _ = fs.FileSystem.from_uri(folder)
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for path in (p for part in parts for p in part["path"]):
            rows, size = [], 0
            with source.open_input_stream(path, compression=None) as stream:
                for f, payload in records(stream):
                    if (kind := f["warc-type"]) not in ("response", "resource", "revisit"):
                        continue
                    stated = f.get("warc-payload-digest", "")
                    rows.append((number(f.get("warc-page-id")), f.get("warc-target-uri"),
                                 int(f.get("warc-payload-length", len(payload))),
                                 stated.removeprefix("sha1:") if stated.startswith("sha1:") else digest(payload), kind,
                                 number(f.get("warc-refers-to-page-id")), None if kind == "revisit" else payload))
                    size += len(payload)
                    if size > READ_BYTES * 16:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=names, dtype=object)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInPandas(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to long, payload binary")


def archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives in a new ``folder`` and read them back.

    One row per page, see :func:`read_archives`. Null html is an empty payload; other columns are
    ignored; an empty table gives no archive and no rows.
    """
    return read_archives(write_archives(with_references(pages, least_bytes), folder), folder)
