"""WARC archives of web pages: written by many tasks, read back record by record.

Each record is a gzip member of its own, so a reader can start at any record.  Pages whose
payload was stored before become ``revisit`` records, which keep the headers and name the
record that has the payload.

The reader goes through an archive once.  It inflates a member bit by bit, frames the record
by its content length, and checks the digests of block and payload; a record that is cut off
or altered raises :class:`DamagedRecord`.  It holds one record at a time.  Archives of other
writers are read too: any record type and id, and digests in hex or base 32.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.session import run_folder
from amrlake.sources.storage import store

MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
_CHUNK = 1 << 16
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedRecord(ValueError):
    """An archive that ends within a record, or a record that does not match its digest."""


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


# Writing ---------------------------------------------------------------------------


def _page_urn(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _page_number(urn: str) -> Column:
    return F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")


def _head(first: str, fields: dict[str, str | int | None]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One compressed record: a response, or a revisit of the page ``refers_to``."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + (payload if refers_to is None else b"")
    head = _head(
        "WARC/1.1",
        {
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": _page_urn(page_id),
            "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
            "WARC-Date": written,
            "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
            "WARC-Refers-To": None if refers_to is None else _page_urn(refers_to),
            "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        },
    )
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def first_copies(pages: DataFrame) -> DataFrame:
    """For each payload of ``MIN_SHARED_BYTES`` or more that several pages have: ``digest`` and smallest ``first_id``."""
    shared = pages.select("page_id", F.coalesce("html", F.lit("")).alias("html"))
    return (
        shared.where(F.octet_length("html") >= MIN_SHARED_BYTES)
        .groupBy(F.sha2("html", 256).alias("digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first_id")
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to archives in ``folder``; return their names and record counts.

    NULL html counts as empty.  Names are unique, so a repeated task leaves a file that the
    returned table does not list.
    """
    copies = store(first_copies(pages), "payload-copies")
    linked = (
        pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
        .withColumn("digest", F.sha2("html", 256))
        .join(copies, "digest", "left")
        .select("page_id", "url", "html", F.nullif("first_id", "page_id").alias("refers_to"))
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, name, records = None, "", 0
        for batch in batches:
            refers = batch["refers_to"].astype("Int64")
            for page_id, url, html, first in zip(batch["page_id"], batch["url"], batch["html"], refers):
                if out is None:
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                out.write(page_record(page_id, url, html.encode(), None if first is pd.NA else int(first), written))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [name], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [name], "records": [records]})

    return store(linked.mapInPandas(write, "archive string, records long"), "archive-list")


# Reading ---------------------------------------------------------------------------


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """For each gzip member of a stream, its content in pieces; each must be used up before the next."""
    rest = stream.read(_CHUNK)

    def inflate() -> Iterator[bytes]:
        nonlocal rest
        member = zlib.decompressobj(31)
        while not member.eof:
            if not rest and not (rest := stream.read(_CHUNK)):
                raise DamagedRecord("the archive ends within a record")
            try:
                piece = member.decompress(rest, _CHUNK)
            except zlib.error as error:
                raise DamagedRecord(str(error)) from error
            rest = member.unused_data if member.eof else member.unconsumed_tail
            yield piece
        rest = rest or stream.read(_CHUNK)

    while rest:
        yield inflate()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _check(kind: str, expected: str | None, content: bytes) -> None:
    """Compare content with a digest such as ``sha1:<base 32>``; digests of other algorithms are not checked."""
    algorithm, _, value = (expected or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGESTS:
        return
    found = hashlib.new(algorithm, content).digest()
    if value.lower() != found.hex() and value.upper().rstrip("=") != base64.b32encode(found).decode().rstrip("="):
        raise DamagedRecord(f"the {kind} does not match its digest")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of one archive in order, each checked."""
    for pieces in _members(stream):
        data = bytearray()
        end, size = -1, 0
        for piece in pieces:
            data += piece
            if end < 0 and (end := data.find(b"\r\n\r\n")) >= 0:
                headers = _fields(bytes(data[:end]))
                size = int(headers["content-length"])
        if end < 0 or bytes(data[end + 4 + size :]) != b"\r\n\r\n":
            raise DamagedRecord("the record's length is not its content length")
        block = bytes(data[end + 4 : end + 4 + size])
        _check("block", headers.get("warc-block-digest"), block)
        http, payload = b"", block
        if headers.get("content-type", "").lower().startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        if headers["warc-type"] != "revisit":
            _check("payload", headers.get("warc-payload-digest"), payload)
        yield Record(headers, _fields(http), payload)


RECORDS = (
    "record_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string"
)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the listed archives, without their payloads.

    Takes the name of each ``archive`` in ``folder`` and how many ``records`` it has; NULL if that is
    not known.  Returns the columns of ``RECORDS`` with the values of the record's headers.
    ``payload_bytes`` of a revisit is the size that its HTTP headers state, NULL if they don't.  Each archive
    is read by one task.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = fs.FileSystem.from_uri(folder)
        columns = [column.split()[0] for column in RECORDS.split(", ")]
        for batch in batches:
            for name, expected in zip(batch["archive"], batch["records"]):
                rows, count = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(_record_row(record))
                        count += 1
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
                            rows = []
                if pd.notna(expected) and count != expected:
                    raise DamagedRecord(f"{name} has {count} of {expected} records")
                yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    return archives.repartition(max(1, archives.count())).mapInPandas(read, RECORDS)


def _record_row(record: Record) -> tuple:
    kind = record.headers["warc-type"]
    stated = record.http_headers.get("content-length", "")
    size = len(record.payload) if kind != "revisit" else int(stated) if stated.isdecimal() else None
    named = (record.headers.get(f"warc-{name}") for name in ("record-id", "target-uri", "payload-digest", "refers-to"))
    record_id, url, digest, refers_to = named
    return record_id, url, kind, size, digest, refers_to


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared checkpoint folder and read them back.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    folder = run_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder).select(
        _page_number("record_id").alias("page_id"),
        "url",
        "payload_bytes",
        F.replace("payload_digest", F.lit("sha256:"), F.lit("")).alias("payload_digest"),
        "record_type",
        _page_number("refers_to").alias("refers_to"),
    )
