"""Web archives: pages written as WARC records and read back record by record.

Each record is a gzip member of its own. Pages with equal payloads are stored
once; the others become revisit records that refer to that one.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanout.llm.common import blocks, saved, utf8
from fanout.llm.storage import new_file, one_task_each, open_file
from fanout.session import fresh_dir
from fanout.sources.tables import table

CHUNK_BYTES = 1 << 16
RECORD_ID = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 31
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def _digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    packer = zlib.compressobj(wbits=_GZIP)
    return packer.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block
                           + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)``; returns the files as ``file, n_records``.

    The payload is the html in UTF-8, null as empty. Of equal payloads of at
    least ``revisit_from`` bytes, the largest page_id is a response and smaller
    ones revisit it. Smaller payloads, and rows without page_id, are responses.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.unhex(F.sha1("html")))
    # Saved, so that Spark can split the join below where one payload is very frequent.
    repeated = saved(pages.filter(F.octet_length("html") >= revisit_from).groupBy("digest")
                     .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated-payloads")
    planned = pages.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") < F.col("kept"), F.col("kept"))).drop("kept")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        with new_file(folder, ".warc.gz") as (uri, out):
            for batch in blocks(batches, "html"):
                rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")),
                           utf8(batch.column("html")))
                for page_id, url, digest, refers_to, payload in rows:
                    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if refers_to is not None else payload)
                    out.write(_record([
                        ("WARC-Type", "response" if refers_to is None else "revisit"),
                        ("WARC-Record-ID", f"<{RECORD_ID}{'' if page_id is None else page_id}>"),
                        ("WARC-Date", date),
                        ("WARC-Target-URI", None if url is None else _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", url)),
                        ("WARC-Payload-Digest", f"sha1:{b32encode(digest).decode()}"),
                        ("WARC-Block-Digest", f"sha1:{_digest(block)}"),
                        ("WARC-Refers-To", None if refers_to is None else f"<{RECORD_ID}{refers_to}>"),
                        ("WARC-Profile", None if refers_to is None else SAME_PAYLOAD),
                        ("Content-Type", "application/http; msgtype=response")], block))
                    written += 1
        yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([written])], ["file", "n_records"])

    return saved(planned.mapInArrow(write, "file string, n_records bigint"), "archives")


def read_records(stream, chunk: int = CHUNK_BYTES) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive opened for reading.

    Holds one record and one chunk at a time. Raises ValueError where a member
    ends early or its length differs from the record's Content-Length.
    """
    data = stream.read(chunk)
    while data:
        member, parts = zlib.decompressobj(wbits=_GZIP), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(data))
            data = member.unused_data if member.eof else stream.read(chunk)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = {name.lower(): value.strip() for name, _, value in
                  (line.partition(":") for line in head.decode().split("\r\n")[1:])}
        length = int(fields["content-length"])
        if rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not {length} bytes long")
        yield fields, rest[:length]
        data = data or stream.read(chunk)


def _page_id(field: str | None) -> int | None:
    number = (field or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def read_archives(files: DataFrame, payload: bool = True) -> DataFrame:
    """The response and revisit records of the archives that ``files`` lists in its column ``file``.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, is_intact`` and, unless switched off, ``payload`` (null for
    revisits). ``payload_bytes`` and the digest are those of the full payload.
    ``is_intact`` tells whether block and payload match their digests.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("file").to_pylist():
                with open_file(uri) as stream:
                    rows, size = [], 0
                    for fields, block in read_records(stream):
                        kind = fields["warc-type"]
                        if kind not in ("response", "revisit"):
                            continue
                        http, _, body = block.partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        intact = fields.get("warc-block-digest", "sha1:" + _digest(block)) == "sha1:" + _digest(block)
                        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
                        rows.append({
                            "page_id": _page_id(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
                            "payload_bytes": int(length[1]) if kind == "revisit" and length else len(body),
                            "payload_digest": digest, "record_type": kind,
                            "refers_to": _page_id(fields.get("warc-refers-to")),
                            "is_intact": intact and (kind == "revisit" or _digest(body) == digest),
                            **({"payload": body if kind == "response" else None} if payload else {})})
                        size += len(body) if payload else 100
                        if size > 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("is_intact", pa.bool_())] + [("payload", pa.binary())] * payload)
    return one_task_each(files).mapInArrow(
        read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, is_intact boolean" + ", payload binary" * payload)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages of a table folder to archives and read the records back, without their payloads."""
    files = write_archives(table(spark, tables_dir, "pages"), fresh_dir(spark, "archives"))
    return read_archives(files, payload=False)
