"""WARC archives of web pages: one gzip member per record, written and read record by record.

Writing gives each task files of its own in a shared folder and returns a manifest of
the finished ones, so files of attempts that failed or were repeated are never read.
Of pages with equal payloads only one record carries the payload; the others are
``revisit`` records that name it.  Reading decompresses one record at a time, takes its
extent from Content-Length and checks its digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import pages
from tidewater.llm.shared_tables import new_folder, stored

MANIFEST = "path string, records long"
RECORDS = (
    "record_id string, url string, record_type string, refers_to string, payload binary,"
    " payload_bytes long, payload_digest string, digest_ok boolean"
)
FILE_BYTES = 256 << 20
READ_BYTES = 1 << 16
BATCH_BYTES = 16 << 20


def file_system(path: str):
    """The file system of a path or URI and the path within it."""
    from pyarrow import fs

    if "://" not in path:
        path = "file://" + re.sub(r"^file:", "", path)
    return fs.FileSystem.from_uri(path)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member; a revisit keeps the response's headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
        f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


@dataclass
class Record:
    headers: dict[str, str]
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    ok: bool = True


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def _members(stream: BinaryIO) -> Iterator[bytearray]:
    """The content of each gzip member, decompressed as it is read."""
    left = stream.read(READ_BYTES)
    while left:
        member, content = zlib.decompressobj(31), bytearray()
        while not member.eof:
            if not left and not (left := stream.read(READ_BYTES)):
                raise EOFError("the archive ends within a record")
            content += member.decompress(left)
            left = member.unused_data
        yield content
        left = left or stream.read(READ_BYTES)


def read_stream(stream: BinaryIO) -> Iterator[Record]:
    """The records of one archive in order.  ``ok`` tells if length and digests hold."""
    for content in _members(stream):
        split = content.find(b"\r\n\r\n")
        headers = _headers(bytes(content[:split]))
        length = int(headers["content-length"])
        block = bytes(content[split + 4 : split + 4 + length])
        framed = len(block) == length and content[split + 4 + length :] == b"\r\n\r\n"
        http, _, payload = block.partition(b"\r\n\r\n")
        ok = framed and headers["warc-block-digest"] == f"sha1:{base32_sha1(block)}"
        if headers["warc-type"] == "response":
            ok = ok and headers["warc-payload-digest"] == f"sha1:{base32_sha1(payload)}"
        yield Record(headers, _headers(http), payload, ok)


def write_archives(
    df: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per row of ``df`` below ``folder`` and return the manifest of archives.

    Of rows with equal payloads of at least ``min_revisit_bytes`` the one with the largest id
    holds the payload.  A null payload is empty; a null url is left out; repeated rows give
    repeated records; an empty table gives an empty manifest.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = df.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    keyed = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    shared = (
        keyed.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    # Stored first: its size is then known, and Spark ships it to the pages only if it is small.
    roles = stored(shared, "warc-originals")
    plan = keyed.join(roles, ["digest", "size"], "left").select(
        F.col("id").cast("string").alias("id"),
        "url",
        "payload",
        F.when(F.col("original") != F.col("id"), F.col("original").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        path = out = None
        size = records = 0
        for batch in batches:
            for record_id, url, content, refers_to in batch.itertuples(index=False):
                if out is None:
                    path, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{path}", compression=None)
                size += out.write(record_bytes(record_id, url, bytes(content), refers_to))
                records += 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{path}"], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{path}"], "records": [records]})

    return stored(plan.mapInPandas(write, MANIFEST), "warc-manifest")


def read_archives(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """All records of the archives in ``manifest``, each archive read from start to end by one task."""
    files = manifest.select("path").distinct()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                system, inner = file_system(path)
                with system.open_input_stream(inner, compression=None) as stream:
                    for r in read_stream(stream):
                        kind, refers_to = r.headers["warc-type"], r.headers.get("warc-refers-to")
                        rows.append(
                            (
                                r.headers["warc-record-id"][10:-1],
                                r.headers.get("warc-target-uri"),
                                kind,
                                refers_to and refers_to[10:-1],
                                r.payload if kind == "response" else None,
                                int(r.http["content-length"]),
                                r.headers["warc-payload-digest"].removeprefix("sha1:"),
                                r.ok,
                            )
                        )
                        size += len(r.payload) + 500
                        if size >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return files.repartition(max(1, spark.sparkContext.defaultParallelism), "path").mapInPandas(read, RECORDS)


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, read the archives back and list what each record holds."""
    manifest = write_archives(pages(spark, folder), new_folder(spark, "warc"), "page_id", "url", "html")
    return read_archives(spark, manifest).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "digest_ok",
    )
