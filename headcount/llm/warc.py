"""Web archives in ZIP packages: written from pages, and read by byte range.

A package is a ZIP file whose members are stored without compression: `archive/data.warc.gz`
holds WARC records, each compressed by itself, and `indexes/index.cdxj` lists where each one lies.
The reader takes the ZIP directory from the end of the file, finds the members' positions, and
fetches single records by range; nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm.tables import staged
from headcount.sources.locations import scratch_root
from headcount.sources.snapshots import hadoop_fs

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A new package begins beyond this many bytes of archive.
PACKAGE_BYTES = 256 << 20
#: Payloads below this size are always written out.
SMALLEST_SHARED = 100
_READ_AHEAD = 4 << 20


class Member(NamedTuple):
    """A file in a package: where its bytes begin, how many there are, and whether compressed."""

    name: str
    start: int
    size: int
    stored: bool


def _open_fs(uri: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in uri:
        uri = "file://" + uri.removeprefix("file:")
    return pafs.FileSystem.from_uri(uri)


def package_members(file) -> dict[str, Member]:
    """Members of the ZIP file open as `file` (seekable), by name, ZIP64 fields included."""
    size = file.seek(0, 2)
    tail_size = min(size, 22 + 0xFFFF)
    file.seek(size - tail_size)
    tail = file.read(tail_size)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if (count == 0xFFFF or 0xFFFFFFFF in (length, start)) and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        file.seek(at)
        length, start = struct.unpack("<QQ", file.read(56)[40:56])
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, plain = struct.unpack("<H8xII", directory[at + 10 : at + 28])
        name_size, extra_size, comment_size = struct.unpack("<HHH", directory[at + 28 : at + 34])
        (header,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8", "replace")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, field_size = struct.unpack("<HH", extra[:4])
            field = extra[4 : 4 + field_size]
            if kind == 1:  # 64-bit values, only of those fields that are full
                if plain == 0xFFFFFFFF:
                    field = field[8:]
                if packed == 0xFFFFFFFF:
                    packed, field = struct.unpack("<Q", field[:8])[0], field[8:]
                if header == 0xFFFFFFFF:
                    header = struct.unpack("<Q", field[:8])[0]
            extra = extra[4 + field_size :]
        file.seek(header)
        skip = sum(struct.unpack("<HH", file.read(30)[26:30]))
        members[name] = Member(name, header + 30 + skip, packed, method == 0)
        at += 46 + name_size + extra_size + comment_size
    return members


def _warc_record(row: dict, date: str) -> tuple[bytes, str]:
    """One record, compressed, and its target address. A revisit keeps only the HTTP header."""
    payload, first = row["payload"], row["refers_to"]
    target = quote(row["url"] or f"urn:page:{row['page_id']}", safe=":/?#[]@!$&'()*+,;=%~")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {row['bytes']}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{first}>",
        ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    record = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(record) + packer.flush(), target


def _write_package(uri: str, rows: Iterator[dict], date: str, full: int) -> tuple[int, int]:
    """Write rows until the archive has `full` bytes; returns records and bytes written."""
    fs, path = _open_fs(uri)
    at, lines, stamp = 0, [], date.translate({ord(c): None for c in "-:TZ"})
    with fs.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
            for row in rows:
                record, target = _warc_record(row, date)
                archive.write(record)
                place = {"url": target, "offset": at, "length": len(record), "filename": ARCHIVE}
                lines.append(f"{target} {stamp} {json.dumps(place)}\n")
                at += len(record)
                if at >= full:
                    break
        with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as index:
            index.writelines(line.encode() for line in sorted(lines))
    return len(lines), at


def write_packages(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Archive every page (page_id, url, html) into packages under `folder`; list the packages.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of at least
    100 bytes, the one with the smallest id is written out and the others refer to it. Only
    digests are compared across the table; each page's text moves once. A page without an address
    gets one made from its id. Other columns are ignored. A task begins a new package whenever one
    has `package_bytes` of archive. Returns package, records, bytes.

    Each attempt of a task writes to names of its own, and only packages of finished tasks are
    in the returned list, so a repeated task leaves nothing double. `folder` must be reachable
    from every executor.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.length("payload").cast("long").alias("bytes")
    )
    shared = pages.where(F.col("bytes") >= SMALLEST_SHARED).select("page_id", "digest")
    firsts = shared.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    revisits = (
        shared.join(firsts.where("n > 1").drop("n"), "digest")
        .where(F.col("page_id") != F.col("first"))
        .select("page_id", "digest", F.col("first").alias("refers_to"))
        .distinct()
    )
    fs, path, _ = hadoop_fs(pages.sparkSession, folder)
    fs.mkdirs(path)
    folder = fs.makeQualified(path).toString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for row in rows:
            package = f"{folder}/{uuid.uuid4().hex}.wacz"
            # A generator over `rows` would close it when a full package breaks off.
            records, size = _write_package(package, chain([row], rows), date, package_bytes)
            yield pa.RecordBatch.from_pydict(
                {"package": [package], "records": [records], "bytes": [size]}
            )

    return staged(
        pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(
            write, "package string, records long, bytes long"
        ),
        "packages",
    )


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """The packages in a folder and those below it: package. File contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return files.option("pathGlobFilter", "*.{wacz,zip}").load(folder).select(
        F.col("path").alias("package")
    )


class _Ranges:
    """Byte ranges of a file; neighbouring ones share a read."""

    def __init__(self, file):
        self._file, self._from, self._held = file, 0, b""

    def __call__(self, start: int, size: int) -> bytes:
        if not (self._from <= start and start + size <= self._from + len(self._held)):
            self._file.seek(start)
            self._from, self._held = start, self._file.read(max(size, _READ_AHEAD))
        return self._held[start - self._from : start - self._from + size]


def read_index(packages: DataFrame) -> DataFrame:
    """Where each record of the packages lies: package, url, start, size.

    `start` is the position in the package itself. Only directories and indexes are read. Fails
    on a package whose archive or index is compressed or missing.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.column("package").to_pylist():
                fs, path = _open_fs(package)
                with fs.open_input_file(path) as file:
                    members = package_members(file)
                    index = members.get(INDEX)
                    if index is None or not index.stored:
                        raise ValueError(f"{package}: no stored {INDEX}")
                    file.seek(index.start)
                    lines = file.read(index.size).decode().splitlines()
                places = [json.loads(line.split(" ", 2)[2]) for line in lines]
                archives = {name: members.get(name) for name in {p["filename"] for p in places}}
                if lost := [n for n, m in archives.items() if m is None or not m.stored]:
                    raise ValueError(f"{package}: no stored {lost[0]}")
                yield pa.RecordBatch.from_pydict(
                    {
                        "package": pa.array([package] * len(places), pa.string()),
                        "url": pa.array([p["url"] for p in places], pa.string()),
                        "start": pa.array(
                            [archives[p["filename"]].start + p["offset"] for p in places], pa.int64()
                        ),
                        "size": pa.array([p["length"] for p in places], pa.int64()),
                    }
                )

    return packages.select("package").mapInArrow(
        read, "package string, url string, start long, size long"
    )


def _parse(record: bytes) -> dict:
    head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if len(digest) == 32:  # the same value in base 32
        digest = base64.b32decode(digest).hex()
    if not revisit and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": fields["WARC-Refers-To"].strip("<>") if revisit else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that rows of `read_index` point to, each by its byte range.

    Returns record_id, url, record_type, refers_to, payload_bytes, payload_digest and payload
    (null for revisits). Filter the index first to fetch only some. A payload that does not match
    its digest fails the job.
    """
    columns = (
        "record_id string, url string, record_type string, refers_to string, "
        "payload_bytes long, payload_digest string, payload binary"
    )
    layout = pa.schema(
        [(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
         for c in columns.split(", ")]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            by_package: dict[str, list[tuple[int, int]]] = {}
            for row in rows:
                by_package.setdefault(row["package"], []).append((row["start"], row["size"]))
            for package, places in by_package.items():
                fs, path = _open_fs(package)
                with fs.open_input_file(path) as file:
                    ranges, found = _Ranges(file), []
                    for start, size in sorted(places):
                        found.append(_parse(ranges(start, size)))
                        if len(found) == 64:
                            yield pa.RecordBatch.from_pylist(found, layout)
                            found = []
                    if found:
                        yield pa.RecordBatch.from_pylist(found, layout)

    return index.select("package", "start", "size").mapInArrow(read, columns)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for packages in the cluster's shared checkpoint folder."""
    return f"{scratch_root(spark)}/llm/archives-{uuid.uuid4().hex}"
