"""Web archives as seekable Zstandard files.

Records are grouped into frames that decompress on their own. A table in the last,
skippable frame lists the frame sizes, in the published seekable format, so that
ordinary zstd tools still read the file. An index maps each record to its archive,
frame and offset within the frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import configure_text, saved
from tickwise.session import new_work_dir, table_path

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 128 << 20
REVISIT_BYTES = 1000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the frame and of its footer
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, archive string, frame int, offset long, length long"
RECORD = (
    "record_id string, record_type string, url string, refers_to string,"
    " payload_bytes long, payload_digest string, payload binary"
)


def _file(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _record(row: dict, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header of the response but no payload."""
    revisit = row["refers_to"] is not None
    payload = row["payload"] or b""
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", "%0A", row["url"]))
    if revisit:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """The columns of RECORD. Raises ValueError if a payload does not match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind, size = fields["WARC-Type"], int(re.search(rb"Content-Length: (\d+)", http)[1])
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To")
    return (
        fields["WARC-Record-ID"][1:-1],
        kind,
        fields.get("WARC-Target-URI"),
        refers_to and refers_to[1:-1],
        size,
        digest,
        payload if kind == "response" else None,
    )


class _Archive:
    """Writes records to one seekable file."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = _file(self.uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.frames, self.buffer, self.written = system.open_output_stream(path, compression=None), [], bytearray(), 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame number, offset in the frame, and length of the added record."""
        if self.buffer and len(self.buffer) + len(record) > FRAME_BYTES:
            self._flush()
        place = len(self.frames), len(self.buffer), len(record)
        self.buffer += record
        return place

    def _flush(self) -> None:
        frame = zstandard.ZstdCompressor().compress(bytes(self.buffer))
        self.out.write(frame)
        self.frames.append((len(frame), len(self.buffer)))
        self.written += len(frame)
        self.buffer.clear()

    def close(self) -> None:
        if self.buffer:
            self._flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


def frame_positions(archive: pa.NativeFile) -> list[tuple[int, int]]:
    """Byte position and compressed size of each frame, from the footer's seek table."""
    archive.seek(archive.size() - 9)
    frames, flags, magic = struct.unpack("<IBI", archive.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    entry = 12 if flags & 0x80 else 8
    archive.seek(archive.size() - 9 - entry * frames)
    table, at, found = archive.read(entry * frames), 0, []
    for i in range(frames):
        size = struct.unpack_from("<I", table, i * entry)[0]
        found.append((at, size))
        at += size
    return found


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records to archives in a folder that all nodes share, and return their index.

    Takes (record_id, url, payload, payload_digest, refers_to); a record with refers_to
    becomes a revisit. Each task writes its own archives under new names, and the index
    lists those of successful attempts only.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                archive = archive or _Archive(folder)
                rows.append((row["record_id"], archive.uri, *archive.add(_record(row, date))))
                if archive.written > ARCHIVE_BYTES:
                    archive.close()
                    archive = None
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if archive:
            archive.close()

    names = ["record_id", "archive", "frame", "offset", "length"]
    types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
    columns = ["record_id", "url", "payload", "payload_digest", "refers_to"]
    return saved(records.select(columns).mapInArrow(write, INDEX), "warc_index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that an index, or any part of one, lists.

    Only the frames that hold a listed record are fetched and decompressed. With
    ``payloads`` off, payloads are checked against their digests but not returned.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = archive = None
        for batch in batches:
            for frame in batch.to_pylist():
                if frame["archive"] != name:
                    name = frame["archive"]
                    system, path = _file(name)
                    archive = system.open_input_file(path)
                    positions = frame_positions(archive)
                at, size = positions[frame["frame"]]
                archive.seek(at)
                data = zstandard.ZstdDecompressor().decompress(archive.read(size))
                found = [_parse(data[r["offset"] : r["offset"] + r["length"]]) for r in frame["records"]]
                if not payloads:
                    found = [(*row[:-1], None) for row in found]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    names = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    # As many tasks as archives. Left to Spark, the small index would end up in one task.
    archives = max(1, index.select("archive").distinct().count())
    frames = (
        index.repartition(archives, "archive")
        .groupBy("archive", "frame")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))
        .sortWithinPartitions("archive", "frame")
    )
    return frames.mapInArrow(read, RECORD)


def page_records(pages: DataFrame) -> DataFrame:
    """WARC records of crawled pages (page_id, url, html).

    Of pages with equal payloads of at least 1000 bytes, the one with the largest page_id
    is stored and the others refer to it. Rows that repeat that page_id are all stored. A
    null html is an empty payload. Rows without a page_id are stored like any other.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "_id": F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))}
    )
    stored = (
        rows.filter(F.length("payload") >= REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("_stored"), F.count("*").alias("_copies"))
        .filter("_copies > 1 and _stored is not null")
        .drop("_copies")
    )
    other = F.col("_stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_stored"))
    return rows.join(stored, "payload_digest", "left").select(
        F.col("_id").alias("record_id"),
        "url",
        "payload",
        "payload_digest",
        F.when(other, F.concat(F.lit("urn:page:"), F.col("_stored").cast("string"))).alias("refers_to"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read every record back, and return what the archives hold per page."""
    configure_text(spark)
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    index = write_archives(page_records(pages), new_work_dir(spark, "warc"))
    page = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return read_records(index, payloads=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "url",
    )
