"""Write web pages as seekable Zstandard bundles of WARC records, and read them back.

Records are gathered into independent Zstandard frames of about a megabyte.
A bundle ends with a seek table in a skippable frame (the public "seekable
format"), so plain Zstandard tools read it too.  The index maps each record
to its bundle, frame and place within the frame.

Of pages with equal payloads of at least ``MIN_SHARED`` bytes, the one with
the largest id is a response and the others are revisits of it; rows that
share that id are all responses.  A null payload counts as empty, a null
address is replaced by the record's own identifier.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import slices
from tillroll.llm.files import new_file, open_file
from tillroll.session import fresh_folder

MIN_SHARED = 1000
FRAME_BYTES = 1 << 20
TASK_BYTES = 16 << 20
SEEK_TABLE, SEEK_END = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, offset int, length int"


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", url_col: str = "url") -> DataFrame:
    """Pages with ``digest`` and, for revisits, ``refers_to``; the payload's group is found on digests alone."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    long = rows.where(F.octet_length("payload") >= MIN_SHARED).select("page_id", "digest")
    shared = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = long.join(shared, "digest").where("page_id < refers_to").distinct()
    return rows.join(revisits, ["page_id", "digest"], "left")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"urn:page:{'' if page_id is None else page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]+', '%20', url or name)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


class _Bundle:
    """Writes records into frames and ends with the seek table."""

    def __init__(self, out: pa.NativeFile) -> None:
        self.out, self.pack, self.frames, self.records, self.size = out, zstandard.ZstdCompressor(3), [], [], 0

    def add(self, data: bytes) -> tuple[int, int, int]:
        if self.size >= FRAME_BYTES:
            self.end_frame()
        place = (len(self.frames), self.size, len(data))
        self.records.append(data)
        self.size += len(data)
        return place

    def end_frame(self) -> None:
        packed = self.pack.compress(b"".join(self.records))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.records, self.size = [], 0

    def close(self) -> None:
        if self.records:
            self.end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEK_END)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write the result of :func:`with_revisits` into ``folder``, a bundle per task; returns the index of the records."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (x for x in slices(batches) if x.num_rows)
        if (first := next(parts, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.zst"
        with new_file(folder, name) as out:
            bundle = _Bundle(out)
            for batch in (x for some in ([first], parts) for x in some):
                rows = zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns)), strict=True)
                ids = batch.column(0)
                places = [bundle.add(record(k, url, payload.encode(), digest, to, date)) for k, url, payload, digest, to in rows]
                frame, offset, length = (pa.array(x, pa.int32()) for x in zip(*places, strict=True))
                yield pa.RecordBatch.from_arrays([ids, pa.array([name] * len(ids)), frame, offset, length], ["page_id", "bundle", "frame", "offset", "length"])
            bundle.close()

    index = fresh_folder(pages.sparkSession, "page_index")
    pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, INDEX).write.parquet(index)
    return pages.sparkSession.read.schema(INDEX).parquet(index)


@lru_cache(maxsize=64)
def frame_places(folder: str, bundle: str) -> list[tuple[int, int]]:
    """Start and packed length of each frame, from the seek table at the bundle's end."""
    with open_file(folder, bundle) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEK_END:
            raise ValueError(f"{bundle} has no seek table")
        table = file.read_at(8 * count, size - 9 - 8 * count)
    places, at = [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        places.append((at, packed))
        at += packed
    return places


def read_frame(folder: str, bundle: str, frame: int) -> bytes:
    """One frame's records; no other frame is read."""
    start, length = frame_places(folder, bundle)[frame]
    with open_file(folder, bundle) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(length, start))


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC header, HTTP header and payload."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = lambda lines: dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])
    warc = fields(head)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """Every record as read from its bundle: id, payload size and digest, type, and the page it refers to.

    A response's digest is computed from the payload that was read.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, frame, places in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                data, rows = read_frame(folder, bundle, frame), []
                for place in places:
                    warc, http, payload = parse_record(data[place["offset"] : place["offset"] + place["length"]])
                    name, to = warc["WARC-Record-ID"][10:-1], warc.get("WARC-Refers-To")
                    digest = hashlib.sha1(payload).hexdigest() if to is None else warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((int(name) if name else None, int(http["Content-Length"]) if to else len(payload), digest, warc["WARC-Type"], int(to[10:-1]) if to else None))
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    size = index.agg(F.sum(F.col("length").cast("long"))).first()[0] or 0
    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    frames = frames.repartition(1 + size // TASK_BYTES, "bundle", "frame")
    return frames.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then return what the archives hold of each."""
    folder = fresh_folder(spark, "page_archives")
    return read_bundles(write_bundles(with_revisits(spark.read.parquet(f"{sf_dir}/pages.parquet")), folder), folder)
