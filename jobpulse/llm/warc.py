"""WARC archives in seekable Zstandard bundles.

A bundle holds groups of records, each group compressed as a frame of its own, and
ends with a table of the frames' sizes inside a skippable frame. Any reader of
Zstandard can read the whole file; one that knows the table can decompress a single
frame. The index maps each record to its file, frame and place in the frame.
A page whose payload another page has too is a short ``revisit`` record that names it.
"""

from __future__ import annotations

import base64
import posixpath
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.config import run_folder
from jobpulse.llm.texts import prepare_workers, stored
from jobpulse.sources.tables import read_table

#: Bytes of records in a frame and of compressed frames in a bundle, about.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28

#: Payloads smaller than this are stored again rather than referred to.
LEAST_REVISITED = 0

#: Magic numbers of the seekable format: the skippable frame that holds the table, and the table's end.
TABLE_FRAME, TABLE_END = 0x184D2A5E, 0x8F92EAB1

_INDEX = "page_id string, file string, frame bigint, frame_start bigint, frame_bytes bigint, offset bigint, length bigint"
_RECORD = "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"


def record(page: str, url: str, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers only, with the length of the payload it stands for."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    names = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Target-URI": " ".join(url.split()), "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        names |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    names |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in names.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of the record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


class Bundle:
    """Writes one bundle; it gets its name only once complete, so that a lost task leaves no half file under it."""

    def __init__(self, folder: str):
        import zstandard
        from pyarrow import fs

        self.store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        self.store.create_dir(root, recursive=True)
        self.path = posixpath.join(root, f"{uuid.uuid4().hex}.warc.zst")
        self.name = posixpath.basename(self.path)
        self.out, self.compress = self.store.open_output_stream(f"{self.path}.part"), zstandard.ZstdCompressor(level=3).compress
        self.sizes: list[tuple[int, int]] = []
        self.written = 0

    def add(self, records: list[tuple[str, bytes]]) -> list[tuple]:
        raw = b"".join(x for _, x in records)
        packed = self.compress(raw)
        self.out.write(packed)
        rows, at = [], 0
        for page, x in records:
            rows.append((page, self.name, len(self.sizes), self.written, len(packed), at, len(x)))
            at += len(x)
        self.sizes.append((len(packed), len(raw)))
        self.written += len(packed)
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *x) for x in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, TABLE_END)
        self.out.write(struct.pack("<II", TABLE_FRAME, len(table)) + table)
        self.out.close()
        self.store.move(f"{self.path}.part", self.path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every page and return the index; NULL html is an empty payload, a NULL url an empty one.

    Of pages with equal payloads, the one with the largest page_id holds it. The largest
    is found by a combining aggregate, so a payload shared by many pages gathers nowhere.
    """
    prepare_workers(pages.sparkSession)
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    shared = rows.filter(F.col("size") >= LEAST_REVISITED).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n")
    joined = rows.join(shared, "digest", "left").select(F.col("page_id").cast("string"), "url", "html", "size", "digest", F.when(F.col("holder") != F.col("page_id"), F.col("holder").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, waiting, size = None, [], 0

        def index(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.string() if i < 2 else pa.int64()) for i, x in enumerate(zip(*rows, strict=True))], [x.split()[0] for x in _INDEX.split(", ")])

        for batch in batches:
            for page, url, text, n, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.append((page, record(page, url, text.encode(), n, base64.b32encode(bytes.fromhex(digest)).decode(), refers_to)))
                size += len(waiting[-1][1])
                if size >= FRAME_BYTES:
                    bundle = bundle or Bundle(folder)
                    yield index(bundle.add(waiting))
                    waiting, size = [], 0
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if waiting:
            bundle = bundle or Bundle(folder)
            yield index(bundle.add(waiting))
        if bundle:
            bundle.close()

    return stored(joined.mapInArrow(write, _INDEX), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every indexed record, read frame by frame: its payload's size and digest, its type, and the page it refers to."""
    prepare_workers(index.sparkSession)
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + max(size // BUNDLE_BYTES, min(size // FRAME_BYTES, 4 * index.sparkSession.sparkContext.defaultParallelism))
    frames = index.repartition(tasks, "file", "frame", "frame_start", "frame_bytes").groupBy("file", "frame", "frame_start", "frame_bytes").agg(F.collect_list(F.struct("offset", "length")).alias("records"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        import zstandard
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(posixpath.join(root, row["file"])) as source:
                    source.seek(row["frame_start"])
                    raw = zstandard.ZstdDecompressor().decompress(source.read(row["frame_bytes"]))
                found = []
                for place in row["records"]:
                    fields, http, payload = parse_record(raw[place["offset"]:place["offset"] + place["length"]])
                    page, digest = (fields[k].split(":", 2)[-1].rstrip(">") for k in ("WARC-Record-ID", "WARC-Payload-Digest"))
                    refers_to = fields["WARC-Refers-To"].split(":", 2)[-1].rstrip(">") if "WARC-Refers-To" in fields else None
                    if refers_to is None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"payload of page {page} in {row['file']} is damaged")
                    found.append((page, int(http["Content-Length"]), digest, fields["WARC-Type"], refers_to))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if i == 1 else pa.string()) for i, x in enumerate(zip(*found, strict=True))], [x.split()[0] for x in _RECORD.split(", ")])

    return frames.mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to archives and read back."""
    pages, folder = read_table(spark, base, "pages"), run_folder(spark, "warc")
    kind = pages.schema["page_id"].dataType
    found = read_archives(write_archives(pages, folder), folder)
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
