"""WARC archives: writing, normalising archives compressed as one stream, reading by offset.

Many crawlers compress a whole archive as a single gzip stream, in which no record can be reached
without inflating all before it. ``normalise_archives`` inflates such a stream once, writes every
record as a gzip member of its own and puts an offset index beside the archive.

Every task writes files of its own, under names that no other attempt uses, on storage that all
executors share. A file counts only once its task has reported it, so what a lost executor leaves
behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BufferedReader
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.storage import stored
from shipshape.llm.texts import utf8
from shipshape.session import join_small

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Uncompressed size at which a writing task begins another archive.
ARCHIVE_BYTES = 1 << 30
LEVEL = 4
#: Payload bytes that a reading task passes on at once.
BATCH_BYTES = 8 << 20

RECORD_SCHEMA = (
    "record_id string, uri string, record_type string, refers_to string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def open_folder(path: str) -> tuple[FileSystem, str]:
    """The file system of a folder's address, and the folder's path there."""
    return FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}".encode() for name, value in headers.items() if value is not None]
    return b"\r\n".join([VERSION, *lines, b"Content-Length: %d" % len(block), b"", block, b"", b""])


def page_record(key: str, uri: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """A response record, or a revisit of the record ``first`` without the payload."""
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(key, safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else quote(uri, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": None if first is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if first is None else f"<urn:page:{quote(first, safe='')}>",
        "Content-Type": "application/http; msgtype=response",
    }
    return record(headers, http + payload if first is None else http)


def read_record(stream: BufferedReader | gzip.GzipFile) -> tuple[dict[str, str], bytes] | None:
    """The next record's headers, by lower-case name, and its block; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    headers, name = {}, ""
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the archive ends within a record's headers")
        if line[:1] in b" \t" and name:
            headers[name] += " " + line.decode("utf-8", "replace").strip()
            continue
        name, _, value = line.decode("utf-8", "replace").partition(":")
        name = name.strip().lower()
        headers[name] = value.strip()
    size = int(headers["content-length"])
    block = stream.read(size)
    if len(block) < size:
        raise ValueError(f"the archive ends within record {headers.get('warc-record-id')}")
    return headers, block


def _reports(df: DataFrame, run, label: str) -> DataFrame:
    """The files that tasks report, kept as a table so that they are written once."""
    return stored(df.mapInArrow(run, "archive string, records bigint"), label)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Writes a record per page to archives compressed as one stream; returns ``archive``, ``records``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id
    is a response and the others are revisits that refer to it; rows that repeat that id are
    responses too. A missing payload counts as empty. A missing id is written as an empty one.
    """
    page = pages.select(
        F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"), utf8(F.col(payload_col)).alias("payload")
    ).withColumn("digest", F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha1("payload")))
    repeated = (
        page.where("digest IS NOT NULL").groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = join_small(page, repeated, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "uri", "payload",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("first"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        archives, counts, out, size = [], [], None, 0
        for batch in batches:
            for key, uri, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or size >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                        sink.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    sink = files.open_output_stream(f"{root}/{name}", compression=None)
                    out, size = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=LEVEL), 0
                    archives.append(name)
                    counts.append(0)
                data = page_record(key, uri, payload, first, date)
                out.write(data)
                size += len(data)
                counts[-1] += 1
        if out is not None:
            out.close()
            sink.close()
        yield pa.RecordBatch.from_pydict(
            {"archive": pa.array([f"{folder}/{a}" for a in archives], pa.string()), "records": pa.array(counts, pa.int64())}
        )

    return _reports(rows, run, "archives")


def _one_task_each(archives: DataFrame) -> DataFrame:
    return archives.select("archive").repartition(max(1, archives.count()))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives with every record a gzip member of its own; returns ``archive``, ``records``.

    Beside each new archive stands ``<archive>.index``: a JSON line with ``offset``, ``length``,
    ``id`` and ``type`` for each record, in order. Archives may hold one gzip stream or several. A
    damaged or truncated archive is an error. One record at a time is held in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = open_folder(folder)
        target.create_dir(root, recursive=True)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                source, path = FileSystem.from_uri(archive)
                name, offset, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                with (
                    source.open_input_stream(path, compression=None) as raw,
                    gzip.GzipFile(fileobj=raw) as inflated,
                    BufferedReader(inflated, 1 << 20) as stream,
                    target.open_output_stream(f"{root}/{name}", compression=None) as out,
                    target.open_output_stream(f"{root}/{name}.index", compression=None) as index,
                ):
                    while found := read_record(stream):
                        headers, block = found
                        given = {k: v for k, v in headers.items() if k != "content-length"}
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                        member = packer.compress(record(given, block)) + packer.flush()
                        out.write(member)
                        entry = {
                            "offset": offset, "length": len(member),
                            "id": headers.get("warc-record-id"), "type": headers.get("warc-type"),
                        }
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                        count += 1
                yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    return _reports(_one_task_each(archives), run, "normalised-archives")


def _key(value: str | None) -> str | None:
    return None if value is None else unquote(value.strip("<>").removeprefix("urn:page:"))


def parse_page(headers: dict[str, str], block: bytes) -> tuple:
    """A record's values in the order of ``RECORD_SCHEMA``.

    Size and digest of a response are those of the payload read, of a revisit those it states.
    """
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, size = headers.get("warc-type"), len(payload)
    digest = None if kind == "revisit" else payload_digest(payload)
    if kind == "revisit":
        stated = dict(line.lower().split(b":", 1) for line in http.split(b"\r\n")[1:])
        size = int(stated.get(b"content-length", 0))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        payload = None
    return (
        _key(headers.get("warc-record-id")), headers.get("warc-target-uri"), kind,
        _key(headers.get("warc-refers-to")), size, digest, payload,
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of normalised archives, each reached by its offset in the index."""
    fields = [f.split() for f in RECORD_SCHEMA.split(", ")]
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)], names=[n for n, _ in fields]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = FileSystem.from_uri(archive)
                rows, held = [], 0
                with files.open_input_file(path) as source, files.open_input_stream(f"{path}.index") as index:
                    for line in BufferedReader(index):
                        entry = json.loads(line)
                        source.seek(entry["offset"])
                        member = gzip.GzipFile(fileobj=pa.BufferReader(source.read(entry["length"])))
                        rows.append(parse_page(*read_record(member)))
                        held += rows[-1][4]
                        if held >= BATCH_BYTES:
                            yield as_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield as_batch(rows)

    return _one_task_each(archives).mapInArrow(run, RECORD_SCHEMA)
