"""Read plain or gzipped WARC archives (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wattfold.llm.workers import prepare_workers
from wattfold.sources.files import Folder

RECORD_FIELDS = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "profile": pa.string(),
        "payload_digest": pa.string(),
        "etag": pa.string(),
        "last_modified": pa.string(),
        "refers_to": pa.string(),
        "refers_to_date": pa.timestamp("us", "UTC"),
        "truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)
MALFORMED = "malformed"
GZIP_MAGIC = b"\x1f\x8b"
STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})\b")
BATCH_BYTES, BATCH_ROWS = 4 * 1024 * 1024, 4096
MAX_RECORD_BYTES = 1024 * 1024 * 1024
# Headers, or lines between records, that exceed this size are treated as corrupt.
MAX_HEADER_BYTES = 1024 * 1024
# Maps Spark URI schemes to Arrow schemes for the file systems that tasks can stream from.
STREAMED_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfss": "abfss",
}


def read_warc(
    spark: SparkSession, path: str, *, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the records of all archives under a path. See :func:`parse_archives` for the output format.

    Tasks receive only the paths and stream the files, so archives can be any size and each task
    buffers a few MB of records at a time. On file systems that Arrow does not support, Spark loads
    each archive in full, with a 2 GB limit.
    """
    archives = spark.read.format("binaryFile").load(path)
    if urlsplit(Folder(spark, path).full_path()).scheme in STREAMED_SCHEMES:
        return _parse_all(archives.select("path"), max_record_bytes)
    return parse_archives(archives, max_record_bytes=max_record_bytes)


def parse_archives(
    archives: DataFrame, *, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Parse archives from the ``path`` and ``content`` columns into one row per record.

    HTTP responses are split into ``status``, ``headers`` and ``payload``, which keeps its transfer and
    content encodings. Other blocks go entirely into ``payload``. Missing fields and invalid dates are null.
    Each corrupt section produces one row of type ``malformed``, and parsing resumes at the next record
    unless decompression fails. Blocks larger than ``max_record_bytes`` are cut to that size and flagged as
    ``truncated``. Null or empty archives and empty input produce no rows.
    """
    return _parse_all(archives.select("path", "content"), max_record_bytes)


def _parse_all(archives: DataFrame, max_record_bytes: int) -> DataFrame:
    prepare_workers(archives.sparkSession)
    return archives.mapInArrow(
        partial(_parse_batches, max_record_bytes=max_record_bytes),
        from_arrow_schema(RECORD_FIELDS),
    )


def _open_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, io.BufferedReader]]:
    for archive in (row for batch in batches for row in batch.to_pylist()):
        if "content" in archive:
            raw_stream = io.BytesIO(archive["content"] or b"")
        else:
            scheme, _, location = archive["path"].partition(":")
            fs, file_path = FileSystem.from_uri(
                f"{STREAMED_SCHEMES[scheme]}:{quote(location, safe='/:@')}"
            )
            raw_stream = fs.open_input_stream(
                file_path, compression=None, buffer_size=BATCH_BYTES
            )
        with io.BufferedReader(raw_stream) as stream:
            yield archive["path"], stream


def _parse_batches(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path, stream in _open_archives(batches):
        for record in _iter_records(stream, max_record_bytes):
            records.append(record | {"archive": path})
            buffered_bytes += len(record.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES or len(records) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(records, RECORD_FIELDS)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_FIELDS)


def _iter_records(reader: io.BufferedReader, max_record_bytes: int) -> Iterator[dict]:
    stream = (
        gzip.open(reader)
        if reader.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
        else reader
    )
    in_corrupt_section = False
    try:
        for line in filter(
            bytes.strip, iter(partial(stream.readline, MAX_HEADER_BYTES), b"")
        ):
            record = (
                _record(stream, max_record_bytes) if line.startswith(b"WARC/") else None
            )
            if record or not in_corrupt_section:
                yield record or {"record_type": MALFORMED}
            in_corrupt_section = not record
    except (EOFError, gzip.BadGzipFile, zlib.error):
        # File system errors are not data corruption: let them fail the task so Spark retries it.
        yield {"record_type": MALFORMED}


def _record(stream: BinaryIO, max_record_bytes: int) -> dict | None:
    fields = {name.lower(): value for name, value in _read_header_fields(stream)}
    content_length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,10}", content_length):
        return None
    block = b"".join(_read_chunks(stream, min(int(content_length), max_record_bytes)))
    for _ in _read_chunks(stream, int(content_length) - len(block)):
        pass
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type", "").lower() or None,
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "fetched_at": _parse_timestamp(fields.get("warc-date")),
        "profile": fields.get("warc-profile"),
        "payload_digest": fields.get("warc-payload-digest"),
        "etag": fields.get("warc-etag"),
        "last_modified": fields.get("warc-last-modified"),
        "refers_to": fields.get("warc-refers-to"),
        "refers_to_date": _parse_timestamp(fields.get("warc-refers-to-date")),
        "truncated": "warc-truncated" in fields or len(block) < int(content_length),
        "payload": block,
    }
    if status_match := STATUS_LINE.match(block):
        response = io.BytesIO(block)
        response.readline()
        record |= {
            "status": int(status_match[1]),
            "headers": _read_header_fields(response),
            "payload": response.read(),
        }
    return record


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read up to ``length`` bytes in chunks of a few MB, so a corrupt length cannot cause an oversized allocation."""
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        length -= len(chunk)
        yield chunk


def _read_header_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read ``name: value`` lines up to an empty line. An indented line continues the previous field."""
    fields, remaining_bytes = [], MAX_HEADER_BYTES
    while (
        line := stream.readline(remaining_bytes)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        remaining_bytes -= len(line)
        if line[0] in " \t" and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _parse_timestamp(text: str | None) -> datetime | None:
    if not text:
        return None
    try:
        parsed = datetime.fromisoformat(text)
        return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    except (ValueError, OverflowError):
        return None
