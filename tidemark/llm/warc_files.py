"""Streaming WARC files to and from rows of record chunks, inside tasks.

No step holds more of a record than one chunk: digests and gzip members are fed as chunks pass.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext

from tidemark.errors import TidemarkError
from tidemark.llm.tasks import Batches
from tidemark.sources.arrow_files import open_file_system

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "warc_header": pa.string(),
        "http_header": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha256_so_far": pa.string(),
    }
)
WRITTEN_COLUMNS = CHUNK_SCHEMA.names[:6]

_RECORD_END = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*(.*?)[ \t\r]*$", re.MULTILINE)
_MAX_HEADER_BYTES = 1 << 24
_BYTES_PER_BATCH = 4 << 20
_BUFFER_BYTES = 1 << 18
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class WarcError(TidemarkError):
    """An archive is cut short or damaged, or the chunks to be written are out of order."""


def write_drafts(batches: Batches, folder: str, level: int, file_bytes: int) -> Batches:
    """Write a task's chunks to hidden archives of about `file_bytes`, and give a row for each.

    Every attempt at a task has its own drafts, and only the rows of the one that counts survive.
    """
    files, root = open_file_system(folder)
    task = TaskContext.get()
    chunks = _iter_validated_chunks(batches)
    for number, first in enumerate(chunks):
        name = f"part-{task.partitionId():05d}-{number:03d}.warc.gz"
        draft = f".{name}.{task.taskAttemptId()}"
        with files.open_output_stream(f"{root}/{draft}", None, _BUFFER_BYTES) as stream:
            records = _write_records(stream, chain([first], chunks), level, file_bytes)
            file = {
                "draft": draft,
                "name": name,
                "records": records,
                "bytes": stream.tell(),
            }
        yield pa.RecordBatch.from_pylist([file])


def publish_drafts(batches: Batches, folder: str) -> Batches:
    """Give the listed drafts their names, unless an earlier attempt has."""
    files, root = open_file_system(folder)
    for batch in batches:
        for file in batch.to_pylist():
            if not files.get_file_info(f"{root}/{file['name']}").is_file:
                files.move(f"{root}/{file['draft']}", f"{root}/{file['name']}")
        yield batch.drop_columns("draft")


def read_files(batches: Batches, chunk_bytes: int) -> Batches:
    """The chunks of all records in the archives that a column of paths names."""
    held, size = [], 0
    for path in chain.from_iterable(batch[0].to_pylist() for batch in batches):
        for chunk in _read_file(path, chunk_bytes):
            held.append(chunk)
            size += sum(map(len, chunk[3:6]))
            if size >= _BYTES_PER_BATCH:
                yield pa.record_batch(list(zip(*held)), schema=CHUNK_SCHEMA)
                held, size = [], 0
    if held:
        yield pa.record_batch(list(zip(*held)), schema=CHUNK_SCHEMA)


def _iter_validated_chunks(batches: Batches) -> Iterator[tuple[bytes, bytes, bool]]:
    """What precedes each chunk's data in the file, the data, and whether it ends its record."""
    expected = None
    for batch in batches:
        for row in zip(*batch.columns):
            record_id, chunk_no, is_last, warc_header, http_header, data = (
                v.as_py() for v in row
            )
            if (record_id, chunk_no) != (expected or (record_id, 0)):
                raise WarcError(f"chunk {chunk_no} of {record_id} is out of order")
            expected = None if is_last else (record_id, chunk_no + 1)
            yield b"" if chunk_no else warc_header.encode() + http_header, data, is_last
    if expected:
        raise WarcError(f"the last chunk of {expected[0]} is missing")


def _write_records(
    stream: pa.NativeFile,
    chunks: Iterable[tuple[bytes, bytes, bool]],
    level: int,
    file_bytes: int,
) -> int:
    """Each record is a gzip member of its own, so that an index can point at it."""
    records, member = 0, None
    for headers, data, is_last in chunks:
        member = member or zlib.compressobj(level, wbits=_GZIP_WBITS)
        stream.write(member.compress(headers) + member.compress(data))
        if is_last:
            stream.write(member.compress(_RECORD_END) + member.flush())
            records, member = records + 1, None
            if stream.tell() >= file_bytes:
                break
    return records


def _read_file(path: str, chunk_bytes: int) -> Iterator[tuple]:
    files, name = open_file_system(path)
    with files.open_input_stream(name, None, _BUFFER_BYTES) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if name.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while header := _read_header(stream, _MAX_HEADER_BYTES):
                if header.strip():
                    yield from _read_record(
                        stream, header.decode(errors="replace"), chunk_bytes
                    )
        except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise WarcError(f"{path}: {error}") from error


def _read_header(stream: BinaryIO, at_most: int) -> bytes:
    """Lines up to and including the first blank one."""
    lines = []
    while at_most and (line := stream.readline(at_most)):
        lines.append(line)
        at_most -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_record(stream: BinaryIO, header: str, chunk_bytes: int) -> Iterator[tuple]:
    fields = {
        name.lower(): value for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }
    if (
        not header.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise WarcError(f"no record header at {header[:40]!r}")
    record_id = fields.get("warc-record-id")
    left = int(fields["content-length"])
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = _read_header(stream, min(left, _MAX_HEADER_BYTES)) if is_http else b""
    size = left = left - len(http_header)

    # A revisit or a segment declares the digest of a payload that it does not hold.
    is_whole = (
        fields.get("warc-type") != "revisit" and "warc-segment-number" not in fields
    )
    algorithm, _, declared = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    is_checked = is_whole and algorithm in ("md5", "sha1", "sha256", "sha512")
    digests = {
        name: hashlib.new(name) for name in ["sha256", *[algorithm] * is_checked]
    }
    for chunk_no in count():
        data = stream.read(min(left, chunk_bytes))
        if left and not data:
            raise WarcError(f"{record_id} is cut short")
        left -= len(data)
        for digest in digests.values():
            digest.update(data)
        if (
            not left
            and is_checked
            and not _matches_digest(declared, digests[algorithm].digest())
        ):
            raise WarcError(
                f"the payload of {record_id} does not have its declared digest"
            )
        so_far = size - left, digests["sha256"].hexdigest()
        yield record_id, chunk_no, not left, header, http_header, data, *so_far
        if not left:
            return


def _matches_digest(declared: str, digest: bytes) -> bool:
    in_base32 = base64.b32encode(digest).decode().lower().rstrip("=")
    return declared.rstrip("=") in (digest.hex(), in_base32)
