"""Read and write web archives (WARC 1.1) as a DataFrame of record chunks.

Each record spans one or more rows, keyed by `record_id` and `chunk_no`, with a size-limited chunk
of the payload in `data`. Every row includes `warc_header` and `http_header`, and `is_last` marks
the final chunk. This lets Spark process payloads of any size without loading them fully in memory.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    sequence,
    sha2,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.errors import DefinitionError
from tidemark.functions.basics import named, truncating_divide
from tidemark.llm.frames import join_lookup_table, store
from tidemark.llm.tasks import map_batches
from tidemark.llm.warc_files import (
    CHUNK_SCHEMA,
    WRITTEN_COLUMNS,
    publish_drafts,
    read_files,
    write_drafts,
)
from tidemark.storage import Folder, write_table

CHUNK_BYTES = 1 << 16
FILE_BYTES = 1 << 30
GZIP_LEVEL = 3
MIN_REVISIT_BYTES = 100

# Extension fields that link a record to its row and let a revisit be read without its response.
PAGE_ID = "Tidemark-Page-ID"
REFERS_TO_PAGE_ID = "Tidemark-Refers-To-Page-ID"
PAYLOAD_LENGTH = "Tidemark-Payload-Length"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def chunk_pages(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page to a chunked WARC record for `write_warc`. Other columns are dropped.

    The payload is binary or UTF-8 text; null is treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response record,
    and the rest become revisit records that reference it and have no payload. Rows tied on that id
    are all responses, and null ids sort last. A null URL is written as `about:blank`, and line
    breaks in URLs are percent-encoded.
    """
    if chunk_bytes < 1:
        raise DefinitionError("a chunk must hold at least one byte")
    payload = coalesce(named(payload_column).cast("binary"), lit(b""))
    df = pages.select(named(id_column), named(url_column), payload).toDF(
        "id", "url", "payload"
    )
    df = df.withColumn("digest", sha2("payload", 256))
    # Count short payloads too, so that a large number of empty pages is detected as a hot key.
    first_id = F.min(when(length("payload") >= min_revisit_bytes, col("id")))
    duplicates = df.groupBy(col("digest").alias("key"))
    duplicates = duplicates.agg(first_id.alias("first_id"), count("*").alias("n"))
    duplicates = store(duplicates.where("n > 1"), "payload-copies")
    df = join_lookup_table(df, col("digest"), duplicates, "copies", spread_by=col("id"))
    df = df.withColumn("refers_to", nullif(col("copies.first_id"), col("id")))

    http_fields = {
        "Content-Type": lit(content_type),
        "Content-Length": length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = when(col("refers_to").isNull(), col("payload")).otherwise(lit(b""))
    records = df.withColumns(
        {"http_header": http_header.cast("binary"), "body": body}
    ).select(
        _record_id(col("id")).alias("record_id"),
        _build_warc_header(captured_at or datetime.now(UTC)).alias("warc_header"),
        "http_header",
        "body",
    )
    chunk_no = col("chunk_no")
    last = truncating_divide(greatest(length("body") - 1, lit(0)), chunk_bytes).cast(
        "int"
    )
    data = substring("body", chunk_no * chunk_bytes + 1, chunk_bytes)
    chunks = records.withColumn("chunk_no", explode(sequence(lit(0), last)))
    return chunks.withColumns({"is_last": chunk_no == last, "data": data}).select(
        WRITTEN_COLUMNS
    )


def write_warc(
    chunks: DataFrame,
    folder: str,
    *,
    gzip_level: int = GZIP_LEVEL,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write chunks as `.warc.gz` files to an empty folder and return the manifest.

    A record's chunks must be contiguous and ordered within one partition, as produced by
    `chunk_pages` and `read_warc`; otherwise the write fails. The manifest lists each file's `name`,
    `records` and `bytes`. It is saved to `_manifest`, whose success marker indicates that the
    output is complete. Empty input produces no archive files.
    """
    target = Folder(chunks.sparkSession, folder)
    if target.matching("*"):
        raise DefinitionError(f"{folder} is not empty")
    target.create()
    write = partial(
        write_drafts, folder=target.uri, level=gzip_level, file_bytes=file_bytes
    )
    schema = "name string, records long, bytes long"
    staged = map_batches(
        chunks.select(WRITTEN_COLUMNS), write, f"draft string, {schema}"
    )
    files = map_batches(
        store(staged, "drafts"), partial(publish_drafts, folder=target.uri), schema
    )
    return write_table(files, f"{target.uri}/_manifest")


def read_warc(
    spark: SparkSession, folder: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files into a DataFrame of record chunks.

    `bytes_so_far` and `sha256_so_far` hold the cumulative size and digest of the record's payload
    through the end of each chunk. An empty payload produces one empty chunk. The read fails if a
    file is truncated or a payload does not match its declared digest.
    """
    if chunk_bytes < 1:
        raise DefinitionError("a chunk must hold at least one byte")
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    read = partial(read_files, chunk_bytes=chunk_bytes)
    return map_batches(
        reader.load(folder).select("path"), read, from_arrow_schema(CHUNK_SCHEMA)
    )


def warc_field(name: str) -> Column:
    """Extract a `warc_header` field by case-insensitive name, or null if missing or empty."""
    pattern = rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract("warc_header", pattern, 1), lit(""))


def _build_warc_header(captured_at: datetime) -> Column:
    is_revisit = col("refers_to").isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("id")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _escape_newlines(coalesce("url", lit("about:blank"))),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("refers_to"))),
        PAGE_ID: _escape_newlines(col("id")),
        REFERS_TO_PAGE_ID: _escape_newlines(col("refers_to")),
        PAYLOAD_LENGTH: length("payload"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_header").cast("long") + length("body"),
    }
    return _format_header("WARC/1.1", fields)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a CRLF-delimited header block, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _escape_newlines(value: Column) -> Column:
    cr_escaped = replace(value.cast("string"), lit("\r"), lit("%0D"))
    return replace(cr_escaped, lit("\n"), lit("%0A"))


def _record_id(page_id: Column) -> Column:
    """Derive a UUID from the page id and payload, so a revisit can compute its response's id."""
    id_hash = sha2(concat_ws(":", page_id.cast("string"), "digest"), 256)
    groups = (
        substring(id_hash, *part)
        for part in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 12))
    )
    return format_string("<urn:uuid:%s-%s-8%s-8%s-%s>", *groups)
