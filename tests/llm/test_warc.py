"""Test WARC reading and writing with exact round trips and by parsing the files directly."""

import base64
import gzip
import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import PythonException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)
from tests.support import assert_equals_sql
from tidemark.errors import DefinitionError
from tidemark.jobs.catalog import expected_sql
from tidemark.llm import warc
from tidemark.llm.queries import archived_pages

PAGE_SCHEMA = "page_id long, url string, html string"
SHARED_TEXT = "é" * 50
PAGES = [
    *(
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ),
    (10, None, "WARC/1.1\r\n\r\nHTTP/1.1 200 OK\r\n\r\n"),
    (11, "https://example.com/\r\nWARC-Type: revisit", generate_text(0, 60_000)),
    *((page_id, "https://example.com/short", "y" * 99) for page_id in (12, 13)),
    *(
        (page_id, "https://example.com/copy", SHARED_TEXT)
        for page_id in range(320, 19, -1)
    ),
]


def reassemble_payloads(chunks_df):
    """Concatenate each record's chunks, verifying the cumulative byte count and SHA-256."""
    payloads = defaultdict(bytes)
    for chunk in sorted(records(chunks_df), key=lambda chunk: chunk["chunk_no"]):
        payloads[chunk["record_id"]] += chunk["data"]
        partial_payload = payloads[chunk["record_id"]]
        assert chunk["bytes_so_far"] == len(partial_payload)
        assert chunk["sha256_so_far"] == hashlib.sha256(partial_payload).hexdigest()
    return payloads


def test_query_matches_reference_sql_on_edge_case_pages(spark, tmp_path):
    pages_df = with_conflicting_columns(table(spark, PAGE_SCHEMA, PAGES))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    result = archived_pages(spark, str(tmp_path)).toArrow()
    assert_equals_sql(result, expected_sql(archived_pages), tmp_path)


def test_payloads_round_trip_through_write_and_rewrite(spark, tmp_path):
    first_dir = str(tmp_path / "first copy")
    second_dir = str(tmp_path / "second")
    chunks_df = warc.chunk_pages(table(spark, PAGE_SCHEMA, PAGES), chunk_bytes=1000)
    manifest = records(warc.write_warc(chunks_df, first_dir, file_bytes=5000))
    assert sum(file["records"] for file in manifest) == len(PAGES)
    warc.write_warc(warc.read_warc(spark, first_dir, chunk_bytes=7777), second_dir)
    round_trip_df = warc.read_warc(spark, second_dir, chunk_bytes=4096)
    assert round_trip_df.selectExpr("max(length(data))").first()[0] == 4096
    expected = [
        b"" if page_id > 20 else (html or "").encode() for page_id, _, html in PAGES
    ]
    assert sorted(reassemble_payloads(round_trip_df).values()) == sorted(expected)

    headers = []
    for path in (tmp_path / "second").glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            raw_header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = raw_header.decode().split("\r\n")
            headers.append(dict(line.split(": ", 1) for line in lines))
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert version == "WARC/1.1" and remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    record_ids = {header[warc.PAGE_ID]: header["WARC-Record-ID"] for header in headers}
    assert len(set(record_ids.values())) == len(PAGES)
    assert {header.get("WARC-Refers-To") for header in headers} == {
        None,
        record_ids["20"],
    }
    with pytest.raises(DefinitionError, match="not empty"):
        warc.write_warc(chunks_df, first_dir)


def test_handles_duplicate_and_null_page_ids(spark, tmp_path):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(1, "u", SHARED_TEXT), (1, "u", SHARED_TEXT), (None, None, SHARED_TEXT)],
    )
    warc.write_warc(warc.chunk_pages(pages_df), str(tmp_path))
    fields = map(warc.warc_field, ("WARC-Type", warc.PAGE_ID, "WARC-Target-URI"))
    actual = warc.read_warc(spark, str(tmp_path)).select(*fields).collect()
    assert sorted(actual) == [
        *[("response", "1", "u")] * 2,
        ("revisit", None, "about:blank"),
    ]


def build_third_party_archive(payload):
    """Build a synthetic uncompressed archive that mimics a third-party WARC writer."""
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:example:1>\r\n"
        b"WARC-Payload-Digest: sha1:"
        + digest
        + b"\r\ncontent-length: 5\r\n\r\n"
        + payload
    )


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(build_third_party_archive(b"hello\r\n\r\n"))
    chunks_df = warc.read_warc(spark, str(tmp_path), chunk_bytes=2)
    assert reassemble_payloads(chunks_df) == {"<urn:example:1>": b"hello"}


@pytest.mark.parametrize(
    ("payload", "fault"), [(b"hel", "cut short"), (b"jello", "digest")]
)
def test_raises_on_corrupt_archive(spark, tmp_path, payload, fault):
    (tmp_path / "damaged.warc").write_bytes(build_third_party_archive(payload))
    with pytest.raises(PythonException, match=fault):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_rejects_out_of_order_chunks(spark, tmp_path):
    chunks_df = warc.chunk_pages(
        table(spark, PAGE_SCHEMA, [(1, "u", "abc")]), chunk_bytes=1
    )
    with pytest.raises(PythonException, match="out of order"):
        warc.write_warc(chunks_df.filter("chunk_no <> 1"), str(tmp_path))
