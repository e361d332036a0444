"""Tests for writing and reading deduplicated WARC archives."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import length

from airledger.llm import warc
from airledger.llm.queries import archived_pages
from airledger.llm.warc import (
    index_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from airledger.statements import load_statement
from tests.compare import assert_same_rows
from tests.llm.corpus import run_corpus_sql, add_conflicting_columns

CAPTURES_SCHEMA = (
    "page_id BIGINT, url STRING, fetched_at TIMESTAMP, http_head BINARY, payload BINARY"
)
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
# Synthetic payload that mimics a WARC record boundary.
EMBEDDED_WARC_HEADER_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def archive(spark, output_dir, payloads, **options):
    rows = [
        (page_id, f"http://example.com/{page_id}", NOON, None, payload)
        for page_id, payload in payloads
    ]
    write_archives(
        add_conflicting_columns(spark.createDataFrame(rows, CAPTURES_SCHEMA)),
        str(output_dir),
        **options,
    )
    return read_archives(spark, str(output_dir))


def members(archive_dir):
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_payloads_are_deduplicated_and_round_trip(spark, tmp_path):
    payloads = [
        (1, EMBEDDED_WARC_HEADER_PAYLOAD),
        (3, EMBEDDED_WARC_HEADER_PAYLOAD),
        (2, EMBEDDED_WARC_HEADER_PAYLOAD),
        (4, None),
        (5, b""),
        (6, b"x" * (17 << 20)),
        (7, b"y"),
        (7, b"y"),
        (None, b"y"),
    ]
    records = archive(spark, tmp_path / "out", payloads, archive_bytes=500)
    index = index_records(records).orderBy("page_id").collect()
    assert [
        (row.page_id, row.refers_to) for row in index if row.record_type == "revisit"
    ] == [(None, 7), (1, 3), (2, 3), (4, 5)]
    expected = {page_id: payload or b"" for page_id, payload in payloads}
    assert len(index) == len(payloads)
    for row in index:
        payload = expected[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
    assert (
        sum(
            EMBEDDED_WARC_HEADER_PAYLOAD in member
            for member in members(tmp_path / "out")
        )
        == 1
    )
    assert {
        row.page_id: bytes(row.payload) for row in resolve_revisits(records).collect()
    } == expected


def test_each_record_is_a_gzip_member_with_standard_headers(foreign_spark, tmp_path):
    http_head = b"HTTP/1.1 404 Not Found\r\n\r\n"
    rows = [
        (1, "http://example.com/é\r\nWARC-Type: x", None, http_head, b"body"),
        (2, None, NOON, http_head, b"body"),
    ]
    write_archives(
        foreign_spark.createDataFrame(rows, CAPTURES_SCHEMA), str(tmp_path / "out")
    )
    response, revisit = sorted(members(tmp_path / "out"))
    assert response.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert response.endswith(
        b"Content-Length: 30\r\n\r\n" + http_head + b"body\r\n\r\n"
    )
    assert revisit.endswith(b"Content-Length: 26\r\n\r\n" + http_head + b"\r\n\r\n")
    assert {
        response.split(b"\r\n")[2].replace(b"Record-ID", b"Refers-To"),
        b"WARC-Refers-To-Date: 2024-03-01T12:00:00Z",
        b"WARC-Date: 1970-01-01T00:00:00Z",
        b"WARC-Target-URI: http://example.com/%C3%A9%0D%0AWARC-Type:%20x",
    } <= set(revisit.split(b"\r\n"))


def test_payloads_below_min_bytes_skip_deduplication_until_rewritten(spark, tmp_path):
    records = archive(
        spark,
        tmp_path / "old",
        [(1, b"ab"), (2, b"ab"), (3, b"abc"), (4, b"abc")],
        min_bytes=3,
    )
    assert [
        row.page_id for row in records.filter("record_type = 'revisit'").collect()
    ] == [3]
    write_archives(resolve_revisits(records), str(tmp_path / "new"))
    index = index_records(read_archives(spark, str(tmp_path / "new")))
    assert dict(index.select("page_id", "refers_to").collect()) == {
        1: 2,
        2: None,
        3: 4,
        4: None,
    }
    with pytest.raises(Exception, match="no response for the revisit"):
        resolve_revisits(records.filter("page_id != 4")).collect()


def test_reads_third_party_archives_and_reports_corrupt_file_name(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    response = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: dns:a\r\n b\r\n"
    response += b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(warcinfo + response)
    assert [
        (row.url, row.payload) for row in read_archives(spark, str(tmp_path)).collect()
    ] == [("dns:a b", b"abc")]
    # Truncate the record to simulate a corrupt archive.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(response[:-6]))
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_payloads_round_trip_with_malformed_http_headers(spark, tmp_path):
    status = b"HTTP/1.1 200 OK"
    payload = b"\nfirst\r\n\r\nsecond\n\nthird"
    # Map each synthetic malformed HTTP header block to its expected stored form.
    header_cases = {
        status: status + b"\r\n\r\n",
        status + b"\r\n": status + b"\r\n\r\n",
        status + b"\nA: b\n\n": status + b"\nA: b\n\n",
        status + b"\r\n\r\nA: b\r\n\r\n": status + b"\r\nA: b\r\n\r\n",
        b"": b"\r\n\r\n",
    }
    rows = [
        (page_id, None, NOON, http_head, payload)
        for page_id, http_head in enumerate(header_cases)
    ]
    write_archives(
        spark.createDataFrame(rows, CAPTURES_SCHEMA),
        str(tmp_path / "out"),
        min_bytes=1000,
    )
    records = read_archives(spark, str(tmp_path / "out")).orderBy("page_id").collect()
    assert [(row.http_head, row.payload) for row in records] == [
        (http_head, payload) for http_head in header_cases.values()
    ]


def test_digest_collision_does_not_deduplicate_distinct_payloads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        warc, "payload_digest", lambda payload: length(payload).cast("string")
    )
    payloads = [(1, b"ab"), (2, b"cd"), (3, b"efg"), (4, b"efg")]
    records = (
        resolve_revisits(archive(spark, tmp_path / "out", payloads))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.page_id, row.payload) for row in records] == payloads
    assert [row.page_id for row in records if row.record_type == "revisit"] == [3]


def test_empty_table(spark, tmp_path):
    assert index_records(archive(spark, tmp_path / "out", [])).isEmpty()


def test_archived_pages_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        archived_pages(spark, medium_dir),
        run_corpus_sql(load_statement("llm/archived_pages"), medium_dir),
    )
