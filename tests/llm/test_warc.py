"""WARC archives are well formed, deduplicate payloads and round-trip every page."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from firstrung.llm.queries import archived_pages
from firstrung.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows, table
from tests.results import collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"
# Synthetic payloads that mimic WARC record delimiters and headers.
NESTED_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nx\r\n\r\n\r\n"
FALSE_RECORD_BOUNDARIES = ["\r\n", "\r\n\r\n", "a\r\n\r", NESTED_RECORD]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_gzip_members(archive_dir: Path) -> list[tuple[dict, bytes]]:
    """Return each record's headers and block, asserting one record per gzip member."""
    records = []
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            remaining = decompressor.unused_data
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert decompressor.eof and version == "WARC/1.1"
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            records.append((fields, block[:-4]))
    return sorted(records, key=lambda record: record[0]["WARC-Target-URI"])


def test_archives_sample_edge_case_large_and_duplicate_pages(spark, sample_dir, corpus):
    payloads = [html for (html,) in read_stored_rows(sample_dir, "pages", "html")]
    payloads += [
        *EDGE_CASE_TEXTS * 2,
        *FALSE_RECORD_BOUNDARIES,
        "long " * 3_500_000,
        *["<p>copied</p>"] * 150,
    ]
    pages = [(n, f"https://example.com/{n}", html) for n, html in enumerate(payloads)]
    last_id_by_payload = {(html or "").encode(): n for n, _, html in pages}
    expected = []
    for n, _, html in pages:
        payload = (html or "").encode()
        outcome = (
            ("response", None)
            if last_id_by_payload[payload] == n
            else ("revisit", last_id_by_payload[payload])
        )
        expected.append((n, len(payload), digest(payload), *outcome))
    assert collect_sorted_rows(archived_pages(spark, corpus(pages=pages))) == expected


def test_revisit_omits_payload_and_references_response(spark, tmp_path):
    pages = [
        (1, "http://example.com/a\r\nWARC-Type: x", "é"),
        (2, "http://example.com/b", "é"),
    ]
    captured_at = datetime(2024, 5, 1, 12, tzinfo=UTC)
    write_archives(
        table(spark, SCHEMA, pages), f"{tmp_path}/out", captured_at=captured_at
    )
    (revisit, http_header), (response, block) = read_gzip_members(tmp_path / "out")

    assert block == http_header + "é".encode() and http_header.startswith(
        b"HTTP/1.1 200 OK\r\n"
    )
    assert (revisit["WARC-Type"], response["WARC-Type"]) == ("revisit", "response")
    assert revisit["WARC-Target-URI"] == "http://example.com/a%0D%0AWARC-Type:%20x"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == response["WARC-Target-URI"]
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2024-05-01T12:00:00Z"
    )
    assert revisit["WARC-Payload-Digest"] == f"sha1:{digest('é'.encode())}"


def test_binary_payloads_round_trip_and_can_be_deduplicated_again(spark, tmp_path):
    payloads = [b"\xff\x00", b"\xff\x00", bytes(range(256)), bytes(range(256))]
    pages = [
        (n, f"http://example.com/{n}", payload) for n, payload in enumerate(payloads)
    ]
    pages_df = table(spark, "page_id bigint, url string, payload binary", pages)
    for min_bytes, expected_revisits in ((3, [(2, 3)]), (2, [(0, 1), (2, 3)])):
        write_archives(
            pages_df, f"{tmp_path}/{min_bytes}", min_bytes, payload="payload"
        )
        pages_df = resolve_revisits(read_archives(spark, f"{tmp_path}/{min_bytes}"))
        assert collect_sorted_rows(pages_df, "page_id", "url", "payload") == pages
        assert (
            collect_sorted_rows(
                pages_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
            )
            == expected_revisits
        )


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark, tmp_path):
    pages = [(None, None, "x"), (1, "", "x"), (1, "", "x")]
    pages += [(1, "http://a", None), (1, "http://b", "")]
    write_archives(
        table(spark, f"{SCHEMA}, payload int, capture int", pages), f"{tmp_path}/out"
    )
    records_df = resolve_revisits(read_archives(spark, f"{tmp_path}/out"))
    assert collect_sorted_rows(
        records_df, "page_id", "url", "record_type", "payload"
    ) == [
        (None, "about:blank", "revisit", b"x"),
        (1, "about:blank", "response", b"x"),
        (1, "http://a", "revisit", b""),
        (1, "http://b", "response", b""),
    ]


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately corrupted: Content-Length exceeds the actual block size.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record))
    with pytest.raises(Exception, match="cut.warc.gz ends within a record"):
        read_archives(spark, str(tmp_path)).collect()


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_archives(table(spark, SCHEMA, []), str(tmp_path))


def test_empty_corpus_produces_no_records(spark, corpus):
    assert collect_sorted_rows(archived_pages(spark, corpus())) == []
