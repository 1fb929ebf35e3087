"""Tests for writing and reading WARC archives. All pages and URLs are synthetic."""

import gzip
import io
import zlib
from hashlib import sha256

import pytest

from storekpi.llm.queries import archived_pages
from storekpi.llm.warc import (
    deduplicate_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from storekpi.llm.warc_format import Record, format_record, parse_records
from tests.llm.support import assert_matches_sql, generate_text, table
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.tables import utc

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Exactly 100 bytes, including a sequence that looks like a WARC record boundary.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n".ljust(99, ".")


def page(page_id: int | None, html: str | None) -> tuple:
    return page_id, f"https://example.test/{page_id}", html


def read_archive_records(archive_dir) -> list:
    """Return the records from all archives, checking that each is a separate gzip member."""
    records = []
    for file in sorted(archive_dir.glob("*.warc.gz")):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            [record] = parse_records(io.BytesIO(decompressor.decompress(remaining)))
            records.append(record)
            remaining = decompressor.unused_data
    return records


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_payloads_round_trip_and_large_payloads_are_deduplicated(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    archive_dir = tmp_path / "my crawl"
    long_text = generate_text(400_000, 0)
    responses = [
        page(1, WARC_LIKE_PAYLOAD),
        page(4, WARC_LIKE_PAYLOAD[:-1]),
        page(5, WARC_LIKE_PAYLOAD[:-1]),
        page(6, None),
    ]
    responses += [page(7, ""), page(7, ""), page(8, long_text)]
    revisits = [
        page(1, WARC_LIKE_PAYLOAD),
        page(None, WARC_LIKE_PAYLOAD),
        *[page(n, WARC_LIKE_PAYLOAD) for n in range(20, 60)],
    ]
    rows = [*revisits, page(9, long_text), *responses]
    files_df = write_archives(table(spark, rows, PAGE_SCHEMA), str(archive_dir))
    assert tuple(files_df.groupBy().sum().first()) == (
        len(responses),
        len(revisits) + 1,
    )

    resolved_df = resolve_revisits(read_records(spark, str(archive_dir)))
    expected = [(*row, "response", None) for row in responses] + [
        (*page(9, long_text), "revisit", 8)
    ]
    expected += [(*row, "revisit", 1) for row in revisits]
    assert_same_rows(
        rows_of(
            resolved_df.select("page_id", "url", "payload", "record_type", "refers_to")
        ),
        [
            (page_id, url, (html or "").encode(), *rest)
            for page_id, url, html, *rest in expected
        ],
    )
    records = read_archive_records(archive_dir)
    assert len({record.fields["warc-record-id"] for record in records}) == len(records)
    assert sum(record.payload == WARC_LIKE_PAYLOAD.encode() for record in records) == 1


def test_revisit_references_response_and_urls_cannot_inject_headers(spark, tmp_path):
    rows = [
        (2, None, WARC_LIKE_PAYLOAD),
        (1, "https://example.test/é b\r\nWARC-Type: forged", WARC_LIKE_PAYLOAD),
    ]
    write_archives(
        table(spark, rows, PAGE_SCHEMA),
        str(tmp_path),
        captured_at=utc("2025-03-01 12:00"),
    )
    by_type = {
        record.fields["warc-type"]: record for record in read_archive_records(tmp_path)
    }
    response = by_type["response"].fields
    revisit = by_type["revisit"].fields
    assert (
        response["warc-target-uri"]
        == "https://example.test/%C3%A9%20b%0D%0AWARC-Type:%20forged"
    )
    block_digest = sha256(by_type["response"].block).hexdigest()
    assert response["warc-block-digest"] == f"sha256:{block_digest}"
    assert revisit["warc-target-uri"] == "about:blank"
    assert (
        revisit["warc-payload-digest"]
        == f"sha256:{sha256(WARC_LIKE_PAYLOAD.encode()).hexdigest()}"
    )
    assert revisit["warc-refers-to"] == response["warc-record-id"]
    assert revisit["warc-refers-to-target-uri"] == response["warc-target-uri"]
    assert (
        revisit["warc-refers-to-date"]
        == response["warc-date"]
        == "2025-03-01T12:00:00Z"
    )
    assert revisit["warc-profile"].endswith("identical-payload-digest")


def test_third_party_archives_are_deduplicated_across_files(spark, tmp_path):
    def make_record(record_type: str, url: str, payload: str) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": "sha1:ABC",
        }
        return format_record(fields, payload.encode(), 1)

    source = tmp_path / "source"
    source.mkdir()
    (source / "c.warc.gz").write_bytes(
        make_record("request", "c", "") + make_record("revisit", "c", "")
    )
    with pytest.raises(Exception, match="No response for revisit"):
        deduplicate_archives(spark, str(source), str(tmp_path / "incomplete"))

    (source / "a.warc").write_bytes(
        gzip.decompress(make_record("response", "a", WARC_LIKE_PAYLOAD))
    )
    (source / "b.warc.gz").write_bytes(make_record("response", "b", WARC_LIKE_PAYLOAD))
    deduplicate_archives(spark, str(source), str(tmp_path / "target"))
    resolved_df = resolve_revisits(read_records(spark, str(tmp_path / "target")))
    assert sorted(
        rows_of(resolved_df.select("url", "record_type", "payload_bytes"))
    ) == [
        ("a", "response", 100),
        ("b", "revisit", 100),
        ("c", "revisit", 100),
    ]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_deduplication_preserves_capture_dates_and_http_headers(
    request, session, tmp_path
):
    def make_record(url: str, date: str, header: bytes) -> bytes:
        fields = {"WARC-Type": "response", "Content-Type": "application/http"}
        fields |= {"WARC-Target-URI": url, "WARC-Date": date}
        return format_record(fields, header + WARC_LIKE_PAYLOAD.encode(), 1)

    earlier = (
        "z",
        "2020-01-01T00:00:00Z",
        b"HTTP/1.0 404 Not Found\nContent-Type: text/plain\n\n",
    )
    later = "a", "2021-01-01T00:00:00Z", b"HTTP/1.1 410 Gone\r\n\r\n"
    spark = request.getfixturevalue(session)
    source = tmp_path / "in"
    target = tmp_path / "out"
    source.mkdir()
    (source / "a.warc.gz").write_bytes(make_record(*later) + make_record(*earlier))
    deduplicate_archives(spark, str(source), str(target))

    resolved_df = resolve_revisits(read_records(spark, str(target)))
    assert_same_rows(
        rows_of(
            resolved_df.select("url", "date", "http_header", "record_type", "payload")
        ),
        [
            (*earlier, "response", WARC_LIKE_PAYLOAD.encode()),
            (*later, "revisit", WARC_LIKE_PAYLOAD.encode()),
        ],
    )
    refers_to_dates = {
        record.fields.get("warc-refers-to-date")
        for record in read_archive_records(target)
    }
    assert refers_to_dates == {None, earlier[1]}


@pytest.mark.parametrize(
    "block, header, payload",
    [
        (b"HTTP/1.1 200 OK\r\n\r\na\n\nb", b"HTTP/1.1 200 OK\r\n\r\n", b"a\n\nb"),
        (b"HTTP/1.0 200 OK\n\na\r\n\r\nb", b"HTTP/1.0 200 OK\n\n", b"a\r\n\r\nb"),
        (b"HTTP/1.1 204 No Content\r\n", b"HTTP/1.1 204 No Content\r\n\r\n", b""),
        (b"", b"", b""),
    ],
)
def test_payload_starts_after_first_blank_line(block, header, payload):
    record = Record({"content-type": "application/http"}, block)
    assert (record.http_header, record.payload) == (header, payload)


def test_invalid_utf8_in_header_is_replaced():
    [record] = parse_records(
        io.BytesIO(b"WARC/1.0\r\nA: caf\xe9\r\nContent-Length: 1\r\n\r\nx")
    )
    assert (record.fields["a"], record.block) == ("caf\ufffd", b"x")


@pytest.mark.parametrize(
    "damaged", [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut"]
)
def test_corrupt_archive_raises_value_error(damaged):
    with pytest.raises(ValueError, match="WARC record"):
        list(parse_records(io.BytesIO(damaged)))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path)).isEmpty()
    assert resolve_revisits(read_records(spark, str(tmp_path))).isEmpty()


def test_supplied_pages_match_sql_definition(spark, supplied):
    assert_matches_sql(
        archived_pages(spark, supplied), "archived_pages", supplied, "pages"
    )
