"""Byte-exact round-trip tests for WARC records, WARC files and the content-addressed archive, using synthetic pages."""

import gzip
from datetime import datetime
from hashlib import sha1

import pytest
from pyspark.sql.functions import substring

from tests.llm.support import collect_by_id, table
from tillwater.llm.warc import (
    parse_page_records,
    build_page_records,
    read_archive,
    write_archive,
)
from tillwater.llm.warc_files import read_warc_files, write_warc_files

FETCHED_AT = datetime(2025, 1, 2, 3, 4, 5)
LARGE, SMALL = "é" * 500, "x" * 999
# A payload that looks like the end of one record and the start of another.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\x00"
)
PAGES = [
    (-1, "https://example.org/a", LARGE),
    (9, "https://example.org/é", LARGE),
    (4, None, LARGE),
    (5, "https://example.org/\r\nWARC-Type: forged", SMALL),
    (6, "", SMALL),
    (7, "https://example.org/null", None),
    (8, "https://example.org/deceptive", FAKE_WARC_HEADER),
    (10, "https://example.org/long", "long " * 500_000),
]


@pytest.fixture(scope="module")
def records(spark):
    return build_page_records(
        table(spark, PAGES, "page_id long, url string, html string"), FETCHED_AT
    )


def collect_headers_and_payloads(records):
    return sorted(map(tuple, records.select("head", "payload").collect()))


def test_revisit_record_has_expected_headers_and_empty_payload(records):
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 1000\r\n\r\n"
    warc_headers = [
        "WARC/1.1",
        "WARC-Type: revisit",
        "WARC-Record-ID: <urn:tillwater:20250102030405:-1>",
        "WARC-Date: 2025-01-02T03:04:05Z",
        "WARC-Target-URI: https://example.org/a",
        f"WARC-Payload-Digest: sha1:{sha1(LARGE.encode()).hexdigest()}",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To: <urn:tillwater:20250102030405:9>",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http_headers)}",
    ]
    assert (
        "\r\n".join([*warc_headers, "", http_headers]).encode(),
        b"",
    ) in collect_headers_and_payloads(records)


def test_archive_deduplicates_payloads_and_restores_all_records(
    spark, records, tmp_path
):
    write_archive(records.union(records), str(tmp_path))
    restored_df = read_archive(spark, str(tmp_path))
    assert collect_headers_and_payloads(restored_df) == collect_headers_and_payloads(
        records.union(records)
    )
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 5

    parsed = collect_by_id(parse_page_records(restored_df).distinct(), "page_id")
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 9) if page_id in (-1, 4) else ("response", None)
        assert tuple(parsed[page_id])[1:5] == (
            len(payload),
            sha1(payload).hexdigest(),
            *type_and_ref,
        )


@pytest.mark.parametrize("damage", ["altered", "missing"])
def test_read_archive_rejects_corrupt_or_missing_payload(
    spark, records, tmp_path, damage
):
    write_archive(records, f"{tmp_path}/sound")
    headers, payloads = (
        spark.read.parquet(f"{tmp_path}/sound/{name}") for name in ("heads", "payloads")
    )
    truncated = payloads.withColumn("payload", substring("payload", 1, 998))
    (
        truncated if damage == "altered" else payloads.filter("length(payload) != 999")
    ).write.parquet(f"{tmp_path}/bad/payloads")
    headers.write.parquet(f"{tmp_path}/bad/heads")
    with pytest.raises(Exception, match="lacks a sound payload"):
        read_archive(spark, f"{tmp_path}/bad").collect()


def test_records_round_trip_through_warc_files(spark, records, tmp_path):
    output_dir = tmp_path / "my crawl"
    assert write_warc_files(records.repartition(3), str(output_dir)) == len(PAGES)
    assert collect_headers_and_payloads(
        read_warc_files(spark, str(output_dir))
    ) == collect_headers_and_payloads(records)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert all(
        header + payload + b"\r\n\r\n" in decompressed
        for header, payload in collect_headers_and_payloads(records)
    )


def test_external_files_round_trip_through_archive_and_truncated_files_are_rejected(
    spark, tmp_path
):
    external_records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:7\r\nX-Odd:  folded\r\n line\r\n\r\na\r\n\r\nb\xff\r\n\r\n",
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 21\r\n\r\nGET / HTTP/1.1\r\n\r\n\x89PN\r\n\r\n",
    ]
    (tmp_path / "whole.warc").write_bytes(b"".join(external_records))
    (tmp_path / "cut.warc").write_bytes(b"".join(external_records)[:-6])
    write_archive(
        read_warc_files(spark, f"{tmp_path}/whole.warc"), f"{tmp_path}/archive"
    )
    assert sorted(
        row.record for row in read_archive(spark, f"{tmp_path}/archive").collect()
    ) == sorted(external_records)
    with pytest.raises(Exception, match="broken record"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()
