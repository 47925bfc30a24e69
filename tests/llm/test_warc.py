"""Test WARC archive round trips. All pages and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re

import pytest

from fundmood.llm import warc
from tests.llm.support import VERY_LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, collect_rows, utc_datetime

FAKE_HEADER_PAYLOAD = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5


def write(spark, path, pages, **options):
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "page_id long, url string, html string", pages)
    )
    warc.write_archives(
        warc.captures_of_pages(pages_df, utc_datetime(2024, 5, 1)), str(path), **options
    )


def read_resolved_archives(spark, path):
    return warc.resolve_revisits(warc.read_archives(spark, str(path)))


def make_external_record(
    record_type: str, url: str, payload: bytes = b"", digest: str = "sha1:ABC"
) -> bytes:
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {url}\r\n"
    header += f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_payloads_and_deduplicates_large_ones(
    spark, tmp_path, either_join
):
    cases = [
        (7, FAKE_HEADER_PAYLOAD, 3),
        (3, FAKE_HEADER_PAYLOAD, None),
        (None, FAKE_HEADER_PAYLOAD, 3),
        (7, FAKE_HEADER_PAYLOAD, 3),
        (10, "é" * 50, None),
        (11, "é" * 50, 10),
        (12, "x" * 99, None),
        (13, "x" * 99, None),
        (14, None, None),
        (15, "", None),
        (16, VERY_LONG_TEXT, None),
        (16, VERY_LONG_TEXT, None),
    ]
    pages = [
        (page_id, html and f"http://h/{page_id}\r\nx y", html)
        for page_id, html, _ in cases
    ]
    write(spark, tmp_path / "out", pages, records_per_file=2)
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )

    def make_expected_record(page_id, html, refers_to):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        return page_id, payload, len(payload), digest, record_type, refers_to

    resolved_df = read_resolved_archives(spark, tmp_path / "out").select(*columns)
    assert_same_rows(resolved_df, [make_expected_record(*case) for case in cases])


def test_round_trip_when_only_digest_filter_is_broadcast(spark, tmp_path, filters_only):
    pages = [(n, f"http://h/{n}", f"{n % 80:0100}") for n in range(100)]
    write(spark, tmp_path / "out", pages)
    expected = [(n, html.encode(), n - 80 if n >= 80 else None) for n, _, html in pages]
    resolved_df = read_resolved_archives(spark, tmp_path / "out").select(
        "page_id", "payload", "refers_to"
    )
    assert_same_rows(resolved_df, expected)


def test_output_files_conform_to_warc_format(spark, tmp_path):
    write(
        spark,
        tmp_path / "out",
        [(1, "http://a", "y" * 100), (2, "http://b c", "y" * 100)],
    )
    text = "".join(
        gzip.decompress(f.read_bytes()).decode() for f in tmp_path.glob("out/*.gz")
    )
    headers_by_type = {}
    for record in text.split("WARC/1.1\r\n")[1:]:
        header_text, _, body = record.partition("\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in header_text.split("\r\n"))
        assert body[int(headers["Content-Length"]) :] == "\r\n\r\n"
        headers_by_type[headers["WARC-Type"]] = headers
    response = headers_by_type["response"]
    revisit = headers_by_type["revisit"]
    assert text.count("y" * 100) == 1 and revisit["WARC-Target-URI"] == "http://b%20c"
    assert re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", revisit["WARC-Record-ID"])
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2024-05-01T00:00:00Z"
    )
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")


def test_external_archives_with_binary_payloads_are_deduplicated(spark, tmp_path):
    payload = bytes(range(256))
    source = tmp_path / "in"
    target = tmp_path / "out"
    source.mkdir()
    members = make_external_record("response", "c", payload), make_external_record(
        "revisit", "a"
    )
    (source / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    uncompressed = make_external_record("request", "b") + make_external_record(
        "response", "b", payload
    )
    (source / "two.warc").write_bytes(uncompressed)
    warc.deduplicate_archives(spark, str(source), str(target))
    assert sorted(
        collect_rows(
            read_resolved_archives(spark, target), "url", "record_type", "payload"
        )
    ) == [
        ("a", "response", payload),
        ("b", "revisit", payload),
        ("c", "revisit", payload),
    ]


@pytest.mark.parametrize(
    "content, complaint",
    [
        (make_external_record("response", "a", b"payload")[:-6], "cut off"),
        (
            make_external_record("response", "a", b"payload", "sha256:" + "0" * 64),
            "damaged",
        ),
        (make_external_record("revisit", "a"), "no response"),
        (b"<html>", "not the start"),
    ],
    ids=["cut", "altered", "orphan", "other"],
)
def test_corrupt_archive_fails_the_job(spark, tmp_path, content, complaint):
    (tmp_path / "in.warc").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        warc.deduplicate_archives(
            spark, str(tmp_path / "in.warc"), str(tmp_path / "out")
        )


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path / "out", [])
    assert read_resolved_archives(spark, tmp_path / "out").isEmpty()
