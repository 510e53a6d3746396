"""Round-trip and byte-level tests for WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from statloom.llm.warc import read_records, resolve_revisits, write_deduplicated
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_WITH_WARC_HEADER = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
ROWS = [
    *((n, f"http://example.org/{n}", HTML_WITH_WARC_HEADER) for n in range(100, 160)),
    (None, "http://example.org/no-id", HTML_WITH_WARC_HEADER),
    (1, None, None),
    (2, "http://example.org/a b\r\nWARC-Type: revisit", ""),
    (3, "http://example.org/long", generate_text(3, 300_000)),
    (-4, "http://example.org/twice", "twice"),
    (-4, "http://example.org/twice", "twice"),
]


def compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, table, tmp_path, any_size
):
    output_dir = tmp_path / "my archives"
    pages_df = table(
        f"{PAGES_SCHEMA}, payload int, digest int", [(*row, 0, 0) for row in ROWS]
    )
    write_deduplicated(pages_df, str(output_dir), file_bytes=2000)
    records = resolve_revisits(read_records(spark, str(output_dir))).collect()

    original_ids = {HTML_WITH_WARC_HEADER.encode(): 159, b"": 2}
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in ROWS)
    assert Counter((row.page_id, bytes(row.payload)) for row in records) == expected
    for row in records:
        original_id = original_ids.get(bytes(row.payload), row.page_id)
        expected_fields = (
            ("response", None)
            if original_id == row.page_id
            else ("revisit", original_id)
        )
        assert (row.record_type, row.refers_to) == expected_fields
        assert (row.payload_bytes, row.payload_digest) == (
            len(row.payload),
            compute_payload_digest(row.payload),
        )
    urls = {row.page_id: row.url for row in records}
    assert (urls[1], urls[2]) == (
        None,
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert archive_bytes.count(HTML_WITH_WARC_HEADER.encode()) == 1
    assert (
        archive_bytes.count(b"WARC-Refers-To-Target-URI: http://example.org/159\r\n")
        == 60
    )


def test_payloads_below_min_bytes_are_not_deduplicated(spark, table, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_deduplicated(table(PAGES_SCHEMA, rows), str(tmp_path / "out"), min_bytes=3)
    records_df = read_records(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        records_df.where("record_type = 'revisit'"), "page_id"
    ) == [(3,)]


def test_empty_input_creates_empty_directory_that_cannot_be_overwritten(
    spark, table, tmp_path
):
    write_deduplicated(table(PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert resolve_revisits(read_records(spark, str(tmp_path / "out"))).count() == 0
    with pytest.raises(FileExistsError):
        write_deduplicated(table(PAGES_SCHEMA, []), str(tmp_path / "out"))


def test_third_party_revisits_are_resolved_by_digest(spark, tmp_path):
    def make_record(record_type: str, block: str, digest: str) -> str:
        headers = (
            f"warc-type: {record_type}\r\nWARC-Payload-Digest:\r\n sha1:{digest}\r\n"
        )
        return (
            f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        )

    records = [
        ("warcinfo", "x", ""),
        ("response", "body", ""),
        ("revisit", "", compute_payload_digest(b"body")),
    ]
    archive = "".join(
        make_record(*fields) for fields in [*records, ("revisit", "", "LOST")]
    ).encode()
    (tmp_path / "plain.warc").write_bytes(archive)
    actual = collect_sorted_rows(
        resolve_revisits(read_records(spark, str(tmp_path))), "record_type", "payload"
    )
    assert actual == [("response", b"body"), ("revisit", None), ("revisit", b"body")]

    (tmp_path / "cut.warc").write_bytes(archive[:-9])
    with pytest.raises(PythonException, match="cut off"):
        read_records(spark, str(tmp_path)).count()
