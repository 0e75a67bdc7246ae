"""Tests for round-tripping pages through WACZ packages and reading third-party packages.

All pages and corrupted files are synthetic.
"""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from carebeacon.llm.queries import archived_pages, read_corpus_table
from carebeacon.llm.web import zip_directory
from carebeacon.llm.web.warc_packages import (
    find_packages,
    read_index,
    read_records,
    write_packages,
)
from carebeacon.llm.web.warc_records import PageMetadata, build_record, parse_record
from tests.llm.corpus import (
    sort_nulls_first,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2026, 1, 2, 12, tzinfo=UTC)
COLUMNS = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"


def build_expected_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def write_third_party_package(path, compression=zipfile.ZIP_STORED):
    """Write a package with plain WARC records, a gzipped index, and string offsets and lengths."""
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\n"
    records = [header + body + b"\r\n\r\n" for body in (b"one", b"two")]
    index_lines = ["!meta 0 {}"]
    for i, record in enumerate(records):
        byte_range = {"offset": str(i * len(record)), "length": str(len(record))}
        index_lines.append(
            f"k 2026 {json.dumps({'url': f'u{i}', 'filename': 'é.warc', **byte_range})}"
        )
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "indexes/a.cdx.gz", gzip.compress("\n".join(index_lines).encode())
        )
        package.writestr("archive/é.warc", b"".join(records), compression)


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_directory_reads_stdlib_archives(zip64, monkeypatch):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    contents = {
        "small": b"x",
        "größer": b"abc" * 500,
        "empty": b"",
        "packed": b"ab" * 900,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"PK\x05\x06 is in this comment, which is long enough to mislead"
        )
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "packed" else None
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    reader = pa.BufferReader(buffer.getvalue())
    members = zip_directory.list_members(reader)
    assert {m.name: zip_directory.read_member(reader, m) for m in members} == contents
    for corrupt_archive in (b"", b"no archive", buffer.getvalue()[:-80]):
        with pytest.raises(ValueError):
            zip_directory.list_members(pa.BufferReader(corrupt_archive))


@pytest.mark.usefixtures("without_broadcast")
def test_edge_case_rows_round_trip(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\0"
    long_html = "<p>😀</p>" * 400_000
    rows = [
        (9, "http://a.example/x y\r\nWARC-Type: fake", warc_like_html, 0),
        (0, None, warc_like_html, None),
        (None, "u", warc_like_html, 0),
        (1, "u", None, None),
        (2, "", "", 1),
        (-3, "u", long_html, None),
        *[(4, "u", "twice", None)] * 2,
        *((page_id, "u", "twice", 4) for page_id in range(100, 400)),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [row[:3] for row in rows]), "payload", "original"
    )
    paths = write_packages(pages_df, str(tmp_path), NOON)
    assert paths == find_packages(spark, str(tmp_path))
    records_df = read_records(read_index(spark, paths))
    assert collect_sorted_tuples(records_df, *COLUMNS) == sort_nulls_first(
        build_expected_record(row[0], *row[2:]) for row in rows
    )
    payloads = dict(collect_sorted_tuples(records_df, "page_id", "payload"))
    assert [payloads[page_id] for page_id in (0, -3, 9)] == [
        warc_like_html.encode(),
        long_html.encode(),
        None,
    ]

    warc_bytes = b""
    for path in tmp_path.glob("p*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    headers = [
        line.split(b": ", 1)
        for line in warc_bytes.split(b"\r\n")
        if line.startswith(b"WARC-")
    ]
    referenced_ids = {value for name, value in headers if name == b"WARC-Refers-To"}
    assert len(referenced_ids) == 3
    assert referenced_ids <= {
        value for name, value in headers if name == b"WARC-Record-ID"
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")],
    )
    paths = write_packages(pages_df, str(tmp_path), NOON, min_revisit_bytes=3)
    records_df = read_records(read_index(spark, paths))
    assert collect_sorted_tuples(records_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_reads_single_record_from_third_party_package(spark, tmp_path):
    write_third_party_package(tmp_path / "a.zip")
    index_df = read_index(spark, find_packages(spark, str(tmp_path)))
    records_df = read_records(index_df.filter("url = 'u1'"))
    assert collect_sorted_tuples(records_df, "record_type", "payload") == [
        ("resource", b"two")
    ]


def test_rejects_deflated_warc_member(spark, tmp_path):
    write_third_party_package(tmp_path / "a.zip", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="a.zip.*not stored"):
        read_index(spark, [str(tmp_path / "a.zip")]).collect()


def test_rejects_corrupted_or_truncated_record():
    digest = build_expected_record(1, "truth")[2]
    record = gzip.decompress(
        build_record(PageMetadata(1, "u"), b"truth", digest, None, "2026", 1)
    )
    assert parse_record(record).payload == b"truth"
    for corrupt_record in (record.replace(b"truth", b"false"), record[:-7], record[1:]):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_empty_input_produces_no_packages_or_records(spark, tmp_path):
    assert write_packages(table(spark, PAGES_SCHEMA, []), str(tmp_path), NOON) == []
    assert read_records(read_index(spark, [])).collect() == []


def test_archived_pages_match_reference_on_sample_data(spark, sample_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in collect_sorted_tuples(
        read_corpus_table(spark, sample_dir, "pages"), "page_id", "html"
    ):
        expected.append(
            build_expected_record(page_id, html, first_id_by_html.get(html))
        )
        first_id_by_html.setdefault(html, page_id)
    assert collect_sorted_tuples(archived_pages(spark, sample_dir)) == expected
