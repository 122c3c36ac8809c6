"""Pages round-trip through WARC archives, and large records are read with bounded memory."""

import gzip
import hashlib
import tracemalloc
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from donorlens.llm import queries, warc
from donorlens.llm.warc import extract_captured_pages, read_chunks, write_archives
from tests.llm.support import append_parquet_file, create_dataframe
from tests.support import assert_matches_sql, collect_sorted_rows, sample_dir

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
FETCHED_AT = datetime(2025, 1, 27, tzinfo=UTC)
# Synthetic page body and URL that mimic WARC record headers.
FORGED_PAGE = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
FORGED_URL = "http://example.org/é\r\nWARC-Type: revisit"
ROWS = [(1, None, None), (2, "", ""), (3, "u", "a" * 999), (4, "u", "a" * 999)]
ROWS += [(5, "v", "é" * 500), (6, None, "é" * 500)]
ROWS += [
    (7, FORGED_URL, FORGED_PAGE),
    (8, "w", "😀" * 700_000),
    (None, "x", "no id"),
    (9, "y", "b" * 1000),
]
ROWS += [
    ROWS[-1],
    (10, "u" * 2_000_000, "long address"),
    *[(n, f"copy{n}", "c" * 2000) for n in range(100, 400)],
]


def build_warc_record(record_type, block, *fields):
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"WARC-Type: {record_type}",
            *fields,
            f"content-length: {len(block)}",
            "",
            "",
        ]
    )
    return header.encode() + block + b"\r\n\r\n"


def test_sample_edge_case_and_empty_tables_match_sql(spark, tmp_path):
    for name, rows in (("odd pages", ROWS), ("empty", [])):
        append_parquet_file(tmp_path / name / "pages.parquet", rows, PAGES_SCHEMA)
    for data_dir in (
        sample_dir("sf0.01"),
        str(tmp_path / "odd pages"),
        str(tmp_path / "empty"),
    ):
        assert_matches_sql(
            queries.archived_pages(spark, data_dir),
            queries.ARCHIVED_PAGES_SQL,
            data_dir,
        )


def test_chunks_reassemble_into_payloads_with_running_digests(spark, tmp_path):
    pages = create_dataframe(spark, ROWS[:10], PAGES_SCHEMA).coalesce(1)
    output_dir = str(tmp_path / "my archives")
    manifest = write_archives(
        pages, output_dir, FETCHED_AT, min_revisit_bytes=10**9, archive_bytes=1000
    )
    sizes = {Path.from_uri(row.archive): row.n_bytes for row in manifest.collect()}
    assert len(sizes) > 2 and all(
        path.stat().st_size == size for path, size in sizes.items()
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        for path in sizes
    )

    payloads = defaultdict(bytes)
    for row in (
        read_chunks(manifest, chunk_bytes=300_001)
        .orderBy("record_id", "chunk_no")
        .collect()
    ):
        page_key = row.fields.get("warc-page-id", "None")
        payloads[page_key] += bytes(row.chunk)
        assert len(row.chunk) <= 300_001 and row.fields["warc-type"] == "response"
        assert (row.bytes_so_far, row.sha1_so_far) == (
            len(payloads[page_key]),
            hashlib.sha1(payloads[page_key]).hexdigest(),
        )
        assert row.digest_matches is (row.is_last or None)
    assert payloads == {
        str(page_id): (html or "").encode() for page_id, _, html in ROWS[:10]
    }
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir, FETCHED_AT)


def test_reads_third_party_archive(spark, tmp_path):
    content_type_header = "Content-Type: application/http;\r\n msgtype=response"
    (tmp_path / "a.warc").write_bytes(
        build_warc_record("warcinfo", b"software: x\r\n\r\nmore")
        + build_warc_record(
            "response",
            b"HTTP/1.0 200 OK\n\nbody",
            content_type_header,
            "WARC-Payload-Digest: sha1:WRONG",
        )
        + build_warc_record(
            "revisit", b"", content_type_header, "WARC-Refers-To: <urn:elsewhere>"
        )
    )
    chunks = read_chunks(
        spark.createDataFrame([((tmp_path / "a.warc").as_uri(),)], "archive string")
    )
    assert [(bytes(row.chunk), row.digest_matches) for row in chunks.collect()] == [
        (b"software: x\r\n\r\nmore", None),
        (b"body", False),
        (b"", None),
    ]
    pages = extract_captured_pages(chunks).select("record_type", "payload_bytes")
    assert collect_sorted_rows(pages) == [("response", 4), ("revisit", None)]


def test_reads_large_record_with_bounded_memory(tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(build_warc_record("resource", bytes(100 << 20)), 1)
    )
    tracemalloc.start()
    bytes_read = max(
        row["bytes_so_far"]
        for row in warc._iter_chunk_rows((tmp_path / "a.warc.gz").as_uri(), 65_536)
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == 100 << 20 and peak_memory < 4 << 20


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("cut.warc", build_warc_record("resource", b"0123456789")[:-8]),
        (
            "cut.warc.gz",
            gzip.compress(build_warc_record("resource", b"0123456789"), mtime=0)[:-12],
        ),
        ("text.warc", b"not an archive"),
        ("no_length.warc", b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n"),
        ("no_end.warc", b"WARC/1.1\r\nWARC-Type: reso"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_archive_error_includes_file_name(tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(ValueError, match=f"{name} is damaged"):
        list(warc._iter_chunk_rows((tmp_path / name).as_uri(), 4))
