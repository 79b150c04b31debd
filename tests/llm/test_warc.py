from __future__ import annotations

import gzip
import hashlib
import tracemalloc
from datetime import datetime, timezone

import pytest

from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support import assert_matches_sql, assert_same_rows, values
from tillstar.llm import duckdb_sql, queries
from tillstar.llm.warc import (
    build_page_chunks,
    read_archives,
    build_record_index,
    write_archives,
)
from tillstar.llm.warc_streams import read_chunks
from tillstar.schema import BIGINT, TEXT, struct_of
from tillstar.session import create_small_dataframe

PAGE_SCHEMA = struct_of(page_id=BIGINT, url=TEXT, html=TEXT)

# Synthetic test pages, including text that mimics WARC record boundaries and headers.
LARGE_PAYLOAD = generate_text(1, 40_000) + "\r\n\r\nWARC/1.1\r\n"
ROWS = [
    (5, "http://example.org/five", LARGE_PAYLOAD),
    (3, "http://example.org/a b\r\nWARC-Type: revisit", LARGE_PAYLOAD),
    (4, None, "é" * 50),
    (6, "", "é" * 50),
    (7, "http://example.org/short", "x" * 99),
    (8, "http://example.org/short", "x" * 99),
    (9, "http://example.org/null", None),
    (10, "http://example.org/empty", ""),
]


def make_warc_record(payload: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        "warc-type: resource",
        *headers,
        f"content-length: {len(payload)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def test_round_trip_matches_sql(spark, data_dir, tmp_path, without_broadcasts):
    pages = with_colliding_columns(
        create_small_dataframe(spark, ROWS, PAGE_SCHEMA), "payload", "digest"
    )
    pages.repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    for input_dir in (data_dir, str(tmp_path)):
        records = queries.warc_round_trip(spark, input_dir)
        assert_matches_sql(records, input_dir, duckdb_sql.ARCHIVED_PAYLOADS)


def test_chunks_contain_payload_and_running_digest(spark, tmp_path):
    source_dir = f"{tmp_path}/a folder"
    copy_dir = f"{tmp_path}/copy"
    assert (
        write_archives(
            build_page_chunks(create_small_dataframe(spark, ROWS[:1], PAGE_SCHEMA)),
            source_dir,
        )
        == 1
    )
    assert (
        write_archives(read_archives(spark, source_dir, chunk_bytes=777), copy_dir) == 1
    )
    payload = b""
    chunks = (
        read_archives(spark, copy_dir, chunk_bytes=50_000).orderBy("chunk_no").collect()
    )
    for chunk in chunks:
        payload += chunk.data
        assert len(chunk.data) <= 50_000 and chunk.is_last == (chunk is chunks[-1])
        assert chunk.bytes_so_far == len(payload)
        assert chunk.digest_so_far == hashlib.sha256(payload).hexdigest()
    assert payload == LARGE_PAYLOAD.encode()
    with pytest.raises(FileExistsError):
        write_archives(read_archives(spark, source_dir), copy_dir)


def test_archives_follow_warc_format_and_deduplicate_payloads(spark, tmp_path):
    timestamp = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    chunks = build_page_chunks(
        create_small_dataframe(spark, ROWS[2:4], PAGE_SCHEMA), timestamp
    )
    write_archives(chunks, str(tmp_path))
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert content.count(("é" * 50).encode()) == 1
    for record in content.split(b"WARC/1.1\r\n")[1:]:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.endswith(
            b"Content-Length: %d" % len(block.removesuffix(b"\r\n\r\n"))
        )
        assert b"WARC-Date: 2024-05-06T07:08:09Z" in header and block.startswith(
            b"HTTP/1.1 200"
        )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, tmp_path):
    rows = [
        (None, "u", "y" * 100),
        (2, "u", "y" * 100),
        (2, "u", "y" * 100),
        (2, "v", "y" * 100),
    ]
    expected = [(None, "revisit", 2), (2, "revisit", 2), *[(2, "response", None)] * 2]
    for name, pages, records in (("odd", rows, expected), ("none", [], [])):
        write_archives(
            build_page_chunks(create_small_dataframe(spark, pages, PAGE_SCHEMA)),
            f"{tmp_path}/{name}",
        )
        index = build_record_index(read_archives(spark, f"{tmp_path}/{name}"))
        assert_same_rows(values(index, "page_id", "record_type", "refers_to"), records)


def test_read_chunks_streams_large_record_with_bounded_memory(tmp_path):
    path = tmp_path / "large.warc.gz"
    path.write_bytes(
        gzip.compress(make_warc_record(bytes(40_000_000), "Note: on", "  two lines"), 1)
    )
    tracemalloc.start()
    last = max(read_chunks(f"file:{path}", 65_536), key=lambda chunk: chunk["chunk_no"])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (last["bytes_so_far"], last["headers"]["Note"]) == (
        40_000_000,
        "on two lines",
    )
    assert peak_bytes < 2_000_000


# Each archive is deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content",
    [
        make_warc_record(b"payload")[:-6],
        make_warc_record(b"payload") + b"stray",
        make_warc_record(b"payload").replace(b"length: 7", b"length: 5"),
        make_warc_record(b"payload").replace(b"length: 7", b"length: -1"),
        make_warc_record(b"payload", "WARC-Payload-Digest: sha256:" + "0" * 64),
    ],
)
def test_corrupt_archive_raises_error_with_file_name(tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(ValueError, match="damaged.warc"):
        list(read_chunks(f"file:{tmp_path}/damaged.warc", 4))
