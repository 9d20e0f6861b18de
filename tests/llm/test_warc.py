from __future__ import annotations

import io
import shutil
import struct
from collections import Counter

import pytest
import zstandard

from playmart.llm import queries, sql
from playmart.llm.seekable import FrameReader, FrameWriter
from playmart.llm.warc import Archive
from tests.llm.support import (
    SCHEMAS,
    assert_equals_sql,
    generate_unique_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, frame, collect_sorted_rows

PAGES = [
    *((page_id, f"http://example.org/{page_id}", "é" * 500) for page_id in (3, 9, 5)),
    *((page_id, "http://example.org/small", "a" * 999) for page_id in (10, 11)),
    (12, None, None),
    (13, "http://example.org/empty", ""),
    # Synthetic page whose content mimics a WARC record boundary.
    (
        14,
        "http://example.org/a b\r\nX: y",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0",
    ),
    (-15, "http://example.org/long", generate_unique_text(1, 200_000)),
    *(
        (100 + n, f"http://example.org/ü{n}", generate_unique_text(n % 150, 300))
        for n in range(200)
    ),
]


def build_seekable_file(records: list[bytes]) -> tuple[bytes, list[tuple[int, int]]]:
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, frame_bytes=100, level=3)
    locations = [writer.add(record) for record in records]
    writer.finish()
    return buffer.getvalue(), locations


def test_seekable_file_is_valid_zstandard_with_footer():
    records = [generate_unique_text(n, n).encode() for n in range(1, 40)]
    data, locations = build_seekable_file(records)
    decompressed = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    assert decompressed == b"".join(records)
    reader = FrameReader(io.BytesIO(data))
    assert struct.unpack("<IBI", data[-9:]) == (len(reader), 0x80, 0x8F92EAB1)
    assert 1 < len(reader) < len(records)
    for record, (frame_index, offset) in zip(records, locations):
        assert reader.frame(frame_index)[offset : offset + len(record)] == record


def test_corruption_is_detected_and_other_frames_remain_readable():
    data, _ = build_seekable_file(
        [generate_unique_text(1, 50).encode(), generate_unique_text(2, 50).encode()]
    )
    # Synthetic files, deliberately corrupted for this test.
    reader = FrameReader(io.BytesIO(data[:30] + bytes([data[30] ^ 1]) + data[31:]))
    assert reader.frame(1) == generate_unique_text(2, 50).encode()
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(0)
    for truncated in (data[:-1], b""):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(io.BytesIO(truncated))


def test_records_and_revisits_match_reference_sql(spark, sample, tmp_path):
    for source in (sample, write_corpus(tmp_path, pages=PAGES)):
        assert_equals_sql(
            queries.archive_pages(spark, source), sql.ARCHIVED_PAGES, source
        )


def test_edge_case_pages_round_trip_via_scan_and_fetch(spark, tmp_path):
    rows = [*PAGES, PAGES[0], PAGES[1], (None, "http://example.org/none", "é" * 500)]
    archive = Archive(spark, str(tmp_path / "web archive"))
    pages = with_conflicting_columns(frame(spark, SCHEMAS["pages"], rows)).coalesce(1)
    archive.write(pages, frame_bytes=10_000, bundle_bytes=30_000)
    bundles = list((tmp_path / "web archive" / "bundles").iterdir())
    assert len(bundles) > 3
    shutil.copy(bundles[0], bundles[0].with_name("left-by-a-lost-task.warc.zst"))

    records = archive.scan().collect()
    payloads = {
        record.page_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    restored = [
        (record.page_id, payloads[record.refers_to or record.page_id])
        for record in records
    ]
    assert Counter(restored) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert collect_sorted_rows(archive.fetch(archive.index())) == collect_sorted_rows(
        archive.scan()
    )

    filtered_index_df = archive.index().filter("record_id RLIKE ':page:(5|12|14|101):'")
    assert_rows_equal(
        archive.fetch(filtered_index_df).select(
            "page_id", "url", "refers_to", "payload_bytes"
        ),
        [
            (5, "http://example.org/5", 9, 1000),
            (12, None, None, 0),
            (14, "http://example.org/a%20b%0D%0AX:%20y", None, len(PAGES[7][2])),
            (101, "http://example.org/ü1", 251, len(generate_unique_text(1, 300))),
        ],
    )
