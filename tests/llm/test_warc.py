"""Tests for WARC archive round trips, format compliance and corruption detection."""

import base64
import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from railhouse.llm import plans, warc
from railhouse.operators.rows import report_frame
from railhouse.sources.tables import read_table
from tests.llm import support
from tests.support import assert_same_rows

# Synthetic HTML containing text that mimics WARC record boundaries.
EDGE_CASE_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
LONG_TEXT = support.generate_text(1, 300_000)
EDGE_CASE_PAGES = [
    (1, "http://example.com/a", EDGE_CASE_HTML),
    (7, "http://example.com/b", EDGE_CASE_HTML),
    (7, "http://example.com/b", EDGE_CASE_HTML),
    (None, "http://example.com/c", EDGE_CASE_HTML),
    (2, None, None),
    (3, "", ""),
    (3, "http://example.com/long", LONG_TEXT),
    (None, None, "no id"),
]


def _make_pages(spark, rows):
    return report_frame(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def _read_resolved_archives(spark, archive_dir):
    return warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))


def _make_articles(spark, count):
    boilerplate = f"<html><nav>{support.generate_text(0, 150)}</nav>"
    rows = [
        (n, f"http://example.com/{n}", boilerplate + support.generate_text(n, 40))
        for n in range(count)
    ]
    return _make_pages(spark, rows)


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = tmp_path / "with space%20"
    warc.write_archives(
        support.with_clashing_columns(_make_pages(spark, EDGE_CASE_PAGES)),
        str(archive_dir),
    )
    records = _read_resolved_archives(spark, archive_dir)

    expected_metadata = [
        ("revisit", 7),
        ("revisit", 7),
        ("response", None),
        ("revisit", 7),
        ("revisit", 3),
    ]
    expected_metadata += [("response", None)] * 3
    assert_same_rows(
        records.selectExpr(
            "page_id", "url", "string(payload)", "record_type", "refers_to"
        ),
        [
            (page_id, url, html or "", *metadata)
            for (page_id, url, html), metadata in zip(
                EDGE_CASE_PAGES, expected_metadata
            )
        ],
    )
    assert records.select("record_id").distinct().count() == len(EDGE_CASE_PAGES)


def test_small_payloads_skip_deduplication_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    pages = [
        (1, "http://é/\r\nPage-ID: 9", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    captured_at = datetime(2026, 6, 1, 8, tzinfo=UTC)
    warc.write_archives(
        _make_pages(spark, pages),
        str(tmp_path),
        revisit_from_bytes=3,
        captured_at=captured_at,
    )
    records = _read_resolved_archives(spark, tmp_path).orderBy("page_id").collect()

    assert [(r.page_id, r.refers_to) for r in records] == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]
    assert records[0].url == "http://%C3%A9/%0D%0APage-ID:%209"
    assert records[0].date == "2026-06-01T08:00:00Z"


def test_file_has_dictionary_frame_followed_by_one_frame_per_record(spark, tmp_path):
    pages = _make_articles(spark, 300)
    manifest = warc.write_archives(
        pages, str(tmp_path), max_file_bytes=40_000, max_sample=50
    )
    files = manifest.collect()
    assert len(files) > 1 and sum(file.records for file in files) == 300

    for file in files:
        content = (tmp_path / file.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert (magic, len(content)) == (0x184D2A5D, file.bytes)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        remaining, records = content[8 + size :], []
        while remaining:
            frame = zstandard.get_frame_parameters(remaining)
            assert frame.dict_id == dictionary.dict_id() != 0 and frame.has_checksum
            decoder = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decoder.decompress(remaining))
            remaining = decoder.unused_data
        assert len(records) == file.records + 1 and b"WARC-Type: warcinfo" in records[0]
        assert all(
            r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
        )
        assert len(content) - size < 0.6 * sum(
            len(zstandard.compress(r)) for r in records
        )


def test_read_ignores_orphaned_task_files_and_raises_on_truncation(spark, tmp_path):
    file_name = (
        warc.write_archives(_make_articles(spark, 20), str(tmp_path)).first().file
    )
    content = (tmp_path / file_name).read_bytes()
    (tmp_path / "pages-00000-999-000.warc.zst").write_bytes(content)
    assert warc.read_archives(spark, str(tmp_path)).count() == 20

    # Truncate the file to simulate corruption.
    (tmp_path / file_name).write_bytes(content[:-60])
    with pytest.raises(Exception, match="lacks|cut short"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_empty_input_writes_no_archives_and_reusing_output_dir_raises(spark, tmp_path):
    assert warc.write_archives(_make_pages(spark, []), str(tmp_path)).isEmpty()
    assert _read_resolved_archives(spark, tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(_make_pages(spark, []), str(tmp_path))


def test_plan_lists_each_page_with_its_digest(spark, sample_dir):
    pages = sorted(
        read_table(spark, sample_dir, "pages").select("page_id", "html").collect()
    )
    max_id_by_html = {html: page_id for page_id, html in pages}
    expected = []
    for page_id, html in pages:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        metadata = (
            ("response", None)
            if page_id == max_id_by_html[html]
            else ("revisit", max_id_by_html[html])
        )
        expected.append((page_id, len(html.encode()), digest, *metadata))
    assert_same_rows(plans.archived_pages(spark, sample_dir), expected)
