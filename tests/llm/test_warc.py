"""The pages and corrupt records in this file are synthetic test data."""

import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlab.llm import warc_format
from meterlab.llm.queries import archived_pages
from meterlab.llm.warc import build_page_inventory, read_warc, write_warc
from meterlab.llm.warc_format import (
    Gap,
    compress_gzip_member,
    serialize_record,
    recover_records,
)
from tests.helpers import assert_same_rows, settings, collect_tuples
from tests.llm.corpus import NO_BROADCAST_CONF, sort_rows, run_sql_specification

PAGE_SCHEMA = "page_id long, url string, html string, digest string, response string"


def make_record(
    record_id: int,
    block: bytes = b"some text that looks like\r\n\r\nWARC/1.1\r\na version line",
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": str(record_id),
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return serialize_record(fields, block)


def salvage_ids_and_gaps(archive: bytes, **options) -> list:
    return [
        item if isinstance(item, Gap) else int(item.fields["warc-record-id"])
        for item in recover_records(archive, **options)
    ]


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"junk \x1f\x8b\x08 WARC/1.0\r\n junk", "no_version_line"),
        (make_record(9)[:47], "bad_header"),
        (make_record(9).replace(b"WARC-Date", b"WARC Date"), "bad_header"),
        (
            make_record(9).replace(b"Content-Length: ", b"Content-Length: -"),
            "bad_length",
        ),
        (make_record(9)[:-20], "bad_length"),
        (make_record(9).replace(b"some", b"same"), "bad_digest"),
        (compress_gzip_member(make_record(9), 6)[:-8] + bytes(8), "bad_gzip"),
        (compress_gzip_member(make_record(9)[:-9], 6), "truncated"),
    ],
)
def test_recovers_records_after_corruption_and_reports_gap(damaged, reason):
    first_member = compress_gzip_member(make_record(1), 6)
    archive = (
        first_member
        + damaged
        + make_record(2)
        + compress_gzip_member(make_record(3), 6)
    )
    assert salvage_ids_and_gaps(archive) == [
        1,
        Gap(len(first_member), len(damaged), reason),
        2,
        3,
    ]


@given(st.integers(0, 900), st.integers(1, 300), st.binary(max_size=40))
def test_recovers_all_intact_gzip_members(start, length, junk):
    members = [
        compress_gzip_member(make_record(record_id), 6) for record_id in range(6)
    ]
    archive = b"".join(members)
    spans = [(archive.index(member), len(member)) for member in members]
    intact_ids = {
        record_id
        for record_id, (offset, size) in enumerate(spans)
        if offset + size <= start or offset >= start + length
    }
    assert intact_ids <= set(
        salvage_ids_and_gaps(archive[:start] + junk + archive[start + length :])
    )


@given(
    st.integers(0, 900), st.integers(0, 300), st.binary(max_size=40), st.integers(1, 64)
)
def test_recovery_is_independent_of_read_size(start, length, junk, read_size):
    archive = b"".join(
        make_record(record_id) + compress_gzip_member(make_record(record_id + 1), 6)
        for record_id in (0, 2, 4)
    )
    damaged = archive[:start] + junk + archive[start + length :]
    expected = list(recover_records(damaged))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc_format, "READ_STEP", read_size)
        assert list(recover_records(damaged)) == expected


def test_streaming_recovery_uses_bounded_memory(tmp_path, monkeypatch):
    monkeypatch.setattr(warc_format, "READ_STEP", 1 << 16)
    records = make_record(1, bytes(10_000)) * 1_000
    path = tmp_path / "large.warc"
    bad_length_record = make_record(2).replace(
        b"Content-Length: ", b"Content-Length: 99999999"
    )
    path.write_bytes(records + bad_length_record + bytes(10 << 20) + records)
    tracemalloc.start()
    with path.open("rb") as stream:
        actual = [
            item if isinstance(item, Gap) else None for item in recover_records(stream)
        ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        actual
        == [None] * 1_000
        + [Gap(len(records), len(bad_length_record) + (10 << 20), "too_large")]
        + [None] * 1_000
    )
    assert peak_bytes < 1 << 20


def test_handles_multi_record_truncated_and_oversized_gzip_members():
    multi_record_member = compress_gzip_member(
        make_record(1) + b"junk" + make_record(2), 6
    )
    large_member = compress_gzip_member(make_record(3, bytes(10_000)), 6)
    assert salvage_ids_and_gaps(multi_record_member) == [
        1,
        2,
        Gap(0, len(multi_record_member), "no_version_line"),
    ]
    assert salvage_ids_and_gaps(large_member[:-3]) == [
        Gap(0, len(large_member) - 3, "truncated")
    ]
    assert salvage_ids_and_gaps(
        large_member + make_record(4), max_member_bytes=5_000
    ) == [Gap(0, len(large_member), "too_large"), 4]
    assert (
        salvage_ids_and_gaps(b"")
        == salvage_ids_and_gaps(compress_gzip_member(b"", 6))
        == []
    )


def test_edge_case_pages_round_trip_through_standard_gzip_files(spark, table, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    huge_html = "x" * (17 << 20)
    duplicate_html = "\r\n\r\n\0" * 300
    pages = [
        (1, "http://a.example/ü b\r\nWARC-Type: x", large_html, 3),
        (3, None, large_html, None),
        (None, "", large_html, 3),
        *[
            (page_id, "u", html, None)
            for page_id, html in (
                (4, small_html),
                (5, small_html),
                (6, None),
                (7, ""),
                (8, huge_html),
            )
        ],
        *[
            (9, "u", duplicate_html, None),
            (9, "u", duplicate_html, None),
            (2, "u", duplicate_html, 9),
        ],
    ]
    output_dir = tmp_path / "archives"
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    with settings(spark, NO_BROADCAST_CONF):
        write_warc(
            table(PAGE_SCHEMA, [(*page[:3], "x", "y") for page in pages]),
            str(output_dir),
            captured_at=captured_at,
        )
        archives = read_warc(spark, str(output_dir))
        inventory = collect_tuples(build_page_inventory(archives.records))
    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, _, html, refers_to in pages
    ]
    assert inventory == sort_rows(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, payload, refers_to in payloads
    )
    assert archives.gaps.count() == 0
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert content.count(b"\r\nWARC-Date: 2020-01-02T00:00:00Z\r\n") == len(pages)
    assert content.count(large_html.encode()) == 1
    assert (
        b"WARC-Target-URI: http://a.example/%C3%BC%20b%0D%0AWARC-Type:%20x\r\n"
        in content
    )


@pytest.mark.parametrize("max_whole_bytes", [1 << 27, 300, 0])
def test_read_warc_reports_gaps_per_file(spark, tmp_path, max_whole_bytes):
    (tmp_path / "a 1%.warc").write_bytes(make_record(1) + b"junk" + make_record(2))
    (tmp_path / "b.warc.gz").write_bytes(b"")
    (tmp_path / "c.warc.gz").write_bytes(compress_gzip_member(make_record(3), 6))
    archives = read_warc(spark, str(tmp_path), max_whole_bytes=max_whole_bytes)
    assert collect_tuples(archives.records, "record_id", "offset") == [
        ("1", 0),
        ("2", len(make_record(1)) + 4),
        ("3", 0),
    ]
    assert collect_tuples(archives.gaps) == [
        (f"file:{tmp_path}/a 1%.warc", len(make_record(1)), 4, "no_version_line")
    ]


def test_empty_table_round_trips(spark, table, tmp_path):
    write_warc(table(PAGE_SCHEMA, []), str(tmp_path / "none"))
    assert (
        build_page_inventory(read_warc(spark, str(tmp_path / "none")).records).count()
        == 0
    )


def test_archived_pages_matches_sql_specification(spark, sample_data):
    assert_same_rows(
        archived_pages(spark, sample_data).toArrow(),
        run_sql_specification(sample_data, "archived_pages"),
    )
