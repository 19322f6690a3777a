"""WARC archives round-trip, and every record is read exactly once regardless of split boundaries."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from itertools import accumulate

import pyarrow as pa
import pytest

from balancete.llm import queries
from balancete.llm.warc import GZIP_MAGIC, Archive, read_warc, write_warc
from tests.compare import assert_rows_equal, sort_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

URL = "https://example.org/"


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def record(block, compression_level=6):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: one\r\n  two\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", compression_level)


def read_members_by_range(data, split_bytes):
    """Read the archive in fixed-size splits and return (offset, is_valid) for each gzip member."""
    archive = Archive(pa.BufferReader(data))
    split_starts = range(0, len(data), split_bytes)
    return [
        (offset, bool(member))
        for start in split_starts
        for offset, member in archive.members(start, start + split_bytes)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    # A synthetic page and URL that mimic WARC syntax.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é😀"
    injected_url = f"{URL}é\r\nWARC-Type: revisit"
    long_text = generate_text(300_000, seed=1)
    rows = [
        (5, URL, "same"),
        (3, URL, "same"),
        (3, URL, "same"),
        (None, URL, "same"),
        (None, None, "alone"),
    ]
    rows += [
        (-1, "", None),
        (8, URL, ""),
        (9, injected_url, warc_like_html),
        (2**62, URL, long_text),
        (10, URL, long_text),
    ]
    refers_to = [3, None, None, 3, None, None, -1, None, 10, None]
    write_warc(
        with_conflicting_columns(pages(spark, rows), "payload", "content", "first_id"),
        tmp_path / "odd name",
    )
    records = read_warc(spark, tmp_path / "odd name", split_bytes=50_000).collect()

    def build_expected_record(row, original_page_id):
        payload = (row[2] or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, body = (
            ("response", payload) if original_page_id is None else ("revisit", b"")
        )
        return row[0], record_type, original_page_id, len(payload), digest, body

    actual = [
        (
            r.page_id,
            r.record_type,
            r.refers_to,
            r.payload_bytes,
            r.payload_digest,
            r.payload,
        )
        for r in records
    ]
    assert sort_rows(actual) == sort_rows(map(build_expected_record, rows, refers_to))
    assert {row.url for row in records} == {
        URL,
        "about:blank",
        f"{URL}%C3%A9%0D%0AWARC-Type:%20revisit",
    }
    page_id_by_record_id = {row.record_id: row.page_id for row in records}
    assert all(
        page_id_by_record_id.get(row.warc_headers.get("warc-refers-to"))
        == row.refers_to
        for row in records
    )


def test_small_payloads_are_not_deduplicated_and_files_are_standard_gzip(
    spark, tmp_path
):
    rows = [(1, URL, "ab"), (2, URL, "ab"), (3, URL, "abc"), (4, URL, "abc")]
    manifest = write_warc(pages(spark, rows), tmp_path, min_revisit_bytes=3).collect()
    assert collect_sorted_rows(read_warc(spark, tmp_path), "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]
    for entry in manifest:
        data = (tmp_path / entry.file).read_bytes()
        assert (len(data), gzip.decompress(data).count(b"WARC/1.1\r\n")) == (
            entry.n_bytes,
            entry.n_records,
        )


@pytest.mark.parametrize("size", [1, 2, 97, 10**6])
def test_gzip_magic_and_nested_archives_in_payloads_are_not_parsed_as_records(size):
    nested_archive = record(b"inner") * 3
    members = [
        record(b"a"),
        record(GZIP_MAGIC * 9, 0),
        record(nested_archive, 0),
        record(gzip.compress(b"x"), 0),
        record(b""),
    ]
    assert nested_archive in members[2]
    offsets = accumulate(map(len, members[:-1]), initial=0)
    assert read_members_by_range(b"".join(members), size) == [
        (offset, True) for offset in offsets
    ]


@pytest.mark.parametrize("size", [1000, 33_333, 10**7])
def test_corrupt_member_is_reported_once_and_does_not_affect_other_records(size):
    rng = random.Random(0)
    members = [record(rng.randbytes(9000)) for _ in range(30)]
    # Deliberately corrupt two members: zero out bytes in the middle of one and truncate the last.
    members[14], members[29] = (
        members[14][:4000] + bytes(50) + members[14][4050:],
        members[29][:-20],
    )
    offsets = accumulate(map(len, members[:-1]), initial=0)
    assert read_members_by_range(b"".join(members), size) == [
        (offset, i not in (14, 29)) for i, offset in enumerate(offsets)
    ]


@pytest.mark.parametrize("size", [1000, 33_333, 10**7])
def test_reads_valid_records_between_nearby_corrupt_members(size):
    rng = random.Random(0)
    corrupt_indices = (0, 2, 12, 15, 26, 29)
    members = [record(rng.randbytes(9000)) for _ in range(30)]
    # Simulate corruption by truncating these members.
    members = [
        member[:-20] if i in corrupt_indices else member
        for i, member in enumerate(members)
    ]
    offsets = accumulate(map(len, members[:-1]), initial=0)
    assert read_members_by_range(b"".join(members), size) == [
        (offset, i not in corrupt_indices) for i, offset in enumerate(offsets)
    ]


def test_reports_resume_offsets_and_unverified_records_after_corruption(
    spark, tmp_path
):
    # Simulate corruption by inserting invalid bytes between records.
    chunks = [record(b"a"), b"junk", record(b"b"), b"junk", record(b"c")]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(chunks))
    offsets = list(accumulate(map(len, chunks), initial=0))
    assert collect_sorted_rows(
        read_warc(spark, tmp_path, split_bytes=7),
        "offset",
        "payload",
        "verified",
        "resumed_at",
    ) == [
        (offsets[0], b"a", True, None),
        (offsets[1], None, False, offsets[2]),
        (offsets[2], b"b", False, None),
        (offsets[3], None, False, offsets[4]),
        (offsets[4], b"c", True, None),
    ]


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc.gz").write_bytes(
        gzip.compress(gzip.decompress(record(b"a") + record(b"b"))) + b"junk"
    )
    records_df = read_warc(spark, tmp_path).selectExpr(
        "record_type", "payload", "warc_headers['x-note']"
    )
    assert collect_sorted_rows(records_df) == [
        ("damaged", None, None),
        ("resource", b"a", "one two"),
        ("resource", b"b", "one two"),
    ]


@pytest.mark.parametrize("is_sound", [True, False])
def test_single_member_archive_is_streamed_with_bounded_memory(is_sound):
    data = gzip.compress(gzip.decompress(record(bytes(2**19))) * 200)
    # Simulate corruption with a bad checksum, which is only detectable at the end of the member.
    archive = Archive(pa.BufferReader(data if is_sound else data[:-8] + bytes(8)))
    tracemalloc.start()
    sizes = [
        len(block)
        for _, member in archive.members(0, len(data))
        for _, block in member.records
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [2**19] * 200 * is_sound and peak_bytes < 2**23


@pytest.mark.parametrize(
    "head", [b"Content-Length: 9\r\n\r\n", b"\r\n", b"Content-Length: 0", b""]
)
def test_member_without_complete_records_is_reported_as_corrupt(head):
    assert read_members_by_range(gzip.compress(b"WARC/1.0\r\n" + head), 1000) == [
        (0, False)
    ]


def test_empty_table(spark, tmp_path):
    assert (
        write_warc(pages(spark, []), tmp_path).collect()
        == read_warc(spark, tmp_path).collect()
        == []
    )


def test_sample_pages(spark, sample_dir, sample_sql):
    assert_rows_equal(
        queries.warc_records(spark, sample_dir), sample_sql(queries.WARC_RECORDS_SQL)
    )
