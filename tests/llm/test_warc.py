"""Tests for WARC round trips and recovery from synthetic corruption."""

import base64
import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import jobs, warc
from starsift.llm.warc_records import Gap, Record, gzip_record, recover_records
from starsift.sources.store import Store
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_sentences,
    read_column_by_id,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
PAYLOADS = [random_sentences(seed, 3).encode() for seed in range(5)]
GZIP_MEMBERS = [
    gzip_record({"WARC-Type": "resource"}, payload, 6) for payload in PAYLOADS
]
UNCOMPRESSED_RECORDS = [gzip.decompress(member) for member in GZIP_MEMBERS]


def read(
    content: bytes, chunk_size: int = 37, limit: int = 1 << 20
) -> tuple[list, list]:
    def iter_chunks(offset):
        return (
            content[start : start + chunk_size]
            for start in range(offset, len(content), chunk_size)
        )

    entries = list(recover_records(iter_chunks, limit))
    payloads = [entry.payload for entry in entries if isinstance(entry, Record)]
    return payloads, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize(
    "content",
    [
        b"".join(GZIP_MEMBERS),
        b"".join(UNCOMPRESSED_RECORDS),
        gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
    ],
    ids=["members", "plain", "one member"],
)
def test_valid_files_have_no_gaps(content):
    assert read(content) == (PAYLOADS, [])


@pytest.mark.parametrize(
    ("records", "damaged", "reason"),
    [
        (
            GZIP_MEMBERS,
            GZIP_MEMBERS[1][:-8] + b"\0\0\0\0" + GZIP_MEMBERS[1][-4:],
            "corrupt gzip member",
        ),
        (GZIP_MEMBERS, b"<html>not an archive\x1f\x8b\x08 at all", "no version line"),
        (GZIP_MEMBERS, gzip.compress(b"something else"), "no version line"),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[1].replace(PAYLOADS[1][:9], b"xxxxxxxxx"),
            "wrong block digest",
        ),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: 7"),
            "wrong length",
        ),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: 99999999"),
            "record too large",
        ),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: -"),
            "no type or length",
        ),
        (UNCOMPRESSED_RECORDS, UNCOMPRESSED_RECORDS[1][:60], "malformed header"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corruption_and_recovers_subsequent_records(records, damaged, reason):
    payloads, gaps = read(b"".join([records[0], damaged, *records[2:]]))
    assert payloads == PAYLOADS[:1] + PAYLOADS[2:]
    assert gaps == [Gap(len(records[0]), len(damaged), reason)]


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    st.sampled_from([GZIP_MEMBERS, UNCOMPRESSED_RECORDS]), st.integers(0, 4), st.data()
)
def test_corrupt_record_does_not_affect_other_records(records, corrupt_index, data):
    start = data.draw(st.integers(0, len(records[corrupt_index])))
    end = data.draw(st.integers(start, len(records[corrupt_index])))
    damaged = (
        records[corrupt_index][:start]
        + data.draw(st.binary())
        + records[corrupt_index][end:]
    )
    payloads, gaps = read(
        b"".join([*records[:corrupt_index], damaged, *records[corrupt_index + 1 :]])
    )
    assert payloads in (
        PAYLOADS,
        PAYLOADS[:corrupt_index] + PAYLOADS[corrupt_index + 1 :],
    )
    if payloads != PAYLOADS:
        assert sum(gap.length for gap in gaps) == len(damaged)


@pytest.mark.parametrize(("body", "found"), [(b"hello", [b"hello"]), (b"jello", [])])
def test_validates_payload_digest_when_block_digest_is_missing(body, found):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    lines = [
        b"WARC/1.0",
        b"warc-type: response",
        b"Content-Type: application/http;\r\n msgtype=response",
        b"WARC-Payload-Digest: sha1:"
        + base64.b32encode(hashlib.sha1(b"hello").digest()),
        b"Content-Length: %d" % len(block),
    ]
    assert read(b"\r\n".join([*lines, b"", block, b"", b""]))[0] == found


def test_recovers_leading_records_from_truncated_single_member_gzip():
    content = gzip.compress(b"".join(UNCOMPRESSED_RECORDS))[:-40]
    assert read(content) == (
        PAYLOADS[:4],
        [Gap(0, len(content), "truncated gzip member")],
    )


def test_deduplicates_identical_payloads(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    nested = UNCOMPRESSED_RECORDS[0].decode()
    rows = [(3, "http://a/ b\r\nWARC-Type: x", large), (2, None, large), (9, "", large)]
    rows += [
        (4, "u", small),
        (5, "u", small),
        (6, "u", None),
        (7, "u", ""),
        (8, "u", nested),
    ]
    rows += [
        (None, "u", large),
        (2, None, large),
        (1, "u", random_sentences(1, 60_000)),
    ]
    pages = documents(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS digest"
    )
    archive_dir = str(tmp_path / "100% new archives")
    assert sum(
        row.records for row in warc.write_archives(pages, archive_dir).collect()
    ) == len(rows)

    entries = warc.read_archives(spark, archive_dir)
    resolved = warc.resolve_revisits(warc.records(entries), "payload")
    revisits = {3: ("revisit", 2), 9: ("revisit", 2)}
    response = ("response", None)
    expected = [
        (i, (html or "").encode(), *revisits.get(i, response)) for i, _, html in rows
    ]
    actual = collect_sorted_rows(
        resolved.select("page_id", "payload", "record_type", "refers_to")
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        resolved.filter("page_id = 3").first().url
        == "http://a/%20b%0D%0AWARC-Type:%20x"
    )
    assert warc.gaps(entries).count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, archive_dir)


def test_quarantine_log_reports_file_and_byte_range(spark, tmp_path):
    (tmp_path / "torn.warc.gz").write_bytes(GZIP_MEMBERS[0] + b"torn" + GZIP_MEMBERS[1])
    (tmp_path / "empty.warc").write_bytes(b"")
    entries = warc.read_archives(spark, str(tmp_path))
    assert warc.records(entries).count() == 2
    [(file, *gap)] = collect_sorted_rows(warc.gaps(entries))
    assert file.endswith("torn.warc.gz") and gap == [
        len(GZIP_MEMBERS[0]),
        4,
        "no version line",
    ]


def test_recovery_reports_orphaned_revisits(spark, tmp_path):
    def make_member(record_type: str, header: str, record_id: str) -> bytes:
        return gzip_record(
            {"WARC-Type": record_type, header: record_id}, PAYLOADS[0], 6
        )

    to_truncate, intact = (
        make_member("response", "WARC-Record-ID", record_id) for record_id in "ab"
    )
    revisits = [
        make_member("revisit", "WARC-Refers-To", record_id) for record_id in "aab"
    ]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "1.warc.gz").write_bytes(to_truncate[:90] + intact)
    (crawl_dir / "2.warc.gz").write_bytes(b"".join(revisits))
    report = jobs.salvage_archives(spark, str(crawl_dir), str(tmp_path / "saved"))
    assert [row[1:] for row in sorted(report.collect())] == [
        (1, 1, 90, 0),
        (3, 0, 0, 2),
    ]
    store = Store(spark, str(tmp_path / "saved"))
    assert [store.read(name).count() for name in ("entries", "quarantine")] == [5, 1]


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        warc.write_archives(documents(spark, [], PAGES_SCHEMA), str(tmp_path)).count()
        == 0
    )
    assert warc.read_archives(spark, str(tmp_path)).count() == 0
    assert jobs.salvage_archives(spark, str(tmp_path)).count() == 0


def test_job_round_trips_every_page(spark, medium_tables):
    rows_by_id = collect_by_id(jobs.archive_pages(spark, medium_tables), "page_id")
    pages = {
        i: html.encode()
        for i, html in read_column_by_id(medium_tables, "pages", "html").items()
    }
    expected = {
        i: (len(html), hashlib.sha256(html).hexdigest()) for i, html in pages.items()
    }
    assert {
        i: (row.payload_bytes, row.payload_digest) for i, row in rows_by_id.items()
    } == expected
