"""Test CSV ingestion and export. All files, including the malformed ones, are synthetic."""

import csv
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from starsift.functions.fields import MISSING_MARKERS
from starsift.plans import ingest
from starsift.sources import csv_exports, csv_records
from starsift.sources.csv_exports import EXPORT_HEADERS
from tests import awkward
from tests.support import get_physical_plan, collect_sorted_rows, settings, write_tables

HEADER = "reviews.title,reviews.text,reviews.rating\n"
TEXT_FRAGMENTS = [
    "a",
    "NA",
    " ",
    "\t",
    ",",
    '"',
    "\\",
    "\n",
    "\r\n",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "👍",
]
MALFORMED_FILES = {
    "wide.csv": HEADER + "," * 21_000 + "\nt,first,5\n",
    "junk.json": "[" + "1," * 30_000 + "1]",
    "blank.csv": "\r\n" + HEADER + "t,second,5",
    "broken.csv": '"two\nlines",' + HEADER + "x,t,third,5\n",
    "stray.csv": HEADER + 't,5" screen,5\nt,"never closed,5\n',
}


def random_text(rng, fragments=TEXT_FRAGMENTS):
    return "".join(rng.choices(fragments, k=rng.randrange(4)))


def generate_random_export(rng, max_records=12):
    """Return CSV content with a randomized header, and the reviews expected from parsing it."""

    def format_field(field):
        needs_quotes = any(char in field for char in ',"\n') or rng.random() < 0.2
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    *required, optional = EXPORT_HEADERS.values()
    header = required + rng.sample([optional, "brand", "a,b", "z"], rng.randrange(5))
    rng.shuffle(header)
    lines = [",".join(map(format_field, header))]
    reviews = []
    for _ in range(rng.randrange(max_records)):
        record = [
            random_text(rng)
            for _ in range(len(header) + rng.choice([-3, -2, -1, 0, 0, 0, 1, 2]))
        ]
        lines.append(",".join(map(format_field, record)))
        if lines[-1] and len(record) <= len(header):
            fields = {
                name: v for name, v in zip(header, record) if v not in MISSING_MARKERS
            }
            reviews.append(tuple(map(fields.get, EXPORT_HEADERS.values())))
    bom = rng.choice(["", "\ufeff"])
    line_end = rng.choice(["\n", "\r\n"])
    return bom + line_end.join(lines) + rng.choice(["", line_end]), reviews


def assert_loads_expected_reviews(spark, data_dir, exports):
    files = [(i, "export.csv", None, content) for i, (content, _) in enumerate(exports)]
    loaded_df = ingest.load_review_files(
        spark, write_tables(data_dir, review_files=files)
    )
    expected = [
        (i, *review) for i, (_, reviews) in enumerate(exports) for review in reviews
    ]
    assert Counter(collect_sorted_rows(loaded_df)) == Counter(expected)


def test_loads_expected_records_from_random_files(spark, tmp_path):
    rng = random.Random(0)
    assert_loads_expected_reviews(
        spark, tmp_path, [generate_random_export(rng) for _ in range(500)]
    )


def test_splits_large_files_at_record_boundaries(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    multiline_text = "line\r\n" * 300
    exports = [generate_random_export(rng, size) for size in (3, 3, 300, 300, 300, 300)]
    multiline_csv = f'{HEADER}t,"{multiline_text}",5\nt,next,1'
    exports.append(
        (multiline_csv, [("t", multiline_text, "5", None), ("t", "next", "1", None)])
    )
    monkeypatch.setattr(csv_exports, "LARGE_FILE_BYTES", 500)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        assert_loads_expected_reviews(spark, tmp_path, exports)


def test_export_round_trips_random_reviews(spark, tmp_path):
    rng = random.Random(0)
    fields = [
        [random_text(rng, [*TEXT_FRAGMENTS, "\r"]) or None for _ in range(4)]
        for _ in range(3000)
    ]
    reviews = [
        (i, 1, values[-1], *values[:-1], None) for i, values in enumerate(fields)
    ]
    reloaded_df = ingest.export_reviews_csv(
        spark, write_tables(tmp_path, product_reviews=reviews)
    )
    assert sorted(collect_sorted_rows(reloaded_df)) == [
        (i, *values) for i, values in enumerate(fields)
    ]


def test_quarantines_rejected_files_and_records_with_reason(tmp_path, store):
    files = {
        "good one.csv": HEADER + "t,kept,5\nt,too,many,5\n",
        "no-rating.csv": "reviews.title,reviews.text\nt,lost\n",
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_text(content)
    loaded_df = csv_exports.load_exports(str(tmp_path / "in"), store)
    assert collect_sorted_rows(loaded_df.select("review_text")) == [("kept",)]
    assert collect_sorted_rows(
        store.read(csv_exports.QUARANTINE).select("reason", "record")
    ) == [
        ("empty file", None),
        ("missing column reviews.rating", "reviews.title,reviews.text"),
        ("more fields than the header", "t,too,many,5"),
    ]


def test_reads_large_file_in_multiple_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_exports, "LARGE_FILE_BYTES", 10_000)
    records = [f't,"text, number {i}",5\n' for i in range(2000)]
    (tmp_path / "large 100%.csv").write_text(HEADER + "".join(records))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "10000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        scanned_df = csv_exports.scan_exports(spark, str(tmp_path))
        assert scanned_df.selectExpr("spark_partition_id()").distinct().count() > 2
        texts = {row.review_id: row.review_text for row in scanned_df.collect()}
    assert sorted(texts.values()) == sorted(f"text, number {i}" for i in range(2000))


@pytest.mark.parametrize("large_from", [csv_exports.LARGE_FILE_BYTES, 10])
def test_same_file_names_in_subdirectories_do_not_collide(
    tmp_path, store, monkeypatch, large_from
):
    monkeypatch.setattr(csv_exports, "LARGE_FILE_BYTES", large_from)
    files = {
        "day=1/export.csv": HEADER + "t,first,5\n",
        "day=2/export.csv": "reviews.text,reviews.rating,reviews.title\nsecond,1,t\n",
        "day=2/late/export.csv": "",
    }
    for name, content in files.items():
        path = tmp_path / "the exports é" / name
        path.parent.mkdir(parents=True)
        path.write_text(content)
    loaded_df = csv_exports.load_exports(str(tmp_path / "the exports é"), store)
    texts = collect_sorted_rows(loaded_df.select("file_name", "review_text"))
    assert texts == [("day=1/export.csv", "first"), ("day=2/export.csv", "second")]
    assert (
        store.read(csv_exports.QUARANTINE).first().file_name == "day=2/late/export.csv"
    )


def test_whole_file_and_split_reads_match_on_malformed_files(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    fragments = ['5" screen', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "é"]
    for file_index in range(40):
        prefix = rng.choice(["", "\n", "\ufeff\r\n", '"', "junk\n"])
        content = (
            prefix
            + HEADER * (file_index > 3)
            + "".join(rng.choices(fragments, k=4 * file_index))
        )
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 60)

    unsplit_rows = collect_sorted_rows(csv_exports.scan_exports(spark, str(tmp_path)))
    monkeypatch.setattr(csv_exports, "LARGE_FILE_BYTES", 0)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert (
            collect_sorted_rows(csv_exports.scan_exports(spark, str(tmp_path)))
            == unsplit_rows
            and len(unsplit_rows) > 300
        )


@pytest.mark.parametrize("large_from", [csv_exports.LARGE_FILE_BYTES, 0])
def test_malformed_files_do_not_fail_the_load(tmp_path, store, monkeypatch, large_from):
    monkeypatch.setattr(csv_exports, "LARGE_FILE_BYTES", large_from)
    (tmp_path / "in").mkdir()
    for name, content in MALFORMED_FILES.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    loaded_df = csv_exports.load_exports(str(tmp_path / "in"), store)
    assert collect_sorted_rows(loaded_df.select("review_id", "review_text")) == [
        ("blank.csv:1", "second"),
        ("broken.csv:1", "third"),
        ("stray.csv:1", '5" screen'),
        ("wide.csv:2", "first"),
    ]
    quarantine_df = store.read(csv_exports.QUARANTINE)
    assert collect_sorted_rows(
        quarantine_df.selectExpr("file_name", "left(reason, 14)")
    ) == [
        ("junk.json", "missing column"),
        ("stray.csv", "unclosed quote"),
        ("wide.csv", "more fields th"),
    ]


def test_small_files_are_scanned_once_without_shuffle_or_python_udf(spark, tmp_path):
    (tmp_path / "export.csv").write_text(HEADER + "a title,a text,5\n")
    plan = get_physical_plan(
        csv_exports.accepted(csv_exports.scan_exports(spark, str(tmp_path)))
    )
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_export_replaces_previous_output_with_standard_csv(
    spark, small_tables, awkward_tables, store
):
    ingest.export_reviews_csv(spark, small_tables, store.root)
    ingest.export_reviews_csv(spark, awkward_tables, store.root)
    texts = {}
    for path in Path(store.current("export")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            texts |= {
                int(row["review_id"]): row["reviews.text"]
                for row in csv.DictReader(file)
            }
    assert texts == {
        row[0]: row[4] or "" for row in awkward.build_tables()["product_reviews"]
    }
