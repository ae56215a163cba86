"""Tests for streaming with incremental input, failures and restarts. All files are synthetic."""

import os
import random
from datetime import UTC, datetime, timedelta

import pytest

from starsift.operators.preprocessing import Preprocessor, english_stop_words
from starsift.plans import streams_sql
from starsift.plans.catalog import JOBS
from starsift.sources.tables import SCHEMAS, stream_table
from starsift.streaming import products, uploads
from tests import awkward
from tests.statements import STATEMENTS
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    stopped_before_publishing,
    write_table,
    write_tables,
)
from tests.test_csv import MALFORMED_FILES


def write_incremental_batches(data_dir, source):
    """Populate ``data_dir``, writing a random third of the ``source`` table per iteration."""
    tables = awkward.build_tables()
    for name in SCHEMAS.keys() - {source}:
        write_table(data_dir / f"{name}.parquet", name, tables[name])
    rows = random.Random(0).sample(tables[source], len(tables[source]))
    for part in range(3):
        write_table(
            data_dir / f"{source}.parquet" / f"{part}.parquet", source, rows[part::3]
        )
        yield


@pytest.mark.parametrize(
    "job, source, stopped_at",
    [
        ("stream_review_files", "review_files", "prepared_uploads"),
        ("stream_review_files", "review_files", "quarantined_uploads"),
        ("stream_rule_sentiment", "review_feed", None),
        ("stream_score_reviews", "review_feed", "scored_events"),
        ("stream_score_reviews", "review_feed", "events_without_text"),
        ("stream_daily_agreement", "review_feed", "daily_agreement"),
        ("stream_product_sentiment", "review_feed", "product_sentiment"),
        ("stream_product_sentiment", "review_feed", "review_states"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, tmp_path, store, job, source, stopped_at
):
    args = (spark, str(tmp_path), store.root)
    for batch_index, _ in enumerate(write_incremental_batches(tmp_path, source)):
        if batch_index == 1 and stopped_at:
            with stopped_before_publishing(stopped_at):
                JOBS[job](*args)
        else:
            JOBS[job](*args)
    assert_matches_sql(JOBS[job](*args), STATEMENTS[job], str(tmp_path))


def test_running_stream_processes_new_files(spark, tmp_path, store):
    batches = write_incremental_batches(tmp_path, "review_feed")
    next(batches)
    events = stream_table(spark, str(tmp_path), "review_feed")
    query = products.start_product_counts(events, store, every="1 second")
    try:
        query.processAllAvailable()
        for _ in batches:
            query.processAllAvailable()
    finally:
        query.stop()
    counts = products.product_sentiment_table(store).read()
    assert_matches_sql(counts, streams_sql.LIVE_PRODUCT_COUNTS, str(tmp_path))


def test_lateness_uses_elapsed_time_across_dst_change(spark, tmp_path):
    """Daylight saving time ends in the session time zone during this interval."""
    event_time = datetime(2024, 4, 6, tzinfo=UTC)
    event = (
        1,
        1,
        "new",
        1,
        None,
        None,
        "fine",
        "5",
        event_time,
        event_time + timedelta(hours=24.5),
    )
    counts = JOBS["stream_daily_agreement"](
        spark, write_tables(tmp_path, review_feed=[event])
    )
    assert counts.first().late_events == 1


def test_uploads_are_ingested_exactly_once_regardless_of_name_or_mtime(
    spark, tmp_path, store
):
    upload_dir = tmp_path / "inbox"
    preprocessor = Preprocessor(english_stop_words(spark))
    upload_dir.mkdir()
    file_names = {"new": "a.csv", "old": "a b,c+d (1) 50%.csv", "older": "é.csv"}
    for word, name in file_names.items():
        (upload_dir / name).write_text(
            f"reviews.title,reviews.text,reviews.rating\n,{word},5\n"
        )
        if word != "new":
            os.utime(upload_dir / name, (1e9, 1e9))
        uploads.start_upload_ingestion(
            str(upload_dir), preprocessor, store
        ).awaitTermination()
    prepared = store.read_appended(uploads.PREPARED)
    assert collect_sorted_rows(prepared.select("processed_text")) == list(
        zip(file_names)
    )


def test_stream_quarantines_malformed_uploads_and_reads_subdirectories(
    spark, tmp_path, store
):
    (tmp_path / "inbox" / "late").mkdir(parents=True)
    for name, content in MALFORMED_FILES.items():
        (tmp_path / "inbox" / "late" / name).write_bytes(content.encode())
    preprocessor = Preprocessor(english_stop_words(spark))
    uploads.start_upload_ingestion(
        str(tmp_path / "inbox"), preprocessor, store
    ).awaitTermination()
    assert store.read_appended(uploads.PREPARED).count() == 4
    quarantined = collect_sorted_rows(
        store.read_appended(uploads.QUARANTINE).select("file_name")
    )
    assert quarantined == [("late/junk.json",), ("late/stray.csv",), ("late/wide.csv",)]
