"""Streaming review labelling and scoring, built on the same operators as the batch jobs."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.expressions import utc_date
from starsift.functions.text import null_to_empty, preview
from starsift.operators.changes import DELETE, upsert_counts
from starsift.operators.preparation import label_reviews
from starsift.operators.preprocessing import Preprocessor
from starsift.operators.rules import RULE_COLUMNS, with_rule_labels
from starsift.operators.scoring import Model, score_reviews
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.store import Store
from starsift.streaming.runner import foreach_batch_writer, start

RULE_LABELS = "rule_labels"
SCORED_EVENTS = "scored_events"
EVENTS_WITHOUT_TEXT = "events_without_text"

LATENESS_THRESHOLD = timedelta(hours=24)


def has_text() -> Column:
    """Return a predicate for non-null, non-empty review text. Whitespace counts as text."""
    return null_to_empty(F.col("review_text")) != ""


def start_rule_labelling(
    events: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append rule labels for every event with text to the Parquet directory ``RULE_LABELS``."""
    labelled = with_rule_labels(events.filter(has_text()))
    results = labelled.select("event_id", "review_id", *RULE_COLUMNS)
    writer = results.writeStream.format("parquet").option(
        "path", store.path(RULE_LABELS)
    )
    return start(writer, store, RULE_LABELS, trigger_interval)


def start_scoring(
    events: DataFrame,
    model: Model,
    preprocessor: Preprocessor | None,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate and score new or edited reviews, and append them to ``SCORED_EVENTS``.

    Events with null or empty text are appended to ``EVENTS_WITHOUT_TEXT`` instead.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        text_df = batch_df.filter(has_text()).withColumn(
            "preview", preview(F.col("review_text"), False)
        )
        scored = score_reviews(
            text_df, model, preprocessor, "event_id", output="sentiment"
        )
        tables = {
            SCORED_EVENTS: scored.drop(
                "review_text", "processed_text", "token_count", "scores"
            ),
            EVENTS_WITHOUT_TEXT: batch_df.filter(~has_text()),
        }
        store.append(tables, batch_id)

    deduplicated = _deduplicate_changes(events, "review_id", "review_text")
    return start(
        foreach_batch_writer(deduplicated, score_batch),
        store,
        SCORED_EVENTS,
        trigger_interval,
    )


def daily_agreement_table(store: Store) -> KeyedTable:
    """Return the table of total and late event counts by day, rating label and model label."""
    return KeyedTable(
        store, "daily_agreement", key=["review_day", "rating_label", "model_label"]
    )


def start_agreement_monitor(
    events: DataFrame,
    model: Model,
    preprocessor: Preprocessor | None,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert counts into :func:`daily_agreement_table`. Late events are counted by event date."""
    table = daily_agreement_table(store)

    def upsert_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
        day = utc_date(F.coalesce("changed_at", "received_at")).alias("review_day")
        # Subtracting the timestamps directly would include DST shifts in the session time zone.
        delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
        is_late = delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
        scored = score_reviews(
            batch_df, model, preprocessor, "event_id", output="model_label"
        )
        counts = (
            label_reviews(scored)
            .groupBy(day, F.col("sentiment").alias("rating_label"), "model_label")
            .agg(F.count("*").alias("events"), F.count_if(is_late).alias("late_events"))
        )
        upsert_counts(table, counts, batch_id)

    columns = ("review_text", "review_rating", "changed_at", "received_at")
    deduplicated = _deduplicate_changes(events.filter(has_text()), *columns)
    return start(
        foreach_batch_writer(deduplicated, upsert_batch_counts),
        store,
        table.name,
        trigger_interval,
    )


def _deduplicate_changes(events: DataFrame, *columns: str) -> DataFrame:
    """Filter out deletes and deduplicate by ``event_id``.

    No watermark is set, because it would drop late events.
    """
    changes = events.filter(F.col("change_kind") != DELETE).select("event_id", *columns)
    return changes.mapInArrow(_deduplicate_locally, changes.schema).dropDuplicates(
        ["event_id"]
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``event_id`` before the shuffle to reduce skew.

    Streaming deduplication would otherwise send every duplicate of an event to one task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["event_id"], return_index=True)
        yield batch.take(first_indices)
