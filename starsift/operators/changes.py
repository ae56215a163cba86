"""Apply a change data capture (CDC) feed of review inserts, updates and deletes to stored state.

A review's state comes from the event with the latest ``changed_at`` (null is oldest), with ties
broken by the highest ``event_id``. Stored rows track that event and deletes are kept as tombstones,
so duplicate, stale and replayed events have no effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.preparation import label_reviews
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.scratch import cached
from starsift.sources.store import Store

NEW, DELETE = "new", "delete"

REVIEW_FIELDS = (
    "product_id",
    "review_title",
    "review_text",
    "review_rating",
    "sentiment",
)


def latest_states(
    events: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Return the fields, timestamp, id and ``deleted`` flag of the latest event for each review."""
    deleted = (F.col("change_kind") == DELETE).alias("deleted")
    event_id = F.col("event_id").alias("last_event_id")
    state = F.struct("changed_at", event_id, deleted, *fields)
    latest = F.max_by(state, F.struct("changed_at", "event_id")).alias("state")
    return (
        label_reviews(events)
        .groupBy("review_id")
        .agg(latest)
        .select("review_id", "state.*")
    )


def filter_newer_states(states: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``states`` that are newer than their stored row or have no stored row."""
    sequence_key = F.struct("changed_at", "last_event_id")
    # Any event supersedes a row from the initial load, so those rows can be left out of the join.
    updated = stored.filter(F.col("last_event_id").isNotNull())
    stored_keys = updated.select(
        F.col("review_id").alias("held_id"), sequence_key.alias("held_rank")
    )
    is_stale = (F.col("review_id") == F.col("held_id")) & (
        sequence_key <= F.col("held_rank")
    )
    return states.join(stored_keys, is_stale, "left_anti")


def upsert_counts(table: KeyedTable, deltas: DataFrame, version: int) -> None:
    """Add ``deltas`` to the stored counts with the same key. Idempotent per ``version``."""
    if not table.exists():
        table.upsert(deltas, version)
        return
    sums = [F.sum(name).alias(name) for name in deltas.columns if name not in table.key]
    with cached(deltas):
        totals = deltas.unionByName(table.lookup(deltas)).groupBy(*table.key).agg(*sums)
        table.upsert(totals, version)


class ReviewTable:
    """A table of labelled reviews, kept up to date by merging batches of change events."""

    def __init__(self, store: Store, name: str = "reviews", buckets: int | None = None):
        self._table = KeyedTable(store, name, key=["review_id"], buckets=buckets)

    def create(self, reviews: DataFrame) -> None:
        """Label and store the initial reviews, unless the table already exists."""
        initial_snapshot = label_reviews(reviews).select(
            "review_id",
            F.lit(None).cast("timestamp").alias("changed_at"),
            F.lit(None).cast("bigint").alias("last_event_id"),
            F.lit(False).alias("deleted"),
            *REVIEW_FIELDS,
        )
        self._table.upsert(initial_snapshot, version=0)

    def merge(self, events: DataFrame) -> None:
        """Apply a batch of events atomically. Only changed reviews are written."""
        self._table.upsert(
            filter_newer_states(latest_states(events), self._table.read())
        )

    def read(self) -> DataFrame:
        """Return the non-deleted reviews, each with its ``last_event_id``."""
        active = self._table.read().filter(~F.col("deleted"))
        return active.select("review_id", *REVIEW_FIELDS, "last_event_id")
