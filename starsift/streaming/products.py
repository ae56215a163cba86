"""Incrementally maintain sentiment counts per product as reviews are added, edited and deleted.

A state table holds each review's latest event. When a newer event supersedes it, the old state is
retracted from the counts and the new one added. A micro-batch shuffles and writes only the rows it
changes, regardless of the total review count or product skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.labels import SENTIMENTS
from starsift.operators.changes import upsert_counts, latest_states, filter_newer_states
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.scratch import materialize
from starsift.sources.store import Store
from starsift.streaming.runner import foreach_batch_writer, start

_EVENT_COLUMNS = (
    "event_id",
    "review_id",
    "change_kind",
    "changed_at",
    "product_id",
    "review_rating",
)


def product_sentiment_table(store: Store) -> KeyedTable:
    """Return the table of total and per-sentiment counts for products with active reviews."""
    return KeyedTable(
        store, "product_sentiment", key=["product_id"], removed_when="reviews = 0"
    )


def start_product_counts(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that keeps :func:`product_sentiment_table` up to date."""
    counts = product_sentiment_table(store)
    states = KeyedTable(store, "review_states", key=["review_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(latest_states(batch_df, ["product_id", "sentiment"]))
        superseded = updates.limit(0)
        if states.exists():
            existing = materialize(states.lookup(updates))
            updates = materialize(filter_newer_states(updates, existing))
            superseded = existing.join(updates, "review_id", "left_semi")
        # Commit the counts first: a replay can only recompute the deltas from the previous states.
        upsert_counts(counts, compute_count_deltas(updates, superseded), batch_id)
        states.upsert(updates, batch_id)

    return start(
        foreach_batch_writer(events.select(*_EVENT_COLUMNS), process_batch),
        store,
        counts.name,
        every,
    )


def compute_count_deltas(added: DataFrame, retracted: DataFrame) -> DataFrame:
    """Compute each product's net count changes from the added and retracted review states."""

    def sum_sentiment_deltas(sentiment: str) -> Column:
        matches_sentiment = F.col("sentiment") == sentiment
        return F.sum(F.when(matches_sentiment, F.col("step")).otherwise(0)).alias(
            sentiment
        )

    deltas = added.withColumn("step", F.lit(1)).unionByName(
        retracted.withColumn("step", F.lit(-1))
    )
    by_product = deltas.filter("NOT deleted AND product_id IS NOT NULL").groupBy(
        "product_id"
    )
    return by_product.agg(
        F.sum("step").alias("reviews"), *map(sum_sentiment_deltas, SENTIMENTS)
    )
