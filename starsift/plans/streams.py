"""Streaming jobs that process all available input and then stop.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes only new
data. To run one continuously, use :mod:`starsift.streaming` with a trigger interval.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.plans.inputs import load_preprocessor, load_scorer
from starsift.sources.small_tables import create_small_df
from starsift.sources.store import Store
from starsift.sources.tables import read_texts, stream_table
from starsift.sources.uploads import write_uploads
from starsift.streaming import products, scoring, uploads

_UPLOADS_SCHEMA = (
    "file_id bigint, sentiment string, processed_text string, word_count int"
)
_RULE_LABELS_SCHEMA = (
    "event_id bigint, review_id bigint, strong_hits int, moderate_hits int, positive_hits int, "
    "rule_label string"
)
_SCORES_SCHEMA = (
    "event_id bigint, review_id bigint, preview string, sentiment string, confidence double, "
    "negative_score double, neutral_score double, positive_score double"
)
_AGREEMENT_SCHEMA = "review_day date, rating_label string, model_label string, events bigint, late_events bigint"
_PRODUCTS_SCHEMA = "product_id bigint, reviews bigint, negative bigint, neutral bigint, positive bigint"


def stream_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each uploaded CSV export into the prepared reviews table exactly once.

    Updates the training data incrementally. Returns one row per record with non-empty processed
    text; unreadable files and records are quarantined and do not stop the stream.
    """
    store = Store.open(spark, output_dir, "stream_review_files")
    landing_dir = write_uploads(
        read_texts(spark, data_dir, "review_files"), store.path("inbox")
    )
    query = uploads.start_upload_ingestion(
        landing_dir, load_preprocessor(spark, data_dir), store
    )
    read_output = partial(store.read_appended, uploads.PREPARED)
    prepared = _await_and_read(query, store, read_output, _UPLOADS_SCHEMA)
    return prepared.select("file_id", "sentiment", "processed_text", "word_count")


def stream_rule_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a rule-based label to each incoming review and append it to a Parquet sink.

    Flags negative reviews immediately, without a model. The stream is stateless, so redelivered
    events are not deduplicated; events without text are skipped.
    """
    store = Store.open(spark, output_dir, "stream_rule_sentiment")
    events = stream_table(spark, data_dir, "review_feed")
    scoring.start_rule_labelling(events, store).awaitTermination()
    return spark.read.schema(_RULE_LABELS_SCHEMA).parquet(
        store.path(scoring.RULE_LABELS)
    )


def stream_score_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: object = None,
) -> DataFrame:
    """Score each new or updated review once as it arrives, quarantining those without text.

    Streaming version of :func:`starsift.plans.scoring.score_review_batch`, for the same models.
    Returns one row per event with a text preview, however late the event or its duplicates arrive.
    """
    store = Store.open(spark, output_dir, "stream_score_reviews")
    events = stream_table(spark, data_dir, "review_feed")
    query = scoring.start_scoring(events, *load_scorer(spark, data_dir, model), store)
    read_output = partial(store.read_appended, scoring.SCORED_EVENTS)
    return _await_and_read(query, store, read_output, _SCORES_SCHEMA)


def stream_daily_agreement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: object = None,
) -> DataFrame:
    """Monitor a model on live reviews with a daily confusion matrix of rating vs. predicted labels.

    Falling agreement indicates that the model needs retraining. Returns one row per UTC day and
    label pair. A late event is attributed to its event-time date and is also counted as late.
    """
    store = Store.open(spark, output_dir, "stream_daily_agreement")
    events = stream_table(spark, data_dir, "review_feed")
    query = scoring.start_agreement_monitor(
        events, *load_scorer(spark, data_dir, model), store
    )
    return _await_and_read(
        query, store, scoring.daily_agreement_table(store).read, _AGREEMENT_SCHEMA
    )


def stream_product_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running sentiment counts per product as reviews are inserted, updated and deleted.

    Returns one row per product with an active review. An update can move a review between
    sentiments or products, a delete retracts it, and stale out-of-order events are ignored.
    """
    store = Store.open(spark, output_dir, "stream_product_sentiment")
    query = products.start_product_counts(
        stream_table(spark, data_dir, "review_feed"), store
    )
    return _await_and_read(
        query, store, products.product_sentiment_table(store).read, _PRODUCTS_SCHEMA
    )


def _await_and_read(
    query: StreamingQuery,
    store: Store,
    read_output: Callable[[], DataFrame],
    schema: str,
) -> DataFrame:
    """Await query termination and read its output, or an empty DataFrame if it never had input."""
    query.awaitTermination()
    try:
        return read_output()
    except FileNotFoundError:
        return create_small_df(store.spark, [], schema)
