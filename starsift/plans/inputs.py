"""Input loaders shared across jobs."""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession

from starsift.concurrency import run_concurrently
from starsift.models.saved import saved_scorer
from starsift.models.supplied import as_model
from starsift.operators.preparation import label_reviews, prepare
from starsift.operators.preprocessing import Preprocessor, english_stop_words
from starsift.operators.scoring import Model
from starsift.sources.store import Store
from starsift.sources.tables import read_table, read_texts


def word_lists(
    spark: SparkSession, data_dir: str | None
) -> tuple[DataFrame, DataFrame | None]:
    """Load the stop words and lemmas from ``data_dir``.

    If ``data_dir`` is None, returns Spark's English stop words and no lemmas.
    """
    if data_dir is None:
        return english_stop_words(spark), None
    return read_table(spark, data_dir, "stop_words"), read_table(
        spark, data_dir, "noun_lemmas"
    )


def load_preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    """Build a preprocessor from the stop words and lemmas in ``data_dir``."""
    return Preprocessor(*word_lists(spark, data_dir))


def load_scorer(
    spark: SparkSession, data_dir: str, model: object = None
) -> tuple[Model, Preprocessor]:
    """Load the model and preprocessor, defaulting to the token weights in ``data_dir``.

    If ``model`` is a path, it is treated as a training job's output directory, and both the model
    and its word lists are loaded from there.
    """
    if isinstance(model, str | PathLike):
        return saved_scorer(Store(spark, str(model)))

    def resolve_model() -> Model:
        return as_model(
            read_table(spark, data_dir, "token_weights") if model is None else model
        )

    return tuple(
        run_concurrently(
            spark, resolve_model, lambda: load_preprocessor(spark, data_dir)
        )
    )


def load_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product reviews for text processing, adding ``rating`` and ``sentiment``."""
    return label_reviews(read_texts(spark, data_dir, "product_reviews"))


def prepared_reviews(
    spark: SparkSession, data_dir: str, preprocessor: Preprocessor | None = None
) -> DataFrame:
    """Load, label, clean and lemmatise the product reviews."""
    reviews = read_texts(spark, data_dir, "product_reviews")
    return prepare(reviews, preprocessor or load_preprocessor(spark, data_dir))


def load_distinct_events(
    spark: SparkSession, data_dir: str, predicate: Column
) -> DataFrame:
    """Load the change feed events matching ``predicate``, deduplicated by ``event_id``.

    The predicate is pushed down to the scan.
    """
    return (
        read_texts(spark, data_dir, "review_feed")
        .filter(predicate)
        .dropDuplicates(["event_id"])
    )
