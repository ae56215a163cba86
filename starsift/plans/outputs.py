"""Helpers for building and writing the output tables shared across jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.concurrency import run_concurrently
from starsift.labels import SPLITS
from starsift.operators import metrics, reports
from starsift.operators.dashboard import build_dashboard
from starsift.operators.error_analysis import ErrorAnalysis
from starsift.operators.profiling import count_per_value, profile, sentiment_coverage
from starsift.operators.scoring import Model
from starsift.sources import filesystem
from starsift.sources.store import Store


def store_splits(store: Store, reviews: DataFrame) -> DataFrame:
    """Write ``splits``, partitioned by split, and ``split_sizes``.

    Each partition directory can be read on its own, even if the split is empty.
    """
    with store.publish("splits") as splits_dir:
        reviews.write.partitionBy("split").parquet(splits_dir)
        stored_reviews = store.spark.read.schema(reviews.schema).parquet(splits_dir)
        for path in (f"{splits_dir}/split={split}" for split in SPLITS):
            if not filesystem.exists(store.spark, path):
                stored_reviews.drop("split").limit(0).write.parquet(path)
    store.write("split_sizes", count_per_value(stored_reviews, "split", SPLITS))
    return stored_reviews


def store_profile(
    store: Store, prepared: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Write ``profile``, partitioned by section, and ``sentiment_coverage``."""
    report = store.write(
        "profile", profile(prepared, stop_words), partition_by=["section"]
    )
    store.write("sentiment_coverage", sentiment_coverage(report))
    return report


def store_errors(store: Store, analysis: ErrorAnalysis) -> DataFrame:
    """Write ``misclassified`` reviews and their count, transitions, top words and examples."""
    errors = store.write("misclassified", analysis.misclassified())
    error_analysis = replace(analysis, reviews=errors)
    tables = {
        "error_count": errors.agg(F.count("*").alias("misclassified")),
        "error_transitions": error_analysis.transitions(),
        "error_top_words": error_analysis.top_words(),
        "error_examples": error_analysis.examples(),
    }
    store.write_all(tables)
    return errors


def store_analysis(
    store: Store, analysis: ErrorAnalysis, stop_words: DataFrame
) -> DataFrame:
    """Write the error tables, ``examples`` for each predicted label, and the ``dashboard``.

    The dashboard is written last, with additional ``errors`` and ``error_words`` sections.
    """
    columns = (analysis.id_col, analysis.text_col, analysis.true_col, analysis.pred_col)
    dashboard, _ = run_concurrently(
        store.spark,
        lambda: build_dashboard(analysis.reviews, stop_words, *columns),
        lambda: store_errors(store, analysis),
    )
    store.write("examples", dashboard.examples)
    sections = [
        dashboard.sections,
        reports.unpivot_metrics(
            store.read("error_count").toDF("reviews"), "errors", None, ["reviews"]
        ),
        reports.unpivot_metrics(
            store.read("error_top_words"), "error_words", "word", ["occurrences"]
        ),
    ]
    return store.write(
        "dashboard", reports.union_sections(sections), partition_by=["section"]
    )


def build_evaluation_tables(
    predictions: DataFrame, model: Model, split: str
) -> dict[str, DataFrame]:
    """Return a split's metrics, classification report and confusion matrix, keyed by table name."""
    split_predictions = predictions.filter(F.col("split") == split)
    tables = metrics.evaluate(
        split_predictions, "sentiment", "predicted_sentiment", model.classes
    )
    return {f"{split}_{name}": table for name, table in tables.items()}
