"""Jobs for classifier error analysis, dashboards and drift monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.expressions import utc_date
from starsift.operators.changes import NEW
from starsift.operators.dashboard import build_dashboard
from starsift.operators.drift import drift_by_period
from starsift.operators.error_analysis import ErrorAnalysis
from starsift.operators.preparation import label_reviews
from starsift.operators.profiling import label_shares
from starsift.operators.sampling import DEFAULT_SEED, sample_per_label
from starsift.operators.scoring import score_reviews
from starsift.plans.inputs import load_distinct_events, load_labelled_texts, load_scorer
from starsift.plans.outputs import store_analysis, store_errors
from starsift.sources.store import Store
from starsift.sources.tables import read_table, read_texts

_PREDICTION_COLUMNS = ("review_id", "review_text", "sentiment", "predicted_sentiment")


def analyze_misclassifications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the misclassified reviews with their count, transitions, top words and examples.

    Start here when a classifier underperforms. Returns one row, including text length, per review
    whose true and predicted labels differ or where either is null.
    """
    store = Store.open(spark, output_dir, "analyze_misclassifications")
    return store_errors(
        store, ErrorAnalysis(read_table(spark, data_dir, "audited_reviews"))
    )


def error_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors for each pair of true and predicted labels, including non-sentiment labels."""
    return ErrorAnalysis(read_table(spark, data_dir, "audited_reviews")).transitions()


def error_transition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each true label was misclassified as each sentiment.

    Returns one row per true label with at least one error. Non-sentiment predictions are grouped
    under ``as_other``.
    """
    return ErrorAnalysis(
        read_table(spark, data_dir, "audited_reviews")
    ).transition_table()


def error_top_words(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most frequent words in misclassified reviews.

    Lowercasing is the only normalization, so markup and punctuation that may confuse a classifier
    remain visible.
    """
    return ErrorAnalysis(read_table(spark, data_dir, "audited_reviews")).top_words(
        count
    )


def error_prone_terms(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the unigrams and bigrams whose reviews have the highest misclassification rate.

    Words that are frequent in errors tend to be frequent everywhere, so error rate better
    identifies misleading terms. Terms are ranked by the lower 95% confidence bound of that rate.
    """
    return ErrorAnalysis(read_texts(spark, data_dir, "audited_reviews")).prone_terms(
        count
    )


def error_examples(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return truncated previews of the first misclassified reviews."""
    return ErrorAnalysis(read_table(spark, data_dir, "audited_reviews")).examples(count)


def error_rate_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the misclassification rate by review length for each true label.

    Returns one row per true label and word count bucket. Buckets double in width and are
    identified by their lower bound.
    """
    return ErrorAnalysis(
        read_texts(spark, data_dir, "audited_reviews")
    ).rate_by_length()


def predicted_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each predicted label."""
    return label_shares(read_table(spark, data_dir, "audited_reviews"), "pred_label")


def label_examples(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample three reviews per predicted label and return truncated previews.

    Useful for spot-checking each label. Change ``seed`` to draw a different sample.
    """
    audited = read_table(spark, data_dir, "audited_reviews")
    return sample_per_label(audited, "pred_label", "audit_id", seed=seed)


def analysis_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    true_col: str | None = "true_label",
    pred_col: str | None = "pred_label",
) -> DataFrame:
    """Build and write the analysis dashboard.

    Covers accuracy, the confusion matrix, the classification report, label distribution, top words,
    review lengths and examples. Returns one row per section, item and metric. Comparisons are
    omitted with only one label column; with neither, the job raises an error.
    """
    store = Store.open(spark, output_dir, "analysis_dashboard")
    audited = read_texts(spark, data_dir, "audited_reviews")
    stop_words = read_table(spark, data_dir, "stop_words")
    dashboard = build_dashboard(
        audited, stop_words, true_col=true_col, pred_col=pred_col
    )
    store.write("examples", dashboard.examples)
    return store.write("dashboard", dashboard.sections, partition_by=["section"])


def report_own_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: object = None,
    predictions: str | None = None,
    columns: Sequence[str] = _PREDICTION_COLUMNS,
) -> DataFrame:
    """Score the stored reviews, then write a dashboard and error analysis of the predictions.

    Evaluates a model against star ratings when human labels are unavailable. Returns one row per
    section, item and metric. To report on existing predictions, set ``predictions`` to their
    Parquet directory and ``columns`` to the id, text, true label and predicted label columns.
    """
    store = Store.open(spark, output_dir, "report_own_predictions")
    if predictions is None:
        scorer = load_scorer(spark, data_dir, model)
        scored = score_reviews(load_labelled_texts(spark, data_dir), *scorer)
        predictions_df = store.write(
            "predictions", scored.select(*_PREDICTION_COLUMNS).toDF(*columns)
        )
    else:
        predictions_df = spark.read.parquet(predictions)
    stop_words = read_table(spark, data_dir, "stop_words")
    return store_analysis(store, ErrorAnalysis(predictions_df, *columns), stop_words)


def measure_review_drift(
    spark: SparkSession, data_dir: str, model: object = None
) -> DataFrame:
    """Measure weekly drift of new reviews against the stored baseline.

    Out-of-vocabulary words, or a shift in ratings or predictions, indicate a need to retrain.
    Returns one row per week with new reviews; weeks start on Monday, UTC.
    """
    scorer = load_scorer(spark, data_dir, model)
    day = utc_date("received_at")
    baseline = score_reviews(load_labelled_texts(spark, data_dir), *scorer)
    events = load_distinct_events(spark, data_dir, F.col("change_kind") == NEW)
    new_reviews = score_reviews(label_reviews(events), *scorer, "event_id")
    weekly = new_reviews.withColumn("week_start", F.date_sub(day, F.weekday(day)))
    return drift_by_period(baseline, weekly, "week_start")
