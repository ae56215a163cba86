"""Build the tables for the results dashboard."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import MissingColumnsError
from starsift.functions.text import word_count
from starsift.operators import metrics, reports
from starsift.operators.profiling import label_shares
from starsift.operators.quantiles import box_stats
from starsift.operators.sampling import sample_per_label
from starsift.operators.word_clouds import term_frequencies
from starsift.sources.small_tables import compute_once


class Dashboard(NamedTuple):
    """Dashboard metrics in long format, with sample reviews for each label."""

    sections: DataFrame
    examples: DataFrame


def build_dashboard(
    reviews: DataFrame,
    stop_words: DataFrame,
    id_col: str = "audit_id",
    text_col: str = "review_text",
    true_col: str | None = "true_label",
    pred_col: str | None = "pred_label",
) -> Dashboard:
    """Build the label distribution, top words, length statistics and sample reviews.

    Length statistics are grouped by the true label and the rest by the predicted label. If both
    columns exist, classification metrics are included. If only one does, it is used throughout.
    """
    label_cols = [
        column for column in (true_col, pred_col) if column in reviews.columns
    ]
    if not label_cols:
        raise MissingColumnsError(
            f"the reviews have no label column: {true_col} or {pred_col}"
        )
    length_label = label_cols[0]
    label = label_cols[-1]

    words = term_frequencies(reviews.dropna(subset=label), label, text_col, stop_words)
    labelled = reviews.dropna(subset=length_label)
    length_stats = box_stats(labelled, length_label, word_count(F.col(text_col)))
    distribution = label_shares(reviews, label)
    comparisons = []
    if len(label_cols) == 2:
        pair_counts = compute_once(
            metrics.count_label_pairs(reviews, true_col, pred_col)
        )
        distribution = label_shares(
            pair_counts, "pred_label", "reviews"
        ).withColumnRenamed("pred_label", label)
        comparisons = _build_comparison_reports(pair_counts)
    sections = [
        reports.unpivot_metrics(
            distribution, "distribution", label, ["reviews", "percent"]
        ),
        reports.to_report_rows(
            words, F.lit("words"), F.col(label), F.col("word"), F.col("weight")
        ),
        reports.unpivot_metrics(
            length_stats, "word_count", length_label, reports.BOX_METRICS
        ),
        *comparisons,
    ]
    examples = sample_per_label(reviews, label, id_col, text_col)
    return Dashboard(reports.union_sections(sections), examples)


def _build_comparison_reports(pair_counts: DataFrame) -> list[DataFrame]:
    class_metrics = metrics.classification_report(pair_counts).filter(
        F.col("kind") == "class"
    )
    confusion_cols = map(F.col, ("true_label", "pred_label", "reviews"))
    return [
        reports.unpivot_metrics(
            metrics.accuracy(pair_counts), "accuracy", None, ["accuracy"]
        ),
        reports.to_report_rows(
            metrics.confusion_matrix(pair_counts), F.lit("confusion"), *confusion_cols
        ),
        reports.unpivot_metrics(
            class_metrics, "report", "label", ["precision", "recall", "f1", "support"]
        ),
    ]
