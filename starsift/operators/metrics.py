"""Classifier metrics.

Reviews are first aggregated into *label pairs*, one ``true_label, pred_label, reviews`` row per
combination, and the reports are computed from that small table. ``by`` lists extra grouping
columns, such as the model name; each group gets its own report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.expressions import safe_divide
from starsift.functions.scores import clip_probability, get_class_score
from starsift.labels import SENTIMENTS

# A class score above this threshold counts as a positive prediction for that class.
PREDICTION_THRESHOLD = 0.5

_METRIC_NAMES = ("precision", "recall", "f1")


def count_label_pairs(
    df: DataFrame,
    true_col: str = "true_label",
    pred_col: str = "pred_label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows for each combination of true and predicted label, nulls included."""
    labels = [F.col(true_col).alias("true_label"), F.col(pred_col).alias("pred_label")]
    return df.groupBy(*by, *labels).agg(F.count("*").alias("reviews"))


def accuracy(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``reviews``, ``correct`` and ``accuracy``. Null labels count as incorrect."""
    counts = pair_counts.groupBy(*by).agg(
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.coalesce(F.sum(_correct_count()), F.lit(0)).alias("correct"),
    )
    return counts.withColumn("accuracy", F.try_divide("correct", "reviews"))


def classification_report(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus averages and overall accuracy."""
    reviews = F.col("reviews")
    zero = F.lit(0).cast("bigint")
    true_row = (F.col("true_label"), reviews, zero, _correct_count())
    pred_row = (F.col("pred_label"), zero, reviews, zero)
    stacked = F.stack(F.lit(2), *true_row, *pred_row)
    counts = (
        _drop_null_labels(pair_counts)
        .select(*by, stacked.alias("label", "support", "predicted", "right"))
        .groupBy(*by, "label")
        .agg(*[F.sum(name).alias(name) for name in ("support", "predicted", "right")])
    )
    support = F.col("support")
    correct = F.col("right")
    per_class = counts.withColumns(
        {
            "kind": F.lit("class"),
            "precision": safe_divide(correct, "predicted"),
            "recall": safe_divide(correct, support),
            "f1": safe_divide(2 * correct, F.col("predicted") + support),
        }
    )

    def build_summary(kind: str, metrics: list[Column]) -> Column:
        metric_cols = [
            metric.alias(name) for name, metric in zip(_METRIC_NAMES, metrics)
        ]
        key_cols = [F.lit(kind).alias("kind"), F.lit("all").alias("label")]
        return F.struct(*key_cols, *metric_cols, F.sum(support).alias("support"))

    weighted = [
        safe_divide(F.sum(support * F.col(name)), F.sum(support))
        for name in _METRIC_NAMES
    ]
    summaries = F.array(
        build_summary("macro_avg", [F.avg(name) for name in _METRIC_NAMES]),
        build_summary("weighted_avg", weighted),
        build_summary(
            "accuracy",
            [safe_divide(F.sum(correct), F.sum(support))] * len(_METRIC_NAMES),
        ),
    )
    totals = (
        per_class.groupBy(*by)
        .agg(summaries.alias("rows"))
        .select(*by, F.inline("rows"))
    )
    return per_class.select(*totals.columns).unionByName(totals.filter(support > 0))


def confusion_matrix(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per matrix cell, including zero counts, over all true and predicted labels."""
    axis = F.col("axis")
    all_labels = F.sort_array(
        F.collect_list("true_label").over(Window.partitionBy(*by))
    )
    labelled = _drop_null_labels(pair_counts)
    # Emit a null entry per predicted label so labels that are only ever predicted still get a row.
    entries = F.stack(
        F.lit(2),
        "true_label",
        F.struct("pred_label", "reviews"),
        "pred_label",
        F.lit(None),
    )
    matrix_rows = (
        labelled.select(*by, entries.alias("true_label", "entry"))
        .groupBy(*by, "true_label")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("counts"))
        .withColumn("axis", all_labels)
    )
    return matrix_rows.select(
        "*", F.posexplode(axis).alias("pred_index", "pred_label")
    ).select(
        *by,
        "true_label",
        "pred_label",
        (F.array_position(axis, F.col("true_label")) - 1)
        .cast("int")
        .alias("true_index"),
        "pred_index",
        F.coalesce(F.col("counts")[F.col("pred_label")], F.lit(0)).alias("reviews"),
    )


def score_metrics(
    scored: DataFrame,
    true_col: str,
    pred_col: str,
    classes: Sequence[str] = SENTIMENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cross-entropy, accuracy, precision and recall for reviews with class ``scores``.

    Precision and recall are micro-averaged over scores above 0.5, so a review with no such score
    adds no positive prediction. For rows with only two scores, only the last of ``classes`` counts
    as positive. Reviews whose true label has no score are excluded.
    """
    scores = F.col("scores")
    true_label = F.col(true_col)
    true_score = F.col("_true_score")
    with_true_score = scored.withColumn(
        "_true_score", get_class_score(scores, true_label, classes)
    )
    is_binary = sum(scores[i].isNotNull().cast("int") for i in range(len(classes))) == 2

    def is_target_class(label: Column) -> Column:
        return ~is_binary | (label == classes[-1])

    predicted_positives = sum(
        F.count_if(is_target_class(F.lit(name)) & (scores[i] > PREDICTION_THRESHOLD))
        for i, name in enumerate(classes)
    )
    true_positives = F.count_if(
        is_target_class(true_label) & (true_score > PREDICTION_THRESHOLD)
    )
    return (
        with_true_score.filter(true_score.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("reviews"),
            F.avg(-F.log(clip_probability(true_score))).alias("loss"),
            F.avg((true_label == F.col(pred_col)).cast("int")).alias("accuracy"),
            safe_divide(true_positives, predicted_positives).alias("precision"),
            safe_divide(true_positives, F.count_if(is_target_class(true_label))).alias(
                "recall"
            ),
        )
    )


def evaluate(
    scored: DataFrame,
    true_col: str = "true_label",
    pred_col: str = "pred_label",
    classes: Sequence[str] = SENTIMENTS,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return ``metrics``, ``class_report`` and ``confusion_matrix`` for materialized predictions."""
    pair_counts = count_label_pairs(scored, true_col, pred_col, by)
    return {
        "metrics": score_metrics(scored, true_col, pred_col, classes, by),
        "class_report": classification_report(pair_counts, by),
        "confusion_matrix": confusion_matrix(pair_counts, by),
    }


def calibration(
    predictions: DataFrame,
    true_col: str,
    pred_col: str,
    by: Sequence[str] = (),
    num_bins: int = 10,
) -> DataFrame:
    """Compute mean ``confidence`` and accuracy per equal-width confidence bin."""
    # Compare against each bin edge to avoid the floating-point error of multiplying and flooring.
    bin_index = sum(
        (F.col("confidence") >= i / num_bins).cast("int") for i in range(1, num_bins)
    )
    return predictions.groupBy(*by, bin_index.alias("band")).agg(
        F.count("*").alias("reviews"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col(true_col) == F.col(pred_col)).cast("int")).alias("accuracy"),
    )


def _drop_null_labels(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.dropna(subset=["true_label", "pred_label"])


def _correct_count() -> Column:
    return F.when(
        F.col("true_label") == F.col("pred_label"), F.col("reviews")
    ).otherwise(0)
