"""Classifier comparison and hyperparameter tuning on human-labelled reviews."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.expressions import safe_divide
from starsift.functions.rules import rule_overrides_model
from starsift.functions.scores import (
    BLEND_TOLERANCE,
    ENSEMBLE_WEIGHTS,
    argmax_class,
    blend,
    clip_probability,
    normalize_weights,
    get_class_score,
)
from starsift.labels import NEGATIVE, SENTIMENTS
from starsift.operators.ranking import top_k
from starsift.operators.rules import with_hybrid_labels, with_rule_labels
from starsift.operators.score_logs import FOREST, SEQUENCE, with_scores
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import create_small_df

SWEEP_PERCENTS = range(0, 101, 5)

_WEIGHT_PRECISION = 1e-7
_MAX_REFINEMENTS = 200

# A gradient this small, relative to the magnitude of its terms, is floating-point error.
_GRADIENT_TOLERANCE = 1e-13


def compare_classifiers(
    audited: DataFrame,
    score_log: DataFrame,
    weights: Sequence[float] = ENSEMBLE_WEIGHTS,
) -> DataFrame:
    """Compare rules, both models, ensemble and hybrid on accuracy, macro F1 and negative recall."""
    reviews = with_hybrid_labels(
        _with_rule_and_model_labels(audited, score_log, [SEQUENCE, FOREST])
    )
    predictions = {
        "rule": F.col("rule_label"),
        SEQUENCE: F.col("model_label"),
        FOREST: argmax_class(F.col(FOREST)),
        "ensemble": _ensemble_label(normalize_weights(weights)),
        "hybrid": F.col("hybrid_label"),
    }
    pred_cols = [label.alias(f"by_{method}") for method, label in predictions.items()]
    outcomes = (
        reviews.groupBy("true_label", *pred_cols)
        .count()
        .toDF("true_label", *predictions, "n")
    )
    label_pairs = outcomes.unpivot(["true_label", "n"], None, "method", "pred_label")
    actual = F.col("true_label")
    predicted = F.col("pred_label")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    def true_positives(label: str) -> Column:
        return count_where((actual == label) & (predicted == label))

    f1 = [
        safe_divide(
            2 * true_positives(s),
            count_where(actual == s) + count_where(predicted == s),
        )
        for s in SENTIMENTS
    ]
    metrics = label_pairs.groupBy("method").agg(
        F.sum("n").alias("reviews"),
        count_where(actual == predicted).alias("correct"),
        safe_divide(count_where(actual == predicted), F.sum("n")).alias("accuracy"),
        (sum(f1) / len(f1)).alias("macro_f1"),
        safe_divide(true_positives(NEGATIVE), count_where(actual == NEGATIVE)).alias(
            "negative_recall"
        ),
    )
    methods = create_small_df(audited.sparkSession, zip(predictions), "method string")
    return methods.join(metrics, "method", "left").fillna(0)


def sweep_hybrid_threshold(
    audited: DataFrame, score_log: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute the rule override count and hybrid accuracy at each confidence threshold."""
    rule = F.col("rule_label")
    model = F.col("model_label")
    use_rule = rule_overrides_model(
        rule, model, F.col("confidence"), F.col("threshold_pct") / 100
    )
    is_correct = F.when(use_rule, rule).otherwise(model) == F.col("true_label")
    reviews = _with_rule_and_model_labels(audited, score_log, [SEQUENCE])
    return _sweep(
        reviews, "threshold_pct", percents, rule_decided=use_rule, correct=is_correct
    )


def sweep_ensemble_weight(
    audited: DataFrame, score_log: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute ensemble accuracy at each sequence model weight and flag the best weight."""
    weight = F.col("sequence_pct") / 100
    is_correct = _ensemble_label([weight, 1 - weight]) == F.col("true_label")
    reviews = with_scores(audited, score_log, [SEQUENCE, FOREST])
    results = _sweep(reviews, "sequence_pct", percents, correct=is_correct)
    ranked = top_k(results, len(percents), [F.desc("correct"), F.asc("sequence_pct")])
    return ranked.select(*results.columns, (F.col("rank") == 1).alias("is_best"))


def fit_ensemble_weight(audited: DataFrame, score_log: DataFrame) -> DataFrame:
    """Fit the sequence model weight to minimize cross-entropy; report fitted and default losses."""
    true_scores = [
        get_class_score(F.col(model), F.col("true_label"))
        for model in (SEQUENCE, FOREST)
    ]
    scored = with_scores(audited, score_log, [SEQUENCE, FOREST]).select(*true_scores)
    return fit_blend_weight(scored).withColumnRenamed("weight", "sequence_weight")


def fit_blend_weight(true_scores: DataFrame) -> DataFrame:
    """Fit the blend ``weight`` of the first of two models from their true-class scores.

    Reviews are aggregated once into counts of distinct score pairs. The loss is convex in the
    weight, and each iteration runs one aggregation over that table.
    """
    pair_counts = (
        true_scores.toDF("a", "b")
        .groupBy(clip_probability(F.col("a")), clip_probability(F.col("b")))
        .count()
    )
    pairs = materialize(pair_counts.toDF("a", "b", "n"))
    a, b, n = map(F.col, pairs.columns)

    def row_gradient(weight: float) -> Column:
        return (b - a) / (weight * a + (1 - weight) * b)

    def gradient_sign(weight: float) -> Column:
        gradient = F.sum(n * row_gradient(weight))
        scale = F.sum(n * F.abs(row_gradient(weight)))
        return F.when(
            F.abs(gradient) > _GRADIENT_TOLERANCE * scale, F.signum(gradient)
        ).otherwise(0)

    def compute_derivatives(weight: float) -> tuple[float, float]:
        return pairs.agg(
            F.sum(n * row_gradient(weight)), F.sum(n * row_gradient(weight) ** 2)
        ).first()

    def loss(weight: float) -> Column:
        return F.sum(-n * F.log(weight * a + (1 - weight) * b)) / F.sum(n)

    default_weight = normalize_weights(ENSEMBLE_WEIGHTS)[0]
    sign_at_zero, sign_at_one = pairs.agg(
        gradient_sign(0.0), gradient_sign(1.0)
    ).first()
    if sign_at_zero == sign_at_one == 0:
        best_weight = default_weight
    elif sign_at_zero >= 0:
        best_weight = 0.0
    elif sign_at_one <= 0:
        best_weight = 1.0
    else:
        best_weight = _find_interior_minimum(compute_derivatives, start=default_weight)
    return pairs.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("reviews"),
        F.max(F.lit(best_weight)).alias("weight"),
        F.least(loss(best_weight), loss(default_weight)).alias("loss"),
        loss(default_weight).alias("default_loss"),
    )


def _find_interior_minimum(
    derivatives: Callable[[float], tuple[float, float]], start: float
) -> float:
    """Newton's method between 0 and 1, bisecting whenever a step would leave the bracket."""
    low, high, point = 0.0, 1.0, start
    for _ in range(_MAX_REFINEMENTS):
        gradient, curvature = derivatives(point)
        step = gradient / curvature
        if abs(step) <= _WEIGHT_PRECISION * min(point, 1 - point) or math.isclose(
            low, high
        ):
            break
        low, high = (low, point) if gradient > 0 else (point, high)
        point = point - step if low < point - step < high else (low + high) / 2
    return point


def _ensemble_label(weights: Sequence[Column | float]) -> Column:
    return argmax_class(
        blend(F.col(SEQUENCE), F.col(FOREST), weights), tolerance=BLEND_TOLERANCE
    )


def _with_rule_and_model_labels(
    audited: DataFrame, score_log: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Add scores plus rule and sequence model labels. Drops the text to avoid shuffling it."""
    rule_labels = with_rule_labels(audited).select(
        "audit_id", "true_label", "rule_label"
    )
    return with_scores(rule_labels, score_log, models).withColumns(
        {
            "model_label": argmax_class(F.col(SEQUENCE)),
            "confidence": F.array_max(SEQUENCE),
        }
    )


def _sweep(
    reviews: DataFrame, param_col: str, percents: Sequence[int], **conditions: Column
) -> DataFrame:
    """Count rows matching each condition per ``param_col`` value in one pass, and add accuracy."""
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    counts = (
        reviews.withColumn(param_col, F.explode(F.lit(list(percents))))
        .groupBy(param_col)
        .agg(F.count("*").alias("reviews"), *count_exprs)
    )
    param_grid = create_small_df(
        reviews.sparkSession, zip(percents), f"{param_col} int"
    )
    grid_counts = param_grid.join(counts, param_col, "left").fillna(0)
    return grid_counts.withColumn("accuracy", safe_divide("correct", "reviews"))
