"""Validate, pivot and blend class probabilities logged by external models.

A log has the columns ``audit_id``, ``model_name`` and ``scores``. It may contain duplicate rows and
failed calls. Valid scores are normalized to one layout: negative, neutral, positive, with a null
neutral score for binary models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import scores as score
from starsift.functions.expressions import stack_columns
from starsift.labels import SENTIMENTS

SEQUENCE, FOREST = "sequence", "forest"

# Length of each model's score array: 2 means [negative, positive] and 1 means [positive].
SCORE_WIDTHS = {SEQUENCE: 3, FOREST: 3, "forest_binary": 2, "sequence_binary": 1}

# The two models in each task's ensemble.
TASKS = {
    "three_class": (SEQUENCE, FOREST),
    "binary": ("sequence_binary", "forest_binary"),
}


def _has_valid_scores() -> Column:
    """Check that a row has the expected number of scores for its model, all within [0, 1]."""
    width = F.coalesce(
        *[F.when(F.col("model_name") == m, w) for m, w in SCORE_WIDTHS.items()]
    )
    is_valid = F.size("scores") == width
    for i in range(max(SCORE_WIDTHS.values())):
        is_valid &= (F.size("scores") <= i) | F.get("scores", i).between(0, 1)
    return F.coalesce(is_valid, F.lit(False))


def _filter_valid_rows(log_df: DataFrame) -> DataFrame:
    """Return the rows with valid scores, with one column per class."""
    width = F.size("scores")
    first = F.get("scores", 0)
    last = F.try_element_at("scores", F.lit(-1))
    class_scores = (
        F.when(width == 1, 1 - first).otherwise(first),
        F.when(width == 3, F.get("scores", 1)),
        last,
    )
    columns = [value.alias(name) for name, value in zip(SENTIMENTS, class_scores)]
    return log_df.filter(_has_valid_scores()).select("audit_id", "model_name", *columns)


def get_valid_scores(log_df: DataFrame) -> DataFrame:
    """Return one ``audit_id, model_name, scores`` row per review and model with valid scores."""
    stacked = stack_columns(**{model: F.col(model) for model in SCORE_WIDTHS}).alias(
        "model_name", "scores"
    )
    return (
        pivot_scores_by_model(log_df, list(SCORE_WIDTHS))
        .select("audit_id", stacked)
        .dropna(subset="scores")
    )


def pivot_scores_by_model(log_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot to one row per ``audit_id`` and one column per model, null if it has no valid scores.

    A single aggregation deduplicates and pivots the rows, and leaves the result partitioned for
    the join with the reviews.
    """

    def aggregate_scores(model: str) -> Column:
        class_scores = [
            F.max(F.when(F.col("model_name") == model, F.col(name)))
            for name in SENTIMENTS
        ]
        return F.when(class_scores[0].isNotNull(), F.array(*class_scores)).alias(model)

    valid_df = _filter_valid_rows(log_df.filter(F.col("model_name").isin(*models)))
    return valid_df.groupBy("audit_id").agg(*map(aggregate_scores, models))


def with_scores(
    audited_df: DataFrame, log_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Join scores to reviews that have a sentiment ``true_label`` and scores from all ``models``."""
    complete_df = pivot_scores_by_model(log_df, models).dropna(subset=list(models))
    return audited_df.filter(F.col("true_label").isin(*SENTIMENTS)).join(
        complete_df, "audit_id"
    )


def blend_scores(
    log_df: DataFrame,
    weights: Sequence[float] = score.ENSEMBLE_WEIGHTS,
    tasks: Sequence[str] = tuple(TASKS),
) -> DataFrame:
    """Return weighted averages as ``audit_id, task, scores`` where both task models have scores."""
    normalized_weights = score.normalize_weights(weights)

    def blend_task(task: str) -> Column:
        first, second = map(F.col, TASKS[task])
        both_scored = first.isNotNull() & second.isNotNull()
        return F.when(both_scored, score.blend(first, second, normalized_weights))

    pivoted_df = pivot_scores_by_model(
        log_df, [model for task in tasks for model in TASKS[task]]
    )
    blended = stack_columns(**{task: blend_task(task) for task in tasks}).alias(
        "task", "scores"
    )
    return pivoted_df.select("audit_id", blended).dropna(subset="scores")


def find_alignment_problems(
    audited_df: DataFrame, log_df: DataFrame, models: Sequence[str] = (SEQUENCE, FOREST)
) -> DataFrame:
    """Report each model's "missing" and "unusable" scores, and "orphan" scores with no review."""

    def aggregate_stats(model: str) -> Column:
        is_model = F.col("model_name") == model
        row_count = F.count_if(is_model)
        any_valid = F.bool_or(is_model & F.col("usable"))
        return F.struct(row_count.alias("rows"), any_valid.alias("usable")).alias(model)

    def classify_problem(model: str) -> Column:
        row_count = F.coalesce(F.col(model)["rows"], F.lit(0))
        problem = (
            F.when(F.col("reviewed").isNull(), F.when(row_count > 0, "orphan"))
            .when(row_count == 0, "missing")
            .when(~F.col(model)["usable"], "unusable")
        )
        return F.struct(
            F.lit(model).alias("model_name"),
            problem.alias("problem"),
            row_count.alias("score_rows"),
        )

    flagged_df = log_df.filter(F.col("model_name").isin(*models)).withColumn(
        "usable", _has_valid_scores()
    )
    stats_df = flagged_df.groupBy("audit_id").agg(*map(aggregate_stats, models))
    reviewed_df = audited_df.select("audit_id", F.lit(True).alias("reviewed"))
    problems = F.inline(F.array(*map(classify_problem, models)))
    joined_df = reviewed_df.join(stats_df, "audit_id", "full")
    return joined_df.select("audit_id", problems).dropna(subset="problem")
