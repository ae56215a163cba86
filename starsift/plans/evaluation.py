"""Jobs that evaluate and tune classifiers against human-labelled reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.scores import BLEND_TOLERANCE, get_class_score
from starsift.operators import metrics, score_logs, tuning
from starsift.operators.rules import phrase_precision, suggest_phrases
from starsift.operators.scoring import with_prediction
from starsift.plans.inputs import load_labelled_texts
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import compute_once
from starsift.sources.store import Store
from starsift.sources.tables import read_table, read_texts


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the stored predictions, counting null labels as incorrect."""
    return metrics.accuracy(_read_label_pairs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall, F1 and support for stored predictions.

    Identifies weak classes that overall accuracy hides. Reviews missing either label are excluded.
    """
    return metrics.classification_report(_read_label_pairs(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored predictions for each (true label, predicted label) pair.

    Shows which classes are confused with each other. Every observed label appears on both axes,
    and empty cells are filled with 0.
    """
    return metrics.confusion_matrix(_read_label_pairs(spark, data_dir))


def evaluate_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each logged model's metrics, classification report and confusion matrix.

    Returns one row per model with loss, accuracy, precision and recall, computed on reviews whose
    true label is one of the model's classes. For precision and recall, a class counts as predicted
    only if its score exceeds 0.5.
    """
    store = Store.open(spark, output_dir, "evaluate_model_scores")
    columns = ("model_name", "true_label", "pred_label", "scores")
    predictions = materialize(
        _read_labelled_predictions(spark, data_dir).select(*columns)
    )
    return store.write_all(metrics.evaluate(predictions, by=["model_name"]))["metrics"]


def evaluate_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the classification report and confusion matrix for the weighted ensemble.

    Shows whether the ensemble outperforms the individual logged models. Returns the classification
    report for labelled reviews scored by both models.
    """
    store = Store.open(spark, output_dir, "evaluate_ensemble")
    audited, score_log = _read_audited_and_score_log(spark, data_dir)
    blended_scores = score_logs.blend_scores(score_log, tasks=["three_class"])
    predictions = with_prediction(blended_scores, "vote", tolerance=BLEND_TOLERANCE)
    pair_counts = compute_once(
        metrics.count_label_pairs(
            predictions.join(audited, "audit_id"), pred_col="vote"
        )
    )
    reports = {
        "class_report": metrics.classification_report(pair_counts),
        "confusion_matrix": metrics.confusion_matrix(pair_counts),
    }
    return store.write_all(reports)["class_report"]


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged model's confidence with its accuracy across ten confidence bins.

    The hybrid classifier thresholds on confidence, which is only reliable for a well-calibrated
    model. Returns one row per model and non-empty bin.
    """
    predictions = _read_labelled_predictions(spark, data_dir)
    return metrics.calibration(
        predictions, "true_label", "pred_label", by=["model_name"]
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rules, both models, their ensemble and the hybrid classifier.

    Returns one row per method. Only reviews with a ground-truth sentiment and valid scores from
    both models are included, so every method is evaluated on the same data.
    """
    audited = read_texts(spark, data_dir, "audited_reviews")
    return tuning.compare_classifiers(
        audited, read_table(spark, data_dir, "model_scores")
    )


def hybrid_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the confidence threshold below which the hybrid classifier falls back to the rules.

    Returns one row per threshold, in 5% steps, with the accuracy and the number of reviews
    classified by the rules.
    """
    audited = read_texts(spark, data_dir, "audited_reviews")
    return tuning.sweep_hybrid_threshold(
        audited, read_table(spark, data_dir, "model_scores")
    )


def ensemble_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ensemble accuracy over a grid of model weights to validate the defaults.

    Returns one row per sequence model weight, in 5% steps. ``is_best`` flags the most accurate
    weight, with ties going to the lowest.
    """
    return tuning.sweep_ensemble_weight(*_read_audited_and_score_log(spark, data_dir))


def fit_ensemble_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ensemble weight that minimises cross-entropy.

    This is more precise than the sweep and optimises probabilities rather than just label accuracy.
    Returns a single row that includes the loss of the default weights as a baseline.
    """
    return tuning.fit_ensemble_weight(*_read_audited_and_score_log(spark, data_dir))


def rule_phrase_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each built-in phrase's match count and precision, to find misleading phrases.

    Returns one row per phrase. ``agreement`` is the fraction of matching reviews whose rating
    agrees with the phrase's polarity, or null if no review matches.
    """
    return phrase_precision(load_labelled_texts(spark, data_dir))


def suggest_rule_phrases(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Suggest unigrams and bigrams to add to the phrase rules.

    Returns the terms most predictive of a negative or positive rating among reviews that match no
    built-in phrase, ranked by the 95% lower confidence bound of their ``agreement``.
    """
    return suggest_phrases(load_labelled_texts(spark, data_dir), count=count)


def _read_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_label_pairs(read_table(spark, data_dir, "audited_reviews"))


def _read_audited_and_score_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    audited = read_table(spark, data_dir, "audited_reviews").select(
        "audit_id", "true_label"
    )
    return audited, read_table(spark, data_dir, "model_scores")


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predictions for reviews whose true label is one of its classes."""
    audited, score_log = _read_audited_and_score_log(spark, data_dir)
    predictions = with_prediction(
        score_logs.get_valid_scores(score_log), "pred_label"
    ).join(audited, "audit_id")
    return predictions.filter(
        get_class_score(F.col("scores"), F.col("true_label")).isNotNull()
    )
