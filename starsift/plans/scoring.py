"""Jobs that classify reviews using rules, a supplied model, logged scores or a combination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.scores import BLEND_TOLERANCE, ENSEMBLE_WEIGHTS
from starsift.operators import score_logs
from starsift.operators.phrases import with_listed_rule_labels
from starsift.operators.rules import RULE_COLUMNS, with_hybrid_labels, with_rule_labels
from starsift.operators.score_logs import SEQUENCE
from starsift.operators.scoring import hybrid_reviews, score_reviews, with_prediction
from starsift.plans.inputs import load_scorer
from starsift.sources.store import Store
from starsift.sources.tables import read_table, read_texts

_HYBRID_COLUMNS = ("model_label", "confidence", "rule_label", "hybrid_label")


def rule_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a rule-based label to each review using the built-in phrase lists.

    A baseline that needs no training. Phrases match as substrings of the lowercased text. A strong
    negative match always gives a negative label; mixed matches or no matches give a neutral one.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    return with_rule_labels(reviews).select("review_id", *RULE_COLUMNS)


def large_phrase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a rule-based label to each review using the phrases in ``opinion_terms``.

    Applies the same logic as :func:`rule_sentiment`, but scales to thousands of phrases. Each text
    is scanned once, regardless of the number of phrases.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    terms = read_table(spark, data_dir, "opinion_terms")
    return with_listed_rule_labels(reviews, terms, "review_id").select(
        "review_id", *RULE_COLUMNS
    )


def score_review_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: object = None,
) -> DataFrame:
    """Run batch inference and write each review's label, confidence and class scores.

    ``model`` is the output directory of a training job, or any value accepted by
    :func:`starsift.models.supplied.as_model`. It defaults to the token weights table in
    ``data_dir``.
    """
    store = Store.open(spark, output_dir, "score_review_batch")
    reviews = read_texts(spark, data_dir, "product_reviews").select(
        "review_id", "review_text"
    )
    scored = score_reviews(
        reviews, *load_scorer(spark, data_dir, model), output="sentiment"
    )
    score_columns = [name for name in scored.columns if name.endswith("_score")]
    results = scored.select("review_id", "sentiment", "confidence", *score_columns)
    return store.write("scored_reviews", results)


def hybrid_sentiment(
    spark: SparkSession, data_dir: str, model: object = None
) -> DataFrame:
    """Label each review with the model's prediction, subject to a rule-based override.

    The rules take precedence when confidence is below 0.7 or only the rules predict negative, which
    guards against a model trained mostly on positive reviews. Returns one row per review with both
    labels, the final label and its source.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    labelled = hybrid_reviews(reviews, *load_scorer(spark, data_dir, model))
    return labelled.select("review_id", *_HYBRID_COLUMNS, "decided_by")


def hybrid_from_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hybrid labels from logged scores, falling back to the rules if no score is valid.

    Labels every audited review without calling the sequence model again. ``model_label`` is null
    where the model call failed or is missing.
    """
    rule_labels = with_rule_labels(read_texts(spark, data_dir, "audited_reviews"))
    logged_scores = score_logs.pivot_scores_by_model(
        read_table(spark, data_dir, "model_scores"), [SEQUENCE]
    )
    predictions = with_prediction(
        logged_scores.withColumn("scores", F.col(SEQUENCE)), "model_label"
    )
    hybrid = with_hybrid_labels(rule_labels.join(predictions, "audit_id", "left"))
    return hybrid.select("audit_id", *_HYBRID_COLUMNS)


def decide_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each model's logged probabilities to a label, a confidence and per-class scores.

    Maps three-class and binary models to a common schema. Returns one row per review and model;
    failed calls are excluded, and binary models have no neutral score.
    """
    valid_scores = score_logs.get_valid_scores(
        read_table(spark, data_dir, "model_scores")
    )
    return with_prediction(valid_scores, "sentiment").drop("scores")


def blend_ensemble_scores(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = ENSEMBLE_WEIGHTS
) -> DataFrame:
    """Blend two models' logged probabilities by weighted soft voting.

    Returns one row per review and task (three-class or binary) scored by both models. ``weights``
    are the sequence model and forest weights, and are normalised to sum to 1.
    """
    blended_scores = score_logs.blend_scores(
        read_table(spark, data_dir, "model_scores"), weights
    )
    return with_prediction(blended_scores, "sentiment", tolerance=BLEND_TOLERANCE).drop(
        "scores"
    )


def check_score_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that a model failed to score, and scores with no matching review.

    Run it before blending or evaluation, which silently skip such rows. Returns one row per
    problem: ``missing``, ``unusable`` or ``orphan``.
    """
    audited = read_table(spark, data_dir, "audited_reviews")
    return score_logs.find_alignment_problems(
        audited, read_table(spark, data_dir, "model_scores")
    )
