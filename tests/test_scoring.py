"""Tests for scoring with user-supplied models. All models and texts are synthetic."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, Tokenizer

from starsift.models.supplied import BatchModel, as_model
from starsift.operators.rules import with_rule_labels
from starsift.operators.scoring import analyze_texts
from starsift.plans import scoring, scoring_sql
from starsift.sources.small_tables import create_small_df
from starsift.sources.tables import read_table
from tests.support import assert_matches_sql, collect_sorted_rows


def test_python_model_matches_weight_table_scores(spark, awkward_tables):
    weights_df = read_table(spark, awkward_tables, "token_weights")
    weights = {token: class_weights for token, *class_weights in weights_df.collect()}

    def score(texts):
        text_weights = [
            [weights[token] for token in text.split() if token in weights]
            for text in texts
        ]
        exp_logits = np.exp(
            [
                np.mean(token_weights or [[0, 0, 0]], axis=0) / 1000
                for token_weights in text_weights
            ]
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    model = BatchModel(score, batch_size=7)
    scored = scoring.score_review_batch(spark, awkward_tables, model=model)
    assert_matches_sql(scored, scoring_sql.SCORED_REVIEWS, awkward_tables)


def test_supports_spark_ml_pipeline(spark):
    rows = [("sad", 0.0), ("plain", 1.0), ("glad", 2.0)]
    stages = [
        Tokenizer(inputCol="processed_text", outputCol="review"),
        CountVectorizer(inputCol="review", outputCol="features"),
        NaiveBayes(),
    ]
    train_df = create_small_df(spark, rows, "processed_text string, label double")
    model = as_model(Pipeline(stages=stages).fit(train_df))
    labelled = analyze_texts(spark, ["glad", "sad"], model, None).select(
        "review", "model_label"
    )
    assert labelled.collect() == [("glad", "positive"), ("sad", "negative")]


def test_uses_class_names_from_model(spark):
    class SpamFilter:
        classes_ = np.array(["ham", "spam"])

        def predict(self, texts):
            return ["spam"] * len(texts), [0.75] * len(texts)

    row = analyze_texts(spark, ["hello"], as_model(SpamFilter()), None).first()
    assert (row.model_label, row.ham_score, row.spam_score) == ("spam", 0.25, 0.75)


def test_single_score_is_positive_class_probability(spark):
    model = as_model(lambda texts: [float(text) for text in texts])
    scored = analyze_texts(spark, ["0.75", "0.5"], model, None)
    rows = scored.select("model_label", "negative_score", "positive_score").collect()
    assert rows == [("positive", 0.25, 0.75), ("negative", 0.5, 0.5)]


def test_wrong_score_count_raises(spark):
    model = as_model(lambda texts: np.ones((len(texts), 4)))
    with pytest.raises(PythonException, match="gave 4 scores"):
        analyze_texts(spark, ["hello"], model, None).collect()


def test_rules_override_model_on_low_confidence_or_missed_negative(spark):
    model = as_model(lambda texts: [0.6 if "maybe" in text else 0.7 for text in texts])
    expected = {
        "It BROKE at once": "negative",
        "a plain kettle": "positive",
        "maybe a plain kettle": "neutral",
        "maybe a glove": "positive",
        "maybe good, maybe bad": "neutral",
    }
    labelled = analyze_texts(spark, list(expected), model, None)
    assert labelled.select("review", "hybrid_label").collect() == list(expected.items())


def test_rule_phrases_are_configurable(spark):
    texts = create_small_df(spark, zip(["Tip Top", "terrible"]), "review_text string")
    labelled = with_rule_labels(texts, phrases={"positive": ["tip top", "TIP TOP"]})
    hits = labelled.select("positive_hits", "rule_label")
    assert collect_sorted_rows(hits) == [(0, "neutral"), (1, "positive")]


def test_ensemble_weights_are_normalized(spark, awkward_tables):
    blended = scoring.blend_ensemble_scores(spark, awkward_tables, weights=(14, 6))
    assert_matches_sql(blended, scoring_sql.BLENDED_SCORES, awkward_tables)
    with pytest.raises(ValueError, match="weights"):
        scoring.blend_ensemble_scores(spark, awkward_tables, weights=(0, 0))
