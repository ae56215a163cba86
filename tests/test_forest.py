"""Test the random forest's settings, training row limit and independence from partitioning."""

import random
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array

from starsift.models.examples import TrainingData
from starsift.models.forest import ForestClassifier, ForestSettings
from starsift.operators.scoring import predict
from starsift.sources.small_tables import create_small_df
from tests.support import get_physical_plan, collect_sorted_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=10, max_depth=6)


@pytest.fixture(scope="module")
def reviews(spark):
    """Return synthetic reviews with two noise words and one word that determines the label."""
    rng = random.Random(0)
    labels = {"bad": "negative", "okay": "neutral", "good": "positive"}
    rows = [
        (i, " ".join([*rng.choices(["lid", "box"], k=2), word]), labels[word])
        for i, word in enumerate(rng.choices(list(labels), k=300))
    ]
    return create_small_df(
        spark, rows, "review_id int, processed_text string, sentiment string"
    )


def test_default_forest_has_100_trees_with_max_depth_20(reviews):
    model = ForestClassifier.fit(TrainingData(reviews))
    trees = model.trees
    assert (trees.getNumTrees, trees.getMaxDepth(), trees.getSeed()) == (100, 20, 42)
    assert predict(reviews, model).filter("sentiment != predicted_sentiment").isEmpty()
    assert {row.term for row in model.important_terms(3).collect()} == {
        "bad",
        "okay",
        "good",
    }


def test_max_fit_rows_only_limits_tree_fitting(reviews):
    fit = RandomForestClassifier.fit
    with patch.object(
        RandomForestClassifier, "fit", autospec=True, side_effect=fit
    ) as fit_spy:
        model = ForestClassifier.fit(
            TrainingData(reviews), replace(SMALL_FOREST_SETTINGS, max_fit_rows=50)
        )
    assert fit_spy.call_args.args[1].count() == 50
    assert model.vocabulary.terms.filter("term = 'lid'").first().reviews > 50
    assert predict(reviews, model).dropna().count() == 300


def test_training_is_independent_of_partitioning(reviews):
    original_rows, repartitioned_rows = (
        collect_sorted_rows(
            predict(
                reviews, ForestClassifier.fit(TrainingData(df), SMALL_FOREST_SETTINGS)
            )
        )
        for df in (reviews, reviews.repartition(5))
    )
    assert original_rows == repartitioned_rows


def test_batch_scores_match_spark_ml_exactly(spark):
    """Compare scores on synthetic texts, using random labels to produce deep trees."""
    rng = random.Random(0)
    words = [f"word{i}" for i in range(40)]
    rows = [
        (i, " ".join(rng.choices(words, k=i % 12)), rng.choice("abc"))
        for i in range(500)
    ]
    noisy_df = create_small_df(
        spark, rows, "review_id int, processed_text string, sentiment string"
    )
    model = ForestClassifier.fit(TrainingData(noisy_df), ForestSettings(trees=5))
    scored_df = model.score(noisy_df, "review_id").select("review_id", "scores")
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1

    vectors = model.vocabulary.with_vectors(noisy_df, "review_id", "processed_text")
    expected_df = model.trees.transform(vectors).select(
        "review_id", vector_to_array("probability")
    )
    assert dict(scored_df.collect()) == dict(expected_df.collect())
