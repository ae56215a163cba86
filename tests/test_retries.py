"""Tests that results are unchanged when tasks fail mid-execution and are retried."""

import numpy as np
import pytest
from pyspark import TaskContext

from starsift.models import forest, training
from starsift.models.ensemble import Ensemble
from starsift.models.examples import TrainingData
from starsift.models.forest import ForestSettings
from starsift.models.training import TrainingSettings
from starsift.operators.sampling import sample_exact
from starsift.operators.splitting import split_rows
from starsift.plans.inputs import prepared_reviews
from starsift.sources.scratch import materialize
from tests.support import collect_sorted_rows


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it yields them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture(scope="module")
def reviews(spark, small_tables):
    prepared = prepared_reviews(spark, small_tables)
    return materialize(
        prepared.select("review_id", "sentiment", "processed_text").coalesce(2)
    )


def test_sample_split_and_write_are_deterministic_under_retries(reviews, store):
    def run_pipeline(df):
        return collect_sorted_rows(
            store.write("splits", split_rows(sample_exact(df, 300)))
        )

    assert run_pipeline(fail_first_task_attempt(reviews)) == run_pipeline(reviews)


def test_training_is_deterministic_under_retries(reviews, monkeypatch):
    settings = TrainingSettings(epochs=1), ForestSettings(trees=5, max_depth=2)
    baseline = Ensemble.fit(TrainingData(reviews), *settings)
    for module in (forest, training):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df, **kwargs: fail_first_task_attempt(materialize(df, **kwargs)),
        )
    retried = Ensemble.fit(TrainingData(reviews), *settings)

    forests = [model.forest.trees for model in (retried, baseline)]
    trees = [forest_model.toDebugString.splitlines()[1:] for forest_model in forests]
    assert trees[0] == trees[1]
    np.testing.assert_equal(retried.network.weights, baseline.network.weights)
