"""Test how Word2Vec training is partitioned."""

from unittest.mock import patch

import pytest
from pyspark.ml.feature import Word2Vec

from starsift.models import word_vectors
from starsift.sources.small_tables import create_small_df


@pytest.mark.parametrize(("reviews", "tasks"), [(100, 4), (900, 12)])
def test_partitions_scale_with_corpus_size_without_sampling(
    spark, monkeypatch, reviews, tasks
):
    monkeypatch.setattr(word_vectors, "_WORDS_PER_PARTITION", 100)
    rows = [(i, f"lid box strap word{i % 7}") for i in range(reviews)]
    texts_df = create_small_df(spark, rows, "review_id int, processed_text string")
    with patch.object(
        Word2Vec, "fit", autospec=True, side_effect=Word2Vec.fit
    ) as fit_spy:
        vectors_df = word_vectors.fit_word_vectors(texts_df, size=4)
    estimator, sentences_df = fit_spy.call_args.args
    assert (estimator.getNumPartitions(), sentences_df.count()) == (tasks, reviews)
    assert vectors_df.filter("size(vector) = 4").count() == 10
