"""Test sketches against exact counts, and the fitted ensemble weight against a grid search."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.functions.terms import ngram_terms
from starsift.functions.text import word_count
from starsift.plans import evaluation, profile
from starsift.plans.inputs import load_labelled_texts
from tests.support import write_tables


@pytest.fixture(
    scope="module", params=["medium_tables", "awkward_tables", "empty_tables"]
)
def corpus(spark, request):
    """Return a data directory with its exact term counts and review lengths by sentiment."""
    data_dir = request.getfixturevalue(request.param)
    text = F.col("review_text")
    df = load_labelled_texts(spark, data_dir).select(
        "sentiment", ngram_terms(text), word_count(text)
    )
    term_counts, lengths = {}, {}
    for sentiment, terms, length in df.collect():
        term_counts.setdefault(sentiment, Counter()).update(terms)
        lengths.setdefault(sentiment, []).append(length)
    return data_dir, term_counts, lengths


def test_percentile_rank_error_is_within_one_percent(spark, corpus):
    data_dir, _, lengths = corpus
    estimates = profile.approx_word_count_quartiles(spark, data_dir).collect()
    assert len(estimates) == 4 * len(lengths)
    for sentiment, percentile, review_count, estimate in estimates:
        exact = np.array(lengths[sentiment])
        assert review_count == len(exact) and estimate in exact
        assert (exact < estimate).sum() <= review_count * (percentile + 1) / 100 + 1
        assert (exact <= estimate).sum() >= review_count * (percentile - 1) / 100 - 1


def test_vocabulary_sizes_are_within_five_percent(spark, corpus):
    data_dir, term_counts, _ = corpus
    exact = {}
    for sentiment, counts in {
        **term_counts,
        "all": sum(term_counts.values(), Counter()),
    }.items():
        for term, count in counts.items():
            exact.setdefault((sentiment, len(term.split(" "))), []).append(count)
    estimates = profile.approx_vocabulary_size(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for sentiment, ngram_size, occurrences, distinct_terms in estimates:
        assert occurrences == sum(exact[sentiment, ngram_size])
        assert distinct_terms == pytest.approx(
            len(exact[sentiment, ngram_size]), rel=0.05, abs=2
        )


def test_finds_all_frequent_terms_and_excludes_rare_terms(spark, corpus):
    data_dir, term_counts, _ = corpus
    estimates = profile.approx_frequent_terms(spark, data_dir).collect()
    for sentiment, term, total, occurrences in estimates:
        exact = term_counts[sentiment][term]
        assert total == term_counts[sentiment].total()
        assert exact >= total / 2000 and abs(occurrences - exact) <= total / 2000
    for sentiment, counts in term_counts.items():
        min_count = counts.total() / 1000
        reported_terms = {row.term for row in estimates if row.sentiment == sentiment}
        assert reported_terms >= {
            term for term, count in counts.items() if count >= min_count
        }


def fit_weight(spark, output_dir, true_class_scores):
    """Fit the ensemble weight from each review's (sequence, forest) scores for its true class."""
    audited_rows = [(i, None, "positive", None) for i in range(len(true_class_scores))]
    score_rows = [
        (i, model, [1 - score, 0.0, score])
        for i, pair in enumerate(true_class_scores)
        for model, score in zip(("sequence", "forest"), pair)
    ]
    incomplete_rows = [(-1, "sequence", [0.1, 0.1, 0.8]), (-1, "forest", None)]
    audited_rows += [(-1, None, "positive", None), (-2, None, None, None)]
    data_dir = write_tables(
        output_dir,
        audited_reviews=audited_rows,
        model_scores=score_rows + score_rows[:3] + incomplete_rows,
    )
    return evaluation.fit_ensemble_weight(spark, data_dir).first()


def test_fitted_weight_matches_grid_search(spark, tmp_path):
    scores = np.vstack([np.random.default_rng(0).beta(2, 1, (40, 2)), [[0, 1], [1, 0]]])
    weights = np.linspace(0, 1, 200_001)
    ensemble_scores = (
        np.column_stack([weights, 1 - weights]) @ scores.clip(1e-7, 1 - 1e-7).T
    )
    losses = -np.log(ensemble_scores).mean(axis=1)
    fit = fit_weight(spark, tmp_path, scores.tolist())
    assert fit.reviews == len(scores)
    assert fit.sequence_weight == pytest.approx(weights[losses.argmin()], abs=1e-5)
    assert (fit.loss, fit.default_loss) == pytest.approx(
        (losses.min(), losses[140_000])
    )


@pytest.mark.parametrize(
    "scores, expected",
    [
        ([(0.9, 0.2), (0.5, 0.6)], 1.0),
        ([(0.1, 0.8)], 0.0),
        ([(0.4, 0.4)], 0.7),
        ([], None),
    ],
)
def test_weight_fit_handles_boundary_optima_ties_and_empty_input(
    spark, tmp_path, scores, expected
):
    assert fit_weight(spark, tmp_path, scores).sequence_weight == expected
