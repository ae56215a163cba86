"""Test jobs against results computed by hand or in plain Python. All reviews are synthetic."""

import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime

import numpy as np
import pytest

from starsift.plans import (
    analysis,
    encoding,
    evaluation,
    features,
    products,
    profile,
    scoring,
    text,
)
from starsift.sources.tables import read_table
from tests.support import make_review_row, collect_sorted_rows, write_tables

NEGATIVE = "negative"
NEUTRAL = "neutral"
POSITIVE = "positive"
WEIGHTS = [("good", 0, 0, 900), ("bad", 900, 0, 0)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def make_event(event_id, event_type, review_text, rating, day, hour):
        received_at = datetime(2024, 1, day, hour, tzinfo=UTC)
        return (
            event_id,
            event_id,
            event_type,
            1,
            None,
            None,
            review_text,
            rating,
            None,
            received_at,
        )

    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        product_reviews=[
            make_review_row(1, "Good lid, good box", "5"),
            make_review_row(2, "the bad lid", "1"),
            make_review_row(3, "bad hinge, bad lid", "2"),
            make_review_row(4, "good", "3", product_id=2),
        ],
        review_feed=[
            *[make_event(1, "new", "good mug", "5", 7, 23)] * 2,
            make_event(2, "new", None, "1", 8, 0),
            make_event(3, "edit", "bad", "1", 20, 0),
        ],
        audited_reviews=[
            (1, "fine", POSITIVE, POSITIVE),
            (2, "fine", POSITIVE, POSITIVE),
            (3, "odd lid", POSITIVE, NEGATIVE),
            (4, "terrible", NEGATIVE, NEGATIVE),
            (5, "odd box", NEUTRAL, POSITIVE),
        ],
        model_scores=[
            (1, "sequence", [0.1, 0.1, 0.8]),
            (1, "forest", [0.6, 0.2, 0.2]),
            (4, "sequence", [0.4, 0.1, 0.5]),
            (4, "forest", [0.9, 0.1, 0.0]),
        ],
        stop_words=[("the",)],
        token_weights=WEIGHTS,
    )


def test_computes_metrics_from_stored_predictions(spark, tables):
    report = evaluation.classification_report(spark, tables).filter("kind = 'class'")
    assert collect_sorted_rows(
        report.select("label", "precision", "recall", "f1", "support")
    ) == [
        (NEGATIVE, 1 / 2, 1, pytest.approx(2 / 3), 1),
        (NEUTRAL, 0, 0, 0, 1),
        (POSITIVE, 2 / 3, 2 / 3, pytest.approx(2 / 3), 3),
    ]
    errors = [(NEUTRAL, POSITIVE, 1), (POSITIVE, NEGATIVE, 1)]
    matrix = evaluation.confusion_matrix(spark, tables)
    cells = collect_sorted_rows(matrix.select("true_label", "pred_label", "reviews"))
    assert len(cells) == 9
    nonzero_cells = [cell for cell in cells if cell[2]]
    assert nonzero_cells == [(NEGATIVE, NEGATIVE, 1), *errors, (POSITIVE, POSITIVE, 2)]
    assert collect_sorted_rows(analysis.error_transitions(spark, tables)) == errors
    assert collect_sorted_rows(evaluation.prediction_accuracy(spark, tables)) == [
        (5, 3, 0.6)
    ]
    shares = analysis.predicted_label_shares(spark, tables)
    assert collect_sorted_rows(shares) == [(NEGATIVE, 2, 40), (POSITIVE, 3, 60)]
    top_term = analysis.error_prone_terms(spark, tables).filter("rank = 1").first()
    assert (top_term.term, top_term.lower_bound) == (
        "odd",
        pytest.approx(1 / (1 + 1.96**2 / 2)),
    )


def test_assigns_labels_from_logged_scores(spark, tables):
    def get_correct_counts(job) -> dict:
        return {row[0]: row.correct for row in job(spark, tables).collect()}

    labels_df = scoring.decide_labels(spark, tables)
    labels_df = labels_df.select("audit_id", "model_name", "sentiment", "confidence")
    assert collect_sorted_rows(labels_df) == [
        (1, "forest", NEGATIVE, 0.6),
        (1, "sequence", POSITIVE, 0.8),
        (4, "forest", NEGATIVE, 0.9),
        (4, "sequence", POSITIVE, 0.5),
    ]
    # Review 1 is classified correctly for sequence weights above 4/11, review 4 up to 9/10.
    by_weight = get_correct_counts(evaluation.ensemble_weight_sweep)
    assert by_weight == {
        weight: (weight > 36) + (weight <= 90) for weight in range(0, 101, 5)
    }
    # The rules always get review 4 right, but mislabel review 1 at thresholds above its 0.8 score.
    by_threshold = get_correct_counts(evaluation.hybrid_threshold_sweep)
    assert by_threshold == {
        threshold: 1 + (threshold <= 80) for threshold in range(0, 101, 5)
    }
    by_classifier = get_correct_counts(evaluation.compare_classifiers)
    assert by_classifier == {
        "rule": 1,
        "sequence": 1,
        "forest": 1,
        "ensemble": 2,
        "hybrid": 2,
    }


def test_text_features_class_profile_and_complaint_terms(spark, tables):
    # Word IDs: bad=1, good=2, lid=3, box=4.
    padded = encoding.padded_sequences(spark, tables).filter("review_id = 1").first()
    assert padded.word_ids == "0 " * 96 + "2 3 2 4"
    terms_df = (
        features.tfidf_feature_names(spark, tables)
        .filter("rank <= 3")
        .select("term", "idf")
    )
    rare_idf, common_idf = (
        pytest.approx(1 + math.log(5 / smoothed_freq)) for smoothed_freq in (2, 3)
    )
    assert sorted(collect_sorted_rows(terms_df)) == [
        ("bad", common_idf),
        ("bad hinge", rare_idf),
        ("bad lid", common_idf),
    ]
    assert collect_sorted_rows(profile.class_profile(spark, tables)) == [(4, 3, 1)]
    complaints = products.product_complaint_terms(spark, tables).orderBy("rank")
    assert complaints.select("word", "reviews").collect() == [
        ("bad", 2),
        ("lid", 2),
        ("hinge", 1),
    ]


def test_ensemble_report_and_product_summary(spark, tables):
    report = evaluation.evaluate_ensemble(spark, tables).filter(
        "kind IN ('accuracy', 'class')"
    )
    expected = [("accuracy", "all", 2), ("class", NEGATIVE, 1), ("class", POSITIVE, 1)]
    assert collect_sorted_rows(report) == [
        (kind, label, 1, 1, 1, support) for kind, label, support in expected
    ]
    confidence = pytest.approx(math.exp(0.9) / (2 + math.exp(0.9)))
    assert collect_sorted_rows(products.product_sentiment_summary(spark, tables)) == [
        (1, 3, 2, 0, 1, 2, 0, 1, 0, confidence),
        (2, 1, 0, 1, 0, 0, 0, 1, 0, confidence),
    ]


def test_collocations_monthly_sentiment_and_rule_suggestions(spark, tmp_path):
    month_end = datetime(2022, 1, 31, 23, tzinfo=UTC)
    samples = [("red lid", "5"), ("blue box", "5"), ("leaks", "1")]
    reviews = [
        (i, 1, "a,a, b", None, *samples[i % 3], month_end if i < 4 else None)
        for i in range(60)
    ]
    data_dir = write_tables(tmp_path, product_reviews=reviews)
    # Each bigram occurs 20 times in 80 words, against an expected 5 under independence.
    score = pytest.approx(2 * (20 * math.log(20 / 5) + 60 * math.log(60 / 45)))
    assert collect_sorted_rows(profile.label_collocations(spark, data_dir)) == [
        (POSITIVE, "blue", "box", 20, score),
        (POSITIVE, "red", "lid", 20, score),
    ]
    assert collect_sorted_rows(
        products.category_monthly_sentiment(spark, data_dir)
    ) == [(category, date(2022, 1, 1), 4, 1, 0, 3, 0.25) for category in (" b", "a")]
    suggestions = collect_sorted_rows(
        evaluation.suggest_rule_phrases(spark, data_dir, count=1)
    )
    assert [row[:2] for row in suggestions] == [(NEGATIVE, "leaks"), (POSITIVE, "blue")]


def test_box_plot_stats_match_numpy(spark, small_tables):
    counts = defaultdict(list)
    labels = text.label_ratings(spark, small_tables).select("review_id", "sentiment")
    reviews = read_table(spark, small_tables, "product_reviews")
    for row in reviews.join(labels, "review_id").collect():
        counts[row.sentiment].append(len((row.review_text or "").split()))
    for stats in profile.word_count_box_stats(spark, small_tables).collect():
        q1, median, q3 = np.quantile(counts[stats.sentiment], [0.25, 0.5, 0.75])
        outliers = [
            n for n in counts[stats.sentiment] if abs(n - (q1 + q3) / 2) > 2 * (q3 - q1)
        ]
        assert (stats.q1, stats.median, stats.q3, stats.outliers) == (
            q1,
            median,
            q3,
            len(outliers),
        )


def test_word_cloud_excludes_contraction_fragments(spark, medium_tables):
    terms = {
        row.term.lower()
        for row in profile.word_cloud_weights(spark, medium_tables).collect()
    }
    fragment_pattern = r"n't|'\w*|ca|wo|t|(do|does|did|is|was|would|could)n"
    assert len(terms) > 100
    assert not [
        term
        for term in terms
        for word in term.split()
        if re.fullmatch(fragment_pattern, word)
    ]


def test_prediction_report_with_default_and_custom_columns(spark, tables, store):
    report = analysis.report_own_predictions(spark, tables, store.root)
    values = {row[:3]: row.value for row in report.collect()}
    assert report.columns == ["section", "item", "metric", "value"]
    assert values["accuracy", "all", "accuracy"] == 0.75
    assert (
        values["confusion", NEUTRAL, POSITIVE]
        == values["errors", "all", "reviews"]
        == 1
    )
    error_words = report.filter("section = 'error_words'").drop("section")
    assert collect_sorted_rows(error_words) == [("good", "occurrences", 1)]
    assert collect_sorted_rows(store.read("misclassified")) == [
        (4, "good", NEUTRAL, POSITIVE, 4, 1)
    ]

    columns = ["key", "body", "stars", "guess"]
    store.write("renamed", store.read("predictions").toDF(*columns))
    options = {"predictions": store.current("renamed"), "columns": columns}
    custom_report = analysis.report_own_predictions(spark, tables, **options)
    assert collect_sorted_rows(custom_report) == collect_sorted_rows(report)


def test_drift_by_week(spark, tables, empty_tables):
    # Baseline: 11 tokens (5 distinct), with "good" 3 times; 2 of 4 reviews are predicted negative.
    cross_entropy = (math.log2(17 / 4) + math.log2(17)) / 2
    assert collect_sorted_rows(analysis.measure_review_drift(spark, tables)) == [
        (date(2024, 1, 1), 1, 2, 0.5, pytest.approx(cross_entropy), 0.75, 0.5),
        (date(2024, 1, 8), 1, 0, None, None, 0.5, 0.5),
    ]
    assert analysis.measure_review_drift(spark, empty_tables).isEmpty()
