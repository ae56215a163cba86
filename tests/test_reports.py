"""Tests for the report tables that jobs write in addition to their main output."""

import pytest

from starsift.errors import MissingColumnsError
from starsift.plans import analysis, analysis_sql, encoding, evaluation, profile, text
from starsift.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    make_review_row,
    collect_sorted_rows,
    write_tables,
)


def test_error_analysis_writes_reports(spark, awkward_tables, store):
    errors = analysis.analyze_misclassifications(spark, awkward_tables, store.root)
    assert store.read("error_count").first().misclassified == errors.count()
    statements = {
        "error_transitions": analysis_sql.TRANSITIONS,
        "error_top_words": analysis_sql.ERROR_WORDS,
        "error_examples": analysis_sql.ERROR_EXAMPLES,
    }
    for name, statement in statements.items():
        assert_matches_sql(store.read(name), statement, awkward_tables)


@pytest.mark.parametrize(
    "absent, used", [("true_col", "pred_label"), ("pred_col", "true_label")]
)
def test_dashboard_supports_single_label_column(
    spark, awkward_tables, store, absent, used
):
    analysis.analysis_dashboard(spark, awkward_tables, store.root, **{absent: None})
    rows = store.read("dashboard").toPandas()
    labels = set(
        read_table(spark, awkward_tables, "audited_reviews").toPandas()[used].dropna()
    )
    assert set(rows.section) == {"distribution", "words", "word_count"}
    assert set(rows["item"]) == set(store.read("examples").toPandas()[used]) == labels


def test_dashboard_without_label_columns_raises(spark, awkward_tables):
    with pytest.raises(MissingColumnsError, match="no label column"):
        analysis.analysis_dashboard(
            spark, awkward_tables, true_col="stars", pred_col=None
        )


def test_profile_flags_sentiments_without_reviews_or_words(spark, tmp_path, store):
    reviews = [
        make_review_row(1, "sturdy", "5"),
        make_review_row(2, "", "1", title="123"),
    ]
    profile.profile_dataset(
        spark, write_tables(tmp_path, product_reviews=reviews), store.root
    )
    expected = {"positive": "ok", "neutral": "no reviews", "negative": "no words"}
    assert dict(collect_sorted_rows(store.read("sentiment_coverage"))) == expected


def test_preparation_reports_review_counts_per_sentiment(spark, awkward_tables, store):
    prepared = text.prepare_reviews(spark, awkward_tables, store.root)
    reported = store.read("sentiment_counts").select("sentiment", "reviews")
    assert collect_sorted_rows(reported) == collect_sorted_rows(
        prepared.groupBy("sentiment").count()
    )


def test_every_audited_review_is_encoded_or_quarantined(spark, awkward_tables, store):
    encoding.encode_model_inputs(spark, awkward_tables, store.root)
    inputs = store.read("model_inputs")
    quarantine = store.read("quarantine")
    assert (
        dict(inputs.dtypes)["word_ids"] == dict(inputs.dtypes)["target"] == "array<int>"
    )
    reasons = dict(collect_sorted_rows(quarantine.select("true_label", "reason")))
    assert reasons == {
        None: "no label",
        "mixed": "unseen label",
        "Positive": "unseen label",
    }
    audited = read_table(spark, awkward_tables, "audited_reviews")
    assert inputs.count() + quarantine.count() == audited.count()


def test_evaluation_reports_match_metrics_for_each_model(spark, awkward_tables, store):
    metrics = evaluation.evaluate_model_scores(
        spark, awkward_tables, store.root
    ).collect()
    confusion = store.read("confusion_matrix").toPandas()
    accuracy_rows = store.read("class_report").where("kind = 'accuracy'").toPandas()
    assert len(metrics) == 4
    for model in metrics:
        assert (
            confusion.reviews[confusion.model_name == model.model_name].sum()
            == model.reviews
        )
        reported_accuracy = accuracy_rows.f1[
            accuracy_rows.model_name == model.model_name
        ].item()
        assert reported_accuracy == pytest.approx(model.accuracy)
