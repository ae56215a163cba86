"""Test the pipeline from CSV exports to predictions, and the CLI. All texts are synthetic."""

from collections import Counter

import pytest

from starsift import cli
from starsift.models.saved import saved_scorer
from starsift.plans import end_to_end, streams_sql
from starsift.plans.catalog import JOBS
from starsift.sources.tables import read_table
from starsift.sources.uploads import write_uploads
from tests.support import collect_sorted_rows, run_sql, stopped_before_publishing

RESULT_TABLES = (
    "records",
    "quarantine",
    "prepared_reviews",
    "splits",
    "split_sizes",
    "profile",
    "tfidf_vocabulary",
    "model",
    "predictions",
    "training_history",
    "test_metrics",
    "test_class_report",
    "test_confusion_matrix",
    "word_lists",
    "misclassified",
    "dashboard",
)


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, awkward_tables, store
):
    with stopped_before_publishing("model"):
        end_to_end.run_files_to_predictions(spark, awkward_tables, store.root)
    assert store.has("splits") and not store.has("model")

    rows = end_to_end.run_files_to_predictions(
        spark, awkward_tables, store.root
    ).toPandas()
    assert [len(store.versions(name)) for name in RESULT_TABLES] == [1] * len(
        RESULT_TABLES
    )
    assert {"sentiment_ratio", "title_length"} <= set(store.read("splits").columns)

    expected = [
        row[:3]
        for row in collect_sorted_rows(
            run_sql(streams_sql.PREPARED_UPLOADS, awkward_tables)
        )
    ]
    assert Counter(zip(rows.file_id, rows.sentiment, rows.processed_text)) == Counter(
        expected
    )
    use_rule_label = (rows.confidence < 0.7) | (rows.rule_label == "negative")
    assert rows.hybrid_label.equals(
        rows.rule_label.where(use_rule_label, rows.predicted_sentiment)
    )

    with pytest.raises(ValueError, match="other arguments"):
        end_to_end.run_files_to_predictions(spark, awkward_tables, store.root, seed=7)


def test_trained_model_beats_majority_class_baseline(spark, large_tables):
    rows = end_to_end.run_files_to_predictions(spark, large_tables).toPandas()
    held_out = rows[rows.split != "train"]
    accuracy = (held_out.sentiment == held_out.predicted_sentiment).mean()
    assert (
        len(rows) >= 5000
        and accuracy >= held_out.sentiment.value_counts(True).max() + 0.03
    )


def test_empty_input_produces_no_predictions(spark, empty_tables):
    assert end_to_end.run_files_to_predictions(spark, empty_tables).isEmpty()


def test_cli_trains_on_sample_and_analyzes_texts(spark, small_tables, store, capsys):
    input_dir = write_uploads(
        read_table(spark, small_tables, "review_files"), store.path("inbox")
    )
    train_args = [
        "train",
        "--input",
        input_dir,
        "--output",
        store.root,
        "--sample-size",
        "40",
    ]
    cli.main([*train_args, "--shards", "2", "--epochs", "2"], spark)
    assert 35 <= store.read("predictions").count() <= 40
    model, preprocessor = saved_scorer(store)
    assert len(model.history) == 2 and not preprocessor.lemmas.isEmpty()
    with pytest.raises(ValueError, match="other arguments"):
        cli.main(train_args, spark)
    capsys.readouterr()

    cli.main(["analyze", "--model", store.root, "Total junk", "Lovely lid"], spark)
    first, second = capsys.readouterr().out.splitlines()[3:5]
    assert (
        "Total junk" in first and first.endswith("negative|") and "Lovely lid" in second
    )


def test_cli_runs_job_with_options_and_stores_result(spark, small_tables, store):
    run_args = ["run", "top_categories", "--data", small_tables]
    cli.main([*run_args, "--output", store.root, "--option", "count=3"], spark)
    assert store.read("top_categories").count() == 3
    with pytest.raises(SystemExit, match="colour"):
        cli.main([*run_args, "--option", "colour=red"], spark)


def test_cli_analyze_requires_model_and_non_empty_text(spark, store, capsys):
    with pytest.raises(SystemExit, match="no fitted"):
        cli.main(["analyze", "--model", store.root, "fine"], spark)
    with pytest.raises(SystemExit):
        cli.main(["analyze", "--model", store.root, ""], spark)
    assert "must not be empty" in capsys.readouterr().err


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
