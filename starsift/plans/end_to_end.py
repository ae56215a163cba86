"""Resumable end-to-end pipeline from CSV exports to a trained model and its predictions."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.concurrency import run_concurrently
from starsift.labels import TEST
from starsift.models.examples import TrainingData
from starsift.models.neural import NeuralClassifier
from starsift.models.saved import MODEL_NAME, save_scorer
from starsift.models.training import TrainingSettings
from starsift.operators.error_analysis import ErrorAnalysis
from starsift.operators.features import with_all_features
from starsift.operators.preparation import prepare
from starsift.operators.preprocessing import (
    Preprocessor,
    derive_plural_lemmas,
    english_stop_words,
)
from starsift.operators.rules import with_hybrid_labels, with_rule_labels
from starsift.operators.sampling import DEFAULT_SEED
from starsift.operators.scoring import predict
from starsift.operators.splitting import split_rows
from starsift.operators.tfidf import TfidfVocabulary
from starsift.plans.inputs import word_lists
from starsift.plans.outputs import (
    build_evaluation_tables,
    store_analysis,
    store_profile,
    store_splits,
)
from starsift.sources import csv_exports, filesystem
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import create_small_df
from starsift.sources.store import Store
from starsift.sources.tables import read_texts
from starsift.sources.uploads import write_uploads

log = logging.getLogger(__name__)

_RESULT_COLUMNS = (
    "file_id",
    "processed_text",
    "sentiment",
    "split",
    "predicted_sentiment",
    "confidence",
    "rule_label",
    "hybrid_label",
)


def run_files_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run the full pipeline on uploaded exports: load, prepare, split, profile, train and predict.

    Wraps :func:`run_exports` for exports stored in a table. Returns one row per prepared record,
    with its split and its model, rule and hybrid labels.
    """
    store = Store.open(spark, output_dir, "run_files_to_predictions")
    landing_dir = store.path("inbox")
    if not store.has(csv_exports.RECORDS):
        write_uploads(read_texts(spark, data_dir, "review_files"), landing_dir)
    lookups = word_lists(spark, data_dir)
    return run_exports(
        spark, landing_dir, store.root, sample_size, seed, *lookups, settings=settings
    )


def run_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
    stop_words: DataFrame | None = None,
    lemmas: DataFrame | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Run all pipeline stages on the CSV files in ``input_dir`` and return the predictions.

    Each stage writes to ``output_dir`` and reads only the stored outputs of earlier stages, so a
    restarted job skips completed stages. ``stop_words`` defaults to Spark's English list, and
    ``lemmas`` are derived from the reviews if omitted; both are saved with the model.
    ``settings`` configures the network and its training, with its seed overridden by ``seed``.
    The final stage writes the dashboard and error analysis for the test split.
    """
    stop_words = english_stop_words(spark) if stop_words is None else stop_words
    input_dir = filesystem.qualify_path(spark, input_dir)
    store = Store(spark, output_dir)
    settings = replace(settings, seed=seed)
    run = _PipelineRun(
        store, input_dir, sample_size, seed, stop_words, lemmas, settings
    )
    run.pin_arguments()
    run.stage(run.load, csv_exports.RECORDS, csv_exports.QUARANTINE)
    run.stage(run.fix_word_lists, "word_lists")
    run.stage(run.prepare, "prepared_reviews")
    run.stage(run.split, "splits", "split_sizes")
    run_concurrently(
        spark,
        partial(run.stage, run.profile, "profile", "sentiment_coverage"),
        partial(run.stage, run.fit_vocabulary, "tfidf_vocabulary"),
        partial(run.stage, run.train, MODEL_NAME),
    )
    model = NeuralClassifier.load(run.store, MODEL_NAME)
    run.stage(partial(run.label, model), "predictions")
    run.evaluate(model)
    run.stage(run.analyze, "dashboard")
    return run.store.read("predictions").select(*_RESULT_COLUMNS)


@dataclass(frozen=True)
class _PipelineRun:
    """Arguments and stages of a single pipeline run."""

    store: Store
    input_dir: str
    sample_size: int | None
    seed: int
    stop_words: DataFrame
    lemmas: DataFrame | None
    settings: TrainingSettings

    def pin_arguments(self) -> None:
        """Refuse to resume with other arguments, which would mix the results of two runs."""
        # Exclude the callback, which may differ between attempts.
        settings_repr = repr(replace(self.settings, on_epoch=None))
        arguments = (self.input_dir, self.sample_size, self.seed, settings_repr)
        if not self.store.has("arguments"):
            schema = (
                "input_dir string, sample_size bigint, seed bigint, training string"
            )
            self.store.write(
                "arguments", create_small_df(self.store.spark, [arguments], schema)
            )
        elif tuple(saved_args := self.store.read("arguments").first()) != arguments:
            raise ValueError(
                f"{self.store.root} holds a run with other arguments: {saved_args}"
            )

    def stage(self, step: Callable[[], None], *outputs: str) -> None:
        """Run ``step`` unless all of its ``outputs`` already exist."""
        if all(map(self.store.has, outputs)):
            log.info("Keeping %s from an earlier run.", ", ".join(outputs))
        else:
            log.info("Computing %s.", ", ".join(outputs))
            step()

    def load(self) -> None:
        csv_exports.load_exports(self.input_dir, self.store)

    def fix_word_lists(self) -> None:
        lemmas = self.lemmas
        if lemmas is None:
            lemmas = materialize(
                derive_plural_lemmas(csv_exports.read_loaded_reviews(self.store))
            )
        Preprocessor(self.stop_words, lemmas).save(self.store, "word_lists")

    def prepare(self) -> None:
        reviews = csv_exports.read_loaded_reviews(self.store)
        preprocessor = Preprocessor.load(self.store, "word_lists")
        prepared = prepare(
            reviews, preprocessor, sample_size=self.sample_size, seed=self.seed
        )
        self.store.write("prepared_reviews", prepared)

    def split(self) -> None:
        reviews = split_rows(self.store.read("prepared_reviews"), seed=self.seed)
        store_splits(self.store, with_all_features(reviews))

    def profile(self) -> None:
        store_profile(self.store, self.store.read("prepared_reviews"), self.stop_words)

    def fit_vocabulary(self) -> None:
        data = TrainingData.from_splits(self.store.read("splits"))
        TfidfVocabulary.fit(data.train, data.text_col).save(
            self.store, "tfidf_vocabulary"
        )

    def train(self) -> None:
        data = TrainingData.from_splits(self.store.read("splits"))
        model = NeuralClassifier.fit(data, self.settings)
        save_scorer(self.store, model, Preprocessor.load(self.store, "word_lists"))

    def label(self, model: NeuralClassifier) -> None:
        predictions = predict(self.store.read("splits"), model, output="model_label")
        labelled = with_hybrid_labels(with_rule_labels(predictions))
        results = labelled.withColumnRenamed("model_label", "predicted_sentiment")
        columns = ("review_id", "review_text", *_RESULT_COLUMNS, "scores")
        self.store.write("predictions", results.select(*columns))

    def evaluate(self, model: NeuralClassifier) -> None:
        reports = build_evaluation_tables(self.store.read("predictions"), model, TEST)
        reports["training_history"] = model.history_table()
        self.store.write_all(
            {name: df for name, df in reports.items() if not self.store.has(name)}
        )

    def analyze(self) -> None:
        test_predictions = self.store.read("predictions").filter(f"split = '{TEST}'")
        columns = ("review_id", "review_text", "sentiment", "predicted_sentiment")
        store_analysis(
            self.store, ErrorAnalysis(test_predictions, *columns), self.stop_words
        )
