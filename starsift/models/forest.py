"""Fit, score, save and load a Spark ML random forest on TF-IDF features."""

import logging
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.concurrency import run_concurrently
from starsift.models.examples import TrainingData
from starsift.models.forest_votes import ForestVotes
from starsift.models.sharing import ScopedBroadcast
from starsift.operators.ranking import most_frequent
from starsift.operators.sampling import DEFAULT_SEED, sample_exact
from starsift.operators.scoring import Model
from starsift.operators.tfidf import MAX_FEATURES, TfidfVocabulary
from starsift.sources import filesystem
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import create_small_df
from starsift.sources.store import Saveable

log = logging.getLogger(__name__)

# Per-task memory budget for the split statistics of one training pass.
_STATISTICS_MEMORY_MB = 48


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for the forest, its vocabulary and its training sample."""

    trees: int = 100
    max_depth: int = 20
    max_features: int = MAX_FEATURES
    # Fit the trees on a random sample of at most this many labelled rows; None disables sampling.
    # Spark ML caches four bytes per row per feature. The vocabulary is always fitted on all rows.
    max_fit_rows: int | None = 100_000
    # Number of training partitions. Spark ML bootstraps per partition, so this affects the model.
    partitions: int = 8
    seed: int = DEFAULT_SEED


@dataclass
class ForestClassifier(Model, Saveable):
    """A random forest with its vocabulary and classes. Scores are uniform if ``trees`` is None."""

    vocabulary: TfidfVocabulary
    classes: tuple[str, ...]
    trees: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        data: TrainingData,
        settings: ForestSettings = ForestSettings(),
        vocabulary: TfidfVocabulary | None = None,
    ) -> "ForestClassifier":
        """Fit the forest on the training set, first fitting a vocabulary if none is given."""
        if vocabulary is None:
            vocabulary = TfidfVocabulary.fit(
                data.train, data.text_col, settings.max_features
            )
        if len(data.class_sizes) < 2:
            log.warning(
                "The train rows have fewer than two classes, so no trees are grown."
            )
            return cls(vocabulary, data.classes, None)

        train_df = data.train.dropna(subset=data.label_col)
        if settings.max_fit_rows is not None:
            train_df = sample_exact(
                train_df, settings.max_fit_rows, data.id_col, settings.seed
            )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(data.classes)}}
        label = (
            data.label_id(data.classes)
            .cast("double")
            .alias("label", metadata=label_metadata)
        )
        vectors = vocabulary.with_vectors(train_df, data.id_col, data.text_col)
        examples = materialize(
            vectors.select(F.col(data.id_col).alias("id"), "features", label)
        )
        estimator = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            seed=settings.seed,
            cacheNodeIds=True,
            maxMemoryInMB=_STATISTICS_MEMORY_MB,
        )
        repartitioned = examples.repartition(
            settings.partitions, "id"
        ).sortWithinPartitions("id")
        return cls(vocabulary, data.classes, estimator.fit(repartitioned))

    def score(
        self, df: DataFrame, id_col: str, text_col: str = "processed_text"
    ) -> DataFrame:
        if self.trees is None:
            return df.withColumn(
                "scores", F.lit([1 / len(self.classes)] * len(self.classes))
            )
        broadcast_forest = self._votes

        @F.arrow_udf("array<double>")
        def forest_scores(vectors: pa.Array) -> pa.Array:
            return broadcast_forest.value.probabilities(vectors)

        vectors = self.vocabulary.with_vectors(df, id_col, text_col)
        return vectors.withColumn("scores", forest_scores("features")).drop("features")

    def important_terms(self, count: int = 20) -> DataFrame:
        """Return the top ``count`` terms by impurity-based feature importance."""
        terms = self.vocabulary.terms
        rows = enumerate(self.trees.featureImportances.toArray() if self.trees else [])
        importances = create_small_df(
            terms.sparkSession, rows, "term_index int, importance double"
        )
        term_importances = terms.join(importances, "term_index", "left").fillna(0.0)
        top_terms = most_frequent(term_importances, count, "term", "importance")
        return top_terms.select("rank", "term", "importance")

    def write_to(self, folder: str) -> None:
        spark = self.vocabulary.terms.sparkSession
        labels_df = create_small_df(spark, [(self.classes,)], "classes array<string>")
        run_concurrently(
            spark,
            lambda: self.vocabulary.write_to(folder),
            lambda: labels_df.write.parquet(f"{folder}/labels"),
            lambda: self.trees and self.trees.save(f"{folder}/trees"),
        )

    @classmethod
    def read_from(cls, spark: SparkSession, folder: str) -> "ForestClassifier":
        classes = tuple(spark.read.parquet(f"{folder}/labels").first().classes)
        model = None
        if filesystem.exists(spark, f"{folder}/trees"):
            model = RandomForestClassificationModel.load(f"{folder}/trees")
        return cls(TfidfVocabulary.read_from(spark, folder), classes, model)

    @cached_property
    def _votes(self) -> ScopedBroadcast:
        spark = self.vocabulary.terms.sparkSession
        return ScopedBroadcast(spark, ForestVotes.of(spark, self.trees))
