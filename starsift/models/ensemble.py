"""Weighted soft-voting ensemble of the neural classifier and the random forest."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.concurrency import run_concurrently
from starsift.functions.scores import (
    BLEND_TOLERANCE,
    ENSEMBLE_WEIGHTS,
    blend,
    normalize_weights,
    get_class_score,
)
from starsift.models.examples import TrainingData
from starsift.models.forest import ForestClassifier, ForestSettings
from starsift.models.neural import NeuralClassifier
from starsift.models.training import TrainingSettings
from starsift.operators.scoring import Model
from starsift.operators.tfidf import TfidfVocabulary
from starsift.operators.tuning import fit_blend_weight
from starsift.sources.small_tables import create_small_df
from starsift.sources.store import Saveable


@dataclass
class Ensemble(Model, Saveable):
    """A blend of two models with the same classes, weighted by ``votes`` normalized to sum to 1."""

    network: NeuralClassifier
    forest: ForestClassifier
    votes: Sequence[float] = ENSEMBLE_WEIGHTS

    tie_tolerance = BLEND_TOLERANCE

    def __post_init__(self):
        if self.network.classes != self.forest.classes:
            raise ValueError(
                f"classes differ: {self.network.classes} and {self.forest.classes}"
            )
        self.classes = self.network.classes

    @classmethod
    def fit(
        cls,
        data: TrainingData,
        network_settings: TrainingSettings = TrainingSettings(),
        forest_settings: ForestSettings = ForestSettings(),
        vocabulary: TfidfVocabulary | None = None,
        votes: Sequence[float] = ENSEMBLE_WEIGHTS,
    ) -> "Ensemble":
        """Fit both models on the same training set. The forest reuses ``vocabulary`` if given."""
        network, forest = run_concurrently(
            data.train.sparkSession,
            lambda: NeuralClassifier.fit(data, network_settings),
            lambda: ForestClassifier.fit(data, forest_settings, vocabulary),
        )
        return cls(network, forest, votes)

    def tuned(self, data: TrainingData) -> "Ensemble":
        """Return an ensemble of the same models with the weights that minimize validation loss."""
        scored = self.score(data.val, data.id_col, data.text_col)
        true_class_scores = [
            F.zeroifnull(
                get_class_score(F.col(score_col), F.col(data.label_col), self.classes)
            )
            for score_col in ("network_scores", "forest_scores")
        ]
        weight = fit_blend_weight(scored.select(*true_class_scores)).first().weight
        return self if weight is None else replace(self, votes=(weight, 1 - weight))

    def score(
        self, df: DataFrame, id_col: str, text_col: str = "processed_text"
    ) -> DataFrame:
        """Add ``network_scores``, ``forest_scores`` and the blended ``scores`` in a single pass."""
        for score_col, model in (
            ("network_scores", self.network),
            ("forest_scores", self.forest),
        ):
            df = model.score(df, id_col, text_col).withColumnRenamed(
                "scores", score_col
            )
        scores = F.col("network_scores"), F.col("forest_scores")
        return df.withColumn(
            "scores", blend(*scores, normalize_weights(self.votes), len(self.classes))
        )

    def write_to(self, folder: str) -> None:
        spark = self.network.word_index.words.sparkSession
        weights_df = create_small_df(
            spark, [self.votes], "network double, forest double"
        )
        run_concurrently(
            spark,
            lambda: self.network.write_to(f"{folder}/network"),
            lambda: self.forest.write_to(f"{folder}/forest"),
            lambda: weights_df.write.parquet(f"{folder}/votes"),
        )

    @classmethod
    def read_from(cls, spark: SparkSession, folder: str) -> "Ensemble":
        return cls(
            NeuralClassifier.read_from(spark, f"{folder}/network"),
            ForestClassifier.read_from(spark, f"{folder}/forest"),
            tuple(spark.read.parquet(f"{folder}/votes").first()),
        )
