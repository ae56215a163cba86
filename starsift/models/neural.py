"""Neural text classifier with support for training, fine-tuning, scoring and persistence."""

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.concurrency import run_concurrently
from starsift.functions.expressions import deterministic_random
from starsift.models import training
from starsift.models.arrays import lists_to_matrix
from starsift.models.examples import TrainingData
from starsift.models.network import Weights, initialize_weights
from starsift.models.sharing import ScopedBroadcast
from starsift.models.training import EPOCH_SCHEMA, EpochMetrics, TrainingSettings
from starsift.operators.scoring import Model
from starsift.operators.sequences import PADDING_ID, WordIndex
from starsift.sources.small_tables import create_small_df
from starsift.sources.store import Saveable

_SAVED_SCHEMA = (
    "classes array<string>, "
    "weights array<struct<name string, shape array<int>, values binary>>, "
    f"history array<struct<{EPOCH_SCHEMA}>>"
)


@dataclass
class NeuralClassifier(Model, Saveable):
    """A trained network with its vocabulary and class labels."""

    word_index: WordIndex
    classes: tuple[str, ...]
    weights: Weights = field(repr=False)
    history: list[EpochMetrics] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        data: TrainingData,
        settings: TrainingSettings = TrainingSettings(),
        classes: tuple[str, ...] | None = None,
        word_vectors: DataFrame | None = None,
    ) -> "NeuralClassifier":
        """Fit the vocabulary, classes and network on the training set.

        ``word_vectors`` (``word, vector``) initializes the embeddings of the words it contains.
        """
        word_index, classes = run_concurrently(
            data.train.sparkSession,
            lambda: WordIndex.fit(data.train, data.text_col, settings.max_words),
            lambda: classes or data.classes,
        )
        vocab_size = word_index.words.count() + 1
        embedding_size = settings.embedding_size
        weights = initialize_weights(
            vocab_size, len(classes), embedding_size, settings.seed
        )
        if word_vectors is not None:
            vectors = (
                word_vectors.groupBy("word")
                .agg(F.min("vector").alias("vector"))
                .dropna()
            )
            pretrained = word_index.words.join(vectors, "word").toArrow()
            weights["embedding"][pretrained["word_id"]] = lists_to_matrix(
                pretrained["vector"], embedding_size
            )
        return cls(word_index, classes, weights).train_further(data, settings)

    def train_further(
        self, data: TrainingData, settings: TrainingSettings = TrainingSettings()
    ) -> "NeuralClassifier":
        """Return a copy fine-tuned from the current weights, skipping rows with unknown classes."""
        df = data.train.withColumn("is_train", F.lit(True))
        if data.val is not None:
            df = df.unionByName(data.val.withColumn("is_train", F.lit(False)))
        examples = self.word_index.encode(
            df, data.id_col, data.text_col, in_arrow=True
        ).select(
            _pad_if_empty(F.col("word_ids")).alias("word_ids"),
            data.label_id(self.classes).alias("label_id"),
            deterministic_random(data.id_col, settings.seed, "training").alias("draw"),
            "is_train",
        )
        train_rows = sum(data.class_sizes.get(label, 0) for label in self.classes)
        weights, history = training.train(
            self.weights,
            len(self.classes),
            examples.filter("label_id >= 0"),
            train_rows,
            settings,
        )
        return replace(self, weights=weights, history=history)

    def score(
        self, df: DataFrame, id_col: str, text_col: str = "processed_text"
    ) -> DataFrame:
        weights = ScopedBroadcast(df.sparkSession, self.weights)
        word_ids = _pad_if_empty(F.col("word_ids"))
        scores = training.class_probabilities(weights, len(self.classes), word_ids)
        encoded = self.word_index.encode(df, id_col, text_col, in_arrow=True)
        return encoded.withColumn("scores", scores).drop(
            "word_ids", "known_words", "unknown_words"
        )

    def history_table(self) -> DataFrame:
        """Return the last run's epoch metrics. ``is_best`` marks the epoch whose weights are used."""
        spark = self.word_index.words.sparkSession
        rows = [
            (*epoch, epoch == training.best_epoch(self.history))
            for epoch in self.history
        ]
        return create_small_df(spark, rows, f"{EPOCH_SCHEMA}, is_best boolean")

    def write_to(self, folder: str) -> None:
        spark = self.word_index.words.sparkSession
        weights = [
            (name, values.shape, values.tobytes())
            for name, values in self.weights.items()
        ]
        row = (self.classes, weights, self.history)
        run_concurrently(
            spark,
            lambda: self.word_index.write_to(folder),
            lambda: create_small_df(spark, [row], _SAVED_SCHEMA).write.parquet(
                f"{folder}/network"
            ),
        )

    @classmethod
    def read_from(cls, spark: SparkSession, folder: str) -> "NeuralClassifier":
        saved = spark.read.schema(_SAVED_SCHEMA).parquet(f"{folder}/network").first()
        weights = {
            name: np.frombuffer(values, np.float32).reshape(shape)
            for name, shape, values in saved.weights
        }
        classes = tuple(saved.classes)
        history = [EpochMetrics(*epoch) for epoch in saved.history]
        return cls(WordIndex.read_from(spark, folder), classes, weights, history)


def _pad_if_empty(word_ids: Column) -> Column:
    """Replace an empty sequence (no known words) with the padding id, which has its own embedding."""
    return F.when(F.size(word_ids) > 0, word_ids).otherwise(F.array(F.lit(PADDING_ID)))
