"""Labelled text datasets used as input for model training."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.labels import SENTIMENTS, TRAIN, VAL
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import SizeLimit, collect_if_small

_CLASS_LIMIT = SizeLimit(rows=1000, bytes=1 << 20)


@dataclass
class TrainingData:
    """A training set, an optional validation set, and their ID, text and label column names."""

    train: DataFrame
    val: DataFrame | None = None
    id_col: str = "review_id"
    text_col: str = "processed_text"
    label_col: str = "sentiment"

    @classmethod
    def from_splits(cls, reviews: DataFrame) -> "TrainingData":
        """Select the training and validation splits of prepared reviews, excluding test rows."""
        return cls(
            reviews.filter(F.col("split") == TRAIN),
            reviews.filter(F.col("split") == VAL),
        )

    @cached_property
    def class_sizes(self) -> dict[str, int]:
        """The number of training rows per label."""
        counts = (
            self.train.dropna(subset=self.label_col).groupBy(self.label_col).count()
        )
        table = collect_if_small(materialize(counts), _CLASS_LIMIT)
        if table is None:
            raise ValueError(
                f"{self.label_col} has too many values to be a column of classes"
            )
        return dict(zip(*table.to_pydict().values()))

    @property
    def classes(self) -> tuple[str, ...]:
        """The sorted distinct training labels, or ``SENTIMENTS`` if there are none."""
        return tuple(sorted(self.class_sizes)) or SENTIMENTS

    def label_id(self, classes: tuple[str, ...]) -> Column:
        """Encode each label as its index in ``classes``. Any other label maps to -1 or null."""
        return (F.array_position(F.lit(list(classes)), F.col(self.label_col)) - 1).cast(
            "int"
        )
