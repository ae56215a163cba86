"""Adapters for scoring with externally trained models."""

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.expressions import let, safe_divide
from starsift.functions.scores import softmax
from starsift.functions.text import null_to_empty, split_on_spaces
from starsift.labels import SENTIMENTS
from starsift.models.arrays import matrix_to_lists
from starsift.operators.lookup import LookupTable
from starsift.operators.scoring import Model

# Token weights are stored as fixed-point integers, in thousandths.
WEIGHT_SCALE = 1000.0


class TokenWeightModel(Model):
    """A linear model defined by a table of ``token`` and one ``<class>_weight`` column per class.

    Each logit is the mean weight of the text's tokens found in the table. Scoring stays in the JVM.
    """

    def __init__(self, table: DataFrame):
        weight_cols = [name for name in table.columns if name.endswith("_weight")]
        self.classes = tuple(name.removesuffix("_weight") for name in weight_cols)
        self._weights = LookupTable(table, "token", F.array(*weight_cols))

    def score(
        self, df: DataFrame, id_col: str, text_col: str = "processed_text"
    ) -> DataFrame:
        def compute_logits(weights: Column) -> Column:
            def sum_weights(i: int) -> Column:
                return F.aggregate(
                    weights, F.lit(0).cast("bigint"), lambda acc, w: acc + w[i]
                )

            scale = WEIGHT_SCALE * F.size(weights)
            return F.array(
                *[safe_divide(sum_weights(i), scale) for i in range(len(self.classes))]
            )

        tokens = split_on_spaces(F.col(text_col))
        weighted = self._weights.translate(df, id_col, tokens, "scores")
        return weighted.withColumn(
            "scores", softmax(let(F.array_compact("scores"), compute_logits))
        )


class BatchModel(Model):
    """Run batch inference on the executors with any Python object that maps texts to class scores.

    The object must be callable or have a ``predict_proba`` or ``predict`` method. It takes a list
    of texts and returns one row of scores per text, either directly or as ``(labels, scores)``. A
    single score is treated as the probability of the last class. Class names come from the
    ``classes`` argument, then the object's ``classes`` or ``classes_`` attribute, and default to
    negative, neutral and positive.
    """

    def __init__(
        self, model: Any, classes: Sequence[str] | None = None, batch_size: int = 1024
    ):
        candidates = (
            classes,
            getattr(model, "classes", None),
            getattr(model, "classes_", None),
        )
        self.classes = tuple(
            map(str, next((c for c in candidates if c is not None), SENTIMENTS))
        )
        self._predict = getattr(model, "predict_proba", None) or getattr(
            model, "predict", model
        )
        self._batch_size = batch_size

    def score(
        self, df: DataFrame, id_col: str, text_col: str = "processed_text"
    ) -> DataFrame:
        predict = self._predict
        classes = self.classes
        batch_size = self._batch_size

        @F.arrow_udf("array<double>")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                chunks = [
                    batch[i : i + batch_size].to_pylist()
                    for i in range(0, len(batch), batch_size)
                ]
                yield matrix_to_lists(
                    np.vstack(
                        [_to_score_matrix(predict(c), len(c), classes) for c in chunks]
                    )
                )

        return df.withColumn("scores", score_batches(null_to_empty(F.col(text_col))))


class SparkMLModel(Model):
    """Wrap a fitted Spark ML pipeline that maps ``input_col`` text to a ``probability`` vector."""

    def __init__(
        self,
        pipeline_model: Transformer,
        classes: Sequence[str] = SENTIMENTS,
        input_col: str = "processed_text",
    ):
        self._fitted = pipeline_model
        self.classes = tuple(classes)
        self._input_col = input_col

    def score(
        self, df: DataFrame, id_col: str, text_col: str = "processed_text"
    ) -> DataFrame:
        # Pack the input columns into a struct to avoid name collisions with pipeline stage outputs.
        text = null_to_empty(F.col(text_col)).alias(self._input_col)
        scored = self._fitted.transform(df.select(F.struct("*").alias("_review"), text))
        return scored.select(
            "_review.*", vector_to_array("probability").alias("scores")
        )


def as_model(model: Any) -> Model:
    """Wrap a weight table, Spark ML pipeline or batch function. Return a ``Model`` unchanged."""
    if isinstance(model, Transformer):
        return SparkMLModel(model)
    if isinstance(model, DataFrame):
        return TokenWeightModel(model)
    return model if isinstance(model, Model) else BatchModel(model)


def _to_score_matrix(
    output: Any, num_texts: int, classes: tuple[str, ...]
) -> np.ndarray:
    """Convert model output to a matrix with one row per text and one column per class."""
    raw_scores = output[1] if isinstance(output, tuple) else output
    scores = np.asarray(raw_scores, float).reshape(num_texts, -1)
    if scores.shape[1] == 1:
        scores = np.hstack([1 - scores, scores])
    if scores.shape[1] == 2 and classes == SENTIMENTS:
        scores = np.insert(scores, 1, 0.0, axis=1)
    if scores.shape[1] != len(classes):
        raise ValueError(
            f"the model gave {scores.shape[1]} scores for the classes {classes}"
        )
    return scores
