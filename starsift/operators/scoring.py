"""Score reviews with any model and convert class scores to predictions."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.scores import argmax_class, score_columns
from starsift.labels import SENTIMENTS
from starsift.operators.preprocessing import Preprocessor
from starsift.operators.rules import with_hybrid_labels, with_rule_labels
from starsift.sources.small_tables import create_small_df

SCORE_COLUMNS = tuple(f"{sentiment}_score" for sentiment in SENTIMENTS)


class Model(ABC):
    """Scoring interface implemented by every model in :mod:`starsift.models`."""

    classes: Sequence[str]

    # Scores that differ by no more than this are a tie.
    tie_tolerance: float = 0.0

    @abstractmethod
    def score(
        self, df: DataFrame, id_col: str, text_col: str = "processed_text"
    ) -> DataFrame:
        """Add ``scores``: an array with the probability of each of ``classes``."""


def with_prediction(
    scored_df: DataFrame,
    output: str = "predicted_sentiment",
    classes: Sequence[str] = SENTIMENTS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add the predicted class, its ``confidence`` and ``<class>_score`` columns from ``scores``.

    All three sentiment score columns are added even if the model predicts only a subset of them.
    """
    scores = F.col("scores")
    output_classes = SENTIMENTS if set(classes) <= set(SENTIMENTS) else classes
    return scored_df.select(
        "*",
        argmax_class(scores, classes, tolerance).alias(output),
        F.array_max(scores).alias("confidence"),
        *score_columns(scores, classes, output_classes),
    )


def predict(
    df: DataFrame,
    model: Model,
    id_col: str = "review_id",
    text_col: str = "processed_text",
    output: str = "predicted_sentiment",
) -> DataFrame:
    """Score text that is already in the model's input format and add the predicted class."""
    scored_df = model.score(df, id_col, text_col)
    return with_prediction(scored_df, output, model.classes, model.tie_tolerance)


def score_reviews(
    reviews_df: DataFrame,
    model: Model,
    preprocessor: Preprocessor | None,
    id_col: str = "review_id",
    text_col: str = "review_text",
    output: str = "predicted_sentiment",
) -> DataFrame:
    """Preprocess raw reviews, unless ``preprocessor`` is None, and :func:`predict` their class."""
    if preprocessor is None:
        return predict(reviews_df, model, id_col, text_col, output)
    return predict(
        preprocessor.process(reviews_df, id_col, text_col), model, id_col, output=output
    )


def hybrid_reviews(
    reviews_df: DataFrame,
    model: Model,
    preprocessor: Preprocessor | None,
    id_col: str = "review_id",
    text_col: str = "review_text",
) -> DataFrame:
    """Add ``model_label``, ``rule_label`` and the ``hybrid_label`` that combines the two."""
    scored_df = score_reviews(
        reviews_df, model, preprocessor, id_col, text_col, output="model_label"
    )
    return with_hybrid_labels(with_rule_labels(scored_df, text_col))


def analyze_texts(
    spark: SparkSession,
    texts: Sequence[str],
    model: Model,
    preprocessor: Preprocessor | None,
) -> DataFrame:
    """Return scores and the model, rule and hybrid labels for a few texts, in input order."""
    reviews_df = create_small_df(spark, enumerate(texts), "position int, review string")
    labelled_df = hybrid_reviews(reviews_df, model, preprocessor, "position", "review")
    score_cols = [name for name in labelled_df.columns if name.endswith("_score")]
    return labelled_df.orderBy("position").select(
        "review", "model_label", "confidence", *score_cols, "rule_label", "hybrid_label"
    )
