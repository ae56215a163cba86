"""Column functions for arrays of class scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.expressions import let
from starsift.labels import SENTIMENTS

# Ensemble weights for the neural network and the random forest, respectively.
ENSEMBLE_WEIGHTS = (0.7, 0.3)

# Blended scores within this tolerance are tied, so rounding error cannot determine the class.
BLEND_TOLERANCE = 1e-9

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-7


def argmax_class(
    scores: Column, classes: Sequence[str] = SENTIMENTS, tolerance: float = 0.0
) -> Column:
    """Return the first class within ``tolerance`` of the highest score, or null for null scores."""
    threshold = F.array_max(scores) - tolerance
    return F.coalesce(
        *[F.when(scores[i] >= threshold, name) for i, name in enumerate(classes)]
    )


def get_class_score(
    scores: Column, label: Column, classes: Sequence[str] = SENTIMENTS
) -> Column:
    """Return the score for ``label``, or null if it is not in ``classes``."""
    return F.coalesce(
        *[F.when(label == name, scores[i]) for i, name in enumerate(classes)]
    )


def score_columns(
    scores: Column,
    classes: Sequence[str] = SENTIMENTS,
    output_classes: Sequence[str] = SENTIMENTS,
    name_template: str = "{}_score",
) -> list[Column]:
    """Return one score column per output class. Classes unknown to the model score 0."""
    class_scores = {label: scores[i] for i, label in enumerate(classes)}
    return [
        class_scores.get(label, F.lit(0.0)).alias(name_template.format(label))
        for label in output_classes
    ]


def normalize_weights(weights: Sequence[float]) -> list[float]:
    """Scale the weights so they sum to 1."""
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"weights must not be negative or all zero, got {tuple(weights)}"
        )
    return [weight / sum(weights) for weight in weights]


def blend(
    first: Column,
    second: Column,
    weights: Sequence[Column | float],
    num_classes: int = len(SENTIMENTS),
) -> Column:
    """Compute the element-wise weighted sum of two score arrays."""
    return F.array(
        *[first[i] * weights[0] + second[i] * weights[1] for i in range(num_classes)]
    )


def clip_probability(probability: Column) -> Column:
    """Clip a probability to [epsilon, 1 - epsilon] so that its logarithm is finite."""
    return F.least(
        F.greatest(probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )


def softmax(logits: Column) -> Column:
    """Compute a numerically stable softmax over an array of logits."""

    def shifted_exp(values: Column) -> Column:
        return F.transform(values, lambda value: F.exp(value - F.array_max(values)))

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return F.transform(values, lambda value: value / total)

    return let(let(logits, shifted_exp), normalize)
