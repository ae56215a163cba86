"""Rule-based phrase classifier and the hybrid logic for overriding model predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.labels import NEGATIVE, NEUTRAL, POSITIVE

STRONG_NEGATIVE = "strong_negative"
MODERATE_NEGATIVE = "moderate_negative"

# Built-in phrases by polarity, matched as substrings of the lowercased text.
RULE_PHRASES = {
    STRONG_NEGATIVE: (
        "not worth",
        "waste of money",
        "terrible",
        "horrible",
        "do not buy",
        "worst",
        "useless",
        "junk",
        "broke",
    ),
    MODERATE_NEGATIVE: (
        "disappointing",
        "poor",
        "bad",
        "doesn't work",
        "wouldn't recommend",
        "overpriced",
    ),
    POSITIVE: (
        "great",
        "excellent",
        "love",
        "perfect",
        "recommend",
        "amazing",
        "awesome",
        "best",
        "good",
    ),
}

# Name of the hit count column for each polarity.
HIT_COLUMNS = {
    STRONG_NEGATIVE: "strong_hits",
    MODERATE_NEGATIVE: "moderate_hits",
    POSITIVE: "positive_hits",
}

# Minimum confidence for accepting a model prediction, and the default when it has no score.
CONFIDENCE_THRESHOLD = 0.7
DEFAULT_CONFIDENCE = 0.5


def rule_label(
    strong_hits: Column, moderate_hits: Column, positive_hits: Column
) -> Column:
    """Derive a sentiment label from phrase hit counts.

    Any strong negative hit gives a negative label. Otherwise, the label is neutral unless only
    positive or only moderate negative phrases match.
    """
    polarity = F.signum(positive_hits) - F.signum(moderate_hits)
    return (
        F.when((strong_hits > 0) | (polarity < 0), NEGATIVE)
        .when(polarity > 0, POSITIVE)
        .otherwise(NEUTRAL)
    )


def rule_overrides_model(
    rule_pred: Column,
    model_pred: Column,
    confidence: Column,
    threshold: Column | float = CONFIDENCE_THRESHOLD,
) -> Column:
    """Return true if model confidence is below ``threshold`` or only the rules predict negative."""
    return (confidence < threshold) | (
        (rule_pred == NEGATIVE) & ~model_pred.eqNullSafe(NEGATIVE)
    )
