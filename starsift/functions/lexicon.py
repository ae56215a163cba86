"""Built-in sentiment lexicons and lexicon-based features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that express positive sentiment.
POSITIVE_WORDS = (
    "great",
    "good",
    "excellent",
    "amazing",
    "love",
    "best",
    "perfect",
    "awesome",
    "fantastic",
    "wonderful",
    "happy",
    "pleased",
    "delighted",
    "outstanding",
    "superior",
    "terrific",
    "super",
    "impressive",
    "exceptional",
)

# Words that express negative sentiment.
NEGATIVE_WORDS = (
    "bad",
    "terrible",
    "poor",
    "worst",
    "hate",
    "awful",
    "horrible",
    "disappointing",
    "useless",
    "waste",
    "broken",
    "defective",
    "faulty",
    "pathetic",
    "mediocre",
    "inferior",
    "sucks",
    "lousy",
    "subpar",
)


def count_lexicon_matches(words: Column, lexicon: Sequence[str]) -> Column:
    """Count the distinct lexicon words that occur in the ``words`` array."""
    return F.size(F.array_intersect(words, F.lit(list(lexicon)).cast("array<string>")))


def sentiment_ratio(positive_count: Column, negative_count: Column) -> Column:
    """Return the positive-to-negative ratio with add-one smoothing (1 if both counts are 0)."""
    return (positive_count + 1) / (negative_count + 1)
