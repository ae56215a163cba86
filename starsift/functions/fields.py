"""Parsers for raw review export fields: missing values, ratings and categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.labels import NEGATIVE, NEUTRAL, POSITIVE

# Null markers written by spreadsheets and databases, matched against the entire field.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Inclusive star rating thresholds for positive and negative reviews.
POSITIVE_MIN_RATING = 4.0
NEGATIVE_MAX_RATING = 2.0

# Stricter than Spark's cast, which also accepts "5d", "0x5p0" and "Infinity".
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_missing(value: Column) -> Column:
    """Return true if the value is null or a missing-value marker."""
    return value.isNull() | value.isin(*MISSING_MARKERS)


def null_if_missing(value: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~is_missing(value), value)


def parse_number(raw: Column) -> Column:
    """Parse a finite decimal number as a double, returning null for any other text."""
    number = raw.try_cast("double")
    return F.when(raw.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_rating(raw: Column) -> Column:
    """Parse a star rating, returning 0 if it is missing and null if it is malformed."""
    text = raw.cast("string")
    return F.when(is_missing(text), 0.0).otherwise(parse_number(text))


def rating_to_sentiment(
    rating: Column,
    positive_min: float = POSITIVE_MIN_RATING,
    negative_max: float = NEGATIVE_MAX_RATING,
) -> Column:
    """Map a parsed rating to a sentiment label. Null ratings map to neutral."""
    return (
        F.when(rating >= positive_min, POSITIVE)
        .when(rating <= negative_max, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def split_categories(categories: Column) -> Column:
    """Split a comma-separated list without trimming, returning null if the list is missing."""
    return F.split(null_if_missing(categories), ",")
