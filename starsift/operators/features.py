"""Feature engineering for reviews: sentiment lexicon counts, lengths, punctuation and title."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions import lexicon, text
from starsift.functions.expressions import safe_divide

LEXICON_FEATURES = ("positive_word_count", "negative_word_count", "sentiment_ratio")
SYNTACTIC_FEATURES = (
    "text_length",
    "word_count",
    "avg_word_length",
    "exclamation_count",
    "question_count",
    "has_title",
    "title_length",
)


def with_lexicon_features(
    df: DataFrame,
    text_col: str = "cleaned_text",
    positive_words: Sequence[str] = lexicon.POSITIVE_WORDS,
    negative_words: Sequence[str] = lexicon.NEGATIVE_WORDS,
) -> DataFrame:
    """Add positive and negative word counts and the sentiment ratio for space-separated text."""
    words = F.col("_words")
    counts = {
        "positive_word_count": lexicon.count_lexicon_matches(words, positive_words),
        "negative_word_count": lexicon.count_lexicon_matches(words, negative_words),
    }
    return (
        df.withColumn("_words", text.split_on_spaces(F.lower(text_col)))
        .withColumns(counts)
        .withColumn("sentiment_ratio", lexicon.sentiment_ratio(*map(F.col, counts)))
        .drop("_words")
    )


def with_syntactic_features(df: DataFrame, text_col: str = "cleaned_text") -> DataFrame:
    """Add length and punctuation features, plus title features if ``review_title`` exists.

    Cleaning removes punctuation, so it is counted in ``review_text`` when that column exists.
    """
    words = F.col("_words")
    raw_text = F.col("review_text" if "review_text" in df.columns else text_col)
    features = {
        "text_length": text.text_length(F.col(text_col)),
        "word_count": F.size(words),
        "avg_word_length": safe_divide(
            F.length(F.array_join(words, "")), F.size(words)
        ),
        "exclamation_count": text.count_char(raw_text, "!"),
        "question_count": text.count_char(raw_text, "?"),
    }
    if "review_title" in df.columns:
        title = text.null_to_empty(F.col("review_title"))
        features |= {"has_title": title != "", "title_length": F.length(title)}
    tokenized = df.withColumn("_words", text.split_on_whitespace(F.col(text_col)))
    return tokenized.withColumns(features).drop("_words")


def with_all_features(df: DataFrame, text_col: str = "processed_text") -> DataFrame:
    """Add the lexicon and syntactic features, replacing any columns with the same names."""
    return with_syntactic_features(with_lexicon_features(df, text_col), text_col)
