"""Transform raw reviews into the labelled, cleaned table used by all downstream steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.errors import require_columns
from starsift.functions import fields, text
from starsift.operators.preprocessing import Preprocessor
from starsift.operators.sampling import DEFAULT_SEED, sample_exact

RAW_COLUMNS = ("review_title", "review_text", "review_rating")

_AUDIT_CATEGORIES = ("nulls", "markers", "blanks", "unusable", "usable")


def label_reviews(
    reviews: DataFrame,
    positive_from: float = fields.POSITIVE_MIN_RATING,
    negative_up_to: float = fields.NEGATIVE_MAX_RATING,
) -> DataFrame:
    """Add the parsed ``rating`` and its ``sentiment``.

    A missing rating defaults to 0 (negative); a malformed one becomes null (neutral).
    """
    rated = reviews.withColumn("rating", fields.parse_rating(F.col("review_rating")))
    sentiment = fields.rating_to_sentiment(
        F.col("rating"), positive_from, negative_up_to
    )
    return rated.withColumn("sentiment", sentiment)


def prepare(
    reviews: DataFrame,
    preprocessor: Preprocessor,
    id_col: str = "review_id",
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
    clean_title: bool = False,
    drop_unrated: bool = False,
) -> DataFrame:
    """Label, clean and lemmatize reviews, dropping those whose processed text is empty.

    Adds ``rating``, ``sentiment``, ``has_title``, ``cleaned_text``, ``processed_text``,
    ``text_length`` and ``word_count``; a missing title or text becomes the empty string. The title
    is prepended verbatim to the cleaned text, or cleaned first if ``clean_title`` is set. With
    ``drop_unrated``, reviews without a rating are dropped instead of being labelled negative.
    """
    require_columns(reviews, (id_col, *RAW_COLUMNS), "the review table")
    if sample_size is not None:
        reviews = sample_exact(reviews, sample_size, id_col, seed)
    if drop_unrated:
        reviews = reviews.filter(
            ~fields.is_missing(F.col("review_rating").cast("string"))
        )

    text_cols = ("review_title", "review_text")
    filled = label_reviews(reviews).withColumns(
        {
            name: text.null_to_empty(fields.null_if_missing(F.col(name)))
            for name in text_cols
        }
    )
    title, body = map(F.col, text_cols)
    title_sentence = F.concat(
        text.clean_text(title) if clean_title else title, F.lit(". ")
    )
    cleaned = filled.withColumns(
        {
            "has_title": title != "",
            "_lead": F.when(title != "", title_sentence).otherwise(""),
            "_rest": text.clean_text(body),
        }
    )

    # Only the title can contain arbitrary characters, so the body uses cheaper splitting and counting.
    title_prefix = F.col("_lead")
    cleaned_body = F.col("_rest")
    processed = preprocessor.normalize_cleaned(
        cleaned, id_col, cleaned_body, text.tokenize(title_prefix)
    )
    with_lengths = _drop_empty_text(processed, "processed_text").withColumns(
        {
            "cleaned_text": F.concat(title_prefix, cleaned_body),
            "text_length": F.length(title_prefix) + F.length(cleaned_body),
            "word_count": text.word_count(title_prefix)
            + text.cleaned_word_count(cleaned_body),
        }
    )
    return with_lengths.drop("_lead", "_rest", "token_count")


def _drop_empty_text(df: DataFrame, column: str) -> DataFrame:
    """Drop the rows where an expensive text column is empty.

    Avoids a filter because predicate pushdown would evaluate the column a second time.
    """
    return df.withColumn(column, F.explode(F.array_remove(F.array(column), "")))


def audit_fields(reviews: DataFrame) -> DataFrame:
    """Count the null, missing-marker, blank, unusable and usable values in each raw field.

    This surfaces values that :func:`prepare` would silently fill in or mislabel.
    """
    unusable_checks = {
        "review_title": F.lit(False),
        "review_text": text.clean_text(F.col("review_text")) == "",
        "review_rating": fields.parse_number(F.col("review_rating")).isNull(),
        "categories": F.lit(False),
    }

    def classify_field(field: str) -> Column:
        value = F.col(field)
        return (
            F.when(value.isNull(), "nulls")
            .when(fields.is_missing(value), "markers")
            .when(~text.has_content(value), "blanks")
            .when(unusable_checks[field], "unusable")
            .otherwise("usable")
        )

    def summarize_field(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            *[
                F.count_if(F.col(f"{field}_verdict") == name).alias(name)
                for name in _AUDIT_CATEGORIES
            ],
            F.coalesce(F.max(F.length(field)), F.lit(0)).alias("max_length"),
        )

    classified = reviews.withColumns(
        {f"{field}_verdict": classify_field(field) for field in unusable_checks}
    )
    return classified.agg(
        F.array(*map(summarize_field, unusable_checks)).alias("rows")
    ).select(F.inline("rows"))
