"""Sentiment by product and by category.

All counts use map-side aggregation, so heavily skewed products or categories are not a bottleneck.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.expressions import count_by_label, utc_date
from starsift.functions.fields import split_categories
from starsift.functions.text import split_on_spaces
from starsift.labels import NEGATIVE, NEUTRAL
from starsift.operators.ranking import most_frequent


def product_summary(reviews: DataFrame) -> DataFrame:
    """Count each product's reviews by ``sentiment`` and ``hybrid_label``, plus label conflicts."""
    rating_label = F.col("sentiment")
    text_label = F.col("hybrid_label")
    is_conflict = (
        (rating_label != text_label)
        & (rating_label != NEUTRAL)
        & (text_label != NEUTRAL)
    )
    return (
        reviews.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("reviews"),
            *count_by_label("sentiment", "rated_"),
            *count_by_label("hybrid_label", "text_"),
            F.count_if(is_conflict).alias("conflicts"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )


def complaint_terms(reviews: DataFrame, count: int = 5) -> DataFrame:
    """Return each product's top ``processed_text`` words by document frequency in negative reviews."""
    negative = reviews.filter(
        F.col("product_id").isNotNull() & (F.col("sentiment") == NEGATIVE)
    )
    # Add an empty-string sentinel to every review. It ranks first and its count is the product's
    # negative review total, which avoids a second scan and a join.
    words = F.array_prepend(
        F.array_distinct(split_on_spaces(F.col("processed_text"))), ""
    )
    word_counts = (
        negative.select("product_id", F.explode(words).alias("word"))
        .filter(F.col("word").rlike(r"\A[a-z]*\z"))
        .groupBy("product_id", "word")
        .agg(F.count("*").alias("reviews"))
    )
    top = most_frequent(word_counts, count + 1, "word", "reviews", by=["product_id"])
    share = F.col("reviews") / F.max("reviews").over(Window.partitionBy("product_id"))
    rank = (F.col("rank") - 1).alias("rank")
    return top.select(
        "product_id", "word", rank, "reviews", share.alias("share")
    ).filter("rank > 0")


def monthly_category_sentiment(labelled: DataFrame) -> DataFrame:
    """Compute review counts by sentiment and the negative share per category and UTC month."""
    categories = F.array_distinct(split_categories(F.col("categories")))
    return (
        labelled.filter(F.col("posted_at").isNotNull())
        .withColumn("month_start", F.trunc(utc_date("posted_at"), "month"))
        .withColumn("category", F.explode(categories))
        .groupBy("category", "month_start")
        .agg(F.count("*").alias("reviews"), *count_by_label("sentiment"))
        .withColumn("negative_share", F.col(NEGATIVE) / F.col("reviews"))
    )
