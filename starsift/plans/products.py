"""Jobs that aggregate review sentiment by product and category."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import products
from starsift.operators.preparation import label_reviews
from starsift.operators.scoring import hybrid_reviews
from starsift.plans.inputs import load_labelled_texts, load_preprocessor, load_scorer
from starsift.sources.tables import read_table


def product_sentiment_summary(
    spark: SparkSession, data_dir: str, model: object = None
) -> DataFrame:
    """Summarise each product's rating-based and text-based sentiment, and count conflicts.

    Identifies products whose ratings are more positive than their review text. Returns one row per
    product, with review counts by rating label and by hybrid label. ``conflicts`` counts reviews
    where one label is positive and the other is negative.
    """
    reviews = hybrid_reviews(
        load_labelled_texts(spark, data_dir), *load_scorer(spark, data_dir, model)
    )
    return products.product_summary(reviews)


def product_complaint_terms(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top words in each product's negative reviews, by document frequency.

    Helps prioritise product fixes. Each lemmatised word counts once per review, and ``share`` is
    the fraction of the product's negative reviews that contain it.
    """
    reviews = load_labelled_texts(spark, data_dir)
    processed = load_preprocessor(spark, data_dir).process(reviews, "review_id")
    return products.complaint_terms(processed, count)


def category_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sentiment distribution of each product category, to track trends.

    Returns one row per category and UTC month. A review counts once in each of its categories, and
    reviews without a date are excluded.
    """
    labelled = label_reviews(read_table(spark, data_dir, "product_reviews"))
    return products.monthly_category_sentiment(labelled)
