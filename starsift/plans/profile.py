"""Data profiling jobs: class balance, ratings, review lengths, categories and term frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.fields import parse_rating
from starsift.functions.terms import restore_negative_contractions
from starsift.functions.text import word_count
from starsift.operators import profiling, sketches, word_clouds
from starsift.operators.preparation import label_reviews
from starsift.operators.quantiles import box_stats, describe
from starsift.plans.inputs import load_labelled_texts, prepared_reviews, word_lists
from starsift.plans.outputs import store_profile
from starsift.sources.scratch import materialize
from starsift.sources.store import Store
from starsift.sources.tables import read_table


def profile_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profile of the prepared reviews: size, class balance, lengths, ratings and top items.

    Use it to explore a dataset before training. Returns one row per section, item and metric. A
    second table lists the sentiments that have no reviews or no words.
    """
    store = Store.open(spark, output_dir, "profile_dataset")
    prepared = materialize(
        prepared_reviews(spark, data_dir).select(*profiling.PROFILED_COLUMNS)
    )
    return store_profile(store, prepared, read_table(spark, data_dir, "stop_words"))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, percentage and text coverage per sentiment, including empty classes.

    Shows the class imbalance, and therefore the baseline accuracy. Always returns three rows;
    ``is_smallest`` flags the smallest non-empty class.
    """
    labelled = label_reviews(read_table(spark, data_dir, "product_reviews"))
    return profiling.sentiment_distribution(labelled)


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review and class counts and the smallest class size, to check if stratifying works."""
    return profiling.class_profile(
        label_reviews(read_table(spark, data_dir, "product_reviews"))
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the ratings.

    Returns one row. Missing ratings are treated as 0 and malformed ones are excluded, so a minimum
    or maximum outside the rating scale indicates a data quality problem.
    """
    reviews = read_table(spark, data_dir, "product_reviews")
    return describe(reviews, parse_rating(F.col("review_rating")), count_as="ratings")


def top_categories(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequent product categories in the reviews.

    The comma-separated values are not normalised, so variants that differ in case or whitespace
    are counted as separate categories.
    """
    return profiling.top_categories(
        read_table(spark, data_dir, "product_reviews"), count
    )


def word_count_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of review word counts per sentiment.

    Shows whether negative reviews are longer than positive ones. Returns one row per sentiment with
    its quartiles, whiskers at 1.5 times the interquartile range and outlier count.
    """
    return box_stats(
        load_labelled_texts(spark, data_dir),
        "sentiment",
        word_count(F.col("review_text")),
    )


def label_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per sentiment, with their word cloud weights.

    Words are extracted from the lowercased raw text, excluding stop words and numbers. Weights are
    normalised so that each sentiment's most frequent word has weight 1.
    """
    reviews = load_labelled_texts(spark, data_dir)
    stop_words = read_table(spark, data_dir, "stop_words")
    return word_clouds.term_frequencies(reviews, "sentiment", "review_text", stop_words)


def label_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statistically significant bigram collocations per sentiment.

    Captures phrases that unigram counts miss. Returns one row per sentiment and positively
    associated bigram with a log-likelihood ratio above 30.
    """
    reviews = load_labelled_texts(spark, data_dir)
    stop_words = read_table(spark, data_dir, "stop_words")
    return word_clouds.collocations(reviews, "sentiment", "review_text", stop_words)


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights per sentiment, merging plurals, spellings and collocations.

    Returns the top 100 terms of each sentiment's prepared reviews, each in its most common spelling
    and weighted relative to the top term. A collocation's occurrences are subtracted from the
    counts of its individual words. Contractions are not split.
    """
    prepared = prepared_reviews(spark, data_dir)
    reviews = prepared.withColumn(
        "text", restore_negative_contractions(F.col("cleaned_text"))
    )
    return word_clouds.word_cloud(
        reviews, "sentiment", "text", *word_lists(spark, data_dir)
    )


def approx_word_count_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of review length for each sentiment.

    Runs in a single pass with a fixed-size sketch. Each estimate is an observed review length, with
    a rank error well below one percentage point.
    """
    reviews = load_labelled_texts(spark, data_dir)
    word_counts = word_count(F.col("review_text"))
    percentiles = (25, 50, 75, 95)
    return sketches.approximate_percentiles(
        reviews, "sentiment", word_counts, "word_count", percentiles
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams, per sentiment and overall.

    Helps to choose vocabulary limits without shuffling any terms. Occurrence counts are exact; the
    distinct counts have a standard error below 1%.
    """
    return sketches.approximate_vocabulary_size(
        load_labelled_texts(spark, data_dir), "sentiment"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent unigrams and bigrams per sentiment, without counting rare terms.

    Includes every term with a frequency of at least 0.1% within its sentiment, and none below
    0.05%. Only sketches are shuffled.
    """
    return sketches.approximate_frequent_terms(
        load_labelled_texts(spark, data_dir), "sentiment"
    )
