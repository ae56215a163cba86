"""Jobs that extract lexicon, syntactic and TF-IDF features for classical models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import clean_text
from starsift.operators import features, tfidf
from starsift.operators.features import LEXICON_FEATURES, SYNTACTIC_FEATURES
from starsift.operators.phrases import with_listed_lexicon_features
from starsift.operators.preparation import prepare
from starsift.operators.tfidf import MAX_FEATURES, TfidfVocabulary
from starsift.plans.inputs import (
    load_labelled_texts,
    load_preprocessor,
    prepared_reviews,
)
from starsift.sources.store import Store
from starsift.sources.tables import read_table, read_texts


def extract_all_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lexicon, length, punctuation and title features of the prepared reviews.

    Returns one row per prepared review, for analysis and for models that need numeric input. Word
    and length features use the processed text; punctuation counts use the raw text.
    """
    store = Store.open(spark, output_dir, "extract_all_features")
    columns = ("review_id", "sentiment", *LEXICON_FEATURES, *SYNTACTIC_FEATURES)
    review_features = features.with_all_features(
        prepared_reviews(spark, data_dir)
    ).select(*columns)
    return store.write("features", review_features)


def lexicon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the built-in positive and negative words in each review and compute their ratio.

    A cheap sentiment signal. Only whole words in the cleaned text match, and each counts once per
    review. A ratio above 1 suggests positive sentiment.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    cleaned = reviews.withColumn("cleaned_text", clean_text(F.col("review_text")))
    return features.with_lexicon_features(cleaned).select(
        "review_id", *LEXICON_FEATURES
    )


def large_lexicon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexicon features from the ``opinion_terms`` table instead of the built-in words.

    Intended for curated lexicons with thousands of words and phrases. Terms are cleaned like the
    review text and matched as sequences of whole words. Each counts once per review.
    """
    reviews = read_texts(spark, data_dir, "product_reviews").select(
        "review_id", "review_text"
    )
    terms = read_table(spark, data_dir, "opinion_terms")
    return with_listed_lexicon_features(reviews, terms, "review_id").drop("review_text")


def syntactic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text length, word length, punctuation and title features for each raw review.

    These capture writing style rather than content. Returns one row per review, with zeros where
    the text or title is null.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    review_features = features.with_syntactic_features(reviews, "review_text")
    return review_features.select("review_id", *SYNTACTIC_FEATURES)


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and document frequency of every unigram and bigram.

    Returns all vocabulary candidates, one row per term, with no frequency cutoff. A token is a
    lowercased sequence of two or more letters, digits or underscores.
    """
    return tfidf.count_terms(read_texts(spark, data_dir, "product_reviews"))


def tfidf_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_features: int = MAX_FEATURES,
    min_reviews: int = 1,
    max_review_share: float = 1.0,
) -> DataFrame:
    """Fit a TF-IDF vocabulary with term indices and IDF, and write the first 20 feature names.

    Returns one row for each of the ``max_features`` most frequent terms among those that occur in
    at least ``min_reviews`` and at most ``max_review_share`` of the reviews.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    limits = (max_features, min_reviews, max_review_share)
    vocabulary = TfidfVocabulary.fit(reviews, "review_text", *limits)
    Store.open(spark, output_dir, "tfidf_vocabulary").write(
        "feature_names", vocabulary.feature_names()
    )
    return vocabulary.terms


def tfidf_feature_names(
    spark: SparkSession, data_dir: str, count: int = 20, by: str = "term_index"
) -> DataFrame:
    """List the first TF-IDF features by index, or the top ones by occurrences, reviews or IDF."""
    reviews = read_texts(spark, data_dir, "product_reviews")
    return TfidfVocabulary.fit(reviews).feature_names(count, by)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF vectors using a vocabulary fitted on the same reviews.

    Returns a sparse matrix in long format for joins or model input, with one row per review and
    in-vocabulary term. Reviews with no in-vocabulary terms produce no rows.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    return TfidfVocabulary.fit(reviews).weights(reviews, "review_id")


def label_top_tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive terms for each sentiment, by mean TF-IDF weight.

    Terms are ranked by their mean weight within a sentiment minus their mean weight in all other
    reviews. Unlike raw counts, this discounts words that are common to all reviews.
    """
    reviews = load_labelled_texts(spark, data_dir)
    return tfidf.distinctive_terms(
        reviews, TfidfVocabulary.fit(reviews), "sentiment", "review_id"
    )


def build_tfidf_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on the prepared reviews, then write the audited reviews' vectors.

    Held-out reviews are vectorised with the saved vocabulary to prevent data leakage. Returns one
    row per audited review and in-vocabulary term.
    """
    store = Store.open(spark, output_dir, "build_tfidf_features")
    preprocessor = load_preprocessor(spark, data_dir)
    prepared = prepare(read_texts(spark, data_dir, "product_reviews"), preprocessor)
    TfidfVocabulary.fit(prepared, "processed_text").save(store, "vocabulary")

    vocabulary = TfidfVocabulary.load(store, "vocabulary")
    held_out = preprocessor.process(
        read_texts(spark, data_dir, "audited_reviews"), "audit_id"
    )
    weights = vocabulary.weights(held_out, "audit_id", "processed_text")
    return store.write("held_out_features", weights.drop("occurrences"))
