"""Jobs that label reviews and normalise their text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.fields import NEGATIVE_MAX_RATING, POSITIVE_MIN_RATING
from starsift.functions.text import clean_text, tokenize
from starsift.operators import preprocessing
from starsift.operators.preparation import label_reviews, prepare
from starsift.operators.profiling import label_shares
from starsift.operators.sampling import DEFAULT_SEED
from starsift.plans.inputs import load_preprocessor
from starsift.sources.store import Store
from starsift.sources.tables import read_table, read_texts

_PREPARED_COLUMNS = (
    "review_id",
    "rating",
    "sentiment",
    "has_title",
    "cleaned_text",
    "processed_text",
    "text_length",
    "word_count",
)


def label_ratings(
    spark: SparkSession,
    data_dir: str,
    positive_from: float = POSITIVE_MIN_RATING,
    negative_up_to: float = NEGATIVE_MAX_RATING,
) -> DataFrame:
    """Parse each star rating and label the review negative, neutral or positive.

    These labels are the ground truth for training the classifiers. A missing rating is treated as 0
    and labelled negative; a malformed one is parsed as null and labelled neutral.
    """
    reviews = read_table(spark, data_dir, "product_reviews")
    labelled = label_reviews(reviews, positive_from, negative_up_to)
    return labelled.select("review_id", "rating", "sentiment")


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each text and remove HTML tags, URLs, digits, punctuation and extra whitespace.

    Returns one row per review. Only a-z, apostrophes and single spaces are kept, so that downstream
    steps treat variants of a word as the same token.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    return reviews.select(
        "review_id", clean_text(F.col("review_text")).alias("cleaned_text")
    )


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw text into word, contraction and punctuation tokens.

    Returns one row per review with the space-separated tokens and the token count. Case is
    preserved, and only whitespace is discarded.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    return reviews.withColumn("cut", tokenize(F.col("review_text"))).select(
        "review_id",
        F.array_join("cut", " ").alias("tokens"),
        F.size("cut").alias("token_count"),
    )


def preprocess_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, tokenise and lemmatise each text, and remove stop words.

    This is the model input format at inference time. Returns one row per review, even if the
    processed text is empty; the title is not used.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    processed = load_preprocessor(spark, data_dir).process(reviews, "review_id")
    return processed.select("review_id", "processed_text", "token_count")


def derive_plural_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a plural-to-singular dictionary from the review vocabulary.

    Covers product-specific terms missing from a supplied dictionary. Returns one row per word whose
    regular singular form also occurs in the reviews.
    """
    return preprocessing.derive_plural_lemmas(
        read_texts(spark, data_dir, "product_reviews")
    )


def prepare_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the labelled, cleaned and lemmatised reviews, and their counts per sentiment.

    This table is the input to profiling, feature extraction and training. The title is prepended to
    the text, and reviews with no remaining tokens are dropped. ``sample_size`` is applied first.
    """
    store = Store.open(spark, output_dir, "prepare_reviews")
    reviews = read_texts(spark, data_dir, "product_reviews")
    preprocessor = load_preprocessor(spark, data_dir)
    prepared = prepare(reviews, preprocessor, sample_size=sample_size, seed=seed)
    stored = store.write("prepared_reviews", prepared.select(*_PREPARED_COLUMNS))
    store.write("sentiment_counts", label_shares(stored, "sentiment"))
    return stored
