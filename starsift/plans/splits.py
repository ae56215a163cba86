"""Jobs that sample reviews and split them into train, validation and test sets."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.preparation import label_reviews
from starsift.operators.sampling import DEFAULT_SEED, sample_exact
from starsift.operators.splitting import SplitRatios, split_groups, split_rows
from starsift.plans.inputs import prepared_reviews
from starsift.plans.outputs import store_splits
from starsift.sources.scratch import materialize
from starsift.sources.store import Store
from starsift.sources.tables import read_table


def sample_reviews(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible random sample of an exact size, for faster development runs.

    Sampling is uniform, and a table smaller than ``sample_size`` is returned in full. The same seed
    selects the same reviews regardless of row order.
    """
    sample = sample_exact(
        read_table(spark, data_dir, "product_reviews"), sample_size, seed=seed
    )
    return sample.select(
        "review_id", "product_id", "review_title", "review_text", "review_rating"
    )


def split_train_val_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write an 80/15/5 split of the prepared reviews, stratified by sentiment.

    Returns one row per prepared review with its ``split``. Each split is written to its own
    directory. With too few reviews for three stratified splits, falls back to an empty validation
    set or an unstratified split.
    """
    store = Store.open(spark, output_dir, "split_train_val_test")
    columns = ("review_id", "rating", "sentiment", "processed_text")
    prepared = materialize(prepared_reviews(spark, data_dir).select(*columns))
    stored = store_splits(store, split_rows(prepared, seed=seed))
    return stored.select("review_id", "sentiment", "split")


def random_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split all reviews 60/20/20, without stratification.

    Intended for data without reliable labels. Returns one row per review; the three splits are
    disjoint and have exact sizes.
    """
    review_ids = read_table(spark, data_dir, "product_reviews").select("review_id")
    return split_rows(review_ids, label=None, seed=seed)


def split_custom_shares(
    spark: SparkSession,
    data_dir: str,
    held_out: Fraction | float = Fraction(2, 3),
    test_of_held_out: Fraction | float = Fraction(1, 2),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split all reviews by custom ratios (equal thirds by default), stratified by sentiment.

    ``held_out`` is the fraction excluded from training, and ``test_of_held_out`` is the fraction of
    that holdout used for testing. Both row counts are rounded up.
    """
    labelled = label_reviews(read_table(spark, data_dir, "product_reviews"))
    ratios = SplitRatios(held_out, test_of_held_out, fallbacks=False)
    return split_rows(
        labelled.select("review_id", "sentiment"), shares=ratios, seed=seed
    )


def split_each_product(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split each product's reviews independently, falling back to simpler methods for small groups.

    Intended for models trained or evaluated per product. Returns one row per review with its
    ``split`` and its product's ``method`` and split sizes. Reviews with no product form one group.
    """
    labelled = label_reviews(read_table(spark, data_dir, "product_reviews"))
    reviews = labelled.select("review_id", "product_id", "sentiment")
    return split_groups(reviews, "product_id", seed=seed)
