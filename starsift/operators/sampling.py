"""Reproducible random samples of an exact size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.expressions import deterministic_random
from starsift.functions.text import preview
from starsift.operators.ranking import top_k
from starsift.sources.small_tables import with_details

DEFAULT_SEED = 42


def random_bucket(random_key: Column, num_rows: int) -> Column:
    """Assign a 64-bit random key to one of several ordered, equal-width buckets.

    The bucket count and bucket size both grow only with the square root of ``num_rows``: a
    trillion rows give 65,536 buckets of 15 million.
    """
    bits = max(num_rows.bit_length() // 2 - 4, 1)
    return F.shiftright(random_key, 64 - bits)


def sample_exact(
    df: DataFrame, size: int, id_col: str = "review_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    The sample consists of the rows with the smallest random keys. Two passes over the ids find the
    cutoff key, so the full rows only need a filter, regardless of the sample size.
    """
    if size < 0:
        raise ValueError(f"the sample size must not be negative, got {size}")
    if size == 0:
        return df.limit(0)
    num_rows = df.count()
    if num_rows <= size:
        return df

    random_key = deterministic_random(id_col, seed, "sample")
    bucket = random_bucket(random_key, num_rows)
    remaining = size
    for cutoff_bucket, bucket_size in sorted(df.groupBy(bucket).count().collect()):
        if remaining <= bucket_size:
            break
        remaining -= bucket_size
    sort_key = F.struct(random_key.alias("draw"), F.col(id_col).alias("id"))
    candidates = df.filter(bucket == cutoff_bucket).select(sort_key.alias("order"))
    cutoff = candidates.orderBy("order").limit(remaining).agg(F.max("order")).first()[0]
    return df.filter(
        (random_key < cutoff.draw)
        | ((random_key == cutoff.draw) & (F.col(id_col) <= cutoff.id))
    )


def sample_per_label(
    df: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str = "review_text",
    count: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``count`` reviews per label, with a text preview and the label's row count."""
    labelled = df.select(label_col, id_col).dropna(subset=label_col)
    random_order = [deterministic_random(id_col, seed, "examples"), F.col(id_col)]
    label_counts = labelled.groupBy(label_col).agg(F.count("*").alias("label_reviews"))
    sampled = top_k(labelled, count, random_order, by=[label_col]).join(
        label_counts, label_col
    )
    previews = df.select(id_col, preview(F.col(text_col)).alias("preview"))
    return with_details(sampled, previews, id_col).select(
        label_col, F.col("rank").alias("pick"), "label_reviews", id_col, "preview"
    )
