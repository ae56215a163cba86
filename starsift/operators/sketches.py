"""One-pass estimates from fixed-size sketches, for corpora too large to count exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.terms import ngram_terms, extract_ngram_words, explode_with_next

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14

# Sketches are pre-merged in this many buckets, so no task receives one from every input partition.
_MERGE_BUCKETS = 256

# A frequent-items sketch with m slots over n items has a count error of at most this times n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def approximate_percentiles(
    df: DataFrame, label: str, values: Column, output: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles per label. Each estimate is a value from the input."""
    estimates = F.percentile_approx(
        values, [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    summary_df = df.groupBy(label).agg(
        F.count("*").alias("reviews"), estimates.alias(output)
    )
    exploded = F.inline(F.arrays_zip(F.lit(list(percents)), output)).alias(
        "percent", output
    )
    return summary_df.select(label, "reviews", exploded).select(
        label, "percent", "reviews", output
    )


def approximate_vocabulary_size(
    df: DataFrame, label: str, text_col: str = "review_text"
) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams, per label and for "all"."""
    word, next_word = F.col("word"), F.col("next")

    def summarize(num_words: int, term: Column) -> Column:
        sketch = F.hll_sketch_agg(term, _DISTINCT_PRECISION).alias("sketch")
        return F.struct(
            F.lit(num_words).alias("words"), F.count(term).alias("occurrences"), sketch
        )

    # Hash the terms to avoid building a string for each bigram.
    hashes_df = (
        _bucket_terms(df, label, extract_ngram_words(F.col(text_col)))
        .select(label, "lane", explode_with_next("terms").alias("word", "next"))
        .withColumn("pair", F.when(next_word.isNotNull(), F.xxhash64(word, next_word)))
        .withColumn("single", F.xxhash64(word))
    )
    summaries = F.array(summarize(1, F.col("single")), summarize(2, F.col("pair")))
    return (
        hashes_df.groupBy(label, "lane")
        .agg(summaries.alias("summaries"))
        .select(label, F.inline("summaries"))
        .filter(F.col("occurrences") > 0)
        .withColumn(label, F.explode(F.array(label, F.lit("all"))))
        .groupBy(label, "words")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )


def approximate_frequent_terms(
    df: DataFrame, label: str, text_col: str = "review_text", min_share: float = 0.001
) -> DataFrame:
    """Estimate each label's frequent terms without keeping a count for every rare term.

    Every term with a relative frequency of at least ``min_share`` within its label is returned, and
    none below half of that. The frequency error is at most ``min_share / 4``, in any row order.
    """
    max_error = min_share / 4
    sketch_size = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    bucketed_df = _bucket_terms(df, label, ngram_terms(F.col(text_col)))
    terms_df = bucketed_df.select(label, "lane", F.explode("terms").alias("term"))
    partial_sketches_df = terms_df.groupBy(label, "lane").agg(
        F.count("*").alias("total_terms"),
        F.call_function("approx_top_k_accumulate", F.col("term"), sketch_size).alias(
            "sketch"
        ),
    )
    merged_df = partial_sketches_df.groupBy(label).agg(
        F.sum("total_terms").alias("total_terms"),
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
    )
    top_terms = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    estimates_df = merged_df.select(
        label, "total_terms", F.inline(top_terms).alias("term", "occurrences")
    )
    frequent_df = estimates_df.filter(
        F.col("occurrences") >= (min_share - max_error) * F.col("total_terms")
    )
    return frequent_df.select(label, "term", "total_terms", "occurrences")


def _bucket_terms(df: DataFrame, label: str, terms: Column) -> DataFrame:
    """Select each review's label, merge bucket (``lane``) and ``terms``.

    All rows in a partition share a bucket, so each task builds one sketch per label.
    """
    bucket = F.spark_partition_id() % _MERGE_BUCKETS
    return df.select(label, bucket.alias("lane"), terms.alias("terms"))
