"""Exact quartiles and box plot statistics, computed from value counts rather than sorted rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.ranking import with_running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
WHISKER_IQR_MULTIPLIER = 1.5


def describe(df: DataFrame, values: Column, count_as: str = "count") -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact quartiles.

    Nulls are ignored. Safe for high-cardinality columns, even if every value is distinct.
    """
    value, frequency, rows_before, total = map(
        F.col, ("value", "count", "before", "total")
    )
    histogram = (
        df.groupBy(values.alias("value")).agg(F.count("*").alias("count")).dropna()
    )
    cumulative = with_running_total(histogram, "value", frequency)

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(rows_before <= position, value))

    def compute_quantile(fraction: float) -> Column:
        position = (total - 1) * fraction
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    mean = F.sum(value * frequency) / F.sum(frequency)
    centred = cumulative.withColumn("deviation", value - cumulative.agg(mean).scalar())
    variance = F.try_divide(
        F.sum(F.col("deviation") ** 2 * frequency), F.sum(frequency) - 1
    )
    return centred.agg(
        F.coalesce(F.sum(frequency), F.lit(0)).alias(count_as),
        mean.alias("mean"),
        F.sqrt(variance).alias("std"),
        F.min(value).alias("minimum"),
        *[
            compute_quantile(fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ],
        F.max(value).alias("maximum"),
    )


def box_stats(df: DataFrame, label_col: str, lengths: Column) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of integer text lengths per label.

    Each window partition has one row per distinct length. Texts totalling n words have fewer than
    sqrt(2n) + 1 distinct lengths, and in practice a few thousand.
    """
    length, frequency, q1, q3 = map(F.col, ("length", "count", "q1", "q3"))
    histogram = df.groupBy(label_col, lengths.alias("length")).count()
    label_window = Window.partitionBy(label_col)
    quartiles = {
        name: F.percentile(length, fraction, frequency).over(label_window)
        for name, fraction in QUARTILES.items()
    }
    low_fence = q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    high_fence = q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = length.between(low_fence, high_fence)
    return (
        histogram.withColumns(quartiles)
        .groupBy(label_col)
        .agg(
            F.sum(frequency).alias("reviews"),
            F.min(length).alias("minimum"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.max(length).alias("maximum"),
            F.min(F.least(F.when(length >= low_fence, length), q1)).alias(
                "whisker_low"
            ),
            F.max(F.greatest(F.when(length <= high_fence, length), q3)).alias(
                "whisker_high"
            ),
            F.sum(F.when(is_inlier, 0).otherwise(frequency)).alias("outliers"),
        )
    )
