"""Ranks and running totals that avoid shuffling a large table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.scratch import materialize
from starsift.sources.small_tables import broadcast_if_small, is_small


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` rows per group before the shuffle (for groups, Spark
    does this up to a ``k`` of 1,000), so a skewed group costs no more than a small one.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def most_frequent(
    counts: DataFrame, k: int, item_col: str, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` items with the highest count, breaking ties by code point order."""
    return top_k(counts, k, [F.desc(count_col), F.asc(item_col)], by)


def with_running_total(df: DataFrame, order_col: str, weight: Column) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``weight``, and the ``total`` weight.

    Rows are ordered by ``order_col``, which must be unique. A small table uses a single window. A
    large one is range-partitioned, summed in parallel, then offset by the preceding partitions.
    """
    df = materialize(df)
    if is_small(df):
        return _with_window_totals(df.coalesce(1), order_col, weight)

    # Range boundaries are sampled, so materialize the table to keep them stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id())
    )
    partition_totals = partitioned.groupBy("_range").agg(F.sum(weight).alias("_weight"))
    offsets = broadcast_if_small(
        _with_window_totals(partition_totals, "_range", F.col("_weight"))
    )
    local_sum = (
        F.sum(weight).over(Window.partitionBy("_range").orderBy(order_col)) - weight
    )
    with_totals = partitioned.join(offsets, "_range").withColumn(
        "before", F.col("before") + local_sum
    )
    return with_totals.drop("_range", "_weight")


def _with_window_totals(
    small_df: DataFrame, order_col: str, weight: Column
) -> DataFrame:
    return small_df.withColumns(
        {
            "before": F.sum(weight).over(Window.orderBy(order_col)) - weight,
            "total": F.sum(weight).over(Window.partitionBy()),
        }
    )
