"""Combine different summaries into one long-format ``section, item, metric, value`` table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOX_METRICS = (
    "minimum",
    "q1",
    "median",
    "q3",
    "maximum",
    "whisker_low",
    "whisker_high",
    "outliers",
)


def to_report_rows(
    df: DataFrame, section: Column, item: Column, metric: Column, value: Column
) -> DataFrame:
    """Project each row of ``df`` onto the report schema."""
    return df.select(
        section.alias("section"),
        item.alias("item"),
        metric.alias("metric"),
        value.cast("double").alias("value"),
    )


def unpivot_metrics(
    df: DataFrame, section: str, item_col: str | None, metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the ``metrics`` columns into report rows. Without ``item_col``, the item is "all"."""
    wide = df.select(
        F.lit(section).alias("section"),
        (F.col(item_col) if item_col else F.lit("all")).alias("item"),
        *[F.col(metric).cast("double") for metric in metrics],
    )
    return wide.unpivot(["section", "item"], list(metrics), "metric", "value")


def union_sections(sections: Iterable[DataFrame]) -> DataFrame:
    """Union the report sections by column name."""
    return reduce(DataFrame.unionByName, sections)
