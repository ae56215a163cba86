"""Data profiling for labelled reviews: class balance, categories, lengths and term frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.expressions import safe_divide
from starsift.functions.fields import split_categories
from starsift.functions.text import has_content
from starsift.labels import SENTIMENTS
from starsift.operators import reports
from starsift.operators.quantiles import box_stats, describe
from starsift.operators.ranking import most_frequent
from starsift.operators.word_clouds import term_frequencies
from starsift.sources.small_tables import create_small_df

PROFILED_COLUMNS = ("sentiment", "rating", "word_count", "processed_text", "categories")


def count_per_value(
    df: DataFrame, column: str, values: Sequence[str], **extra_counts: Column
) -> DataFrame:
    """Compute ``reviews`` and any ``extra_counts`` for each of ``values``, using 0 if absent."""
    agg_exprs = {"reviews": F.count("*"), **extra_counts}
    observed = df.groupBy(column).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    expected = create_small_df(df.sparkSession, zip(values), f"{column} string")
    return expected.join(observed, column, "left").fillna(0)


def sentiment_distribution(
    labelled: DataFrame, text_col: str = "review_text"
) -> DataFrame:
    """Compute count, percentage and text coverage per sentiment, and flag the minority class."""
    with_text = F.count_if(has_content(F.col(text_col)))
    counts = count_per_value(labelled, "sentiment", SENTIMENTS, with_text=with_text)
    reviews = F.col("reviews")
    global_window = Window.partitionBy()
    min_count = F.min(F.when(reviews > 0, reviews)).over(global_window)
    return counts.select(
        "sentiment",
        "reviews",
        safe_divide(100 * reviews, F.sum(reviews).over(global_window)).alias("percent"),
        "with_text",
        reviews.eqNullSafe(min_count).alias("is_smallest"),
    )


def label_shares(
    df: DataFrame, label_col: str, weight_col: str | None = None
) -> DataFrame:
    """Compute the count and percentage of each non-null label, optionally weighting the rows."""
    reviews = F.sum(weight_col) if weight_col else F.count("*")
    counts = (
        df.dropna(subset=label_col).groupBy(label_col).agg(reviews.alias("reviews"))
    )
    total = counts.agg(F.sum("reviews")).scalar()
    return counts.withColumn("percent", 100 * F.col("reviews") / total)


def class_profile(df: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Return one row with the review count, class count and size of the smallest class."""
    return (
        df.groupBy(label_col)
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("reviews"),
            F.count("*").alias("classes"),
            F.min("count").alias("smallest_class"),
        )
    )


def top_categories(reviews: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent items in the ``categories`` lists."""
    items = reviews.select(
        F.explode(split_categories(F.col("categories"))).alias("category")
    )
    mentions = items.groupBy("category").agg(F.count("*").alias("mentions"))
    return most_frequent(mentions, count, "category", "mentions")


def profile(prepared: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build the long-format dataset profile. Each section scans ``prepared``, so materialize it first.

    The category section is omitted if the reviews have no ``categories`` column.
    """
    sentiments = count_per_value(prepared, "sentiment", SENTIMENTS)
    total = sentiments.agg(F.sum("reviews").alias("reviews"))
    length_stats = box_stats(prepared, "sentiment", F.col("word_count"))
    rating_stats = describe(prepared, F.col("rating"), count_as="ratings")
    words = term_frequencies(prepared, "sentiment", "processed_text", stop_words)
    word_section = F.concat(F.lit("words_"), "sentiment")
    sections = [
        reports.unpivot_metrics(total, "total", None, ["reviews"]),
        reports.unpivot_metrics(sentiments, "sentiment", "sentiment", ["reviews"]),
        reports.unpivot_metrics(
            length_stats, "word_count", "sentiment", reports.BOX_METRICS
        ),
        reports.unpivot_metrics(rating_stats, "rating", None, rating_stats.columns),
        reports.to_report_rows(
            words, word_section, F.col("word"), F.lit("weight"), F.col("weight")
        ),
    ]
    if "categories" in prepared.columns:
        categories = top_categories(prepared)
        sections.append(
            reports.unpivot_metrics(categories, "category", "category", ["mentions"])
        )
    return reports.union_sections(sections)


def sentiment_coverage(report: DataFrame) -> DataFrame:
    """Return each sentiment's status in a :func:`profile`: "no reviews", "no words" or "ok"."""
    section = F.col("section")

    def build_status_row(sentiment: str) -> Column:
        has_reviews = (
            (section == "sentiment")
            & (F.col("item") == sentiment)
            & (F.col("value") > 0)
        )
        status = (
            F.when(F.count_if(has_reviews) == 0, "no reviews")
            .when(F.count_if(section == f"words_{sentiment}") == 0, "no words")
            .otherwise("ok")
        )
        return F.struct(F.lit(sentiment).alias("sentiment"), status.alias("status"))

    return report.agg(F.array(*map(build_status_row, SENTIMENTS)).alias("rows")).select(
        F.inline("rows")
    )
