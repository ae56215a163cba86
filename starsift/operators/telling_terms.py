"""Find the unigrams and bigrams most predictive of an outcome, such as an error or a complaint."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.terms import ngram_terms
from starsift.operators.ranking import top_k

# The z-score for a 95 percent confidence interval.
CONFIDENCE_Z = 1.96


def find_predictive_terms(
    df: DataFrame,
    outcomes: Mapping[str, Column],
    text_col: str = "review_text",
    limit: int = 20,
) -> DataFrame:
    """Return the most predictive terms for each named condition in ``outcomes``.

    The result has ``outcome, term, rank``, the number of ``reviews`` containing the term, the
    ``hits`` among them that meet the condition, their ``share`` and its Wilson ``lower_bound``.
    Ranking by that bound favours terms with more evidence, without a minimum count that would need
    tuning to the dataset size. The bound is not corrected for multiple comparisons: among thousands
    of terms, some rare ones still rank high by chance, so check ``reviews`` as well.
    """
    conditions = [condition.alias(name) for name, condition in outcomes.items()]
    # With a plain explode, Spark would add a size filter that tokenizes every text a second time.
    stats_df = (
        df.select(
            *conditions, F.array_distinct(ngram_terms(F.col(text_col))).alias("terms")
        )
        .select(*outcomes, F.explode_outer("terms").alias("term"))
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            F.count("*").alias("reviews"),
            *[F.count_if(name).alias(name) for name in outcomes]
        )
        .unpivot(["term", "reviews"], list(outcomes), "outcome", "hits")
        .filter(F.col("hits") > 0)
        .withColumn("share", F.col("hits") / F.col("reviews"))
        .withColumn(
            "lower_bound", _wilson_lower_bound(F.col("share"), F.col("reviews"))
        )
    )
    top_df = top_k(
        stats_df, limit, [F.desc("lower_bound"), F.asc("term")], by=["outcome"]
    )
    return top_df.select(
        "outcome", "term", "rank", "reviews", "hits", "share", "lower_bound"
    )


def _wilson_lower_bound(proportion: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion (Wilson, 1927)."""
    z2_over_n = CONFIDENCE_Z**2 / trials
    margin = F.sqrt(
        z2_over_n * proportion * (1 - proportion) + z2_over_n * z2_over_n / 4
    )
    return (proportion + z2_over_n / 2 - margin) / (1 + z2_over_n)
