"""Label reviews with the built-in phrase rules, alone or combined with a model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import rules
from starsift.functions.expressions import count_by_label, let
from starsift.functions.text import null_to_empty
from starsift.labels import BINARY_SENTIMENTS, POSITIVE
from starsift.operators.telling_terms import find_predictive_terms
from starsift.sources.small_tables import create_small_df

RULE_COLUMNS = (*rules.HIT_COLUMNS.values(), "rule_label")

Phrases = Mapping[str, Sequence[str]]


def with_rule_labels(
    df: DataFrame, text_col: str = "review_text", phrases: Phrases = rules.RULE_PHRASES
) -> DataFrame:
    """Add the number of matching phrases per polarity and the resulting ``rule_label``.

    This is a stateless projection, so it works for both batch and streaming. For long phrase lists
    use :func:`starsift.operators.phrases.with_listed_rule_labels`.
    """

    def count_hits(polarity: str) -> Column:
        unique_phrases = dict.fromkeys(
            phrase.lower() for phrase in phrases.get(polarity, ())
        )
        return sum(
            (
                F.col("_lowered").contains(phrase).cast("int")
                for phrase in unique_phrases
            ),
            F.lit(0),
        )

    counts = {
        column: count_hits(polarity) for polarity, column in rules.HIT_COLUMNS.items()
    }
    return (
        df.withColumn("_lowered", F.lower(null_to_empty(F.col(text_col))))
        .withColumns(counts)
        .withColumn("rule_label", rules.rule_label(*map(F.col, counts)))
        .drop("_lowered")
    )


def with_hybrid_labels(
    df: DataFrame, threshold: float = rules.CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Choose between ``rule_label`` and ``model_label``; add ``hybrid_label`` and ``decided_by``.

    Reviews the model did not score fall back to the rule label and the default ``confidence``.
    """
    rule_label = F.col("rule_label")
    model_label = F.col("model_label")
    use_rule = model_label.isNull() | rules.rule_overrides_model(
        rule_label, model_label, F.col("confidence"), threshold
    )
    confidence = F.coalesce("confidence", F.lit(rules.DEFAULT_CONFIDENCE))
    return df.withColumn("confidence", confidence).withColumns(
        {
            "hybrid_label": F.when(use_rule, rule_label).otherwise(model_label),
            "decided_by": F.when(use_rule, "rule").otherwise("model"),
        }
    )


def phrase_precision(
    labelled: DataFrame,
    text_col: str = "review_text",
    phrases: Phrases = rules.RULE_PHRASES,
) -> DataFrame:
    """Compute each phrase's review count and how often ``sentiment`` agrees with its polarity."""
    phrase_rows = [
        (phrase, polarity) for polarity in phrases for phrase in phrases[polarity]
    ]
    matches = F.array(
        *[F.when(F.col("lowered").contains(p), p) for p in dict(phrase_rows)]
    )
    counts = (
        labelled.select("sentiment", F.lower(text_col).alias("lowered"))
        .select("sentiment", F.explode(matches).alias("phrase"))
        .dropna(subset="phrase")
        .groupBy("phrase")
        .agg(F.count("*").alias("reviews"), *count_by_label("sentiment", "rated_"))
    )
    all_phrases = create_small_df(
        labelled.sparkSession, phrase_rows, "phrase string, polarity string"
    )
    agreement_count = F.when(
        F.col("polarity") == POSITIVE, F.col("rated_positive")
    ).otherwise(F.col("rated_negative"))
    phrase_stats = all_phrases.join(counts, "phrase", "left").fillna(0)
    return phrase_stats.withColumn(
        "agreement", F.try_divide(agreement_count, "reviews")
    )


def suggest_phrases(
    labelled: DataFrame,
    text_col: str = "review_text",
    phrases: Phrases = rules.RULE_PHRASES,
    count: int = 20,
) -> DataFrame:
    """Find the terms that best predict a negative or positive rating where no phrase matches."""
    all_phrases = F.lit(
        [phrase.lower() for polarity in phrases for phrase in phrases[polarity]]
    )

    def matches_any_phrase(lowered: Column) -> Column:
        return F.exists(all_phrases, lambda phrase: lowered.contains(phrase))

    unmatched = labelled.filter(
        ~let(F.lower(null_to_empty(F.col(text_col))), matches_any_phrase)
    )
    outcomes = {name: F.col("sentiment") == name for name in BINARY_SENTIMENTS}
    renames = {"outcome": "sentiment", "hits": "agreeing", "share": "agreement"}
    return find_predictive_terms(
        unmatched, outcomes, text_col, count
    ).withColumnsRenamed(renames)
