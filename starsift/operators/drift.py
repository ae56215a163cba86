"""Measure data drift between incoming reviews and a model's baseline data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.expressions import count_by_label
from starsift.functions.text import split_on_spaces
from starsift.labels import SENTIMENTS
from starsift.sources.scratch import materialize

# Maps each drift metric to the label column whose distribution it compares.
_DRIFT_LABEL_COLUMNS = {
    "rating_drift": "sentiment",
    "prediction_drift": "predicted_sentiment",
}


def drift_by_period(
    baseline: DataFrame, incoming: DataFrame, period_col: str
) -> DataFrame:
    """Compute vocabulary and label drift from the baseline for each period of incoming reviews.

    Both inputs need ``processed_text``, ``sentiment`` and ``predicted_sentiment``. ``unseen_share``
    is the out-of-vocabulary token rate, and ``surprise`` is the cross-entropy in bits under the
    baseline's add-one smoothed token counts. Each drift metric is the total variation distance
    between the label distributions.
    """
    columns = ["processed_text", *_DRIFT_LABEL_COLUMNS.values()]
    baseline = materialize(baseline.select(*columns))
    incoming = materialize(incoming.select(period_col, *columns))
    token = F.explode(split_on_spaces(F.col("processed_text"))).alias("token")
    vocab = materialize(
        baseline.select(token).groupBy("token").agg(F.count("*").alias("known"))
    )
    smoothed_total = vocab.agg(F.zeroifnull(F.sum("known")) + F.count("*") + 1).first()[
        0
    ]

    occurrences = F.col("count")
    surprisal = -F.log2((F.zeroifnull("known") + 1) / smoothed_total)
    oov_count = F.when(F.col("known").isNull(), occurrences).otherwise(0)
    token_counts = (
        incoming.select(period_col, token).groupBy(period_col, "token").count()
    )
    vocab_drift = (
        token_counts.join(vocab, "token", "left")
        .groupBy(period_col)
        .agg(
            F.sum(occurrences).alias("tokens"),
            (F.sum(oov_count) / F.sum(occurrences)).alias("unseen_share"),
            (F.sum(occurrences * surprisal) / F.sum(occurrences)).alias("surprise"),
        )
    )

    count_exprs = [
        expr
        for name, label in _DRIFT_LABEL_COLUMNS.items()
        for expr in count_by_label(label, name)
    ]
    baseline_counts = baseline.agg(F.count("*").alias("reviews"), *count_exprs).first()

    def total_variation(name: str) -> Column:
        diffs = [
            F.col(count_col) / F.col("reviews")
            - F.try_divide(F.lit(baseline_counts[count_col]), F.lit(baseline_counts[0]))
            for count_col in (name + sentiment for sentiment in SENTIMENTS)
        ]
        return (sum(map(F.abs, diffs)) / 2).alias(name)

    label_counts = incoming.groupBy(period_col).agg(
        F.count("*").alias("reviews"), *count_exprs
    )
    return (
        label_counts.join(vocab_drift, period_col, "left")
        .fillna({"tokens": 0})
        .select(
            period_col,
            "reviews",
            "tokens",
            "unseen_share",
            "surprise",
            *map(total_variation, _DRIFT_LABEL_COLUMNS)
        )
    )
