"""Error analysis for classifier predictions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import text
from starsift.labels import SENTIMENTS
from starsift.operators.metrics import count_label_pairs
from starsift.operators.ranking import most_frequent
from starsift.operators.telling_terms import find_predictive_terms
from starsift.sources.small_tables import with_details


@dataclass(frozen=True)
class ErrorAnalysis:
    """Reports on reviews where the true and predicted labels differ or either is null."""

    reviews: DataFrame
    id_col: str = "audit_id"
    text_col: str = "review_text"
    true_col: str = "true_label"
    pred_col: str = "pred_label"

    def misclassified(self) -> DataFrame:
        """Return the misclassified reviews with their ``text_length`` and ``word_count``."""
        return self._errors().select(
            self.id_col,
            self.text_col,
            self.true_col,
            self.pred_col,
            text.text_length(F.col(self.text_col)).alias("text_length"),
            text.word_count(F.col(self.text_col)).alias("word_count"),
        )

    def transitions(self) -> DataFrame:
        """Count the misclassified ``reviews`` for each ``true_label`` and ``pred_label`` pair."""
        mismatched = self.reviews.filter(F.col(self.true_col) != F.col(self.pred_col))
        return count_label_pairs(mismatched, self.true_col, self.pred_col)

    def transition_table(self) -> DataFrame:
        """Pivot the error counts to one column per predicted sentiment and one for other labels."""
        predicted = F.col("pred_label")
        columns = [f"as_{s}" for s in (*SENTIMENTS, "other")]
        category = F.when(predicted.isin(*SENTIMENTS), predicted).otherwise("other")
        counts = self.transitions().withColumn(
            "taken_for", F.concat(F.lit("as_"), category)
        )
        pivoted = (
            counts.groupBy("true_label")
            .pivot("taken_for", columns)
            .sum("reviews")
            .fillna(0)
        )
        return pivoted.withColumn("errors", sum(map(F.col, columns)))

    def top_words(self, limit: int = 20) -> DataFrame:
        """Return the most frequent lowercased words in the misclassified reviews."""
        words = F.explode(text.split_on_whitespace(F.lower(self.text_col))).alias(
            "word"
        )
        counts = (
            self._errors()
            .select(words)
            .groupBy("word")
            .agg(F.count("*").alias("occurrences"))
        )
        return most_frequent(counts, limit, "word", "occurrences")

    def prone_terms(self, limit: int = 20) -> DataFrame:
        """Return the unigrams and bigrams most predictive of misclassification."""
        terms = find_predictive_terms(
            self.reviews, {"wrong": self._is_wrong()}, self.text_col, limit
        )
        return terms.drop("outcome").withColumnsRenamed(
            {"hits": "errors", "share": "error_rate"}
        )

    def examples(self, limit: int = 5) -> DataFrame:
        """Return previews of the misclassified reviews with the lowest ids."""
        preview = text.preview(F.col(self.text_col)).alias("preview")
        errors = self._errors().select(self.id_col, self.true_col, self.pred_col)
        first_errors = errors.orderBy(self.id_col).limit(limit)
        return with_details(
            first_errors, self.reviews.select(self.id_col, preview), self.id_col
        )

    def rate_by_length(self) -> DataFrame:
        """Compute the error rate by true label and word count bucket (0, 1, 2-3, 4-7, ...)."""
        word_count = F.col("_words")
        highest_bit = F.call_function(
            "shiftleft", F.lit(1), F.length(F.bin(word_count)) - 1
        )
        return (
            self.reviews.filter(F.col(self.true_col).isNotNull())
            .withColumn("_words", text.word_count(F.col(self.text_col)))
            .groupBy(self.true_col, F.least(word_count, highest_bit).alias("min_words"))
            .agg(
                F.count("*").alias("reviews"),
                F.count_if(self._is_wrong()).alias("errors"),
            )
            .withColumn("error_rate", F.col("errors") / F.col("reviews"))
        )

    def _is_wrong(self) -> Column:
        true_label = F.col(self.true_col)
        return true_label.isNull() | ~true_label.eqNullSafe(F.col(self.pred_col))

    def _errors(self) -> DataFrame:
        return self.reviews.filter(self._is_wrong())
