"""Per-label term frequencies and bigram collocations for word clouds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.terms import (
    extract_cloud_words,
    explode_with_next,
    strip_possessive,
)
from starsift.operators.ranking import most_frequent
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import broadcast_if_small

CLOUD_SIZE = 100

# The log-likelihood ratio above which a bigram counts as a collocation.
MIN_COLLOCATION_SCORE = 30.0


def term_frequencies(
    df: DataFrame,
    label: str,
    text_col: str,
    stop_words: DataFrame,
    size: int = CLOUD_SIZE,
) -> DataFrame:
    """Return each label's most frequent words, with ``weight`` relative to its highest count."""
    words = df.select(
        label, F.explode(extract_cloud_words(F.lower(text_col))).alias("word")
    )
    counts = words.groupBy(label, strip_possessive(F.col("word")).alias("word")).agg(
        F.count("*").alias("occurrences")
    )
    return _top_k_with_weights(
        _filter_content_words(counts, F.col("word"), stop_words), label, "word", size
    )


def collocations(
    df: DataFrame,
    label: str,
    text_col: str,
    stop_words: DataFrame,
    min_score: float = MIN_COLLOCATION_SCORE,
) -> DataFrame:
    """Find bigrams that occur far more often within a label than expected by chance."""
    bigrams = _count_bigrams(df, label, F.lower(text_col), stop_words)
    words = materialize(_word_counts(bigrams, label, "word"))
    phrases = _find_collocations(bigrams, words, label, min_score)
    return phrases.select(label, "first_word", "second_word", "occurrences", "score")


def word_cloud(
    df: DataFrame,
    label: str,
    text_col: str,
    stop_words: DataFrame,
    lemmas: DataFrame,
    size: int = CLOUD_SIZE,
    min_score: float = MIN_COLLOCATION_SCORE,
) -> DataFrame:
    """Build a word cloud for each label: ``term, words, occurrences, rank, weight``.

    Spelling variants and plurals are counted together under the most frequent spelling.
    Collocations become separate terms, and their counts are subtracted from their unigrams.
    """
    raw_bigrams = _count_bigrams(df, label, F.col(text_col), stop_words)
    spellings = _word_counts(raw_bigrams, label, "spelling")
    spellings = materialize(_with_base_forms(spellings, label, lemmas))

    def merge_variants(
        counts: DataFrame, keys: list[str], spelling: Column
    ) -> DataFrame:
        return counts.groupBy(label, *keys).agg(
            F.min_by(spelling, F.struct(-F.col("occurrences"), spelling)).alias("term"),
            F.sum("occurrences").alias("occurrences"),
        )

    words = merge_variants(spellings, ["word"], F.col("spelling"))
    bigrams = raw_bigrams.toDF(
        label, "first_spelling", "second_spelling", "occurrences"
    )
    for position in ("first", "second"):
        base_forms = spellings.select(label, "spelling", "word")
        base_forms = base_forms.toDF(label, f"{position}_spelling", f"{position}_word")
        bigrams = bigrams.join(base_forms, [label, f"{position}_spelling"])
    bigram_spelling = F.concat_ws(" ", "first_spelling", "second_spelling")
    bigrams = merge_variants(bigrams, ["first_word", "second_word"], bigram_spelling)
    phrases = materialize(_find_collocations(bigrams, words, label, min_score))

    phrase_words = phrases.withColumn(
        "word", F.explode(F.array("first_word", "second_word"))
    )
    in_phrase_counts = phrase_words.groupBy(label, "word").agg(
        F.sum("occurrences").alias("taken")
    )
    net_count = F.col("occurrences") - F.coalesce("taken", F.lit(0))
    unigrams = words.join(in_phrase_counts, [label, "word"], "left").filter(
        net_count > 0
    )
    terms = unigrams.select(
        label, "term", F.lit(1).alias("words"), net_count.alias("occurrences")
    )
    terms = terms.union(phrases.select(label, "term", F.lit(2), "occurrences"))
    return _top_k_with_weights(terms, label, "term", size)


def _filter_content_words(
    counts: DataFrame, word: Column, stop_words: DataFrame
) -> DataFrame:
    """Filter out numbers and stop words."""
    stop_word_keys = stop_words.select(F.col("word").alias("_stop_word"))
    is_number = F.ltrim(word, F.lit("0123456789")) == ""
    return counts.filter(~is_number).join(
        stop_word_keys, word == F.col("_stop_word"), "left_anti"
    )


def _top_k_with_weights(
    counts: DataFrame, label: str, term_col: str, size: int
) -> DataFrame:
    max_count = F.max("occurrences").over(Window.partitionBy(label))
    top_terms = most_frequent(counts, size, term_col, "occurrences", by=[label])
    return top_terms.withColumn("weight", F.col("occurrences") / max_count)


def _count_bigrams(
    df: DataFrame, label: str, text: Column, stop_words: DataFrame
) -> DataFrame:
    """Count bigrams that start with a content word. A review's last word is paired with null.

    Unigram counts can be derived from the result, so the text is scanned only once.
    """
    word_cols = ("first_word", "second_word")
    tokenized = df.select(label, extract_cloud_words(text).alias("words"))
    bigrams = tokenized.select(label, explode_with_next("words").alias(*word_cols))
    grouped = bigrams.groupBy(
        label, *[strip_possessive(F.col(c)).alias(c) for c in word_cols]
    )
    counts = grouped.agg(F.count("*").alias("occurrences"))
    return materialize(_filter_content_words(counts, F.lower("first_word"), stop_words))


def _word_counts(bigram_counts: DataFrame, label: str, word_col: str) -> DataFrame:
    grouped = bigram_counts.groupBy(label, F.col("first_word").alias(word_col))
    return grouped.agg(F.sum("occurrences").alias("occurrences"))


def _with_base_forms(spellings: DataFrame, label: str, lemmas: DataFrame) -> DataFrame:
    """Add ``word``, the lowercase base form of each spelling.

    Prefers the lemma, then the form without a plural s if it occurs under the same label, then
    the token itself.
    """
    token = F.col("token")
    lowercased = spellings.withColumn("token", F.lower("spelling"))
    vocabulary = lowercased.select(
        label, token.alias("stem"), token.alias("singular")
    ).distinct()
    return (
        lowercased.withColumn("stem", F.regexp_replace(token, r"(?<!s)s\z", ""))
        .join(vocabulary, [label, "stem"], "left")
        .join(lemmas.select("token", "lemma"), "token", "left")
        .select(
            *spellings.columns, F.coalesce("lemma", "singular", token).alias("word")
        )
    )


def _find_collocations(
    bigrams: DataFrame, words: DataFrame, label: str, min_score: float
) -> DataFrame:
    """Return positively associated bigrams of two distinct words that score above ``min_score``.

    ``score`` is the log-likelihood ratio of the bigram's 2x2 contingency table (Dunning, 1993).
    """
    totals = broadcast_if_small(
        words.groupBy(label).agg(F.sum("occurrences").alias("total"))
    )
    bigram_stats = bigrams.filter(F.col("first_word") != F.col("second_word")).join(
        totals, label
    )
    for position in ("first", "second"):
        counts = words.select(label, "word", "occurrences").toDF(
            label, f"{position}_word", position
        )
        bigram_stats = bigram_stats.join(counts, [label, f"{position}_word"])

    joint, first, second, total = map(
        F.col, ("occurrences", "first", "second", "total")
    )

    def llr_term(observed: Column, row_total: Column, column_total: Column) -> Column:
        expected = row_total.cast("double") * column_total / total
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    score = 2 * (
        llr_term(joint, first, second)
        + llr_term(first - joint, first, total - second)
        + llr_term(second - joint, total - first, second)
        + llr_term(total - first - second + joint, total - first, total - second)
    )
    exceeds_expected = joint > first.cast("double") * second / total
    scored = bigram_stats.filter(exceeds_expected).select(
        *bigrams.columns, score.alias("score")
    )
    return scored.filter(F.col("score") > min_score)
