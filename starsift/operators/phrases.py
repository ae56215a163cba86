"""Match reviews against user-supplied lists of thousands of phrases."""

from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.expressions import let
from starsift.functions.lexicon import sentiment_ratio
from starsift.functions.rules import (
    HIT_COLUMNS,
    MODERATE_NEGATIVE,
    STRONG_NEGATIVE,
    rule_label,
)
from starsift.functions.text import (
    clean_text,
    null_to_empty,
    split_on_spaces,
    word_count,
)
from starsift.labels import POSITIVE
from starsift.operators.lookup import LookupTable
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import collect_if_small

# Length of the prefix used as the join key when phrases are matched with a shuffle join.
_ANCHOR_LENGTH = 8


def with_listed_rule_labels(
    reviews: DataFrame, terms: DataFrame, id_col: str, text_col: str = "review_text"
) -> DataFrame:
    """Apply the phrase rules using a ``term, polarity`` table instead of the built-in lists."""
    kind = F.coalesce(
        *[F.when(F.col("polarity") == p, name) for p, name in HIT_COLUMNS.items()]
    )
    phrases = terms.select(F.lower("term").alias("phrase"), kind.alias("kind"))
    kinds = list(HIT_COLUMNS.values())
    with_counts = count_phrases(
        reviews, id_col, F.lower(null_to_empty(F.col(text_col))), phrases, kinds
    )
    return with_counts.withColumn("rule_label", rule_label(*map(F.col, kinds)))


def with_listed_lexicon_features(
    reviews: DataFrame, terms: DataFrame, id_col: str, text_col: str = "review_text"
) -> DataFrame:
    """Count the terms of a ``term, polarity`` table that occur as whole words in cleaned text.

    Each candidate n-gram is looked up in the lexicon.
    """
    polarity = F.col("polarity")
    conditions = {
        "positive_term_count": polarity == POSITIVE,
        "negative_term_count": polarity.isin(STRONG_NEGATIVE, MODERATE_NEGATIVE),
    }
    flags = [
        (F.count_if(condition) > 0).alias(name)
        for name, condition in conditions.items()
    ]
    lexicon = (
        terms.groupBy(clean_text(F.col("term")).alias("term"))
        .agg(*flags)
        .filter("term != ''")
    )
    lexicon = materialize(lexicon)

    with_ngrams = _with_candidate_ngrams(
        reviews, id_col, clean_text(F.col(text_col)), lexicon
    )
    ngrams = F.array_distinct("_runs")
    matched = LookupTable(lexicon, "term", F.array(*conditions)).translate(
        with_ngrams, id_col, ngrams, "_found"
    )
    counts = {
        "positive_term_count": F.size(
            F.filter("_found", lambda term_flags: term_flags[0])
        ),
        "negative_term_count": F.size(
            F.filter("_found", lambda term_flags: term_flags[1])
        ),
    }
    with_counts = matched.withColumns(counts).drop("_runs", "_found")
    return with_counts.withColumn(
        "sentiment_ratio", sentiment_ratio(*map(F.col, conditions))
    )


def count_phrases(
    df: DataFrame, id_col: str, text: Column, phrases: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Add a column per kind with the number of distinct phrases that are substrings of ``text``.

    ``phrases`` has the columns ``phrase`` and ``kind``. A list small enough to broadcast is matched
    in one pass over each text, regardless of the number of phrases; a larger one uses a join.
    """
    valid_phrases = phrases.filter((F.col("phrase") != "") & F.col("kind").isin(*kinds))
    flags = F.array(*[F.max((F.col("kind") == kind).cast("int")) for kind in kinds])
    phrase_flags = materialize(
        valid_phrases.groupBy("phrase").agg(flags.alias("flags"))
    )

    local_phrases = collect_if_small(phrase_flags)
    if local_phrases is not None:
        with_hits = df.withColumn(
            "_hits", _hits_by_automaton(df, text, local_phrases, len(kinds))
        )
    else:
        with_hits = df.join(
            _hits_by_join(df, id_col, text, phrase_flags, len(kinds)), id_col, "left"
        )
    counts = [
        F.coalesce(F.get("_hits", i), F.lit(0)).alias(kind)
        for i, kind in enumerate(kinds)
    ]
    return with_hits.select(*df.columns, *counts)


def _with_candidate_ngrams(
    df: DataFrame, id_col: str, cleaned: Column, lexicon: DataFrame
) -> DataFrame:
    """Add ``_runs``, the n-grams whose first word and word count match a lexicon term.

    If there are too many distinct first words to inline, n-grams are selected by size alone.
    """
    ngram_sizes = F.collect_set(word_count(F.col("term"))).alias("widths")
    by_word = lexicon.groupBy(F.substring_index("term", " ", 1).alias("word")).agg(
        ngram_sizes
    )
    sizes_by_word = LookupTable(materialize(by_word), "word", F.col("widths"))
    if sizes_by_word.inlined is None:
        all_sizes = lexicon.agg(ngram_sizes).first().widths
        return df.withColumn(
            "_runs", let(cleaned, lambda text: _all_ngrams(text, all_sizes))
        )

    tokenized = df.withColumn("_words", split_on_spaces(cleaned))
    with_sizes = sizes_by_word.translate(tokenized, id_col, F.col("_words"), "_widths")
    ngrams = let(
        F.col("_words"), lambda words: _candidate_ngrams(words, F.col("_widths"))
    )
    return with_sizes.withColumn("_runs", ngrams).drop("_words", "_widths")


def _candidate_ngrams(words: Column, sizes_per_word: Column) -> Column:
    """Build n-grams of the given sizes starting at each word, truncated at the end of the text."""

    def build_ngrams_at(sizes: Column, index: Column) -> Column:
        return F.transform(
            sizes, lambda n: F.array_join(F.slice(words, index + 1, n), " ")
        )

    return F.flatten(F.array_compact(F.transform(sizes_per_word, build_ngrams_at)))


def _all_ngrams(cleaned: Column, sizes: Sequence[int]) -> Column:
    """Extract all word n-grams of the given ``sizes``."""
    patterns = [rf"\G(?=((?:[^ ]++ ){{{size - 1}}}[^ ]++))[^ ]++ ?" for size in sizes]
    return F.concat(
        *[F.regexp_extract_all(cleaned, F.lit(pattern)) for pattern in patterns]
    )


def _hits_by_automaton(
    df: DataFrame, text: Column, phrases: pa.Table, num_kinds: int
) -> Column:
    """Count distinct phrase matches by kind in each text, with one Aho-Corasick automaton per task."""
    if not len(phrases):
        return F.array_repeat(F.lit(0), num_kinds)
    phrases_bc = df.sparkSession.sparkContext.broadcast(phrases.to_pydict())

    @F.arrow_udf("array<int>")
    def phrase_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        flags = np.array(phrases_bc.value["flags"], np.int32)
        for phrase_id, phrase in enumerate(phrases_bc.value["phrase"]):
            automaton.add_word(phrase, phrase_id)
        automaton.make_automaton()
        lengths = np.array(list(map(len, phrases_bc.value["phrase"])))

        for batch in batches:
            # Search the batch as one concatenated string and drop matches that cross a row boundary.
            row_ends = np.cumsum(pc.utf8_length(batch))
            matches = chain.from_iterable(automaton.iter("".join(batch.to_pylist())))
            match_ends, phrase_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
            row_ids = np.searchsorted(
                row_ends, match_ends + 1 - lengths[phrase_ids], side="right"
            )
            match_keys = np.unique(
                (row_ids << 32 | phrase_ids)[match_ends < row_ends[row_ids]]
            )
            row_ids, phrase_ids = np.divmod(match_keys, 1 << 32)
            counts = np.zeros((len(batch), num_kinds), np.int32)
            np.add.at(counts, row_ids, flags[phrase_ids])
            yield pa.FixedSizeListArray.from_arrays(counts.ravel(), num_kinds).cast(
                pa.list_(pa.int32())
            )

    return phrase_hits(text)


def _hits_by_join(
    df: DataFrame, id_col: str, text: Column, phrases: DataFrame, num_kinds: int
) -> DataFrame:
    """Compute the ``_hits`` counts per id by joining every text position to the phrases."""
    lengths = phrases.agg(
        F.max(F.length("phrase")).alias("longest"),
        F.collect_set(F.least(F.length("phrase"), F.lit(_ANCHOR_LENGTH))).alias(
            "anchors"
        ),
    ).first()
    windows = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{lengths.longest}}}))."))
    prefixes = F.array_distinct(
        F.array(*[F.left("window", F.lit(n)) for n in lengths.anchors])
    )
    substrings = df.select(id_col, F.explode(F.array_distinct(windows)).alias("window"))
    matches = (
        substrings.withColumn("anchor", F.explode(prefixes))
        .join(
            phrases.withColumn("anchor", F.left("phrase", F.lit(_ANCHOR_LENGTH))),
            "anchor",
        )
        .filter(F.startswith("window", "phrase"))
        .select(id_col, "phrase", "flags")
        .distinct()
    )
    counts = [F.sum(F.col("flags")[i]).cast("int") for i in range(num_kinds)]
    return matches.groupBy(id_col).agg(F.array(*counts).alias("_hits"))
