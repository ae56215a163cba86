"""Word tokenisers for TF-IDF, sequence models and word clouds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.text import matches

NGRAM_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
_BIGRAM_PATTERN = r"\G(?=([^ ]++ [^ ]++))[^ ]++ "
_CLOUD_WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"

# Matches anything except space, tab, line feed and ASCII punctuation other than the apostrophe.
SEQUENCE_WORD_PATTERN = r"""[^ \t\n!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+"""


def extract_ngram_words(text: Column) -> Column:
    """Extract lowercased words of two or more characters, in order."""
    return matches(F.lower(text), NGRAM_WORD_PATTERN)


def ngram_terms(text: Column) -> Column:
    """Return the unigrams from :func:`extract_ngram_words`, followed by all bigrams.

    Select this as a column before exploding it; inside a generator, the text is tokenised twice.
    """
    words = extract_ngram_words(text)
    return F.concat(
        words, F.regexp_extract_all(F.concat_ws(" ", words), F.lit(_BIGRAM_PATTERN))
    )


def explode_with_next(array_col: str) -> Column:
    """Explode an array into (element, next element) rows, pairing the last element with null."""
    return F.inline(F.arrays_zip(array_col, F.slice(array_col, 2, F.size(array_col))))


def ngram_size(term: Column) -> Column:
    """Return 1 for a unigram and 2 for a bigram."""
    return F.when(term.contains(" "), 2).otherwise(1)


def extract_sequence_words(text: Column) -> Column:
    """Extract the lowercased words that a sequence model encodes as token IDs, in order."""
    return matches(F.lower(text), SEQUENCE_WORD_PATTERN)


def extract_cloud_words(text: Column) -> Column:
    """Extract candidate words for a word cloud, preserving order and case."""
    return matches(text, _CLOUD_WORD_PATTERN)


def strip_possessive(word: Column) -> Column:
    """Remove one trailing 's from a word."""
    is_possessive = word.endswith("'s") | word.endswith("'S")
    return F.when(is_possessive, F.left(word, F.length(word) - 2)).otherwise(word)


def restore_negative_contractions(cleaned: Column) -> Column:
    """Restore contractions that cleaning split at a curly apostrophe, e.g. "don t" to "don't"."""
    return F.regexp_replace(cleaned, "n t(?![^ ])", "n't")
