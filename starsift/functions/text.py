"""Column functions for cleaning, tokenising and measuring review text.

Null text is treated as empty, whitespace means Unicode whitespace, and lengths are in code points.
Every pattern runs in time linear in the length of the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.expressions import let

PREVIEW_LENGTH = 100

# The second alternative captures and preserves an unclosed "<" and the rest of its line, so the
# search does not restart at every subsequent "<".
_TAG_PATTERN = r"<[^>\n]*+>|(<[^>\n]*+)"
_URL_PATTERN = r"(?U)(?:http|www)\S+"

# A span of already clean text. Matching whole spans is much cheaper than matching each word.
_CLEAN_SPAN_PATTERN = r"[a-z']++(?: [a-z']++)*+"

# Clitics that become separate tokens: n't, 'll, 're, 've, 's, 'm, 'd and a trailing apostrophe.
_CLITIC_PATTERN = r"(?i:n't|'(?:ll|re|ve|s|m|d)?)(?![\p{L}\p{N}'])"
_PLAIN_WORD_PATTERN = r"[\p{L}\p{N}]++(?!')"
_WORD_BEFORE_CLITIC_PATTERN = r"[\p{L}\p{N}']*?[\p{L}\p{N}]" + f"(?={_CLITIC_PATTERN})"
_ANY_WORD_PATTERN = r"[\p{L}\p{N}']++"
_NON_WHITESPACE_PATTERN = r"(?U:\S)"
_TOKEN_PATTERN = "|".join(
    [
        _PLAIN_WORD_PATTERN,
        _WORD_BEFORE_CLITIC_PATTERN,
        _ANY_WORD_PATTERN,
        _NON_WHITESPACE_PATTERN,
    ]
)

# The same clitics in cleaned text. For speed, the lookbehind only runs at an "n" or an apostrophe.
_CLEAN_CLITIC_PATTERN = r"[n'](?:(?<=[a-z]n)'t|(?<=[a-z]')(?:ll|re|ve|s|m|d)?)(?![^ ])"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def has_content(text: Column) -> Column:
    """Return true if the text contains a non-whitespace character."""
    return null_to_empty(text).rlike(_NON_WHITESPACE_PATTERN)


def strip_tags(text: Column) -> Column:
    """Remove all single-line ``<...>`` tags without inserting spaces."""
    return F.when(
        text.contains("<"), F.regexp_replace(text, _TAG_PATTERN, "$1")
    ).otherwise(text)


def strip_urls(text: Column) -> Column:
    """Remove URLs, from ``http`` or ``www`` up to the next whitespace."""

    def strip(value: Column) -> Column:
        # Few texts contain a URL, and a substring check is much cheaper than the regex.
        has_url = value.contains("http") | value.contains("www")
        return F.when(has_url, F.regexp_replace(value, _URL_PATTERN, "")).otherwise(
            value
        )

    return let(text, strip)


def keep_plain_words(text: Column) -> Column:
    """Keep only sequences of a-z and apostrophes, joined by single spaces."""
    return F.concat_ws(" ", matches(text, _CLEAN_SPAN_PATTERN))


def clean_text(text: Column) -> Column:
    """Lowercase the text, strip tags and URLs, and apply :func:`keep_plain_words`."""
    return keep_plain_words(strip_urls(F.lower(strip_tags(text))))


def split_on_spaces(text: Column) -> Column:
    """Split on ASCII spaces, dropping empty tokens."""
    return F.array_remove(F.split(null_to_empty(text), " "), "")


def split_on_whitespace(text: Column) -> Column:
    """Split on any whitespace, dropping empty tokens."""
    return matches(text, r"(?U)\S+")


def tokenize(text: Column) -> Column:
    """Split text into words, clitics and individual symbols, preserving case.

    For example, "Don't!" becomes ["Do", "n't", "!"].
    """
    return matches(text, _TOKEN_PATTERN)


def separate_clitics(cleaned: Column) -> Column:
    """Insert a space before each clitic in :func:`clean_text` output."""
    return F.regexp_replace(cleaned, _CLEAN_CLITIC_PATTERN, " $0")


def tokenize_cleaned(cleaned: Column) -> Column:
    """Tokenise :func:`clean_text` output. Equivalent to :func:`tokenize` at half the cost."""
    return split_on_spaces(separate_clitics(cleaned))


def text_length(text: Column) -> Column:
    """Return the text length in code points."""
    return F.length(null_to_empty(text))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.size(split_on_whitespace(text))


def cleaned_word_count(cleaned: Column) -> Column:
    """Compute :func:`word_count` for :func:`clean_text` output by counting spaces."""
    return count_char(cleaned, " ") + (cleaned != "").cast("int")


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of a single ASCII character."""
    text = null_to_empty(text)
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def preview(text: Column, always_ellipsis: bool = True) -> Column:
    """Truncate text for display, appending "..." if truncated or if ``always_ellipsis`` is set."""
    text = null_to_empty(text)
    truncated = F.concat(F.substring(text, 1, PREVIEW_LENGTH), F.lit("..."))
    if always_ellipsis:
        return truncated
    return F.when(F.length(text) > PREVIEW_LENGTH, truncated).otherwise(text)
