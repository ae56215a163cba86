"""Tests for column functions against known outputs and plain Python. All texts are synthetic."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from starsift.functions import fields, terms, text
from tests.support import evaluate

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "7",
    "'",
    "n't",
    "N'T",
    "'s",
    "'ll",
    "'D",
    " ",
    "  ",
    "\n",
    "\xa0",
    "<",
    ">",
    "http",
    "WWW",
    "-",
    "_",
    "’",
    "👍",
]


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]


def assert_outputs_match(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


def test_clean_text(spark):
    expected = {
        "A <b>FINE</b> kettle!! It's quick. http://shop.example": "a fine kettle it's quick",
        "un<br>broken": "unbroken",
        "5 < 6 and 7 > 2 holds": "holds",
        "a <b\n> c": "a b c",
        "awww... so cute": "a so cute",
        "www.shop.example\xa0next": "next",
        "café’s 2nd": "caf s nd",
        None: "",
    }
    assert_outputs_match(spark, text.clean_text, expected)


def test_clean_text_matches_python_reference(spark, jumbles):
    def clean(value):
        value = re.sub(r"(http|www)\S+", "", re.sub("<[^\n>]*>", "", value.lower()))
        return " ".join(re.findall("[a-z']+", value))

    assert evaluate(spark, text.clean_text, jumbles) == list(map(clean, jumbles))


def test_tokenize(spark):
    expected = {
        "Don't buy!": ["Do", "n't", "buy", "!"],
        "can't cannot": ["ca", "n't", "cannot"],
        "WE'LL dogs' rock'n'roll": ["WE", "'LL", "dogs", "'", "rock'n'roll"],
        "well-made_x": ["well", "-", "made", "_", "x"],
        "n't ''s": ["n't", "''s"],
        None: [],
    }
    assert_outputs_match(spark, text.tokenize, expected)


def test_tokenize_matches_python_reference(spark, jumbles):
    def split_contraction(word):
        for suffix in ("n't", "'ll", "'re", "'ve", "'s", "'m", "'d", "'"):
            stem = word[: -len(suffix)]
            if word.lower().endswith(suffix) and stem and not stem.endswith("'"):
                return [stem, word[len(stem) :]]
        return [word]

    words_per_text = [re.findall(r"(?:[^\W_]|')+|\S", value) for value in jumbles]
    expected = [
        [token for word in words for token in split_contraction(word)]
        for words in words_per_text
    ]
    assert evaluate(spark, text.tokenize, jumbles) == expected


def test_cleaned_text_variants_match_general_tokenize_and_word_count(spark, jumbles):
    short_texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("an'tsl ", repeat=n)
    ]

    def variants_match(value):
        cleaned = text.clean_text(value)
        same_tokens = text.tokenize_cleaned(cleaned) == text.tokenize(cleaned)
        return same_tokens & (
            text.cleaned_word_count(cleaned) == text.word_count(cleaned)
        )

    assert_outputs_match(
        spark,
        variants_match,
        dict.fromkeys([*jumbles, *short_texts, "we're i'm i'd we've", None], True),
    )


@pytest.mark.parametrize("tokenize", [text.tokenize, text.tokenize_cleaned])
def test_long_texts_are_not_truncated(spark, tokenize):
    size = 500_000
    long_texts = [
        fragment * size + " end" for fragment in ("word ", "<", "a'", "x", "www ")
    ]

    def get_count_and_last_token(value):
        tokens = tokenize(text.clean_text(value))
        return F.struct(F.size(tokens), F.element_at(tokens, -1))

    counts = [size + 1, 1, 3, 2, size + 1]
    assert evaluate(spark, get_count_and_last_token, long_texts) == [
        (count, "end") for count in counts
    ]


def test_parse_rating_distinguishes_missing_from_malformed(spark):
    valid = {"5": 5.0, " 4 ": 4.0, ".5": 0.5, "5e0": 5.0}
    missing = dict.fromkeys([None, "", "N/A", "NaN"], 0.0)
    malformed = dict.fromkeys(["5d", "4,5", " ", "1e999", "Infinity", "none"])
    assert_outputs_match(spark, fields.parse_rating, valid | missing | malformed)


def test_bigrams_skip_punctuation_and_single_letters(spark):
    expected = {
        "Not a BAD, lid": ["not", "bad", "lid", "not bad", "bad lid"],
        "x": [],
        None: [],
    }
    assert_outputs_match(spark, terms.ngram_terms, expected)
    long_words = ["x" * 500_000, "ab " + "x" * 500_000]
    assert evaluate(
        spark, lambda value: F.size(terms.ngram_terms(value)), long_words
    ) == [1, 3]


def test_preview_truncation_and_ellipsis(spark):
    assert_outputs_match(
        spark,
        text.preview,
        {None: "...", "short": "short...", "👍" * 101: "👍" * 100 + "..."},
    )
    ellipsis_if_truncated = {"x" * 100: "x" * 100, "x" * 101: "x" * 100 + "..."}
    assert_outputs_match(
        spark,
        lambda value: text.preview(value, always_ellipsis=False),
        ellipsis_if_truncated,
    )
