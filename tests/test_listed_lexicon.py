"""Test lexicon features built from a supplied term list. All texts and terms are synthetic."""

import random
from unittest.mock import patch

import pytest

from starsift.operators import lookup
from starsift.operators.lookup import LookupTable
from starsift.operators.phrases import with_listed_lexicon_features
from starsift.sources.small_tables import SizeLimit, create_small_df
from tests.support import create_input_df, get_physical_plan


def compute_lexicon_features(spark, rows, terms):
    reviews = create_small_df(spark, rows, "review_id bigint, review_text string")
    return with_listed_lexicon_features(
        reviews, create_input_df(spark, "opinion_terms", terms), "review_id"
    )


def collect_term_counts(spark, rows, terms):
    features_df = compute_lexicon_features(spark, rows, terms)
    return features_df.select(
        "review_id", "positive_term_count", "negative_term_count"
    ).collect()


def test_filters_ngrams_by_first_word_before_lookup(spark):
    unmatched_terms = [(" ".join(["never"] * n), "positive") for n in range(1, 20)]
    terms = [("good", "positive"), ("not good", "strong_negative"), *unmatched_terms]
    rows = [(1, "The lid is not bad, the kettle is good.")]
    translate = LookupTable.translate
    with patch.object(
        LookupTable, "translate", autospec=True, side_effect=translate
    ) as spy:
        assert collect_term_counts(spark, rows, terms) == [(1, 1, 0)]
    _, reviews, _, ngrams, _ = spy.call_args.args
    assert reviews.select(ngrams).first()[0] == ["not bad", "good"]


@pytest.mark.parametrize(
    "inline_rows", [1000, 5, 0], ids=["all", "first_words", "nothing"]
)
def test_counts_match_python_reference_for_any_inline_limit(
    spark, monkeypatch, inline_rows
):
    monkeypatch.setattr(
        lookup, "INLINE_LIMIT", SizeLimit(rows=inline_rows, bytes=1 << 20)
    )
    rng = random.Random(1)

    def generate_phrase(words, max_words):
        return " ".join(rng.choices(words, k=rng.randint(1, max_words)))

    polarities = ["positive", "strong_negative"]
    terms = [
        (generate_phrase(["a", "ab", "b's"], 6), rng.choice(polarities))
        for _ in range(60)
    ]
    texts = [generate_phrase(["a", "ab", "b's", "b"], 12) for _ in range(300)]

    def count_terms(text, target_polarity):
        return len(
            {
                term
                for term, polarity in terms
                if polarity == target_polarity and f" {term} " in f" {text} "
            }
        )

    expected = [
        (i, *[count_terms(text, polarity) for polarity in polarities])
        for i, text in enumerate(texts)
    ]
    assert sorted(collect_term_counts(spark, enumerate(texts), terms)) == expected


@pytest.mark.parametrize(
    "inline_rows", [2, 1, 0], ids=["all", "first_words", "nothing"]
)
def test_each_text_is_cleaned_once(spark, monkeypatch, inline_rows):
    monkeypatch.setattr(
        lookup, "INLINE_LIMIT", SizeLimit(rows=inline_rows, bytes=1 << 20)
    )
    terms = [("well", "positive"), ("well made", "positive")]
    assert (
        get_physical_plan(
            compute_lexicon_features(spark, [(1, "Well made")], terms)
        ).count("lower(")
        == 1
    )


def test_counts_terms_per_row_with_duplicate_ids_nulls_and_empty_input(spark):
    terms = [
        ("well", "positive"),
        ("Well-made", "positive"),
        ("well made", "positive"),
        ("well made junk", "moderate_negative"),
        ("made", None),
        ("?!", "positive"),
        (None, "positive"),
    ]
    rows = [
        (1, "well"),
        (1, "WELL made junk"),
        (None, "well made"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    expected = [(1, 1, 0), (1, 2, 1), (None, 2, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    assert collect_term_counts(spark, rows, terms) == expected
    assert collect_term_counts(spark, rows, []) == [
        (review_id, 0, 0) for review_id, _ in rows
    ]
    assert collect_term_counts(spark, [], terms) == []


def test_matches_term_at_end_of_long_text(spark):
    terms = [("very good", "positive"), ("very very bad", "strong_negative")]
    assert collect_term_counts(spark, [(1, "very " * 500_000 + "good")], terms) == [
        (1, 1, 0)
    ]
