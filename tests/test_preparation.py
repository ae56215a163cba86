"""Tests for labelling, preparation and feature options and validation. All reviews are synthetic."""

import math

import pytest

from starsift.errors import MissingColumnsError, NotFittedError
from starsift.operators.features import with_lexicon_features
from starsift.operators.preparation import RAW_COLUMNS, label_reviews, prepare
from starsift.operators.preprocessing import Preprocessor, english_stop_words
from starsift.operators.sequences import LabelIndex, WordIndex
from starsift.operators.tfidf import TfidfVocabulary
from starsift.sources.small_tables import create_small_df
from tests.support import create_input_df, make_review_row, collect_sorted_rows


@pytest.fixture(scope="module")
def preprocessor(spark):
    lemmas = create_small_df(
        spark, [("boxes", "box"), ("box", "crate")], "token string, lemma string"
    )
    return Preprocessor(english_stop_words(spark), lemmas)


@pytest.fixture(scope="module")
def fruit(spark):
    texts = ["fig fig pear", "fig plum", "fig pear", None]
    return create_input_df(
        spark,
        "product_reviews",
        [make_review_row(i, text) for i, text in enumerate(texts)],
    )


def test_rating_thresholds_are_configurable(spark):
    reviews = create_input_df(
        spark,
        "product_reviews",
        [make_review_row(i, rating=str(i)) for i in (1, 2, 4, 5)],
    )
    labelled = label_reviews(reviews, positive_from=5, negative_up_to=1)
    expected = [(1, "negative"), (2, "neutral"), (4, "neutral"), (5, "positive")]
    assert collect_sorted_rows(labelled.select("review_id", "sentiment")) == expected


@pytest.mark.parametrize("column", RAW_COLUMNS)
def test_missing_required_column_raises(fruit, preprocessor, column):
    with pytest.raises(MissingColumnsError, match=column):
        prepare(fruit.drop(column), preprocessor)


@pytest.mark.parametrize(
    "clean_title, expected", [(False, "This 1 ! . box"), (True, ". box")]
)
def test_title_is_cleaned_only_when_enabled(spark, preprocessor, clean_title, expected):
    reviews = create_input_df(
        spark, "product_reviews", [make_review_row(1, "The BOXES", title="This 1!")]
    )
    prepared = prepare(reviews, preprocessor, clean_title=clean_title)
    assert prepared.first().processed_text == expected


def test_drop_unrated_filters_missing_ratings(spark, preprocessor):
    rows = [
        make_review_row(1, rating=None),
        make_review_row(2, rating="N/A"),
        make_review_row(3, rating="five"),
    ]
    prepared = prepare(
        create_input_df(spark, "product_reviews", rows), preprocessor, drop_unrated=True
    )
    assert collect_sorted_rows(prepared.select("review_id", "sentiment")) == [
        (3, "neutral")
    ]


def test_sampling_runs_before_empty_reviews_are_dropped(spark, preprocessor):
    rows = [make_review_row(i, "kettle" if i % 2 else "the") for i in range(200)]
    prepared = prepare(
        create_input_df(spark, "product_reviews", rows), preprocessor, sample_size=100
    )
    assert 30 < prepared.count() < 70


def test_lexicons_are_configurable(fruit):
    features = with_lexicon_features(fruit, "review_text", ["fig", "pear"], ["plum"])
    ratios = collect_sorted_rows(features.select("review_id", "sentiment_ratio"))
    assert ratios == [(0, 3.0), (1, 1.0), (2, 3.0), (3, 1.0)]


@pytest.mark.parametrize(
    "limits, expected",
    [
        ({"max_features": 2}, ["fig", "fig pear"]),
        ({"min_reviews": 2}, ["fig", "fig pear", "pear"]),
        ({"min_reviews": 2, "max_review_share": 0.5}, ["fig pear", "pear"]),
        ({"min_reviews": 9}, []),
    ],
)
def test_vocabulary_limits(fruit, limits, expected):
    terms = TfidfVocabulary.fit(fruit, **limits).terms
    assert collect_sorted_rows(terms.select("term_index", "term")) == list(
        enumerate(expected)
    )


def test_saved_vocabulary_produces_l2_normalized_vectors(fruit, store):
    TfidfVocabulary.fit(fruit, max_features=2).save(store, "vocabulary")
    loaded = TfidfVocabulary.load(store, "vocabulary")
    vectors = dict(
        loaded.with_vectors(fruit, "review_id")["review_id", "features"].collect()
    )
    weights = [2 * (math.log(5 / 4) + 1), math.log(5 / 3) + 1]
    assert list(vectors[0]) == pytest.approx(
        [w / math.hypot(*weights) for w in weights]
    )
    assert list(vectors[3]) == [0, 0]


@pytest.mark.parametrize("fitted", [TfidfVocabulary, WordIndex, LabelIndex])
def test_load_before_fit_raises(store, fitted):
    with pytest.raises(NotFittedError):
        fitted.load(store, "anything")


def test_saved_label_index_round_trips_labels(spark, store):
    labels = create_small_df(spark, zip(["b", "a", "B", "a", None]), "truth string")
    LabelIndex.fit(labels, "truth").save(store, "labels")
    index = LabelIndex.load(store, "labels")
    decoded = index.decode(index.encode(labels, "truth"))
    expected = {("B", 0, "B"), ("a", 1, "a"), ("b", 2, "b"), (None, None, None)}
    assert (
        set(collect_sorted_rows(decoded.select("truth", "label_id", "label")))
        == expected
    )


def test_binary_labels_use_label_id_as_target(spark):
    labels = create_small_df(spark, zip(["no", "yes"]), "truth string")
    encoded = LabelIndex.fit(labels, "truth").encode(labels, "truth")
    assert collect_sorted_rows(encoded) == [("no", 0, [0]), ("yes", 1, [1])]
