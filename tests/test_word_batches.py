"""Test that Arrow batch text processing matches the column functions. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.functions.terms import extract_sequence_words
from starsift.operators import lookup
from starsift.operators.preparation import prepare
from starsift.operators.preprocessing import Preprocessor
from starsift.operators.sequences import WordIndex
from starsift.sources.small_tables import SizeLimit, create_small_df
from tests.support import get_physical_plan, collect_sorted_rows, settings

TEXT_FRAGMENTS = [
    *"aB7é'_-.\t\n\r\0\xa0İΣ²’👍",
    " ",
    " ",
    " ",
    "n't",
    "'s",
    " the ",
    " lids ",
]


def random_text_reviews(spark):
    """Generate random reviews, starting with 100 null texts and 100 texts without words."""
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(16))) for _ in range(1500)
    ]
    texts = [None] * 100 + [" . "] * 100 + random_texts
    rows = [(i, texts[i // 2], text, "5") for i, text in enumerate(texts)]
    schema = (
        "review_id int, review_title string, review_text string, review_rating string"
    )
    return create_small_df(spark, rows, schema)


@pytest.fixture
def reviews(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        yield random_text_reviews(spark)


def test_arrow_word_counts_and_encoding_match_column_functions(reviews):
    words = reviews.select(
        F.explode(extract_sequence_words(F.col("review_text")))
    ).collect()
    word_counts_df = WordIndex.fit(reviews).words.select("word", "occurrences")
    assert dict(word_counts_df.collect()) == Counter(word for (word,) in words)

    index = WordIndex.fit(reviews, max_words=30)
    encoded_df = index.encode(reviews, "review_id", in_arrow=True)
    assert "regexp" not in get_physical_plan(encoded_df)
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(
        index.encode(reviews, "review_id")
    )


@pytest.mark.parametrize("inline_rows", [0, 100])
def test_arrow_preprocessing_matches_column_functions(
    spark, reviews, monkeypatch, inline_rows
):
    monkeypatch.setattr(
        lookup, "INLINE_LIMIT", SizeLimit(rows=inline_rows, bytes=1 << 20)
    )
    stop_words = create_small_df(spark, zip(["the", "'s", "é"]), "word string")
    lemmas = create_small_df(
        spark, [("lids", "lid"), ("the", "a")], "token string, lemma string"
    )
    preprocessor = Preprocessor(stop_words, lemmas)
    prepared_df = prepare(reviews, preprocessor.in_arrow())
    assert get_physical_plan(prepared_df).count("ArrowEvalPython") == bool(inline_rows)
    assert collect_sorted_rows(prepared_df) == collect_sorted_rows(
        prepare(reviews, preprocessor)
    )
    processed_df = preprocessor.in_arrow().process(reviews, "review_id")
    assert collect_sorted_rows(processed_df) == collect_sorted_rows(
        preprocessor.process(reviews, "review_id")
    )
