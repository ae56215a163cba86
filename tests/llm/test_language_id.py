"""Tests for language identification on held-out data and two synthetic languages."""

import zlib

import pytest

from starsift.llm import jobs
from starsift.llm.language_id import LanguageIdentifier
from tests.llm.corpus import collect_by_id, documents, random_words, read_column_by_id
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, lang string"
VOCABULARIES = {"aa": random_words(1, 300), "bb": random_words(2, 300)}


def generate_text(lang: str, seed: int, num_words: int = 80) -> str:
    words = VOCABULARIES[lang]
    return " ".join(
        words[zlib.crc32(f"{seed}/{i}".encode()) % len(words)] for i in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (i, generate_text(lang, i), lang) for i in range(40) for lang in VOCABULARIES
    ]
    rows += [
        (None, None, "none"),
        (1, "1 2 3", "digits"),
        (2, generate_text("aa", 99), None),
    ]
    return LanguageIdentifier.fit(documents(spark, rows, DOCS_SCHEMA))


def test_held_out_accuracy(spark, large_tables):
    actual = collect_by_id(jobs.identify_languages(spark, large_tables))
    langs = read_column_by_id(large_tables, "documents", "lang")
    quality = read_column_by_id(large_tables, "labels", "quality")
    held_out = {i for i in langs if zlib.crc32(str(i).encode()) % 5 == 0}
    assert (
        actual.keys() == langs.keys()
        and {i for i in actual if actual[i].held_out} == held_out
    )
    assert sum(actual[i].lang_pred == langs[i] for i in held_out) >= 0.98 * len(
        held_out
    )
    high_quality_rows = [actual[i] for i in held_out if quality.get(i) == 1]
    assert sum(row.accepted for row in high_quality_rows) >= 0.99 * len(
        high_quality_rows
    )
    assert all(0 <= row.score <= 1 for row in actual.values())


def test_predict_uses_full_text_and_rejects_low_margins(spark, identifier):
    texts = [
        generate_text("aa", 100),
        generate_text("aa", 101, 2_000) + " " + generate_text("bb", 102, 200_000),
    ]
    texts += ["Это совсем другой язык. " * 9, None, "", "12 + 34"]
    actual = collect_by_id(identifier.predict(documents(spark, enumerate(texts))))
    predictions = [(actual[i].lang_pred, actual[i].accepted) for i in range(len(texts))]
    assert predictions == [
        ("aa", True),
        ("bb", True),
        ("aa", False),
        *[("und", False)] * 3,
    ]


def test_filter_returns_accepted_rows_unchanged(spark, identifier):
    rows = [(generate_text("bb", 100), "own", None)] * 2 + [(None, "own", 1)]
    docs = documents(spark, rows, "text string, score string, `accepted.by` int")
    assert collect_sorted_rows(identifier.apply(docs)) == rows[:2]


def test_save_and_load_round_trip(store, identifier):
    identifier.save(store, "languages")
    assert list(identifier.dictionaries) == ["aa", "bb"]
    assert LanguageIdentifier.load(store, "languages") == identifier


@pytest.mark.parametrize("lang", ["aa", None])
def test_fit_supports_single_language_or_unlabelled_data(spark, lang):
    docs = documents(
        spark, [(i, generate_text("aa", i), lang) for i in range(20)], DOCS_SCHEMA
    )
    actual = (
        LanguageIdentifier.fit(docs)
        .predict(docs)
        .select("lang_pred", "accepted")
        .distinct()
    )
    assert collect_sorted_rows(actual) == [(lang or "und", True)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], DOCS_SCHEMA)
    assert LanguageIdentifier.fit(docs).apply(docs).count() == 0
