"""Tests for span deduplication, checked against a sequential single-pass reference."""

import random
import re
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import jobs
from starsift.llm.sentences import Sentences
from starsift.llm.span_dedup import MIN_FRAGMENT_WORDS, SpanDeduplicator
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_sentences,
    read_column_by_id,
    split_words,
)
from tests.support import collect_sorted_rows

SENTENCE = re.compile(r"""(?sa)(?=\S).*?(?:[.!?]["')\]”’»]?(?=\s)|[\n。！？।]|\Z)\s*""")


def brute_force(texts: dict, dedup: SpanDeduplicator) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        sentences = SENTENCE.findall(text or "")
        normalized = ["".join(split_words(sentence)).encode() for sentence in sentences]

        def is_long_enough(span: tuple) -> bool:
            n_bytes = sum(map(len, normalized[slice(*span)]))
            n_sentences = span[1] - span[0]
            return (
                n_bytes >= dedup.ample_bytes
                or n_bytes >= dedup.min_bytes
                and n_sentences >= dedup.sentences
            )

        spans, duplicate_positions = set(), set()
        for i in range(len(normalized)):
            spans.add(
                next(
                    filter(
                        is_long_enough,
                        ((i, end + 1) for end in range(i, len(normalized))),
                    ),
                    None,
                )
            )
            spans.add(
                next(
                    filter(
                        is_long_enough, ((start, i + 1) for start in range(i, -1, -1))
                    ),
                    None,
                )
            )
        sentence_words = [re.findall(r"(?a)\S+\s*", sentence) for sentence in sentences]
        words, boundaries = list(chain(*sentence_words)), [
            0,
            *accumulate(map(len, sentence_words)),
        ]
        spans = {(boundaries[start], boundaries[end]) for start, end in spans - {None}}
        for start in chain(
            boundaries, (boundary - dedup.open_words for boundary in boundaries)
        ):
            if 0 <= start <= len(words) - dedup.open_words:
                spans.add((start, start + dedup.open_words))

        for start, end in sorted(spans):
            if (content := "".join(split_words("".join(words[start:end])))) in seen:
                duplicate_positions.update(range(start, end))
            seen.add(content)
        overlaps = [
            (duplicate_positions.intersection(range(a, b)), b - a)
            for a, b in pairwise(boundaries)
        ]
        removals = [
            overlap
            for overlap, n_words in overlaps
            if len(overlap) >= min(n_words, MIN_FRAGMENT_WORDS)
        ]
        removed_positions = set(chain(*removals))
        deduplicated = "".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id] = (
            text and re.match(r"\s*", text, re.A)[0] + deduplicated,
            len(normalized),
            len(removals),
        )
    return results


def collect_results(df) -> dict:
    return {
        i: (row.text, row.n_sentences, row.n_removed)
        for i, row in collect_by_id(df).items()
    }


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.lists(st.text(' \n\t.!"”。aé\xa0'), min_size=1, max_size=4))
def test_sentence_splitting_is_independent_of_adjacent_texts(texts):
    batch = Sentences.of(pa.array(texts))
    sentences = [sentence.strip(" \n\t") for sentence in batch.texts().to_pylist()]
    expected = [
        [sentence.strip(" \n\t") for sentence in SENTENCE.findall(text)]
        for text in texts
    ]
    assert [
        sentences[a:b] for a, b in zip(batch.offsets, batch.offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    "dedup", [SpanDeduplicator(), SpanDeduplicator(2, 1, 10**9, 10**9)]
)
def test_matches_brute_force_on_shuffled_sentences(spark, dedup):
    rng = random.Random(2)
    pool = [
        random_sentences(seed, 1, length)
        for seed, length in enumerate([1, 1, 2, 4, 6, 9, 9, 14, 40])
    ]
    texts = [
        rng.choice(" \n").join(rng.choices(pool, k=rng.randint(1, 25)))
        for _ in range(60)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                *EDGE_CASE_TEXTS,
                random_sentences(1, 20_000) * 2,
            ]
        )
    )
    assert collect_results(dedup.apply(documents(spark, texts.items()))) == brute_force(
        texts, dedup
    )


def test_job_matches_brute_force(spark, medium_tables):
    expected = brute_force(
        read_column_by_id(medium_tables, "documents", "text"), SpanDeduplicator()
    )
    assert (
        collect_results(jobs.remove_repeated_passages(spark, medium_tables)) == expected
    )


@pytest.mark.parametrize(
    "passage",
    [random_sentences(0, 6), random_sentences(0, 1, 55), random_sentences(0, 55, 1)],
)
def test_keeps_only_first_occurrence_of_duplicate_passage(spark, passage):
    texts = {
        i: f"{random_sentences(i, 4)}\n{passage} Yes. No. {random_sentences(1000 + i, 4)}"
        for i in range(1, 300)
    }
    docs = documents(spark, [*texts.items(), (0, "Yes. No. Yes.")])
    rows_by_id = collect_by_id(SpanDeduplicator().apply(docs))
    assert rows_by_id[1].text == texts[1] and rows_by_id[0].n_removed == 0
    assert all(
        rows_by_id[i].text
        == f"{random_sentences(i, 4)}\n{random_sentences(1000 + i, 4)}"
        for i in range(2, 300)
    )


def test_detects_mid_sentence_duplicate_with_one_boundary_at_any_position(spark):
    texts, contexts = {}, {}
    for boundary in range(1, 50):
        passage = f"{random_sentences(boundary, 1, boundary)} {random_sentences(100 + boundary, 1, 50 - boundary)[:-1]}"
        for doc_id in (boundary, 100 + boundary):
            contexts[doc_id] = random_sentences(1000 + doc_id, 3)[
                :-1
            ], random_sentences(2000 + doc_id, 3)
            texts[doc_id] = f" {passage} ".join(contexts[doc_id])
    rows_by_id = collect_by_id(
        SpanDeduplicator().apply(documents(spark, texts.items()))
    )
    for boundary in range(1, 50):
        deduplicated, (prefix, suffix) = (
            rows_by_id[100 + boundary].text,
            contexts[100 + boundary],
        )
        assert rows_by_id[boundary].text == texts[boundary]
        assert deduplicated.startswith(prefix) and deduplicated.endswith(suffix)
        assert (
            len(split_words(deduplicated))
            <= len(split_words(texts[100 + boundary])) - 25
        )


def test_preserves_coincidental_word_matches_next_to_duplicate_passage(spark):
    passage = random_sentences(0, 4, 11)
    suffixes = [f"It was the {random_sentences(seed, 2)}" for seed in (1, 2)]
    docs = documents(spark, enumerate(f"{passage} {suffix}" for suffix in suffixes))
    assert collect_by_id(SpanDeduplicator().apply(docs))[1].text == suffixes[1]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text = random_sentences(1, 5)
    rows = [(text, key, "own", 9) for key in (1, 1, 2, None)]
    docs = documents(spark, rows, "body string, key int, repeats string, n_removed int")
    result = SpanDeduplicator().apply(docs, id_col="key", text="body")
    assert result.columns == ["body", "key", "repeats", "n_sentences", "n_removed"]
    expected = [
        ("", 2, "own", 5, 5),
        *[(text, key, "own", 5, 0) for key in (1, 1, None)],
    ]
    assert collect_sorted_rows(result) == expected


def test_handles_empty_input(spark):
    assert SpanDeduplicator().apply(documents(spark, [])).count() == 0
