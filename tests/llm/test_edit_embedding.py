"""Tests for edit fingerprints and near-duplicate search against reference implementations."""

import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import edit_embedding, edit_join, jobs
from starsift.llm.edit_distance import each_within, within_edit_distance
from starsift.llm.edit_embedding import EditEmbedding
from starsift.llm.words import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_sentences,
    read_column_by_id,
)
from tests.llm.test_jaccard import reference_components
from tests.support import collect_sorted_rows

EMBEDDING = EditEmbedding()


def reference_fingerprint(text: str) -> str:
    symbols = edit_embedding._encode_symbols(pa.array([text]))[0].tolist()
    multipliers = EMBEDDING._coins(0, 10 * len(text) + 100)[:, :, 0].tolist()
    outputs = []
    for walk in range(EMBEDDING.walks):
        pos, output = 0, []
        while pos < len(text):
            output.append(symbols[pos])
            pos += symbols[pos] * multipliers[len(output) - 1][walk] >> 31 & 1
        outputs.append(output)
    digits = [0] * (EMBEDDING.walks * EMBEDDING.samples)
    for step, reservoir in EMBEDDING._draws:
        if step < len(output := outputs[reservoir // EMBEDDING.samples]):
            hashed = mix64(
                np.array([output[step] + (step << 20 | reservoir)], np.uint64)
            )
            digits[reservoir] = int(hashed[0]) >> 60
    return "".join(f"{digit:x}" for digit in digits)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def with_typos(text: str, count: int, seed: int) -> str:
    rng, characters = random.Random(seed), list(text)
    for _ in range(count):
        pos = rng.randrange(len(characters))
        characters[pos : pos + 1] = rng.choice([[], ["#"], ["#", characters[pos]]])
    return "".join(characters)


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.text("ab🙂", max_size=30), st.text("ab🙂", max_size=30))
def test_within_edit_distance_matches_reference(left, right):
    distance = edit_distance(left, right)
    assert within_edit_distance(left, right, distance) and not within_edit_distance(
        left, right, distance - 1
    )


@pytest.mark.parametrize("columns_per_step", [1, 5, 128])
def test_batch_verification_matches_reference(monkeypatch, columns_per_step):
    monkeypatch.setattr(
        "starsift.llm.edit_distance._COLUMNS_PER_STEP", columns_per_step
    )
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list("aab🙂"), size))
        for size in [0, *rng.integers(30, size=15)]
    ]
    for text in texts:
        distances = np.array([edit_distance(text, other) for other in texts])
        for max_edits in range(25):
            assert (
                each_within(text, texts, max_edits).tolist()
                == (distances <= max_edits).tolist()
            )


def test_near_miss_is_verified_against_cluster_in_few_batches(monkeypatch):
    calls = []

    def spy_each_within(text, candidates, max_edits):
        calls.append(text)
        return each_within(text, candidates, max_edits)

    monkeypatch.setattr(edit_join, "each_within", spy_each_within)
    # Synthetic edits put the last text just beyond the distance threshold from all the others.
    body = random_sentences(0, 30)[:997]
    texts = [f"{i:03}{body}" for i in range(200)] + ["#" * 103 + body[100:]]
    metadata = {"length": 1000, "home": 0, "level": 0, "part": 0, "parts": 1, "tile": 0}
    columns = {name: [value] * len(texts) for name, value in metadata.items()}
    tile = pa.table(
        {"text": texts, "node": range(201), "class": [0] * 200 + [200], **columns}
    )
    compared_pairs = sorted(edit_join._search_tile(tile, Fraction(1, 10)))
    assert compared_pairs == [(200, other, False) for other in range(200)]
    assert len(calls) <= 4


def test_fingerprint_depends_only_on_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_sentences(1, 3),
        random_sentences(2, 400),
        random_sentences(1, 3),
    ]
    docs = documents(spark, enumerate(texts)).selectExpr("*", "1 AS Fingerprint")
    actual = collect_by_id(EMBEDDING.fingerprint(docs))
    expected = [
        (i, text, reference_fingerprint(text or "")) for i, text in enumerate(texts)
    ]
    assert [tuple(actual[i]) for i in range(len(texts))] == expected


def test_similarity_reflects_text_overlap(spark):
    text = random_sentences(1, 2_000)
    other = random_sentences(2, 2_000)
    midpoint = len(text) // 2
    variants = [text, with_typos(text, 5, 1), text[:midpoint] + other[midpoint:], other]
    fingerprints = collect_by_id(
        EMBEDDING.fingerprint(documents(spark, enumerate(variants)))
    )
    pairs = [
        (i, fingerprints[0].fingerprint, row.fingerprint)
        for i, row in fingerprints.items()
    ]
    pairs_df = documents(spark, pairs, "doc_id long, a string, b string")
    similarity = dict(
        collect_sorted_rows(pairs_df.select("doc_id", EMBEDDING.likeness("a", "b")))
    )
    for i, a, b in pairs:
        match_rate = np.mean([x == y for x, y in zip(a, b)])
        assert similarity[i] == pytest.approx(max(0, (match_rate - 1 / 16) / (15 / 16)))
    assert (
        similarity[0] == 1
        and similarity[1] > 0.8
        and 0.35 < similarity[2] < 0.7
        and similarity[3] < 0.2
    )


@pytest.mark.parametrize("part_bytes", [edit_join.PART_BYTES, 1_500])
def test_classes_match_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(edit_join, "PART_BYTES", part_bytes)
    texts = [with_typos(random_sentences(i % 6, 2), i % 5, i) for i in range(90)] + [
        None,
        "",
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    actual = collect_by_id(EMBEDDING.near_duplicates(docs, similarity=0.96))
    texts = [text or "" for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 25 * edit_distance(texts[a], texts[b]) <= max(len(texts[a]), len(texts[b]))
    ]
    assert 50 < len(edges) and len(actual) == len(texts)
    assert {i: row.class_id for i, row in actual.items()} == reference_components(
        actual, edges
    )


@pytest.mark.parametrize("percent", [2, 5, 10])
def test_finds_all_near_duplicates_within_threshold(spark, percent):
    originals = [random_sentences(seed, 1 + seed) for seed in range(50)]
    # The typos are synthetic.
    copies = [
        with_typos(text, len(text) * percent // 100, i)
        for i, text in enumerate(originals)
    ]
    actual = collect_by_id(
        EMBEDDING.near_duplicates(documents(spark, enumerate(originals + copies)))
    )
    assert [actual[i].class_id for i in range(100)] == [*range(50)] * 2


@pytest.mark.parametrize("percent", [0, 4, 10, 30, 100])
def test_chunk_count_filter_accepts_worst_case_edits(percent):
    for length in range(1, 300):
        text, max_edits = random_sentences(length, 10)[:length], length * percent // 100
        # Synthetic edits that maximize either the shift or the number of corrupted chunks.
        edit_positions = {i * length // max_edits for i in range(max_edits)}
        copies = [
            text[max_edits:],
            text[: length - max_edits],
            text[max_edits // 2 :] + "#" * (max_edits // 2),
            "#" * (max_edits // 2) + text[: length - max_edits // 2],
            "".join(
                "🙂" if pos in edit_positions else char for pos, char in enumerate(text)
            ),
        ]
        texts, indices = [*copies, text], np.arange(6)
        lengths = np.array(list(map(len, texts)))
        candidates = edit_join._generate_candidates(
            pa.array(texts),
            lengths,
            lengths * percent // 100,
            indices,
            indices[-1:],
            indices,
        )
        assert sorted(other for _, others in candidates for other in others) == [
            0,
            1,
            2,
            3,
            4,
        ]


def test_finds_near_duplicates_with_few_typos(spark):
    originals = [random_sentences(seed, 40) for seed in range(100)]
    copies = [with_typos(text, 8, seed) for seed, text in enumerate(originals)]
    actual = collect_by_id(
        EMBEDDING.near_duplicates(documents(spark, enumerate(originals + copies)))
    )
    assert all(actual[i].class_id == i for i in range(100))
    assert sum(actual[100 + i].class_id == i for i in range(100)) >= 95


def test_large_cluster_needs_about_one_verification_per_document(spark, monkeypatch):
    round_results = []

    def spy_verify(verify, *args):
        round_results.append(verify(*args))
        return round_results[-1]

    for name in ("_verified", "remaining_links"):
        monkeypatch.setattr(
            edit_embedding, name, partial(spy_verify, getattr(edit_embedding, name))
        )
    texts = [with_typos(random_sentences(0, 20), 4, seed) for seed in range(1_000)]
    actual = collect_by_id(
        EMBEDDING.near_duplicates(documents(spark, enumerate(texts)))
    )
    assert sum(row.class_id == 0 for row in actual.values()) >= 995
    assert sum(df.count() for df in round_results) < 1.1 * len(texts)


def test_job_assigns_exact_duplicates_to_same_class(spark, small_tables):
    actual = collect_by_id(jobs.edit_distance_classes(spark, small_tables))
    class_by_text = {}
    for doc_id, text in read_column_by_id(small_tables, "documents", "text").items():
        assert (
            actual[doc_id].class_id
            == class_by_text.setdefault(text, actual[doc_id].class_id)
            <= doc_id
        )


def test_empty_input_returns_no_rows(spark):
    assert EMBEDDING.near_duplicates(documents(spark, [])).count() == 0
