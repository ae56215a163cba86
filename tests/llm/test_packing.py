"""Tests for sequence packing, checked against the reference tokenizer and optimality conditions."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import jobs
from starsift.llm.packing import SequencePacker
from starsift.llm.packing_plan import (
    enumerate_exact_fits,
    plan_windows,
    solve_repeat_counts,
)
from starsift.llm.tokens import JsonTokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentences,
    read_column_by_id,
)
from tests.support import collect_sorted_rows

VOCABULARY = resolve_tokenizer_path(jobs.BPE_VOCABULARY_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(VOCABULARY))
WORDWISE_TOKENIZER = JsonTokenizer(VOCABULARY)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\xa0\x85 　.,'sa1é日🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
HISTOGRAMS = st.lists(
    st.integers(0, 9) | st.integers(0, 10**12), min_size=1, max_size=24
)
examples = settings(deadline=None, derandomize=True, database=None, max_examples=500)


def ids_of(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@examples
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_wordwise_encoding_matches_reference_tokenizer(texts):
    ids, offsets = WORDWISE_TOKENIZER.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_encode_whole_texts():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Don't  STOP,\nnow."
    ids, _ = JsonTokenizer(path).encode(pa.array([text, " "]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


@examples
@given(HISTOGRAMS, st.integers(1, 4))
def test_plan_assigns_each_chunk_exactly_once(counts, depth):
    assigned = Counter()
    for sizes, repeats in plan_windows(np.array([0, *counts]), depth):
        assert sum(sizes) <= len(counts) and repeats > 0
        assigned.update({size: sizes.count(size) * repeats for size in sizes})
    assert assigned == Counter(dict(enumerate(counts, start=1)))


@examples
@given(HISTOGRAMS)
def test_repeat_counts_satisfy_optimality_conditions(counts):
    histogram = np.array([0, *counts])
    combinations = np.array(list(enumerate_exact_fits(len(counts), 3, len(counts))))
    matrix = np.array(
        [np.bincount(sizes, minlength=len(histogram))[1:] for sizes in combinations]
    )
    repeats = solve_repeat_counts(combinations, histogram)
    negative_gradient = matrix @ (counts - repeats @ matrix) / max(*counts, 1)
    assert repeats.min() >= 0 and negative_gradient.max() < 1e-7
    assert np.allclose(negative_gradient[repeats > 0], 0, atol=1e-7)


def test_plan_outperforms_first_fit_decreasing():
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    assert plan_windows(histogram, 3) == [((4, 3, 3), 1000)]


def test_packed_sequences_preserve_document_tokens(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_sentences(0, 3_000),
                *(random_sentences(i, i % 4, i) for i in range(1, 40)),
            ]
        )
    ]
    rows += [(None, "no id"), rows[3]]
    packer = SequencePacker(window=64, step=3, pad_id=-1)
    docs = documents(spark, rows).selectExpr("*", "1 AS length", "2 AS ids")
    sequences = packer.sequences(packer.cut(docs, JsonTokenizer(VOCABULARY))).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))

    actual_chunks = Counter()
    for row in sequences:
        *chunks, padding = np.split(row.input_ids, np.cumsum(row.lengths))
        assert sum(row.lengths) == row.n_tokens and set(padding) <= {-1}
        assert len(row.input_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 64
        )
        actual_chunks.update(zip(row.doc_ids, row.starts, map(tuple, chunks)))
    tokenized = [(doc_id, (*ids_of(text), 1)) for doc_id, text in rows]
    expected_chunks = [
        (i, start, ids[start : start + 64])
        for i, ids in tokenized
        for start in range(0, len(ids), 64)
    ]
    assert actual_chunks == Counter(expected_chunks)


def test_job_packs_contiguously_with_high_utilization(spark, medium_tables):
    tokens_by_doc = {
        i: [*ids_of(text), 1]
        for i, text in read_column_by_id(medium_tables, "documents", "text").items()
    }
    chunks = jobs.pack_documents(spark, medium_tables).collect()
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.ids_crc32) == (
            doc_offsets[chunk.doc_id],
            zlib.crc32(token_ids),
        )
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        doc_offsets == {i: len(ids) for i, ids in tokens_by_doc.items()}
        and max(seq_lengths.values()) <= 2048
    )
    assert sum(seq_lengths.values()) >= 0.98 * 2048 * len(seq_lengths)


@pytest.mark.parametrize("count", [0, 500])
def test_assignments_are_independent_of_partitioning(spark, count):
    rows = [(i, 0, 700) for i in range(count)]
    chunks = documents(spark, rows, "doc_id long, start long, length long")
    assignments = collect_sorted_rows(SequencePacker().place(chunks))
    assert len(assignments) == count
    assert assignments == collect_sorted_rows(
        SequencePacker().place(chunks.repartition(7, "doc_id"))
    )
