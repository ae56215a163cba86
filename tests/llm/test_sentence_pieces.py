"""Tests for subword lattice search, checked with ``sentencepiece``, brute force and round trips."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starsift.llm import jobs
from starsift.llm.piece_lattice import PieceLattice
from starsift.llm.sentence_pieces import SentencePieceCodec
from starsift.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_sentences,
    read_column_by_id,
)
from tests.support import collect_sorted_rows

MODEL = resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL))
CODEC = SentencePieceCodec(MODEL)
ONE_LONG_WORD = random_sentences(1, 5_000).replace(" ", "")
TEXTS = [
    *EDGE_CASE_TEXTS,
    "<s> </s> <unk> <0x41>",
    " " * 37 + "x",
    "=" * 999,
    ONE_LONG_WORD,
]
VOCABULARIES = st.dictionaries(
    st.text("ab", min_size=2, max_size=5), st.integers(-9, -1)
)
examples = settings(deadline=None, derandomize=True, database=None, max_examples=300)


def all_segmentations(word: str, pieces) -> list[list[str]]:
    prefixes = [piece for piece in pieces if word.startswith(piece)]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in all_segmentations(word[len(prefix) :], pieces)
    ] or [[]]


@examples
@given(VOCABULARIES, st.text("ab", max_size=10))
def test_lattice_finds_highest_scoring_segmentation(scores, word):
    scores = {**scores, "a": -3, "b": -4}
    pieces = PieceLattice(scores, by_merges=False).cut(word)
    best_score = max(
        sum(map(scores.get, segmentation))
        for segmentation in all_segmentations(word, scores)
    )
    assert "".join(pieces) == word and sum(map(scores.get, pieces)) == best_score


@examples
@given(VOCABULARIES, st.text("ab", max_size=24))
def test_lattice_matches_greedy_bpe_merges(scores, word):
    scores, pieces = {**scores, "a": 0, "b": 0}, list(word)
    while merges := [
        i for i in range(len(pieces) - 1) if pieces[i] + pieces[i + 1] in scores
    ]:
        i = max(merges, key=lambda i: scores[pieces[i] + pieces[i + 1]])
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    assert PieceLattice(scores, by_merges=True).cut(word) == pieces


@examples
@given(st.lists(st.text() | st.text(" \n.▁the-inré"), min_size=1, max_size=3))
def test_encoding_matches_reference_tokenizer(texts):
    assert CODEC._encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_edge_case_texts_round_trip(spark):
    codec = SentencePieceCodec(MODEL)
    encoded = codec.encode(
        documents(spark, enumerate(TEXTS)).selectExpr("*", "1 AS piece_ids")
    )
    rows_by_id = collect_by_id(
        encoded.withColumn("decoded", codec.decode(spark, "piece_ids"))
    )
    for doc_id, text in enumerate(TEXTS):
        assert rows_by_id[doc_id][2:] == (
            REFERENCE_TOKENIZER.encode(text or ""),
            text or "",
        )


def test_unigram_encoding_matches_reference_tokenizer(tmp_path):
    # Appending a second trainer spec overrides the model type without changing the vocabulary.
    path = tmp_path / "unigram.model"
    path.write_bytes(MODEL.read_bytes() + bytes([0x12, 0x02, 0x18, 0x01]))
    texts = random_sentences(1, 30).split() + ["международный", "a🧪🧪b"]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert expected != REFERENCE_TOKENIZER.encode(texts)
    assert SentencePieceCodec(path)._encode(pa.array(texts)).to_pylist() == expected


def test_decode_handles_null_special_and_invalid_ids(spark):
    invalid_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, *REFERENCE_TOKENIZER.encode("ok"), 2],
        [None, -1, 10**6],
        [invalid_byte_id],
    ]
    df = documents(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    decoded = sorted(
        collect_sorted_rows(
            df.select("doc_id", SentencePieceCodec(MODEL).decode(spark, "ids"))
        )
    )
    assert [text for _, text in decoded] == ["", "", "ok", " ⁇ " * 3, "�"]


def test_job_encodes_every_document(spark, medium_tables):
    rows_by_id = collect_by_id(jobs.encode_pieces(spark, medium_tables))
    texts = read_column_by_id(medium_tables, "documents", "text")
    expected = {i: REFERENCE_TOKENIZER.encode(text) for i, text in texts.items()}
    assert {i: row.piece_ids for i, row in rows_by_id.items()} == expected
    assert all(row.round_trip for row in rows_by_id.values())


def test_handles_empty_input(spark):
    assert SentencePieceCodec(MODEL).encode(documents(spark, [])).count() == 0
