"""Tests for each operator on a single row of null, blank or punctuation-only text."""

import pytest

from starsift.llm import jobs
from starsift.llm.edit_embedding import EditEmbedding
from starsift.llm.jaccard import JaccardJoin
from starsift.llm.language_id import LanguageIdentifier
from starsift.llm.licenses import LicenseScanner
from starsift.llm.packing import SequencePacker
from starsift.llm.quality import measure
from starsift.llm.sentence_pieces import SentencePieceCodec
from starsift.llm.span_dedup import SpanDeduplicator
from starsift.llm.tokens import JsonTokenizer, resolve_tokenizer_path
from tests.llm.corpus import documents

TOKENIZER = JsonTokenizer(resolve_tokenizer_path(jobs.BPE_VOCABULARY_FILE))
OPERATORS = {
    "components": JaccardJoin().components,
    "signals": measure,
    "fingerprints": EditEmbedding().fingerprint,
    "languages": LanguageIdentifier({"en": b"the cat sat on the mat"}).predict,
    "pieces": SentencePieceCodec(
        resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    ).encode,
    "licenses": LicenseScanner().scan,
    "sequences": lambda docs: SequencePacker().sequences(
        SequencePacker().cut(docs, TOKENIZER)
    ),
    "spans": SpanDeduplicator().apply,
}


@pytest.mark.parametrize("text", [None, " \n", "?"])
@pytest.mark.parametrize("operator", OPERATORS)
def test_single_row_input_returns_one_row(spark, operator, text):
    assert len(OPERATORS[operator](documents(spark, [(1, text)])).collect()) == 1
