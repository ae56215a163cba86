"""Vectorised Arrow implementations of the tokenisers in :mod:`starsift.functions.terms`.

Spark handles lowercasing and classifies non-ASCII characters, so the tokens do not depend on
Arrow's Unicode version. The Arrow code only splits on ASCII delimiter bytes.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.expressions import let
from starsift.functions.terms import NGRAM_WORD_PATTERN, SEQUENCE_WORD_PATTERN
from starsift.functions.text import matches, null_to_empty


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch, in order.

    For each word, ``rows`` holds its source row index and ``codes`` its index into ``distinct``.
    """

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def positions_in(self, vocab: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocab``, or ``len(vocab)`` if it is out of vocabulary."""
        return (
            pc.index_in(self.distinct, vocab)
            .fill_null(len(vocab))
            .to_numpy()[self.codes]
        )


def prepare_sequence_text(text: Column) -> Column:
    """Normalise text for :func:`tokenize_sequence_batch`."""
    return F.lower(null_to_empty(text))


def prepare_ngram_text(text: Column) -> Column:
    """Normalise text for :func:`tokenize_ngram_batch`."""

    def pretokenize_non_ascii(lower: Column) -> Column:
        is_ascii = F.length(lower) == F.octet_length(lower)
        return F.when(is_ascii, lower).otherwise(
            F.concat_ws(" ", matches(lower, NGRAM_WORD_PATTERN))
        )

    return let(F.lower(null_to_empty(text)), pretokenize_non_ascii)


def tokenize_on_spaces(texts: pa.Array) -> WordBatch:
    """Tokenise a batch of texts using the same rules as ``split_on_spaces``."""
    return _cut(texts, "[^ ]", shortest=1)


def tokenize_sequence_batch(texts: pa.Array) -> WordBatch:
    """Tokenise a batch of texts using the same rules as ``extract_sequence_words``."""
    return _cut(texts, SEQUENCE_WORD_PATTERN, shortest=1)


def tokenize_ngram_batch(texts: pa.Array) -> WordBatch:
    """Tokenise a batch of texts using the same rules as ``extract_ngram_words``."""
    return _cut(texts, r"\w", shortest=2)


def build_ngram_keys(
    row_ids: np.ndarray, codes: np.ndarray, radix: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and key of every unigram and bigram. A unigram's key is its code."""
    same_row = row_ids[1:] == row_ids[:-1]
    bigram_keys = encode_pair_keys(codes[:-1][same_row], codes[1:][same_row], radix)
    return np.concatenate([row_ids, row_ids[1:][same_row]]), np.concatenate(
        [codes, bigram_keys]
    )


def encode_pair_keys(first: np.ndarray, second: np.ndarray, radix: int) -> np.ndarray:
    """Encode pairs of codes below ``radix`` as int64 keys. For unigrams, ``first`` is -1."""
    return (first.astype(np.int64) + 1) * radix + second


def group_by_row(
    values: np.ndarray | pa.Array, row_ids: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        row_ids.searchsorted(np.arange(row_count + 1)), values
    )


def _cut(texts: pa.Array, char_pattern: str, shortest: int) -> WordBatch:
    byte_table = bytes(
        b if b > 127 or re.match(char_pattern, chr(b)) else ord(" ") for b in range(256)
    )
    validity, offsets, data = texts.buffers()
    buffers = [validity, offsets, pa.py_buffer(bytes(data).translate(byte_table))]
    space_delimited = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    tokens = pc.split_pattern(space_delimited, " ")
    is_word = pc.greater_equal(pc.binary_length(tokens.values), shortest)
    words = tokens.values.filter(is_word).cast(pa.string()).dictionary_encode()
    row_ids = pc.list_parent_indices(tokens).filter(is_word)
    return WordBatch(row_ids.to_numpy(), words.indices.to_numpy(), words.dictionary)
