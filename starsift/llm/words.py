"""Vectorized tokenization and word n-gram hashing for batches of texts, using flat arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starsift.llm.batches import sizes_to_offsets, offsets_to_segment_ids

# Multipliers from the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary`` and ``offsets`` delimit texts.

    A word is a run of characters other than ASCII whitespace.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, codes[is_word], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum word values per text, given one value for each vocabulary entry."""
        word_values = vocab_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.diff(sizes_to_offsets(word_values)[self.offsets])

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of the n-gram starting at each word, and a mask of complete n-grams.

        Near the end of a text, the hash covers only the remaining words.
        """
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[self.codes]
        remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(word_hashes)
        )
        ngram_hashes = word_hashes.copy()
        for shift in range(1, ngram_size):
            extended_hashes = mix64(ngram_hashes[:-shift]) + word_hashes[shift:]
            np.copyto(
                ngram_hashes[:-shift], extended_hashes, where=remaining[:-shift] > shift
            )
        return mix64(ngram_hashes), remaining >= ngram_size
