"""Tokenize texts with a word-level cache, so each distinct word is encoded only once."""

import json
import os
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm.batches import from_utf8_buffers, sizes_to_offsets, to_utf8_buffers

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 1_000

_BYTE_VALUES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTE_VALUES, list(b" \t\n\v\f\r"))
_IS_GRAPHIC = (_BYTE_VALUES > 32) & (_BYTE_VALUES < 127)
# All non-ASCII whitespace starts with one of these four lead bytes in UTF-8.
_IS_WORD_START = _IS_GRAPHIC | (_BYTE_VALUES >= 0xC0) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class CachingWordEncoder:
    """Splits texts into words at boundaries no token can cross, and caches each word's token ids.

    ``find_boundaries`` returns a mask of the UTF-8 bytes before which it is safe to split.
    ``encode_words`` returns each word's ids as packed ``TOKEN_ID_DTYPE`` bytes.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], Iterable[bytes]],
    ):
        self._cuts = find_boundaries
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = to_utf8_buffers(texts)
        boundaries = np.append(self._cuts(data), True)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        encoded = from_utf8_buffers(data, boundaries).dictionary_encode()
        ids, offsets = to_utf8_buffers(
            self._spellings(encoded.dictionary).take(encoded.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _spellings(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = list(
            self._encode_words(uncached_words.to_numpy(zero_copy_only=False).tolist())
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, pa.large_binary())])
        return self._ids.take(cache_indices)


class JsonTokenizer:
    """Wraps a Hugging Face ``tokenizers`` tokenizer, without adding special tokens or truncating.

    The JSON definition is held in memory, so executors do not need the file.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._splits_like_gpt2 = _splits_like_gpt2(json.loads(self._definition))

    @cached_property
    def encode(self) -> CachingWordEncoder:
        """A callable that encodes texts to token ids and offsets."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_words(words: list[str]) -> Iterable[bytes]:
            for batch_start in range(0, len(words), _WORDS_PER_CALL):
                batch = words[batch_start : batch_start + _WORDS_PER_CALL]
                encoding = tokenizer.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                )
                ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                counts = np.bincount(
                    np.array(encoding.word_ids, int), minlength=len(batch)
                )
                offsets = (sizes_to_offsets(counts) * TOKEN_ID_DTYPE.itemsize).tolist()
                yield from [ids[start:end] for start, end in zip(offsets, offsets[1:])]

        if self._splits_like_gpt2:
            return CachingWordEncoder(_find_gpt2_boundaries, encode_words)
        return CachingWordEncoder(lambda data: np.zeros(len(data), bool), encode_words)


def _find_gpt2_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the GPT-2 pre-tokenizer splits regardless of context.

    Splits occur before the first and last characters of a whitespace run, between a newline and a
    word, and between a letter and a following comma or period.
    """
    is_boundary = np.zeros(len(data), bool)
    is_space = _IS_WHITESPACE[data]
    is_word_start = _IS_WORD_START[data]
    is_letter = (data | 32) - ord("a") < 26
    is_punct = (data == ord(",")) | (data == ord("."))
    is_boundary[1:] = (
        is_space[1:] & _IS_GRAPHIC[data[:-1]] | is_letter[:-1] & is_punct[1:]
    )
    is_boundary[1:] |= (data[:-1] == ord("\n")) & is_word_start[1:]
    is_boundary[:-1] |= is_space[:-1] & is_word_start[1:]
    return is_boundary


def _splits_like_gpt2(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition.get("normalizer"))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _find_gpt2_boundaries(
                np.frombuffer(f"!{token['content']}!".encode(), np.uint8)
            ).any()
            for token in definition["added_tokens"]
        )
    )
