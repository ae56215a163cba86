"""Sentence boundary detection for a batch of texts."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from starsift.llm.batches import (
    from_utf8_buffers,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_utf8_buffers,
)
from starsift.llm.words import distinct

# ASCII terminators end a sentence when followed by whitespace, optionally after closing
# punctuation. Full-width and Devanagari terminators do not require whitespace.
SENTENCE_TERMINATORS = ".!?"
CLOSING_PUNCTUATION = "\"')]”’»"
UNSPACED_TERMINATORS = "。！？।"


@dataclass(frozen=True)
class Sentences:
    """The sentences in a batch of texts. Each includes its trailing whitespace; none is blank.

    A sentence ends at a terminator or a line break. ``starts`` holds sentence offsets into the
    UTF-8 buffer ``data``, and ``ink_starts`` into ``ink``, the same buffer with ASCII whitespace
    removed; both end with the buffer length. ``borders`` delimits each text's bytes, and
    ``offsets`` delimits each text's sentences.
    """

    data: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    ink: np.ndarray
    ink_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split ``texts`` into sentences. The input must not contain nulls."""
        data, text_offsets = to_utf8_buffers(texts)
        is_space = _is_whitespace(data)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        candidates = np.setdiff1d(
            _find_positions_after(padded, SENTENCE_TERMINATORS), text_offsets
        )
        candidates = np.concatenate(
            [candidates, _find_positions_after(padded, CLOSING_PUNCTUATION, candidates)]
        )
        ends = [
            candidates[np.append(is_space, True)[candidates]],
            _find_positions_after(padded, "\n" + UNSPACED_TERMINATORS),
        ]

        non_space_idx = np.append(np.flatnonzero(~is_space), len(data))
        stripped_text_offsets = np.searchsorted(non_space_idx, text_offsets)
        stripped_starts = distinct(
            np.searchsorted(non_space_idx, np.concatenate([*ends, text_offsets]))
        )
        offsets = np.searchsorted(stripped_starts, stripped_text_offsets)
        return cls(
            data,
            text_offsets,
            non_space_idx[stripped_starts],
            data[~is_space],
            stripped_starts,
            offsets,
        )

    def by_word(self) -> Self:
        """Return a copy that is also split at the start of every word."""
        non_space_idx = np.append(
            np.flatnonzero(~_is_whitespace(self.data)), len(self.data)
        )
        is_word_start = np.diff(non_space_idx, prepend=0) > 1
        is_word_start[self.ink_starts] = True
        stripped_starts = np.flatnonzero(is_word_start)
        offsets = np.searchsorted(stripped_starts, self.ink_starts[self.offsets])
        return replace(
            self,
            starts=non_space_idx[stripped_starts],
            ink_starts=stripped_starts,
            offsets=offsets,
        )

    def texts(self) -> pa.Array:
        """Return the sentences as strings."""
        return from_utf8_buffers(self.data, self.starts)

    def code_point_bounds(
        self, text_idx: int, start_idx: int, end_idx: int
    ) -> tuple[int, int]:
        """Return a sentence range's code point offsets in its text, without trailing whitespace."""
        start = self.starts[start_idx]
        stop = min(self.starts[end_idx], self.borders[text_idx + 1])
        char_start = np.count_nonzero(
            self.data[self.borders[text_idx] : start] & 0xC0 != 0x80
        )
        return char_start, char_start + len(
            self.data[start:stop].tobytes().rstrip().decode()
        )

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the sentences selected by ``drop_mask`` removed."""
        starts = self.starts[:-1]
        ends = np.minimum(
            self.starts[1:], self.borders[offsets_to_segment_ids(self.offsets) + 1]
        )
        run_boundaries = np.column_stack([starts[drop_mask], ends[drop_mask]]).ravel()
        run_lengths = np.diff(run_boundaries, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        removed_bytes = sizes_to_offsets((ends - starts) * drop_mask)[self.offsets]
        return from_utf8_buffers(self.data[keep_mask], self.borders - removed_bytes)


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - 9 < 5)


def _find_positions_after(
    padded: np.ndarray, chars: str, starts: np.ndarray | None = None
) -> np.ndarray:
    """Return the offset after each match of any of ``chars``, only trying ``starts`` if given."""
    match_ends = []
    for char in chars:
        encoded = char.encode()
        positions = np.flatnonzero(padded == encoded[0]) if starts is None else starts
        for byte in encoded:
            positions = positions[padded[positions] == byte] + 1
        match_ends.append(positions)
    return np.concatenate(match_ends)
