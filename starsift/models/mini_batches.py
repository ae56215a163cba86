"""Build mini-batches from labelled texts.

Mini-batches are small enough that NumPy call overhead outweighs the computation, so everything
that is independent of the model weights is precomputed for many mini-batches at once.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.models.arrays import flatten_with_offsets

# To limit padding, longer texts are bucketed only with texts of at least half their length.
_SHORT_TEXT_WORDS = 16


class MiniBatch(NamedTuple):
    """A batch of texts laid out for embedding pooling and backpropagation."""

    labels: np.ndarray
    lengths: np.ndarray
    # Distinct word IDs, and each word's weight in each text's pooled embedding.
    words: np.ndarray
    shares: np.ndarray
    # Flattened, concatenated blocks with the given shapes. Each block has one column of word IDs
    # per text. Shorter texts are padded at the end, and ``gaps`` holds the padding indices.
    blocks: np.ndarray
    shapes: list[list[int]]
    gaps: np.ndarray
    columns: np.ndarray

    def sums(self, embedding: np.ndarray) -> np.ndarray:
        """Sum each text's word embeddings in word order."""
        vectors = embedding.take(self.blocks, axis=0)
        sums = []
        start = 0
        vectors[self.gaps] = 0
        for height, width in self.shapes:
            sums.append(
                np.add.reduce(
                    vectors[start : start + height * width].reshape(height, -1)
                )
            )
            start += height * width
        return (
            np.concatenate(sums)
            .reshape(len(self.columns), -1)
            .take(self.columns, axis=0)
        )


def mini_batches(
    texts: pa.ListArray, labels: np.ndarray, size: int, kind: np.dtype
) -> Iterator[MiniBatch]:
    """Yield batches of up to ``size`` non-empty word ID lists, with ``shares`` of dtype ``kind``."""
    ids, offsets = flatten_with_offsets(texts)
    lengths = np.diff(offsets)
    layouts = zip(
        _batch_word_weights(ids, lengths, size, kind), _blocks(ids, lengths, size)
    )
    for start, (word_weights, block_layout) in zip(range(0, len(texts), size), layouts):
        batch_slice = slice(start, start + size)
        yield MiniBatch(
            labels[batch_slice], lengths[batch_slice], *word_weights, *block_layout
        )


def _batch_word_weights(
    ids: np.ndarray, lengths: np.ndarray, size: int, kind: np.dtype
) -> Iterator:
    """Yield each mini-batch's distinct word IDs (``words``) and pooling weights (``shares``)."""
    (batch, column), vocab_size = (
        np.divmod(np.arange(len(lengths)), size),
        int(ids.max()) + 1,
    )
    keys = (batch * vocab_size * size + column).repeat(lengths) + ids.astype(
        np.int64
    ) * size
    keys, term_freqs = np.unique(keys, return_counts=True)
    words, doc_freqs = np.unique(keys // size, return_counts=True)
    widths = np.bincount(batch)
    batch_bounds = np.arange(batch[-1] + 2)
    word_offsets = words.searchsorted(batch_bounds * vocab_size)
    key_offsets = keys.searchsorted(batch_bounds * vocab_size * size)

    batch = keys // (vocab_size * size)
    column = keys - (words * size).repeat(doc_freqs)
    scales = (lengths**-0.5)[batch * size + column]
    values = scales.astype(kind)
    repeat_indices = np.arange(len(keys)).repeat(term_freqs - 1)
    np.add.at(values, repeat_indices, scales[repeat_indices])
    row = np.arange(len(words)).repeat(doc_freqs) - word_offsets[batch]
    flat_indices = row * widths[batch] + column
    words = words - words // vocab_size * vocab_size
    for width, word_slice, key_slice in zip(
        widths.tolist(),
        _offsets_to_slices(word_offsets),
        _offsets_to_slices(key_offsets),
    ):
        word_weights = np.zeros((word_slice.stop - word_slice.start, width), kind)
        word_weights.put(flat_indices[key_slice], values[key_slice])
        yield words[word_slice], word_weights


def _blocks(ids: np.ndarray, lengths: np.ndarray, size: int) -> Iterator:
    """Bucket each mini-batch by text length and yield its ``blocks, shapes, gaps, columns``."""
    batch, (_, bucket) = np.arange(len(lengths)) // size, np.frexp(
        lengths.clip(_SHORT_TEXT_WORDS) - 1
    )
    keys, block, widths = np.unique(
        batch * 64 + bucket, return_inverse=True, return_counts=True
    )
    order = block.argsort()
    text_offsets = _sizes_to_offsets(widths)
    heights = np.maximum.reduceat(lengths[order], text_offsets[:-1])
    ranks = order.argsort()
    starts = _sizes_to_offsets(heights * widths)
    strides = widths[block]

    base_indices = (
        starts[block]
        + ranks
        - text_offsets[block]
        - _sizes_to_offsets(lengths)[:-1] * strides
    )
    flat_indices = base_indices.repeat(lengths) + np.arange(len(ids)) * strides.repeat(
        lengths
    )
    blocks = np.zeros(starts[-1], np.intp)
    is_padding = np.ones(starts[-1], bool)
    blocks[flat_indices], is_padding[flat_indices] = ids, False

    shapes = np.column_stack([heights, widths]).tolist()
    columns = ranks % size
    block_offsets = keys.searchsorted(np.arange(batch[-1] + 2) * 64)
    batch_offsets = block_offsets, starts[block_offsets], text_offsets[block_offsets]
    for block_slice, id_slice, text_slice in zip(
        *map(_offsets_to_slices, batch_offsets)
    ):
        yield blocks[id_slice], shapes[block_slice], is_padding[id_slice].nonzero()[
            0
        ], columns[text_slice]


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], sizes.cumsum()])


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(offsets.tolist())]
