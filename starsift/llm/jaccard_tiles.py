"""NumPy kernels for the Jaccard join: prefix filtering and pairwise comparison of set blocks."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from starsift.llm.batches import offsets_to_segment_ids, to_utf8_buffers
from starsift.llm.components import label_components
from starsift.llm.words import distinct, run_start_mask, mix64

SET_METADATA_COLUMNS = ["set_id", "doc_id", "n_shingles", "copies"]
# "shingles" and "prefixes" are packed int64 and int8 arrays, respectively.
SET_COLUMNS = [*SET_METADATA_COLUMNS, "shingles", "prefixes"]
PREFIXED_SET_SCHEMA = (
    "set_id long, doc_id long, n_shingles long, copies long, "
    "shingles binary, prefixes binary, anchor long"
)
POSTING_SCHEMA = "name long, shingle long, orders byte"
LINK_SCHEMA = "set_id long, doc_id long, root long, partners long"

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleBlock:
    """A columnar block of shingle sets. Only shingles shared with another set are stored.

    Bit ``k`` of ``prefixes`` is set if the shingle is in its set's prefix under ordering ``k``.
    """

    set_id: np.ndarray
    doc_id: np.ndarray
    n_shingles: np.ndarray
    copies: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        """Build a block from a record batch containing ``SET_COLUMNS``."""
        return cls(
            *[batch[name].to_numpy() for name in SET_METADATA_COLUMNS],
            *_unpack_sets(batch)
        )

    def part(self, start: int, end: int) -> Self:
        """Slice the block to the sets in ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        metadata = [getattr(self, name)[start:end] for name in SET_METADATA_COLUMNS]
        span = slice(offsets[0], offsets[-1])
        return type(self)(
            *metadata, offsets - offsets[0], self.shingles[span], self.prefixes[span]
        )

    def __len__(self) -> int:
        return len(self.set_id)

    def postings(self, order: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and shingles, limited to the prefixes under ``order`` if given."""
        selector = (
            slice(None) if order is None else (self.prefixes >> order & 1).astype(bool)
        )
        return offsets_to_segment_ids(self.offsets)[selector], self.shingles[selector]


def mark_prefixes(
    batches: Iterator[pa.RecordBatch], orders: int
) -> Iterator[pa.RecordBatch]:
    """Compute each set's anchor shingle and its prefix under every ordering.

    Each ordering sorts by ``tier`` (log2 of the shingle's frequency), then by its own salted hash.
    The anchor is the first shingle of the most frequent tier in the prefix, so the many sets with
    a frequent shingle in their prefixes are grouped under a few anchors.
    """
    salts = mix64(np.arange(1, orders + 1, dtype=np.uint64))[:, None]
    order_bits = 1 << np.arange(orders, dtype=np.int8)
    for batch in filter(len, batches):
        packed, prefixes, anchors = [], [], []
        for shingles, tiers, overlap in zip(
            batch["shingle"], batch["tier"], batch["overlap"]
        ):
            shingles = shingles.values.to_numpy()
            tiers = tiers.values.to_numpy()
            sort_keys = (
                tiers.astype(np.uint64) << 56
                | mix64(shingles.view(np.uint64) ^ salts) >> 8
            )
            cutoff_idx = len(shingles) - overlap.as_py()
            in_prefix = (
                sort_keys <= np.partition(sort_keys, cutoff_idx)[:, [cutoff_idx]]
            )
            in_top_tier = tiers == tiers[in_prefix[0]].max()
            packed.append(shingles.tobytes())
            prefixes.append((order_bits @ in_prefix).tobytes())
            anchors.append(shingles[in_top_tier][sort_keys[0, in_top_tier].argmin()])
        columns = [
            *batch.select(SET_METADATA_COLUMNS).columns,
            packed,
            prefixes,
            np.array(anchors),
        ]
        yield pa.record_batch(columns, [*SET_COLUMNS, "anchor"])


def block_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield distinct prefix shingles per batch and ``name``, with a bitmask of their orderings."""
    for batch in filter(len, batches):
        offsets, shingles, prefixes = _unpack_sets(batch)
        names, postings = batch["name"].to_numpy(), []
        for start, end in pairwise(_group_offsets(batch, "name")):
            indices = offsets[start] + np.flatnonzero(
                prefixes[offsets[start] : offsets[end]]
            )
            indices = indices[shingles[indices].argsort()]
            run_starts = np.flatnonzero(run_start_mask(shingles[indices]))
            order_masks = np.bitwise_or.reduceat(prefixes[indices], run_starts)
            postings.append(
                (
                    np.full(len(run_starts), names[start]),
                    shingles[indices[run_starts]],
                    order_masks,
                )
            )
        columns = list(map(np.concatenate, zip(*postings)))
        yield pa.record_batch(columns, ["name", "shingle", "orders"])


def link(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, orders: int
) -> Iterator[pa.RecordBatch]:
    """Yield each linked set's matching document count and component root within each tile.

    The root is the smallest ``doc_id`` reachable in the tile. Input must be sorted by
    ``host, tile, is_guest``. Host sets are compared with guest sets, or self-joined if the tile has
    no guests. Output size is linear in the number of sets in a tile rather than quadratic.
    """
    for batch in _rebatch_by_tile(batches):
        block, is_guest, summaries = (
            ShingleBlock.of(batch),
            np.asarray(batch["is_guest"]),
            [],
        )
        for start, end in pairwise(_group_offsets(batch, "host", "tile")):
            guest_start = end - np.count_nonzero(is_guest[start:end])
            sides = [
                block.part(*bounds)
                for bounds in pairwise(sorted({start, guest_start, end}))
            ]
            links = find_similar_pairs(sides[0], sides[-1], threshold, orders)
            if links.any():
                summaries.append(_summarize_links(links, sides))
        if summaries:
            yield pa.record_batch(
                list(np.hstack(summaries)), ["set_id", "doc_id", "root", "partners"]
            )


def find_candidate_pairs(
    left: ShingleBlock, right: ShingleBlock, threshold: Fraction, orders: int
) -> np.ndarray:
    """Return a mask of the pairs that pass the size filter and every ordering's prefix filter."""
    min_sizes = np.minimum.outer(left.n_shingles, right.n_shingles)
    max_sizes = np.maximum.outer(left.n_shingles, right.n_shingles)
    is_candidate = min_sizes * threshold.denominator >= max_sizes * threshold.numerator
    if left is right:
        np.fill_diagonal(is_candidate, False)
    for order in range(orders):
        if is_candidate.any():
            is_candidate &= _count_overlaps(left, right, order) > 0
    return is_candidate


def find_similar_pairs(
    left: ShingleBlock, right: ShingleBlock, threshold: Fraction, orders: int
) -> np.ndarray:
    """Narrow the :func:`find_candidate_pairs` mask to pairs that meet the Jaccard threshold."""
    is_candidate = find_candidate_pairs(left, right, threshold, orders)
    if not is_candidate.any():
        return is_candidate
    intersection = _count_overlaps(left, right)
    union = np.add.outer(left.n_shingles, right.n_shingles) - intersection
    return is_candidate & (
        intersection * threshold.denominator >= union * threshold.numerator
    )


def _unpack_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set offsets and the flattened arrays of shingles and prefix bitmasks."""
    prefixes, offsets = to_utf8_buffers(batch["prefixes"])
    return (
        offsets,
        to_utf8_buffers(batch["shingles"])[0].view(np.int64),
        prefixes.view(np.int8),
    )


def _group_offsets(rows: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the row count."""
    is_group_start = np.any(
        [run_start_mask(rows[key].to_numpy()) for key in keys], axis=0
    )
    return np.append(np.flatnonzero(is_group_start), len(rows))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _group_offsets(combined, "host", "tile")[-2]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending


def _count_overlaps(
    left: ShingleBlock, right: ShingleBlock, order: int | None = None
) -> np.ndarray:
    """Count shared shingles for each left/right pair. A self-join's diagonal is not meaningful."""
    postings = [
        block.postings(order) for block in ([left] if left is right else [left, right])
    ]
    all_shingles = (
        postings[0][1]
        if left is right
        else np.concatenate([distinct(s) for _, s in postings])
    )
    all_shingles = np.sort(all_shingles)
    shared = distinct(all_shingles[~run_start_mask(all_shingles)])
    counts = np.zeros((len(left), len(right)), np.int64)
    if not len(shared):
        return counts

    coords = []
    for rows, shingles in postings:
        columns = np.searchsorted(shared, shingles)
        is_shared = shared.take(columns, mode="clip") == shingles
        coords.append((rows[is_shared], columns[is_shared]))
    chunk_size = _MATRIX_CELLS // max(counts.shape)
    for start in range(0, len(shared), chunk_size):
        matrices = []
        for (rows, columns), n_rows in zip(coords, counts.shape):
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            matrices.append(
                np.zeros((n_rows, min(chunk_size, len(shared) - start)), np.float32)
            )
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (matrices[0] @ matrices[-1].T).astype(np.int64)
    return counts


def _summarize_links(links: np.ndarray, sides: list[ShingleBlock]) -> np.ndarray:
    set_ids = np.concatenate([block.set_id for block in sides])
    doc_ids = np.concatenate([block.doc_id for block in sides])
    link_counts = np.concatenate(
        [links @ sides[-1].copies, sides[0].copies @ links][: len(sides)]
    )
    sorted_ids, ranks = np.unique(doc_ids, return_inverse=True)
    rows, columns = np.nonzero(links)
    roots = label_components(
        len(sorted_ids), ranks[rows], ranks[-len(sides[-1]) :][columns]
    )
    return np.stack([set_ids, doc_ids, sorted_ids[roots[ranks]], link_counts])[
        :, link_counts > 0
    ]
