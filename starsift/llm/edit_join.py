"""Exact edit distance similarity join with no false negatives.

The longer text of a pair is split into chunks. Each edit changes at most one chunk, so after ``k``
edits at most ``k`` chunks are missing from the other text, and the rest shift by at most ``k / 2``
positions relative to each text's midpoint (Qin et al., "Efficient exact edit similarity query
processing with the asymmetric signature scheme", 2011). Only pairs that pass this count filter are
verified.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.edit_distance import each_within
from starsift.llm.steps import settle
from starsift.sources.small_tables import create_small_df

# Target partition size. Each task compares the texts of one or two partitions.
PART_BYTES = 64 << 20

# Characters indexed per chunk hash table, and one-byte slots allocated per character.
_TABLE_CHARS, _SLOTS_PER_CHAR = 1 << 20, 48
# Approximate cap on candidate characters per verification batch.
_VERIFIED_CHARS = 1 << 18
_HASH_MULTIPLIER = 0x9E3779B1
_CHECKED_PAIR_DTYPE = np.dtype(
    [("node", np.int64), ("other", np.int64), ("linked", bool)]
)


def remaining_links(texts: DataFrame, similarity: float) -> DataFrame:
    """Find the links needed to complete the partial clustering in ``node, class, text``.

    Returns the checked pairs as ``node, other, linked``. Texts are bucketed by length into levels
    wide enough that matches can only be in the same or an adjacent level. Each level is combined
    with the one below and hash-partitioned, and each pair of partitions is compared in one tile.
    """
    level_width = max(-math.log(max(similarity, 1e-12)), 0.05) + 1e-9
    texts = texts.withColumn("length", F.length("text"))
    texts = texts.withColumn("home", F.floor(F.log1p("length") / level_width))
    level_bytes = dict(
        texts.groupBy("home").agg(F.sum(F.octet_length("text"))).collect()
    )
    part_counts = {
        lvl: (size + level_bytes.get(lvl - 1, 0)) // PART_BYTES + 1
        for lvl, size in level_bytes.items()
    }
    levels = create_small_df(
        texts.sparkSession, part_counts.items(), "level long, parts long"
    )
    max_edit_ratio = 1 - Fraction(str(similarity))

    def search(tile: pa.Table) -> pa.Table:
        rows = np.fromiter(_search_tile(tile, max_edit_ratio), _CHECKED_PAIR_DTYPE)
        return pa.table({name: rows[name].copy() for name in _CHECKED_PAIR_DTYPE.names})

    return settle(
        texts.withColumn("level", F.explode(F.array("home", F.col("home") + 1)))
        .join(F.broadcast(levels), "level")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "tile", F.expr("least(part, facing) * parts + greatest(part, facing)")
        )
        .repartition(sum(n * n for n in part_counts.values()) or 1, "level", "tile")
        .groupBy("level", "tile")
        .applyInArrow(search, "node long, other long, linked boolean")
    )


def _search_tile(tile: pa.Table, share: Fraction) -> Iterator[tuple[int, int, bool]]:
    """Verify a tile's candidate pairs, skipping any that are already in the same cluster.

    ``share`` is the maximum edit distance as a fraction of text length. A text just outside a
    cluster may fail against every member, so the batch size grows after each batch with no match.
    """
    texts = tile["text"]
    nodes = tile["node"].to_pylist()
    lengths = tile["length"].to_numpy()
    limits = np.array([int(length * share) for length in lengths.tolist()])
    labels = tile["class"].to_numpy().copy()
    part_ids = tile["part"].to_numpy()
    in_level = tile["home"].to_numpy() == tile["level"].to_numpy()
    order = np.lexsort([nodes, lengths])
    ranks = np.argsort(order)
    part_pair = divmod(tile["tile"][0].as_py(), tile["parts"][0].as_py())
    for probe_part, build_part in {part_pair, part_pair[::-1]}:
        longer = order[(in_level & (part_ids == probe_part))[order]]
        shorter = order[part_ids[order] == build_part]
        for row, candidates in _generate_candidates(
            texts, lengths, limits, ranks, longer, shorter
        ):
            batch_size = 1
            max_batch_size = _VERIFIED_CHARS // (lengths[row] + 1) + 1
            while len(candidates := candidates[labels[candidates] != labels[row]]):
                batch, candidates = candidates[:batch_size], candidates[batch_size:]
                batch_texts = [texts[candidate].as_py() for candidate in batch]
                linked = each_within(texts[row].as_py(), batch_texts, int(limits[row]))
                for candidate, is_linked in zip(batch, linked.tolist()):
                    yield nodes[row], nodes[candidate], is_linked
                labels[np.isin(labels, labels[batch[linked]])] = labels[row]
                batch_size = (
                    batch_size if linked.any() else min(8 * batch_size, max_batch_size)
                )


def _generate_candidates(
    texts: pa.ChunkedArray,
    lengths: np.ndarray,
    limits: np.ndarray,
    ranks: np.ndarray,
    longer: np.ndarray,
    shorter: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows of ``longer`` with their candidates from ``shorter``, most matching chunks first.

    Both arrays must be sorted by ``ranks``, which order the rows by length. A row is only paired
    with lower-ranked rows.
    """
    if not (len(longer) and len(shorter)):
        return
    grid = _ChunkHashGrid(int(lengths[longer[-1]]), int(limits[longer[-1]]))
    range_starts = np.searchsorted(lengths[shorter], (lengths - limits)[longer])
    range_ends = np.searchsorted(ranks[shorter], ranks[longer])
    chunk_slots = [grid.chunks(texts[row].as_py()) for row in longer]
    block_size = _TABLE_CHARS // (grid.longest + 1) + 1
    for start in range(range_starts[0], range_ends[-1], block_size):
        block = shorter[start : min(start + block_size, range_ends[-1])]
        table = np.zeros((grid.slots, len(block)), np.uint8)
        for offset, candidate in enumerate(block):
            table[:, offset][grid.offers(texts[candidate].as_py())] = 1
        for i in np.flatnonzero(
            (range_starts < start + block_size) & (range_ends > start)
        ):
            row, slots, match_counts = (
                longer[i],
                chunk_slots[i],
                np.zeros(len(block), np.int32),
            )
            # Summing as uint8 is fastest, and batches of 255 flags cannot overflow.
            for slot_start in range(0, len(slots), 255):
                match_counts += table.take(
                    slots[slot_start : slot_start + 255], axis=0
                ).sum(axis=0, dtype=np.uint8)
            offsets = np.flatnonzero(match_counts >= len(slots) - limits[row])
            offsets = offsets[
                (offsets >= range_starts[i] - start) & (offsets < range_ends[i] - start)
            ]
            if len(offsets):
                yield row, block[
                    offsets[np.argsort(-match_counts[offsets], kind="stable")]
                ]


class _ChunkHashGrid:
    """Hashes a chunk and its position bucket to a slot. Collisions only cause false positives."""

    def __init__(self, max_length: int, limit: int):
        self.longest = max_length
        self.slots = (max_length + 1) * _SLOTS_PER_CHAR
        # Wider chunks reduce chance matches, but enough chunks must remain intact after the edits.
        self.width = min(max(round(0.7 * max_length / (limit + 1)), 1), 16)
        self.reach = limit // 2 + 1

    def chunks(self, text: str) -> np.ndarray:
        """Return the slot of each non-overlapping chunk in the text."""
        hashes, positions = self._runs(text, self.width)
        return self._slots(hashes, positions // (2 * self.reach))

    def offers(self, text: str) -> np.ndarray:
        """Return the slots of all overlapping n-grams, in both position buckets each could match."""
        hashes, positions = self._runs(text, 1)
        buckets = (positions - self.reach) // (2 * self.reach)
        return np.concatenate(
            [self._slots(hashes, buckets), self._slots(hashes, buckets + 1)]
        )

    def _runs(self, text: str, stride: int) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        starts = np.arange(0, len(text) - self.width + 1, stride, dtype=np.int32)
        hashes = np.zeros(len(starts), np.uint32)
        for offset in range(self.width):
            hashes += code_points[offset::stride][: len(starts)]
            hashes *= _HASH_MULTIPLIER
        return hashes ^ hashes >> 15, starts - len(text) // 2

    def _slots(self, hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (
            (hashes + buckets.view(np.uint32))
            * _HASH_MULTIPLIER
            // ((1 << 32) // self.slots + 1)
        )
