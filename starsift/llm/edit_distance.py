"""Edit distance threshold checks using column-wise dynamic programming (DP)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_COLUMNS_PER_STEP = 128


def within_edit_distance_column(
    left: Column | str, right: Column | str, limit: Column
) -> Column:
    """Apply :func:`within_edit_distance` to columns, which must not contain nulls.

    Uses a UDF because Spark's ``levenshtein`` is quadratic in text length.
    """

    @F.arrow_udf("boolean")
    def within_edit_distance_udf(
        left_texts: pa.Array, right_texts: pa.Array, limits: pa.Array
    ) -> pa.Array:
        rows = zip(left_texts, right_texts, limits)
        return pa.array(
            [within_edit_distance(*(value.as_py() for value in row)) for row in rows],
            pa.bool_(),
        )

    return within_edit_distance_udf(left, right, limit)


def within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``limit``."""
    shorter, longer = map(_code_points, sorted((left, right), key=len))
    # Strip the common prefix and suffix, which do not affect the distance.
    for _ in range(2):
        prefix_len = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]
    return len(longer) <= limit or bool(
        _check_banded_distances(shorter, [longer], limit)[0]
    )


def each_within(text: str, candidates: Sequence[str], limit: int) -> np.ndarray:
    """Return a boolean mask of the ``candidates`` within ``limit`` edits of ``text``.

    For many candidates, this is much faster than calling :func:`within_edit_distance` on each.
    """
    return _check_banded_distances(
        _code_points(text), list(map(_code_points, candidates)), limit
    )


def _check_banded_distances(
    query: np.ndarray, candidates: list[np.ndarray], limit: int
) -> np.ndarray:
    """Check all candidates at once, computing only the band of DP rows reachable within ``limit``.

    Values never decrease along a diagonal, so a candidate is pruned as soon as the diagonal
    through its final cell exceeds the limit.
    """
    length_diffs = np.array([len(candidate) - len(query) for candidate in candidates])
    band_above = (limit - length_diffs.min()) // 2
    band_below = (limit + length_diffs.max()) // 2
    padded = np.full((len(candidates), len(query) + length_diffs.max()), -1, np.int32)
    for row, candidate in zip(padded, candidates):
        row[: len(candidate)] = candidate

    # Each DP column is stored as its score at ``top_row`` plus the ``deltas`` between adjacent cells.
    active = np.flatnonzero(np.abs(length_diffs) <= limit)
    top_row = 0
    scores = np.zeros(len(active), np.int64)
    deltas = np.zeros((len(active), 0), np.int8)
    for start in range(0, len(query), _COLUMNS_PER_STEP):
        if not len(active):
            break
        end = min(start + _COLUMNS_PER_STEP, len(query))
        row_shift = max(start - band_above, 0) - top_row
        top_row = top_row + row_shift
        scores = scores + deltas[:, :row_shift].sum(axis=1) + end - start
        deltas = _advance_deltas(
            deltas[:, row_shift:],
            padded[active, top_row : end + band_below],
            query[start:end],
        )
        above_diagonal = (
            np.arange(deltas.shape[1]) < (end + length_diffs[active] - top_row)[:, None]
        )
        within_limit = scores + (deltas * above_diagonal).sum(axis=1) <= limit
        active = active[within_limit]
        scores = scores[within_limit]
        deltas = deltas[within_limit]
    return np.bincount(active, minlength=len(candidates)) > 0


def _advance_deltas(
    deltas: np.ndarray, row_chars: np.ndarray, column_chars: np.ndarray
) -> np.ndarray:
    """Advance the vertical ``deltas`` across ``column_chars``. New rows start with a delta of 1.

    Uses the bit-parallel algorithm of Myers (1999), with the positive and negative vertical deltas
    of all DP tables packed into two integers, ``vp`` and ``vn``.
    """
    num_tables, height = row_chars.shape
    symbols, symbol_indices = np.unique(column_chars, return_inverse=True)
    # Two padding bits prevent carries from propagating into the next table.
    bits = np.zeros((4 + len(symbols), num_tables, height + 2), bool)
    bits[0, :, 0] = bits[1:3, :, :height] = True
    bits[2:4, :, : deltas.shape[1]] = deltas > 0, deltas < 0
    np.equal(symbols[:, None, None], row_chars, out=bits[4:, :, :height])
    packed = np.packbits(bits.reshape(len(bits), -1), axis=1, bitorder="little")
    first_row_mask, band_mask, vp, vn, *match_masks = [
        int.from_bytes(row, "little") for row in packed
    ]
    for symbol_idx in symbol_indices.tolist():
        d0 = (((match_masks[symbol_idx] & vp) + vp) ^ vp) | match_masks[symbol_idx] | vn
        hp = (vn | ((d0 | vp) ^ band_mask)) << 1 | first_row_mask
        vp, vn = ((d0 & vp) << 1 | ((d0 | hp) ^ band_mask)) & band_mask, hp & d0

    delta_bytes = b"".join(
        vector.to_bytes(packed.shape[1], "little") for vector in (vp, vn)
    )
    delta_bytes = np.frombuffer(delta_bytes, np.uint8).reshape(2, -1)
    positive, negative = np.unpackbits(
        delta_bytes, axis=1, count=bits[0].size, bitorder="little"
    ).view(np.int8)
    return (positive - negative).reshape(num_tables, -1)[:, :height]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")
