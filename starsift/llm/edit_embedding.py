"""Fingerprints that embed edit distance into Hamming distance (the CGK embedding).

At each step, a random walk outputs the current character of a text, then stays or advances
according to a random bit determined by the step and the character. All texts share the same random
bits, so two walks misaligned by an edit tend to realign, and their outputs differ in few positions
(Chakraborty, Goldenberg and Koucký, 2016). A fingerprint samples bits from several walks. LSH bands
over those samples generate candidate pairs, which are then verified (Zhang and Zhang, "EmbedJoin",
2017). Walks diverge when there are many edits, so :mod:`starsift.llm.edit_join` finds the links
that banding misses.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import annotate, column, from_utf8_buffers, sizes_to_offsets
from starsift.llm.components import connected_components
from starsift.llm.edit_distance import within_edit_distance_column
from starsift.llm.edit_join import remaining_links
from starsift.llm.steps import settle
from starsift.llm.words import mix64
from starsift.sources.small_tables import broadcast_if_small

# Walks are vectorized across all texts in a slice, so larger slices amortize the per-step cost.
_SLICE_BYTES = 16 << 20
_MAX_STEP = 1 << 40
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@dataclass(frozen=True)
class EditEmbedding:
    """An embedding of ``walks`` random walks with ``samples`` samples each, one hex digit per sample.

    Samples are drawn uniformly from a walk's steps by reservoir sampling, using the same random
    numbers for all texts. They therefore cover the full length of any text, and texts of similar
    length are mostly sampled at the same steps.
    """

    walks: int = 6
    samples: int = 32
    bands_per_walk: int = 4
    band_samples: int = 12
    seed: int = 42

    def fingerprint(
        self, docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the ``keep`` columns (default: all), adding or replacing ``fingerprint``.

        The fingerprint depends only on the text. Null text is treated as empty and gets an
        all-zero fingerprint.
        """
        return annotate(
            docs, text, self._fingerprints, "fingerprint string", keep, _SLICE_BYTES
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching samples, rescaled so unrelated fingerprints score about 0."""
        num_digits = self.walks * self.samples

        def parse_hex_chunk(fingerprint: Column | str, start: int) -> Column:
            return F.conv(F.substring(fingerprint, start + 1, 15), 16, 10).cast("long")

        def count_mismatches(start: int) -> Column:
            diff_bits = parse_hex_chunk(left, start).bitwiseXOR(
                parse_hex_chunk(right, start)
            )
            carry_bits = diff_bits.bitwiseAND(0x777777777777777) + 0x777777777777777
            return F.bit_count(
                carry_bits.bitwiseOR(diff_bits).bitwiseAND(0x888888888888888)
            )

        hamming_distance = sum(
            count_mismatches(start) for start in range(0, num_digits, 15)
        )
        return F.greatest(1 - hamming_distance / (num_digits * 15 / 16), F.lit(0.0))

    def bands(self, fingerprint: Column | str) -> Column:
        """Return an array of LSH bucket keys, each hashing a fixed subset of one walk's samples."""
        rng = np.random.default_rng(self.seed)
        keys = []
        for band in range(self.walks * self.bands_per_walk):
            sample_indices = rng.choice(self.samples, self.band_samples, replace=False)
            positions = (
                sample_indices + band // self.bands_per_walk * self.samples + 1
            ).tolist()
            keys.append(
                F.xxhash64(
                    F.lit(band), *[F.substring(fingerprint, p, 1) for p in positions]
                )
            )
        return F.array(*keys)

    def near_duplicates(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text: str = "text",
        similarity: float = 0.9,
    ) -> DataFrame:
        """Cluster near-duplicates and return ``doc_id, fingerprint, class_id`` for each document.

        Two documents are linked if their edit distance is at most ``1 - similarity`` times the
        longer one's length. ``class_id`` is the smallest id in the connected component. The result
        matches an all-pairs comparison, regardless of LSH recall. Identical texts are always
        linked, including null or empty ones. Duplicate rows count once, rows with a null id are
        dropped, and other columns are ignored.

        A cluster of near-duplicates needs about one verification per member. All distinct texts of
        similar length also go through a cheap chunk count filter, which is quadratic in the number
        of such texts.
        """
        texts = docs.select(
            column(id_col).cast("long"), F.coalesce(column(text), F.lit(""))
        )
        texts = texts.toDF("doc_id", "text").filter("doc_id IS NOT NULL")
        hashed_texts = texts.withColumn("digest", F.unhex(F.md5("text")))
        fingerprints = settle(
            self.fingerprint(hashed_texts, keep=["doc_id", "digest"]).distinct()
        )
        unique_docs = fingerprints.groupBy("digest", "fingerprint").agg(
            F.min("doc_id").alias("node")
        )
        unique_docs = settle(unique_docs)

        postings = unique_docs.select(
            "node", F.explode(self.bands("fingerprint")).alias("bucket")
        )
        buckets = postings.groupBy("bucket")
        bucket_stats = buckets.agg(
            F.min("node").alias("other"), F.count("*").alias("n")
        )
        postings = postings.join(settle(bucket_stats.filter("n > 1")), "bucket")

        # Near-duplicates share many buckets, but one link is enough to cluster them. Compare each text
        # only with the smallest id in its buckets; the exact search then skips same-cluster pairs.
        candidate_pairs = postings.groupBy("node").agg(F.min("other").alias("other"))
        candidate_pairs = settle(candidate_pairs.filter("node != other"))
        candidate_docs = candidate_pairs.select(
            F.explode(F.array("node", "other")).alias("doc_id")
        ).distinct()
        candidate_docs = texts.join(
            broadcast_if_small(candidate_docs), "doc_id", "left_semi"
        )
        checked_pairs = _verified(
            candidate_pairs, settle(candidate_docs.distinct()), similarity
        )

        clustered = unique_docs.join(
            _cluster_linked_pairs(checked_pairs), "node", "left"
        )
        clustered = broadcast_if_small(
            clustered.selectExpr("node", "coalesce(component, node) AS class")
        )
        clustered = texts.toDF("node", "text").join(clustered, "node")
        checked_pairs = checked_pairs.union(remaining_links(clustered, similarity))
        labels = unique_docs.join(_cluster_linked_pairs(checked_pairs), "node", "left")
        labels = settle(
            labels.selectExpr("digest", "coalesce(component, node) AS class_id")
        )
        return fingerprints.join(labels, "digest").select(
            "doc_id", "fingerprint", "class_id"
        )

    @cached_property
    def _draws(self) -> list[tuple[int, int]]:
        """Sorted ``(step, reservoir)`` pairs marking when each reservoir replaces its sample."""
        rng = np.random.default_rng(self.seed)
        draws = []
        for reservoir in range(self.walks * self.samples):
            step = 0
            while step < _MAX_STEP:
                draws.append((step, reservoir))
                step = int((step + 1) / (1 - rng.random()))
        return sorted(draws)

    def _coins(self, start_step: int, end_step: int) -> np.ndarray:
        """Return an odd hash multiplier for each step and walk.

        The top bit of ``multiplier * symbol`` determines whether the walk advances.
        """
        counters = np.arange(
            start_step * self.walks, end_step * self.walks, dtype=np.uint64
        )
        multipliers = (
            mix64(mix64(counters) + self.seed % (1 << 64)).astype(np.uint32) | 1
        )
        return multipliers.reshape(-1, self.walks, 1)

    def _fingerprints(self, texts: pa.Array) -> tuple:
        symbol_buffer, starts = _encode_symbols(texts)
        digits = np.zeros((len(texts), self.walks * self.samples), np.uint8)
        rows = np.arange(len(texts))
        positions = np.tile(starts, (self.walks, 1))
        step = 0
        for sample_step, reservoir in self._draws:
            for multipliers in self._coins(step, sample_step):
                symbols = symbol_buffer.take(positions)
                symbols *= multipliers
                positions += symbols.view(np.int32) < 0
            step = sample_step

            symbols = symbol_buffer.take(positions)
            output = symbols[reservoir // self.samples]
            sampled = mix64(output.astype(np.uint64) + (step << 20 | reservoir)) >> 60
            digits[rows[output > 0], reservoir] = sampled[output > 0]
            is_active = symbols.any(axis=0)
            if not is_active.any():
                break
            if not is_active.all():
                rows = rows[is_active]
                positions = np.ascontiguousarray(positions[:, is_active])
        return (
            from_utf8_buffers(
                _HEX_DIGITS[digits].ravel(), np.arange(len(texts) + 1) * digits.shape[1]
            ),
        )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat buffer of hashed characters and the start offset of each text.

    Each text ends with a 0 sentinel that walks never advance past.
    """
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    symbol_buffer = np.zeros(offsets[-1], np.uint32)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        hashed = (
            np.frombuffer(text.as_py().encode("utf-32-le"), "<u4") + 1
        ) * 0x9E3779B1
        symbol_buffer[start : end - 1] = hashed ^ hashed >> 15
    return symbol_buffer, offsets[:-1]


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Return ``node, other, linked``, flagging the pairs that meet the similarity threshold."""
    limit_expr = f"cast(greatest(length(a), length(b)) * (1 - {similarity}BD) AS int)"
    return settle(
        pairs.join(texts.toDF("other", "b"), "other")
        .join(texts.toDF("node", "a"), "node")
        .select(
            "node",
            "other",
            within_edit_distance_column("a", "b", F.expr(limit_expr)).alias("linked"),
        )
    )


def _cluster_linked_pairs(checked_pairs: DataFrame) -> DataFrame:
    return connected_components(checked_pairs.filter("linked").select("node", "other"))
