"""Pack tokenised documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. The packing plan is computed from the
histogram of piece lengths alone; each piece is then assigned to a slot by its rank among pieces of
the same size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import (
    column,
    build_list_array,
    map_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_batches,
    to_utf8_buffers,
)
from starsift.llm.packing_plan import plan_windows
from starsift.llm.steps import settle
from starsift.llm.tokens import TOKEN_ID_DTYPE, JsonTokenizer
from starsift.models.sharing import ScopedBroadcast
from starsift.sources.small_tables import broadcast_if_small, create_small_df

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SEQUENCE_SCHEMA = (
    "sequence_id long, doc_ids array<long>, starts array<long>, lengths array<long>, "
    "n_tokens long, input_ids array<int>"
)

# Rank same-size pieces in shards to avoid skew from sending them all to a single task.
_MIN_SHARDS = 64
_PIECES_PER_SHARD = 1_000_000
_SEQUENCES_PER_BATCH = 512


@dataclass(frozen=True)
class SequencePacker:
    """Bin-packs document pieces into sequences of ``window`` tokens.

    The planner rounds lengths up to multiples of ``step`` tokens and solves for combinations of up
    to ``depth`` pieces. The remainder is packed greedily and may exceed ``depth`` per sequence.
    """

    window: int = 2048
    step: int = 8
    depth: int = 3
    end_id: int = 1
    pad_id: int = 0

    def __post_init__(self):
        if not (1 <= self.step <= self.window and self.depth >= 1):
            raise ValueError(
                "need a step between 1 and the window, and a positive depth"
            )

    def cut(
        self,
        docs_df: DataFrame,
        tokenizer: JsonTokenizer,
        id_col: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Tokenise each document, append ``end_id`` and split it into full windows and a remainder.

        The result follows ``PIECE_SCHEMA``, with ``ids`` packed as little-endian uint32. A null or
        empty text yields one piece containing only ``end_id``. Every row is processed, even if its
        id is null or duplicated. Other columns are ignored.
        """
        broadcast_tokenizer = ScopedBroadcast(docs_df.sparkSession, tokenizer)

        def tokenize_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                ids, offsets = broadcast_tokenizer.value.encode(
                    batch["text"].fill_null("")
                )
                ids, doc_lengths = (
                    np.insert(ids, offsets[1:], self.end_id),
                    np.diff(offsets) + 1,
                )
                piece_offsets = sizes_to_offsets(-(-doc_lengths // self.window))
                doc_indices = offsets_to_segment_ids(piece_offsets)
                starts = (
                    np.arange(len(doc_indices)) - piece_offsets[doc_indices]
                ) * self.window
                lengths = np.minimum(doc_lengths[doc_indices] - starts, self.window)
                packed_ids = [
                    piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
                ]
                columns = [
                    batch["doc_id"].take(doc_indices),
                    starts,
                    lengths,
                    doc_lengths[doc_indices],
                    packed_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
                )

        texts_df = docs_df.select(column(id_col).cast("long"), column(text)).toDF(
            "doc_id", "text"
        )
        return map_texts(texts_df, tokenize_and_split, PIECE_SCHEMA)

    def place(self, pieces_df: DataFrame) -> DataFrame:
        """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

        The assignment depends only on ``doc_id``, ``start`` and ``length``, not on row order or
        partitioning. All columns go through two shuffles, so drop ``ids`` unless you need it.
        """
        capacity = self.window // self.step
        size = F.least(F.ceil(F.col("length") / self.step), F.lit(capacity)).alias(
            "size"
        )
        sized_df = settle(pieces_df.select(F.struct("*").alias("piece"), size))
        histogram = np.zeros(capacity + 1, np.int64)
        for size_bucket, count in sized_df.groupBy("size").count().collect():
            histogram[size_bucket] = count

        n_shards = max(_MIN_SHARDS, math.ceil(histogram.max() / _PIECES_PER_SHARD))
        schema = (
            "size long, first_rank long, repeats long, first_sequence long, slot int"
        )
        slots_df = create_small_df(
            pieces_df.sparkSession, self._slots(histogram), schema
        )
        assigned_df = (
            _rank_within_size(sized_df, n_shards)
            .join(F.broadcast(slots_df), "size")
            .filter("rank >= first_rank AND rank < first_rank + repeats")
            .selectExpr(
                "piece", "slot", "first_sequence + rank - first_rank AS sequence_id"
            )
        )
        running_length = F.sum("piece.length").over(
            Window.partitionBy("sequence_id").orderBy("slot")
        )
        offset = (running_length - F.col("piece.length")).alias("offset")
        return assigned_df.select("piece.*", "sequence_id", offset)

    def sequences(self, pieces_df: DataFrame) -> DataFrame:
        """Build ``SEQUENCE_SCHEMA`` rows, listing each piece's document, start and length in order.

        ``input_ids`` is padded to ``window`` with ``pad_id``, unless ``n_tokens`` is a power of two
        and so already fits a shorter batch. Full-window pieces skip the shuffle by ``sequence_id``.
        """
        keyed_df = settle(pieces_df.withColumn("key", F.monotonically_increasing_id()))
        assignments_df = self.place(keyed_df.select("key", "doc_id", "start", "length"))
        assignments_df = broadcast_if_small(
            assignments_df.select("key", "sequence_id", "offset")
        )
        assigned_df = keyed_df.join(assignments_df, "key")

        piece = F.struct("offset", "doc_id", "start", "length", "ids")
        is_full = F.col("length") == self.window
        full_df = assigned_df.filter(is_full).select(
            "sequence_id", F.array(piece).alias("pieces")
        )
        partial_groups = (
            assigned_df.filter(~is_full)
            .repartition("sequence_id")
            .groupBy("sequence_id")
        )
        sequences_df = full_df.union(
            partial_groups.agg(F.sort_array(F.collect_list(piece)))
        )
        fields = [f"pieces.{name}" for name in ("doc_id", "start", "length", "ids")]
        return sequences_df.select("sequence_id", *fields).mapInArrow(
            self._padded, SEQUENCE_SCHEMA
        )

    def _slots(self, histogram: np.ndarray) -> Iterator[tuple]:
        """Yield the plan as rank ranges. Their count is bounded by window size, not corpus size."""
        next_rank, sequence_id = [0] * len(histogram), 0
        for sizes, repeats in plan_windows(histogram, self.depth):
            for slot, size in enumerate(sizes):
                yield size, next_rank[size], repeats, sequence_id, slot
                next_rank[size] += repeats
            sequence_id += repeats

    def _padded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SEQUENCES_PER_BATCH):
                chunk = batch.slice(start, _SEQUENCES_PER_BATCH)
                data, byte_offsets = to_utf8_buffers(chunk["ids"].flatten())
                token_offsets = (
                    byte_offsets[sizes_to_offsets(chunk["ids"].value_lengths())]
                    // TOKEN_ID_DTYPE.itemsize
                )
                counts = np.diff(token_offsets)
                padded_offsets = sizes_to_offsets(
                    np.where(counts & (counts - 1), self.window, counts)
                )
                padded_ids = np.full(padded_offsets[-1], self.pad_id, np.int32)
                for offset, ids in zip(
                    padded_offsets,
                    np.split(data.view(TOKEN_ID_DTYPE), token_offsets[1:-1]),
                ):
                    padded_ids[offset : offset + len(ids)] = ids
                names = [
                    "sequence_id",
                    "doc_ids",
                    "starts",
                    "lengths",
                    "n_tokens",
                    "input_ids",
                ]
                yield pa.record_batch(
                    [
                        *chunk.columns[:4],
                        counts,
                        build_list_array(padded_offsets, padded_ids),
                    ],
                    names,
                )


def _rank_within_size(sized_df: DataFrame, n_shards: int) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same size."""
    sharded_df = sized_df.withColumn(
        "shard", F.pmod(F.xxhash64("piece.doc_id", "piece.start"), n_shards)
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("shard")
    ) - F.col("count")
    counts_df = (
        sharded_df.groupBy("size", "shard").count().withColumn("before", shard_offset)
    )
    shard_window = Window.partitionBy("size", "shard").orderBy(
        "piece.doc_id", "piece.start"
    )
    numbered_df = sharded_df.withColumn("number", F.row_number().over(shard_window))
    ranked_df = numbered_df.join(counts_df, ["size", "shard"])
    return ranked_df.selectExpr("piece", "size", "before + number - 1 AS rank")
