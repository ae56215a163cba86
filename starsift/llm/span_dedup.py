"""Deduplicate passages across a corpus by hashing sliding windows of sentences."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    column,
    map_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_batches,
)
from starsift.llm.sentences import Sentences
from starsift.llm.steps import settle
from starsift.llm.words import distinct, run_start_mask, mix64
from starsift.sources.small_tables import BROADCAST_LIMIT, is_small

_HASH_COLUMNS = ["high", "low"]
# A few words next to a duplicate passage often match by chance, so sentence fragments shorter than
# this are never removed.
MIN_FRAGMENT_WORDS = 8


class Spans(NamedTuple):
    """Spans in reading order: document index, word range, and both halves of a 128-bit hash."""

    owner: np.ndarray
    first: np.ndarray
    end: np.ndarray
    high: np.ndarray
    low: np.ndarray

    def first_in_text(self) -> np.ndarray:
        """Return a mask of the first occurrence of each span within its document."""
        keys = _per_document_keys(self.owner, self.high)
        order = keys.argsort(kind="stable")
        is_first = np.empty(len(keys), bool)
        is_first[order] = run_start_mask(keys[order])
        return is_first


@dataclass(frozen=True)
class SpanDeduplicator:
    """Removes every sentence in a span that duplicates an earlier span.

    A span is a window of ``sentences`` sentences, compared ignoring ASCII whitespace. Short
    sentences can match by chance, so a window is extended until it reaches ``min_bytes``; long ones
    do not, so fewer sentences suffice once it reaches ``ample_bytes``. Windows extend both forwards
    and backwards from each sentence, so they cover both ends of a duplicate passage.

    A passage pasted mid-sentence may contain no such window. The ``open_words`` words starting at
    each sentence's start, and those ending at its end, therefore also form spans, which can remove
    part of a sentence. This detects every duplicate passage of at least ``2 * open_words`` words,
    unless it lies entirely within one sentence.
    """

    sentences: int = 3
    min_bytes: int = 80
    ample_bytes: int = 120
    open_words: int = 25

    def __post_init__(self):
        if min(self.sentences, self.min_bytes, self.ample_bytes, self.open_words) < 1:
            raise ValueError("the sizes of spans must be positive")

    def apply(
        self, docs: DataFrame, id_col: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Remove duplicate spans from each row's text and add ``n_sentences`` and ``n_removed``.

        ``n_sentences`` is the original sentence count; ``n_removed`` counts fully or partially
        removed sentences. The earliest occurrence in the document with the smallest id is kept.
        Remaining text is preserved verbatim; null text stays null, and a full duplicate becomes
        empty. Rows that share an id are not deduplicated against each other, and rows with a null
        id are only deduplicated internally. Other columns pass through, except that existing
        ``n_sentences`` and ``n_removed`` columns are replaced.
        """
        added_cols = ("n_sentences", "n_removed")
        input_cols = [name for name in docs.columns if name.lower() not in added_cols]
        passthrough_cols = [column(name) for name in input_cols if name != text]
        input_df = docs.select(
            column(id_col).cast("long"), column(text), F.struct(*passthrough_cols)
        )
        input_df = input_df.toDF("doc_id", "text", "others")

        duplicates_df = settle(self._repeats(input_df.drop("others")))
        if is_small(duplicates_df, BROADCAST_LIMIT):
            duplicates_df = F.broadcast(duplicates_df)
        joined_df = input_df.join(duplicates_df, "doc_id", "left").select(
            "others", "text", "repeats"
        )
        schema = joined_df.drop("repeats").schema.toNullable()
        deduped_df = map_texts(
            joined_df,
            self._cut,
            schema.add(added_cols[0], "long").add(added_cols[1], "long"),
        )
        restored_cols = [
            F.col("text") if name == text else F.col("others")[name]
            for name in input_cols
        ]
        return deduped_df.select(*restored_cols, *added_cols).toDF(
            *input_cols, *added_cols
        )

    def _repeats(self, docs: DataFrame) -> DataFrame:
        """Collect each document's span hashes that also occur in a document with a smaller id."""
        with_id_df = docs.filter("doc_id IS NOT NULL")
        spans_df = map_texts(
            with_id_df, self._hashes, "doc_id long, high long, low long"
        )
        counts_df = spans_df.groupBy(*_HASH_COLUMNS).agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
        # Materialize this side so Spark can split join partitions skewed by very common passages.
        duplicate_hashes_df = settle(counts_df.filter("n > 1").drop("n"))
        duplicate_spans_df = spans_df.join(duplicate_hashes_df, _HASH_COLUMNS).filter(
            "doc_id > first"
        )
        return duplicate_spans_df.groupBy("doc_id").agg(
            F.collect_set("high").alias("repeats")
        )

    def _runs(self, sentences: Sentences) -> np.ndarray:
        """Return whole-sentence spans as two rows: start and exclusive end sentence indices."""
        doc_indices = offsets_to_segment_ids(sentences.offsets)
        byte_offsets = sentences.ink_starts
        starts = np.arange(len(doc_indices))
        ends = np.arange(len(doc_indices)) + 1

        def find_ends(n_bytes: int) -> np.ndarray:
            return np.searchsorted(byte_offsets, byte_offsets[:-1] + n_bytes)

        def find_starts(n_bytes: int) -> np.ndarray:
            return (
                np.searchsorted(byte_offsets, byte_offsets[1:] - n_bytes, side="right")
                - 1
            )

        span_ends = np.maximum(starts + self.sentences, find_ends(self.min_bytes))
        span_ends = np.minimum(span_ends, find_ends(self.ample_bytes))
        span_starts = np.minimum(ends - self.sentences, find_starts(self.min_bytes))
        span_starts = np.maximum(span_starts, find_starts(self.ample_bytes))
        forward_spans = np.stack([starts, span_ends])[
            :, span_ends <= sentences.offsets[doc_indices + 1]
        ]
        backward_spans = np.stack([span_starts, ends])[
            :, span_starts >= sentences.offsets[doc_indices]
        ]
        return np.hstack([forward_spans, backward_spans])

    def _spans(self, sentences: Sentences, words: Sentences) -> Spans:
        word_offsets = _sentence_word_offsets(sentences, words)
        doc_indices = offsets_to_segment_ids(sentences.offsets)
        run_starts, run_ends = word_offsets[self._runs(sentences)]
        starts = np.stack([word_offsets[:-1], word_offsets[1:] - self.open_words])
        ends = starts + self.open_words
        in_bounds = (starts >= words.offsets[doc_indices]) & (
            ends <= words.offsets[doc_indices + 1]
        )
        packed = np.concatenate(
            [run_starts << 32 | run_ends, starts[in_bounds] << 32 | ends[in_bounds]]
        )
        span_starts, span_ends = np.divmod(distinct(packed), 1 << 32)

        content = words.ink.data
        bounds = zip(
            words.ink_starts[span_starts].tolist(), words.ink_starts[span_ends].tolist()
        )
        digests = b"".join(
            [xxhash.xxh3_128_digest(content[start:stop]) for start, stop in bounds]
        )
        hash_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
        return Spans(
            np.searchsorted(words.offsets, span_starts, side="right") - 1,
            span_starts,
            span_ends,
            *hash_halves
        )

    def _hashes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sentences = Sentences.of(batch["text"].fill_null(""))
            spans = self._spans(sentences, sentences.by_word())
            columns = [batch["doc_id"].take(spans.owner), spans.high, spans.low]
            yield pa.record_batch(columns, ["doc_id", *_HASH_COLUMNS]).filter(
                spans.first_in_text()
            )

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = batch["text"].fill_null("")
            duplicate_hashes = batch["repeats"]
            sentences = Sentences.of(texts)
            words = sentences.by_word()
            spans = self._spans(sentences, words)
            doc_indices = offsets_to_segment_ids(
                sizes_to_offsets(
                    duplicate_hashes.value_lengths().fill_null(0).to_numpy()
                )
            )
            cross_doc_keys = _per_document_keys(
                doc_indices, duplicate_hashes.flatten().to_numpy()
            )
            is_duplicate = (
                np.isin(_per_document_keys(spans.owner, spans.high), cross_doc_keys)
                | ~spans.first_in_text()
            )

            start_counts, end_counts = (
                np.bincount(bound[is_duplicate], minlength=len(words.starts))
                for bound in (spans.first, spans.end)
            )
            in_duplicate = np.cumsum(start_counts - end_counts)[:-1] > 0
            word_offsets = _sentence_word_offsets(sentences, words)
            word_counts = np.diff(word_offsets)
            is_removed = np.diff(
                sizes_to_offsets(in_duplicate)[word_offsets]
            ) >= np.minimum(word_counts, MIN_FRAGMENT_WORDS)
            deduped_texts = words.without(
                in_duplicate & np.repeat(is_removed, word_counts)
            ).cast(texts.type)
            columns = {
                "others": batch["others"],
                "text": pc.if_else(batch["text"].is_valid(), deduped_texts, None),
                "n_sentences": np.diff(sentences.offsets),
                "n_removed": np.diff(sizes_to_offsets(is_removed)[sentences.offsets]),
            }
            yield pa.record_batch(columns)


def _sentence_word_offsets(sentences: Sentences, words: Sentences) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    return np.searchsorted(words.ink_starts, sentences.ink_starts)


def _per_document_keys(doc_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Combine hashes with document indices so that keys only match within a document."""
    return hashes.view(np.uint64) ^ mix64(doc_indices.view(np.uint64))
