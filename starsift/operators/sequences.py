"""Encode texts as sequences of word ids and labels as class indices."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.expressions import safe_divide
from starsift.functions.terms import extract_sequence_words
from starsift.functions.word_batches import (
    group_by_row,
    tokenize_sequence_batch,
    prepare_sequence_text,
)
from starsift.operators.lookup import LookupTable
from starsift.operators.ranking import most_frequent, with_running_total
from starsift.sources.small_tables import (
    broadcast_if_small,
    collect_if_small,
    compute_once,
)
from starsift.sources.store import Saveable

MAX_WORDS = 10_000
SEQUENCE_LENGTH = 100
PADDING_ID = 0

_ENCODED_COLUMNS = ("word_ids", "known_words", "unknown_words")


@dataclass
class WordIndex(Saveable):
    """Maps the most frequent words to 1-based ids, stored as ``word, word_id, occurrences``."""

    words: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, text_col: str = "review_text", max_words: int = MAX_WORDS
    ) -> "WordIndex":
        """Assign word ids by frequency rank. All ids, including padding, are below ``max_words``."""
        texts_df = df.select(prepare_sequence_text(F.col(text_col)).alias("text"))
        batch_counts_df = texts_df.mapInArrow(
            _count_words, "word string, occurrences bigint"
        )
        counts_df = batch_counts_df.groupBy("word").agg(
            F.sum("occurrences").alias("occurrences")
        )
        top_df = most_frequent(counts_df, max_words - 1, "word", "occurrences")
        return cls(
            compute_once(
                top_df.select("word", F.col("rank").alias("word_id"), "occurrences")
            )
        )

    def encode(
        self,
        df: DataFrame,
        id_col: str,
        text_col: str = "review_text",
        in_arrow: bool = False,
    ) -> DataFrame:
        """Add each text's ``word_ids``, in order, and its in- and out-of-vocabulary word counts.

        ``in_arrow`` gives the same result at a lower per-row cost, and suits jobs that already run
        Python workers.
        """
        if in_arrow and self._collected is not None:
            encoded_df = df.withColumn(
                "_encoded", _encode_text(self._collected, F.col(text_col))
            )
            encoded_cols = {name: F.col("_encoded")[name] for name in _ENCODED_COLUMNS}
            return encoded_df.withColumns(encoded_cols).drop("_encoded")
        mapped_df = self._dictionary.translate(
            df, id_col, extract_sequence_words(F.col(text_col)), "_ids"
        )
        known_count = F.size("word_ids")
        return (
            mapped_df.withColumn("word_ids", F.array_compact("_ids"))
            .withColumns(
                {
                    "known_words": known_count,
                    "unknown_words": F.size("_ids") - known_count,
                }
            )
            .drop("_ids")
        )

    def coverage(
        self,
        df: DataFrame,
        id_col: str,
        vocab_sizes: Sequence[int],
        text_col: str = "review_text",
    ) -> DataFrame:
        """Report word coverage and counts of empty and truncated reviews per vocabulary size.

        The index must have been fitted with ``max_words`` of at least ``max(vocab_sizes)``.
        """
        words_df = df.select(
            id_col,
            F.explode_outer(extract_sequence_words(F.col(text_col))).alias("word"),
        )
        indexed_df = words_df.join(
            broadcast_if_small(self.words.drop("occurrences")), "word", "left"
        )
        per_review_df = indexed_df.groupBy(id_col).agg(
            F.count("word").alias("words"),
            *[
                F.count_if(F.col("word_id") < size).alias(f"known_{size}")
                for size in vocab_sizes
            ],
        )

        def summarize(size: int) -> Column:
            known_count = F.col(f"known_{size}")
            return F.struct(
                F.lit(size).alias("max_words"),
                F.coalesce(F.sum("words"), F.lit(0)).alias("total_words"),
                F.coalesce(F.sum(known_count), F.lit(0)).alias("known_words"),
                safe_divide(F.sum(known_count), F.sum("words")).alias("coverage"),
                F.count_if(known_count == 0).alias("empty_reviews"),
                F.count_if(known_count > SEQUENCE_LENGTH).alias("truncated_reviews"),
            )

        return per_review_df.agg(
            F.array(*map(summarize, vocab_sizes)).alias("rows")
        ).select(F.inline("rows"))

    def write_to(self, folder: str) -> None:
        self.words.write.parquet(f"{folder}/words")

    @classmethod
    def read_from(cls, spark: SparkSession, folder: str) -> "WordIndex":
        return cls(spark.read.parquet(f"{folder}/words"))

    @cached_property
    def _dictionary(self) -> LookupTable:
        return LookupTable(self.words, "word", F.col("word_id"))

    @cached_property
    def _collected(self) -> pa.Table | None:
        return collect_if_small(self.words.select("word", "word_id").dropna())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = tokenize_sequence_batch(batch["text"])
        yield pa.record_batch(
            {"word": tokens.distinct, "occurrences": np.bincount(tokens.codes)}
        )


def _encode_text(word_index: pa.Table, text: Column) -> Column:
    """Encode text as a struct of the columns that :meth:`WordIndex.encode` adds."""
    vocabulary, ids = (
        column.combine_chunks() for column in word_index.sort_by("word_id").columns
    )

    @F.arrow_udf("word_ids array<int>, known_words int, unknown_words int")
    def encode_words(texts: pa.Array) -> pa.Array:
        tokens = tokenize_sequence_batch(texts)
        positions = tokens.positions_in(vocabulary)
        is_known = positions < len(vocabulary)
        known_rows = tokens.rows[is_known]
        unknown_rows = tokens.rows[~is_known]
        sequences = group_by_row(ids.take(positions[is_known]), known_rows, len(texts))
        counts = [
            np.bincount(rows, minlength=len(texts))
            for rows in (known_rows, unknown_rows)
        ]
        return pa.StructArray.from_arrays(
            [sequences, *np.int32(counts)], _ENCODED_COLUMNS
        )

    return encode_words(prepare_sequence_text(text))


def pad_sequence(word_ids: Column, length: int = SEQUENCE_LENGTH) -> Column:
    """Left-pad or truncate to exactly ``length`` ids, keeping the end of the sequence."""
    return F.slice(
        F.concat(F.array_repeat(F.lit(PADDING_ID), length), word_ids), -length, length
    )


@dataclass
class LabelIndex(Saveable):
    """Maps labels to 0-based class indices in code point order, stored as ``label, label_id``."""

    labels: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, label_col: str) -> "LabelIndex":
        """Assign a class index to each distinct non-null label."""
        labels_df = df.select(F.col(label_col).alias("label")).dropna().distinct()
        indexed_df = with_running_total(labels_df, "label", F.lit(1))
        return cls(
            indexed_df.select("label", F.col("before").cast("int").alias("label_id"))
        )

    def encode(self, df: DataFrame, label_col: str) -> DataFrame:
        """Add ``label_id`` and the training ``target``; both are null for an unknown label.

        The target is one-hot encoded for more than two classes, and ``[label_id]`` otherwise.
        """
        label_id = F.col("label_id")
        num_classes = self.labels.count()
        one_hot = F.transform(
            F.sequence(F.lit(0), F.lit(num_classes - 1)),
            lambda i: (i == label_id).cast("int"),
        )
        target = F.when(
            label_id.isNotNull(), one_hot if num_classes > 2 else F.array(label_id)
        )
        lookup_df = broadcast_if_small(self.labels.toDF(label_col, "label_id"))
        return df.join(lookup_df, label_col, "left").select(
            *df.columns, label_id, target.alias("target")
        )

    def decode(
        self, df: DataFrame, id_col: str = "label_id", output: str = "label"
    ) -> DataFrame:
        """Add the label that corresponds to each class index."""
        lookup_df = broadcast_if_small(self.labels.toDF(output, id_col))
        return df.join(lookup_df, id_col, "left").select(*df.columns, output)

    def write_to(self, folder: str) -> None:
        self.labels.write.parquet(f"{folder}/labels")

    @classmethod
    def read_from(cls, spark: SparkSession, folder: str) -> "LabelIndex":
        return cls(spark.read.parquet(f"{folder}/labels"))
