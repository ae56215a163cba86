"""TF-IDF over unigrams and bigrams, with smoothed IDF and L2-normalized vectors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.expressions import safe_divide
from starsift.functions.terms import ngram_terms, ngram_size
from starsift.functions.word_batches import (
    group_by_row,
    tokenize_ngram_batch,
    prepare_ngram_text,
    encode_pair_keys,
    build_ngram_keys,
)
from starsift.operators.ranking import top_k
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import collect_if_small, compute_once
from starsift.sources.store import Saveable

MAX_FEATURES = 5000


def count_terms(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Return each ``term`` with its length in ``words`` and counts of ``occurrences`` and ``reviews``."""
    counts_df = _term_counts(df, text_col).filter(F.col("term") != "")
    num_words = ngram_size(F.col("term")).alias("words")
    return counts_df.select("term", num_words, "occurrences", "reviews")


def _term_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Return ``term, occurrences, reviews``, plus an empty-term sentinel row counting all reviews.

    Counts are pre-aggregated per Arrow batch, so Spark sums one row per batch and term instead of
    one per occurrence.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _count_batch(batch["text"])

    texts_df = df.select(prepare_ngram_text(F.col(text_col)).alias("text"))
    batch_counts_df = texts_df.mapInArrow(
        count_per_batch, "term string, occurrences bigint, reviews bigint"
    )
    return batch_counts_df.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("reviews").alias("reviews")
    )


def _count_batch(texts: pa.Array) -> pa.RecordBatch:
    rows, codes, words = tokenize_ngram_batch(texts)
    rows, keys = build_ngram_keys(rows, codes, len(words))
    encoded = pa.array(keys).dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    term_review_keys, _ = np.unique(term_ids * len(texts) + rows, return_counts=True)

    prefix_codes, word_codes = np.divmod(encoded.dictionary.to_numpy(), len(words))
    empty = pa.array([""])
    prefixes = pa.concat_arrays([empty, pc.binary_join_element_wise(words, " ", "")])
    terms = pc.binary_join_element_wise(
        prefixes.take(prefix_codes), words.take(word_codes), ""
    )
    return pa.record_batch(
        {
            "term": pa.concat_arrays([terms, empty]),
            "occurrences": np.append(np.bincount(term_ids), len(texts)),
            "reviews": np.append(
                np.bincount(term_review_keys // len(texts)), len(texts)
            ),
        }
    )


class _Vectorizer:
    """Computes TF-IDF weights per batch, looking up bigrams by integer key instead of by string."""

    def __init__(self, terms: Sequence[str], idf: Sequence[float]):
        words = sorted({word for term in terms for word in term.split(" ")})
        word_to_code = {word: code for code, word in enumerate(words)}
        codes = np.array(
            [[-1, *map(word_to_code.get, term.split(" "))][-2:] for term in terms]
        )
        self._words = pa.array(words)
        self._idf = np.array(idf)
        self._keys = pa.array(encode_pair_keys(*codes.T, len(words) + 1))

    def entries(self, text: Column) -> Column:
        """Return an array of ``term_index, count, weight`` structs for the text's terms."""

        @F.arrow_udf("array<struct<term_index int, count bigint, weight double>>")
        def tfidf_entries(texts: pa.Array) -> pa.Array:
            rows, *fields = self._weigh(texts)
            entries = pa.StructArray.from_arrays(
                fields, ["term_index", "count", "weight"]
            )
            return group_by_row(entries, rows, len(texts))

        return tfidf_entries(prepare_ngram_text(text))

    def vector(self, text: Column) -> Column:
        """Return the text's TF-IDF weights as a sparse Spark ML vector."""

        @F.arrow_udf(VectorUDT())
        def tfidf_vector(texts: pa.Array) -> pa.Array:
            (rows, indices, _, weights), num_rows = self._weigh(texts), len(texts)
            type_tags = np.zeros(num_rows, np.int8)
            sizes = np.full(num_rows, len(self._idf), np.int32)
            fields = [
                type_tags,
                sizes,
                group_by_row(indices, rows, num_rows),
                group_by_row(weights, rows, num_rows),
            ]
            return pa.StructArray.from_arrays(
                fields, ["type", "size", "indices", "values"]
            )

        return tfidf_vector(prepare_ngram_text(text))

    def _weigh(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the (row indices, term indices, counts, weights) of the non-zero entries."""
        tokens = tokenize_ngram_batch(texts)
        rows, keys = build_ngram_keys(
            tokens.rows, tokens.positions_in(self._words), len(self._words) + 1
        )
        positions = pc.index_in(keys, self._keys).fill_null(-1).to_numpy()
        flat_indices, counts = np.unique(
            (rows * len(self._idf) + positions)[positions >= 0], return_counts=True
        )
        rows, indices = np.divmod(flat_indices, len(self._idf))
        raw_weights = counts * self._idf[indices]
        norms = np.sqrt(np.bincount(rows, raw_weights * raw_weights))
        return rows, indices.astype(np.int32), counts, raw_weights / norms[rows]


@dataclass
class TfidfVocabulary(Saveable):
    """A fitted vocabulary: a table of ``term, term_index, occurrences, reviews, idf``."""

    terms: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text_col: str = "review_text",
        max_features: int = MAX_FEATURES,
        min_reviews: int = 1,
        max_review_share: float = 1.0,
    ) -> "TfidfVocabulary":
        """Keep the most frequent terms within the document-frequency limits, in sorted order."""
        counts_df = _term_counts(df, text_col)
        doc_freq = F.col("reviews")
        is_sentinel = F.col("term") == ""
        within_limits = doc_freq >= min_reviews
        if max_review_share < 1:
            counts_df = materialize(counts_df)
            within_limits &= (
                doc_freq <= max_review_share * counts_df.agg(F.max(doc_freq)).scalar()
            )
        top_df = (
            counts_df.filter(is_sentinel | within_limits)
            .orderBy(is_sentinel.desc(), F.desc("occurrences"), "term")
            .limit(max_features + 1)
        )
        # The sentinel sorts first, so the running max is the total review count. It is then dropped.
        term_window = Window.orderBy("term")
        index = F.row_number().over(term_window) - 2
        idf = F.log((1 + F.max(doc_freq).over(term_window)) / (1 + doc_freq)) + 1
        columns = [
            "term",
            index.alias("term_index"),
            "occurrences",
            "reviews",
            idf.alias("idf"),
        ]
        return cls(compute_once(top_df.select(*columns).filter("term_index >= 0")))

    def feature_names(self, limit: int = 20, by: str = "term_index") -> DataFrame:
        """Return the first terms by index, or the top terms by "occurrences", "reviews" or "idf"."""
        sort_cols = [F.asc(by)] if by == "term_index" else [F.desc(by), F.asc("term")]
        return top_k(self.terms, limit, sort_cols).select("rank", *self.terms.columns)

    def weights(
        self,
        df: DataFrame,
        id_col: str,
        text_col: str = "review_text",
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return TF-IDF in long format: ``id_col, *keep, term, term_index, occurrences, weight``."""
        if self._vectorizer is None:
            entries_df = self._weights_by_join(df, [id_col, *keep], text_col)
        else:
            non_zero_df = df.select(
                id_col, *keep, F.inline(self._vectorizer.entries(F.col(text_col)))
            )
            lookup_df = F.broadcast(self.terms.select("term_index", "term"))
            entries_df = non_zero_df.join(lookup_df, "term_index", "left")
        occurrences = F.col("count").cast("int").alias("occurrences")
        return entries_df.select(
            id_col, *keep, "term", "term_index", occurrences, "weight"
        )

    def with_vectors(
        self, df: DataFrame, id_col: str, text_col: str = "review_text"
    ) -> DataFrame:
        """Add ``features``: the review's TF-IDF weights as a sparse Spark ML vector."""
        if self._vectorizer is None:
            return self._vectors_by_join(df, id_col, text_col)
        return df.withColumn("features", self._vectorizer.vector(F.col(text_col)))

    def write_to(self, folder: str) -> None:
        self.terms.write.parquet(f"{folder}/terms")

    @classmethod
    def read_from(cls, spark: SparkSession, folder: str) -> "TfidfVocabulary":
        return cls(spark.read.parquet(f"{folder}/terms"))

    @cached_property
    def _vectorizer(self) -> _Vectorizer | None:
        """The shuffle-free vectorizer, or None if the vocabulary is too large to broadcast."""
        table = collect_if_small(self.terms.select("term_index", "term", "idf"))
        if table is None:
            return None
        vocabulary = table.sort_by("term_index").to_pydict()
        # Spark ML has no zero-length vectors, so an empty vocabulary gets an unmatchable dummy term.
        return _Vectorizer(vocabulary["term"] or [""], vocabulary["idf"] or [1.0])

    def _weights_by_join(
        self, df: DataFrame, key_cols: list[str], text_col: str
    ) -> DataFrame:
        raw_weight = F.col("count") * F.col("idf")
        norm = F.sqrt(
            F.sum(raw_weight * raw_weight).over(Window.partitionBy(*key_cols))
        )
        return (
            df.select(*key_cols, F.explode(ngram_terms(F.col(text_col))).alias("term"))
            .join(self.terms, "term")
            .groupBy(*key_cols, "term", "term_index", "idf")
            .count()
            .withColumn("weight", raw_weight / norm)
        )

    def _vectors_by_join(self, df: DataFrame, id_col: str, text_col: str) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct("term_index", "weight"))).alias(
            "_entries"
        )
        per_review_df = (
            self._weights_by_join(df, [id_col], text_col).groupBy(id_col).agg(entries)
        )
        vector_struct = F.struct(
            F.lit(0).alias("type"),
            F.lit(self.terms.count()).alias("size"),
            F.coalesce("_entries.term_index", F.array()).alias("indices"),
            F.coalesce("_entries.weight", F.array()).alias("values"),
        )
        # JSON is the only way to build a sparse vector from columns without leaving the JVM.
        vector_json = F.to_json(F.struct(vector_struct.alias("features")))
        vector = F.from_json(vector_json, StructType().add("features", VectorUDT()))[
            "features"
        ]
        return df.join(per_review_df, id_col, "left").select(
            *df.columns, vector.alias("features")
        )


def distinctive_terms(
    df: DataFrame,
    vocabulary: TfidfVocabulary,
    label: str,
    id_col: str,
    text_col: str = "review_text",
    limit: int = 20,
) -> DataFrame:
    """Return, per label, the terms whose mean weight most exceeds their mean in all other reviews."""
    weights_df = vocabulary.weights(df, id_col, text_col, keep=[label])
    sums_df = weights_df.groupBy(label, "term").agg(F.sum("weight").alias("own"))
    label_counts_df = compute_once(df.groupBy(label).agg(F.count("*").alias("reviews")))
    other_count = label_counts_df.agg(F.sum("reviews")).scalar() - F.col("reviews")
    other_weight_sum = F.sum("own").over(Window.partitionBy("term")) - F.col("own")
    means_df = sums_df.withColumn("elsewhere", other_weight_sum).join(
        label_counts_df, label
    )
    means_df = means_df.withColumns(
        {
            "mean_weight": safe_divide("own", "reviews"),
            "other_mean_weight": safe_divide("elsewhere", other_count),
        }
    )
    # Round so that floating-point summation order does not break ties between terms.
    weight_diff = F.round(F.col("mean_weight") - F.col("other_mean_weight"), 9)
    top_df = top_k(means_df, limit, [weight_diff.desc(), F.asc("term")], by=[label])
    return top_df.select(label, "term", "rank", "mean_weight", "other_mean_weight")
