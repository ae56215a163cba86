"""Inputs for sequence models: word ids, fixed-length sequences and class targets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.concurrency import run_concurrently
from starsift.operators.preparation import prepare
from starsift.operators.sequences import (
    MAX_WORDS,
    SEQUENCE_LENGTH,
    LabelIndex,
    WordIndex,
    pad_sequence,
)
from starsift.plans.inputs import load_preprocessor
from starsift.sources.scratch import materialize
from starsift.sources.store import Store
from starsift.sources.tables import read_table, read_texts

_VOCABULARY_SIZES = (100, 1_000, 10_000, 100_000)


def word_index(
    spark: SparkSession, data_dir: str, max_words: int = MAX_WORDS
) -> DataFrame:
    """Build a sequence model vocabulary by assigning ids to the most frequent words.

    Ids start at 1 in descending frequency and stay below ``max_words``; 0 is reserved for padding.
    """
    return WordIndex.fit(
        read_texts(spark, data_dir, "product_reviews"), max_words=max_words
    ).words


def padded_sequences(
    spark: SparkSession,
    data_dir: str,
    max_words: int = MAX_WORDS,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode each review as a fixed-length sequence of word ids.

    For sequence models that need equal-length inputs. Out-of-vocabulary words are dropped, then
    sequences are truncated or zero-padded on the left. Known and unknown word counts cover the
    full text.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    encoded = WordIndex.fit(reviews, max_words=max_words).encode(reviews, "review_id")
    padded = _join_with_spaces(pad_sequence(F.col("word_ids"), length)).alias(
        "word_ids"
    )
    return encoded.select("review_id", padded, "known_words", "unknown_words")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vocabulary coverage of the audited reviews and count those exceeding 100 ids.

    Use this to choose a sequence model's limits. Returns one row per vocabulary size. The
    vocabulary is fitted on the product reviews, so the audited reviews serve as held-out data.
    """
    reviews = read_texts(spark, data_dir, "product_reviews")
    index = WordIndex.fit(reviews, max_words=max(_VOCABULARY_SIZES))
    held_out = read_texts(spark, data_dir, "audited_reviews")
    return index.coverage(held_out, "audit_id", _VOCABULARY_SIZES)


def encode_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the audited labels as class ids and targets, and save the label index for decoding.

    Returns one row per labelled review. Class ids follow code point order. The target is one-hot
    encoded for more than two classes; otherwise it is the class id.
    """
    store = Store.open(spark, output_dir, "encode_labels")
    audited = read_table(spark, data_dir, "audited_reviews").dropna(subset="true_label")
    label_index = LabelIndex.fit(audited, "true_label")
    label_index.save(store, "labels")
    encoded = label_index.encode(audited.select("audit_id", "true_label"), "true_label")
    return encoded.withColumn("target", _join_with_spaces(F.col("target")))


def encode_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the word and label indexes, and write the audited reviews as model inputs.

    Sequences and targets are stored as numeric arrays and returned as strings. Reviews whose
    label is null or was not seen during fitting are quarantined.
    """
    store = Store.open(spark, output_dir, "encode_model_inputs")
    preprocessor = load_preprocessor(spark, data_dir)
    prepared = prepare(read_texts(spark, data_dir, "product_reviews"), preprocessor)
    prepared = materialize(prepared.select("sentiment", "processed_text"))
    vocabulary, label_index = run_concurrently(
        spark,
        lambda: WordIndex.fit(prepared, "processed_text").save(store, "word_index"),
        lambda: LabelIndex.fit(prepared, "sentiment").save(store, "labels"),
    )

    audited = label_index.encode(
        read_texts(spark, data_dir, "audited_reviews"), "true_label"
    )
    is_known = F.col("label_id").isNotNull()
    processed = preprocessor.process(audited.filter(is_known), "audit_id")
    inputs = vocabulary.encode(processed, "audit_id", "processed_text").select(
        "audit_id",
        "label_id",
        pad_sequence(F.col("word_ids")).alias("word_ids"),
        "target",
    )
    reason = F.when(F.col("true_label").isNull(), "no label").otherwise("unseen label")
    quarantine = audited.filter(~is_known).select(
        "audit_id", "true_label", reason.alias("reason")
    )
    stored = store.write_all({"model_inputs": inputs, "quarantine": quarantine})[
        "model_inputs"
    ]
    return stored.withColumns(
        {name: _join_with_spaces(F.col(name)) for name in ("word_ids", "target")}
    )


def _join_with_spaces(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), " ")
