"""Build packed training sequences from raw documents: filter, deduplicate, then pack.

Each stage takes a session, the output of the previous stage, and the data directory. All stages
except the last preserve the input columns. See each stage's underlying operator for how it handles
nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.jaccard import JaccardJoin
from starsift.llm.jobs import BPE_VOCABULARY_FILE
from starsift.llm.language_id import LanguageIdentifier
from starsift.llm.packing import SequencePacker
from starsift.llm.quality import QualityFilter, measure
from starsift.llm.span_dedup import SpanDeduplicator
from starsift.llm.tokens import JsonTokenizer, resolve_tokenizer_path
from starsift.sources.scratch import temporary_tables
from starsift.sources.store import Store
from starsift.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and junk texts using thresholds calibrated on the ``labels`` table."""
    metrics_df = measure(docs, keep=["doc_id", "lang"])
    return QualityFilter.calibrate(
        metrics_df, read_table(spark, sf_dir, "labels")
    ).apply(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts not confidently identified as one of the languages in the ``lang`` column."""
    return LanguageIdentifier.fit(docs).apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per group."""
    return JaccardJoin().deduplicate(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, drop documents emptied as a result, and recompute ``n_chars``."""
    input_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    deduped_df = (
        SpanDeduplicator().apply(input_df).filter(r"n_removed = 0 OR text RLIKE r'\S'")
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [updated_columns.get(name, F.col("rest")[name]) for name in docs.columns]
    return deduped_df.select(*columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into padded sequences of 2,048 tokens."""
    packer = SequencePacker()
    tokenizer = JsonTokenizer(resolve_tokenizer_path(BPE_VOCABULARY_FILE))
    return packer.sequences(packer.cut(docs, tokenizer))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet.

    A rerun with the same ``output_dir`` resumes after the last completed stage.
    """
    store = Store.open(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not store.has(name):
            with temporary_tables(spark):
                store.write(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs
