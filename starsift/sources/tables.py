"""Input tables, each stored as a ``<name>.parquet`` file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources import filesystem

SCHEMAS = {
    "product_reviews": (
        "review_id bigint, product_id bigint, categories string, review_title string, "
        "review_text string, review_rating string, posted_at timestamp"
    ),
    "review_feed": (
        "event_id bigint, review_id bigint, change_kind string, product_id bigint, "
        "categories string, review_title string, review_text string, review_rating string, "
        "changed_at timestamp, received_at timestamp"
    ),
    "review_files": "file_id bigint, file_name string, uploaded_at timestamp, content string",
    "audited_reviews": "audit_id bigint, review_text string, true_label string, pred_label string",
    "model_scores": "audit_id bigint, model_name string, scores array<double>",
    "stop_words": "word string",
    "noun_lemmas": "token string, lemma string",
    "opinion_terms": "term string, polarity string",
    "token_weights": "token string, negative_weight int, neutral_weight int, positive_weight int",
}

# Input splits are no smaller than the lower bound, and row groups rarely exceed the upper bound.
_SMALLEST_PIECE_BYTES = 4 << 20
_LARGEST_PIECE_BYTES = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a table's files in bytes."""
    return filesystem.size_in_bytes(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its on-disk schema, so a missing column is an error rather than null."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough parallelism for text processing.

    Text processing costs far more than the scan, so a table that would leave many cores idle is
    repartitioned by its id first. Larger tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    size_bytes = table_bytes(spark, data_dir, name)
    if size_bytes >= cores * _LARGEST_PIECE_BYTES:
        return df
    if size_bytes >= cores * _SMALLEST_PIECE_BYTES:
        non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
        if non_empty_partitions >= 0.75 * cores:
            return df
    return df.repartition(cores, df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a Parquet file stream, using its declared schema."""
    # A glob lets the path match either a single file or a folder.
    path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(path)
