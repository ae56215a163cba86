"""Parquet folders bucketed by key, to avoid a shuffle when joining on that key.

Spark only tracks bucketing through a catalog, so each folder is temporarily registered as an
external table while it is written or resolved for reading.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import filesystem

# An empty sidecar table stores the schema and encodes the bucket count in its name.
_BUCKET_LAYOUT_PREFIX = "buckets-"


def write(
    df: DataFrame, folder: str, key_cols: Sequence[str], num_buckets: int | None
) -> None:
    """Write a new folder with one file per bucket, or plain Parquet if ``num_buckets`` is None."""
    if num_buckets is None:
        df.write.parquet(folder)
        return
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *key_cols)
        .write.format("parquet")
        .bucketBy(num_buckets, *key_cols)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, path=filesystem.qualify_path(spark, f"{folder}/rows")
        )
    df.limit(0).write.parquet(f"{folder}/{_BUCKET_LAYOUT_PREFIX}{num_buckets}")


def bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return a folder's bucket count, or None if it is not bucketed."""
    layouts = filesystem.list_names(spark, folder, f"{_BUCKET_LAYOUT_PREFIX}*")
    return int(layouts[0].removeprefix(_BUCKET_LAYOUT_PREFIX)) if layouts else None


def read(spark: SparkSession, folder: str, key_cols: Sequence[str]) -> DataFrame:
    """Read a folder written by :func:`write`, preserving any bucketing."""
    num_buckets = bucket_count(spark, folder)
    if num_buckets is None:
        return spark.read.parquet(folder)
    schema = spark.read.parquet(f"{folder}/{_BUCKET_LAYOUT_PREFIX}{num_buckets}").schema
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"create table {table_name} ({schema.toDDL()}) using parquet "
            f"clustered by ({', '.join(key_cols)}) into {num_buckets} buckets location :rows",
            args={"rows": filesystem.qualify_path(spark, f"{folder}/rows")},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    table_name = f"starsift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
