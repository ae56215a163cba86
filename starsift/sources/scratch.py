"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _ScratchScope:
    """Tracks the scratch folders created in the current :func:`temporary_tables` block."""

    def __init__(self):
        self.made: ContextVar[list[str]] = ContextVar("made")

    def __reduce__(self):
        # This module is pickled with operators sent to executors, but a ContextVar is not picklable.
        return type(self), ()


_scope = _ScratchScope()


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="starsift-")).as_uri())
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared scratch root."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/starsift-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_folder` path that any enclosing :func:`temporary_tables` cleans up."""
    folder = new_folder(spark, prefix)
    _scope.made.get([]).append(folder)
    return folder


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, and later scans benefit from column
    pruning.
    """
    spark = df.sparkSession
    path = working_folder(spark, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within the block on exit.

    DataFrames backed by them must be consumed inside the block. Stored results are never deleted.
    """
    created_folders: list[str] = []
    token = _scope.made.set(created_folders)
    try:
        yield
    finally:
        _scope.made.reset(token)
        for folder in created_folders:
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a block. Leaves no files, so it suits micro-batches."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
