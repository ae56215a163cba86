"""Materialize intermediate results of a multi-step pipeline."""

from pyspark.sql import DataFrame

from starsift.session import unless_set
from starsift.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so they accumulate across steps.
    """
    with unless_set(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
