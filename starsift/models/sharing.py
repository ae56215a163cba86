"""Broadcast models to Spark tasks. Model size is bounded by settings, not by data volume."""

import math
import pickle
from functools import cached_property
from typing import Any, Self

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def choose_replica_count(
    data_size: int, min_replicas: int, size_per_replica: int
) -> int:
    """Return the number of model replicas to train in parallel.

    Uses ``min_replicas`` as long as each gets at most ``size_per_replica`` items. Beyond that, the
    replica count and the data per replica both grow with the square root of ``data_size``. Larger
    datasets therefore use more cores and train each replica longer, while averaging stays cheap.
    """
    return min_replicas * math.ceil(
        math.sqrt(data_size / (min_replicas * size_per_replica))
    )


class ScopedBroadcast:
    """A broadcast variable that is destroyed on exit when used as a context manager.

    Unlike a plain broadcast, it uses cloudpickle to ship class definitions, as task closures do.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        """The deserialized value, for use inside a task."""
        return pickle.loads(self._broadcast.value)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._broadcast.destroy()
