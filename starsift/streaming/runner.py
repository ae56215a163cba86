"""Shared helpers for starting checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.session import LISTING_SETTINGS, unless_set
from starsift.sources.scratch import cached, temporary_tables
from starsift.sources.store import Store

_STREAM_SETTINGS = {
    **LISTING_SETTINGS,
    # Duplicates may arrive arbitrarily late, so state is unbounded. RocksDB keeps it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint.

    ``interval`` is the processing-time trigger interval, such as "1 minute". If it is None, the
    query processes all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", store.path(f"checkpoints/{name}"))
    with unless_set(store.spark, _STREAM_SETTINGS):
        return writer.trigger(**trigger).start()


def foreach_batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each batch and its id to ``handler``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state only advances if the batch is fully consumed, so force a full read even
        # when a replay has nothing left to write.
        with temporary_tables(batch_df.sparkSession), cached(batch_df):
            batch_df.count()
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)
