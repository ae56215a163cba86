"""Streaming ingestion of CSV exports from a landing directory."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.preparation import prepare
from starsift.operators.preprocessing import Preprocessor
from starsift.sources import csv_exports
from starsift.sources.scratch import cached
from starsift.sources.store import Store
from starsift.streaming.runner import foreach_batch_writer, start

PREPARED = "prepared_uploads"
QUARANTINE = "quarantined_uploads"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, the file source ignores files a week older than the newest and stops tracking them.
_MAX_FILE_AGE = "36500d"

_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")


def start_upload_ingestion(
    input_dir: str,
    preprocessor: Preprocessor,
    store: Store,
    trigger_interval: str | None = None,
    max_files_per_batch: int = 2000,
) -> StreamingQuery:
    """Ingest each new file once, appending reviews to ``PREPARED`` and rejects to ``QUARANTINE``.

    The stream only discovers new paths, at most ``max_files_per_batch`` per micro-batch. The batch
    loader reads their content, since every file has its own header. Subdirectories are monitored
    recursively.
    """

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in files.collect()]
        records = csv_exports.scan_exports(files.sparkSession, input_dir, paths)
        # File sizes vary, so repartition to avoid skew in the more expensive text processing.
        with cached(records.repartition("review_id")) as scanned:
            prepared = prepare(csv_exports.accepted(scanned), preprocessor).drop(
                "review_id"
            )
            store.append(
                {PREPARED: prepared, QUARANTINE: csv_exports.rejected(scanned)},
                batch_id,
            )

    reader = store.spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    reader = reader.options(
        maxFilesPerTrigger=max_files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )
    return start(
        foreach_batch_writer(reader.load(input_dir).select("path"), ingest_batch),
        store,
        PREPARED,
        trigger_interval,
    )
