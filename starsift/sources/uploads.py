"""Write uploads stored in a table, one file per row, to a landing folder."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame

from starsift.sources import filesystem


def write_uploads(uploads: DataFrame, folder: str) -> str:
    """Write each upload's ``content`` to ``<folder>/<file_id>.csv`` and return the folder.

    Executors write to a hidden temporary file and then rename it, so a stream watching the folder
    never sees a partial file. Existing files are skipped. Spark's built-in writers would need one
    folder per file, which slows down every later listing.
    """
    spark = uploads.sparkSession
    filesystem.make_folder(spark, folder)
    uri = filesystem.to_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem.resolve_arrow_path(uri)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                path = f"{root}/{file_id}.csv"
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                if fs.get_file_info(path).type != FileType.NotFound:
                    continue
                with fs.open_output_stream(temp_path) as file:
                    # File streams skip zero-byte files, so write a newline to get them reported.
                    file.write(content.as_buffer() or b"\n")
                fs.move(temp_path, path)
            yield batch.select(["file_id"])

    file_ids = uploads.select("file_id", "content").mapInArrow(
        write_files, "file_id bigint"
    )
    file_ids.write.format("noop").mode("append").save()
    return folder
