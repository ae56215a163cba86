"""Write deduplicated WARC archives and read them as DataFrames, skipping corrupt records."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.batches import SLICE_BYTES, column, map_texts, slice_batches
from starsift.llm.warc_records import Record, gzip_record, recover_records
from starsift.sources import filesystem
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import broadcast_if_small

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ENTRY_SCHEMA = (
    "file string, offset long, headers map<string, string>, payload binary, "
    "length long, reason string"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_READ_BYTES = 1 << 18


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one WARC record per row and return ``file, records, bytes`` for each output file.

    Payloads are the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a response
    record and the rest as revisit records. Rows with that same ID or a null ID are also responses.
    Null URLs are omitted, spaces and control characters in URLs are percent-encoded, and other
    columns are ignored.

    ``output_dir`` must be new or empty. Each task writes one hidden temporary file and renames it
    on completion, so retries overwrite the output and readers never see a partial file.
    """
    spark = pages.sparkSession
    if filesystem.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    filesystem.make_folder(spark, output_dir)

    payload = F.coalesce(column(html), F.lit("")).cast("binary")
    df = pages.select(
        column(id_col).cast("long"), column(url), payload, F.sha2(payload, 256)
    )
    df = df.toDF("page_id", "url", "payload", "digest")
    by_digest = df.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    originals = broadcast_if_small(digest_stats.where("pages > 1").drop("pages"))

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_file, uri=filesystem.to_uri(spark, output_dir), date=date, level=level
    )
    joined = df.join(originals, "digest", "left")
    return materialize(
        map_texts(joined, write_fn, "file string, records long, bytes long")
    )


def read_archives(
    spark: SparkSession,
    path: str,
    glob: str = "*.warc*",
    max_record_bytes: int = 1 << 28,
) -> DataFrame:
    """Recursively read plain or gzipped WARC files into :func:`records` and :func:`gaps` entries.

    Each file is streamed by one task, which validates record framing, gzip checksums and digests.
    A record that fails validation or declares a size above ``max_record_bytes`` is reported as a
    gap, and reading resumes at the next valid record. Empty files and directories produce no rows.
    """
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=glob
    )
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    reader = partial(_read_files, limit=max_record_bytes, schema=schema)
    headers = F.col("headers")
    fields = {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers["warc-refers-to"],
        "url": headers["warc-target-uri"],
        "page_id": headers[PAGE_ID_HEADER.lower()].try_cast("long"),
    }
    return (
        files.select("_metadata.file_path")
        .mapInArrow(reader, _ENTRY_SCHEMA)
        .withColumns(fields)
    )


def records(entries: DataFrame) -> DataFrame:
    """Return valid records with their location, parsed fields, ``headers`` and ``payload``."""
    return entries.where("reason IS NULL").drop("length", "reason")


def gaps(entries: DataFrame) -> DataFrame:
    """Return the quarantine log: ``file, offset, length, reason`` for each corrupt byte range.

    A gap in a multi-record gzip member spans the whole member, including its valid records.
    """
    return entries.where("reason IS NOT NULL").select(
        "file", "offset", "length", "reason"
    )


def damage_report(entries: DataFrame) -> DataFrame:
    """Count valid ``records``, ``gaps``, ``quarantined_bytes`` and ``orphans`` per ``file``.

    An orphan is a valid revisit record whose response is missing from all files, so its page must
    be fetched again. Empty files are omitted.
    """
    is_revisit = F.col("record_type") == "revisit"
    file_stats = entries.groupBy("file").agg(
        F.count_if(F.isnull("reason")).alias("records"),
        F.count("reason").alias("gaps"),
        F.zeroifnull(F.sum("length")).alias("quarantined_bytes"),
    )
    revisit_counts = (
        entries.where(is_revisit).groupBy("file", "refers_to_record").count()
    )
    response_ids = entries.where(~is_revisit).select(
        F.col("record_id").alias("refers_to_record")
    )
    unmatched = revisit_counts.join(response_ids, "refers_to_record", "left_anti")
    orphan_counts = unmatched.groupBy("file").agg(F.sum("count").alias("orphans"))
    return file_stats.join(orphan_counts, "file", "left").fillna(0, "orphans")


def resolve_revisits(df: DataFrame, *inherited_cols: str) -> DataFrame:
    """Populate each revisit's ``inherited_cols`` from the response it references.

    The response's page ID is added as ``refers_to``. All are null if the response is missing.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = df.where(~is_revisit).dropDuplicates(["record_id"])
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.struct("page_id", *inherited_cols).alias("original"),
    )
    inherited_exprs = {name: F.col("original")[name] for name in inherited_cols}
    resolved = df.where(is_revisit).join(originals, "refers_to_record", "left")
    resolved = resolved.withColumns(
        {**inherited_exprs, "refers_to": F.col("original.page_id")}
    )
    return df.where(~is_revisit).unionByName(
        resolved.drop("original"), allowMissingColumns=True
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _build_page_record(page: dict, date: str, level: int) -> bytes:
    page_id = page["page_id"]
    original_id = page["original"]
    digest = page["digest"]
    is_revisit = page_id is not None and original_id not in (None, page_id)
    url = page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    block = http_header + (b"" if is_revisit else page["payload"])
    return gzip_record(headers, block, level)


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if not (first_page := next(pages, None)):
        return
    fs, output_dir = filesystem.resolve_arrow_path(uri)
    name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_name = f".{uuid.uuid4().hex}"
    num_records = num_bytes = 0
    with fs.open_output_stream(
        f"{output_dir}/{temp_name}", buffer_size=SLICE_BYTES
    ) as file:
        for page in chain([first_page], pages):
            num_bytes += file.write(_build_page_record(page, date, level))
            num_records += 1
    fs.move(f"{output_dir}/{temp_name}", f"{output_dir}/{name}")
    yield pa.record_batch(
        {"file": [name], "records": [num_records], "bytes": [num_bytes]}
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], limit: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        fs, path = filesystem.resolve_arrow_path(uri)
        with fs.open_input_file(path) as file:
            for entry in recover_records(partial(_chunks, file), limit):
                rows.append({"file": uri, **entry._asdict()})
                buffered_bytes += 1024 + (
                    len(entry.payload) if isinstance(entry, Record) else 0
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _chunks(file: pa.NativeFile, offset: int) -> Iterator[bytes]:
    return (
        file.read_at(_READ_BYTES, pos)
        for pos in range(offset, file.size(), _READ_BYTES)
    )
