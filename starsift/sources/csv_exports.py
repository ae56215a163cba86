"""Read and write CSV review exports."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.fields import null_if_missing
from starsift.sources import csv_records, filesystem
from starsift.sources.small_tables import broadcast_if_small
from starsift.sources.store import Store

RECORDS = "records"
QUARANTINE = "quarantine"

# Maps each review column to its CSV header name. Only categories is optional.
EXPORT_HEADERS = {
    "review_title": "reviews.title",
    "review_text": "reviews.text",
    "review_rating": "reviews.rating",
    "categories": "categories",
}
REQUIRED_COLUMNS = ("review_title", "review_text", "review_rating")

# Quotes are escaped by doubling, not with backslashes. Setting lineSep stops the parser from
# rewriting line breaks inside fields, and charToEscapeQuoteEscaping from dropping NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Largest file read by a single task. Larger files are split across tasks, with the same result.
LARGE_FILE_BYTES = 32 << 20

_EMPTY_FILE = "empty file"
_TOO_LONG = "record too long"


def write_export(reviews: DataFrame, folder: str) -> None:
    """Write reviews to a new folder as CSV files with the export header names."""
    export_cols = [
        F.col(column).alias(header) for column, header in EXPORT_HEADERS.items()
    ]
    # quoteAll also protects carriage returns, which the writer would otherwise leave unquoted.
    reviews.select("review_id", *export_cols).write.options(
        **_CSV_OPTIONS, quoteAll=True
    ).csv(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_export`. Lossless, except that empty strings become null."""
    schema = ", ".join(
        ["review_id bigint", *(f"`{h}` string" for h in EXPORT_HEADERS.values())]
    )
    export = (
        spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(folder)
    )
    return export.toDF("review_id", *EXPORT_HEADERS)


def load_exports(folder: str, store: Store) -> DataFrame:
    """Ingest a folder's CSV files into the store and return the valid reviews.

    A single pass writes ``RECORDS`` as two independently readable partitions: ``status=loaded`` and
    ``status=rejected``. Rejects are also written to ``QUARANTINE`` with their reasons.
    """
    status = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
    scanned = scan_exports(store.spark, folder).withColumn("status", status)
    records = store.write(RECORDS, scanned, partition_by=["status"])
    store.write(QUARANTINE, rejected(records.filter("status = 'rejected'")))
    return read_loaded_reviews(store)


def read_loaded_reviews(store: Store) -> DataFrame:
    """Read the valid reviews stored by :func:`load_exports`."""
    return accepted(store.read(RECORDS).filter("status = 'loaded'")).drop("status")


def scan_exports(
    spark: SparkSession, folder: str, files: list[str] | None = None
) -> DataFrame:
    """Parse the CSV files at or under ``folder``, or only ``files``, using each file's own header.

    The result has one row per record and per rejected file: ``file_id``, ``file_name``,
    ``review_id``, the review columns, and for rejects a ``reason`` and the offending ``record``.
    Materialize it before splitting it with :func:`accepted` and :func:`rejected`.

    ``file_name`` is the path relative to the folder, and ``review_id`` combines it with the record
    number. Seeded sampling therefore selects the same reviews on any cluster.
    """
    paths = files or folder
    is_large = F.col("_metadata.file_size") > LARGE_FILE_BYTES
    depth = urlsplit(filesystem.to_uri(spark, folder)).path.rstrip("/").count("/")
    file_name = _relative_path(depth, "_metadata.file_path")
    file_sizes = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)

    small_files = spark.read.text(
        paths, wholetext=True, recursiveFileLookup=True
    ).filter(~is_large)
    file_records = small_files.select(
        file_name, csv_records.split_records(F.col("value")).alias("records")
    )
    rows = _with_header_layout(file_records, F.get("records", 0))
    rows = rows.select("*", F.posexplode_outer("records").alias("position", "record"))
    rows = rows.drop("records")
    if not file_sizes.filter(is_large).isEmpty():
        lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).filter(
            is_large
        )
        records = csv_records.assemble_records(lines, file_name)
        large_file_names = file_sizes.filter(is_large).select(file_name)
        headers = large_file_names.join(
            records.filter("position = 0"), "file_name", "left"
        )
        headers = _with_header_layout(headers, F.col("record"))
        layouts = broadcast_if_small(headers.drop("position", "record"))
        data_rows = records.filter("position > 0").join(layouts, "file_name")
        rows = rows.unionByName(headers).unionByName(data_rows)

    # Scans skip zero-byte files, so recover them from the file listing.
    listed_files = filesystem.input_files(small_files).select(
        _relative_path(depth, "path")
    )
    empty_files = listed_files.join(
        file_sizes.select(file_name), "file_name", "left_anti"
    )
    empty_files = empty_files.withColumn("reason", F.lit(_EMPTY_FILE))
    scanned = _extract_reviews_and_rejects(rows).unionByName(
        empty_files, allowMissingColumns=True
    )
    return scanned.select(_file_id(F.col("file_name")).alias("file_id"), "*")


def accepted(scanned: DataFrame) -> DataFrame:
    """Return the valid reviews from the output of :func:`scan_exports`."""
    return scanned.filter(F.col("reason").isNull()).drop("reason", "record")


def rejected(scanned: DataFrame) -> DataFrame:
    """Return the files and records rejected by :func:`scan_exports`, with their reasons."""
    rejects = scanned.filter(F.col("reason").isNotNull())
    return rejects.select("file_id", "file_name", "reason", "record")


def _relative_path(depth: int, path: str) -> Column:
    """Strip the first ``depth`` folders from a path column, always keeping the file name."""
    prefix_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{0,{depth}}}/"
    return F.regexp_replace(path, prefix_pattern, "").alias("file_name")


def _with_header_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add each file's field count, review column indexes and any header error (``fault``)."""
    fields = csv_records.split_fields(csv_records.strip_trailing_cr(header))
    missing = F.array_except(
        F.lit([EXPORT_HEADERS[c] for c in REQUIRED_COLUMNS]), "names"
    )
    header_error = (
        F.when(header.isNull(), _EMPTY_FILE)
        .when(csv_records.is_too_long(header), _TOO_LONG)
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("missing column "), F.array_join(missing, ", ")),
        )
    )
    indexes = {
        f"{column}_at": (F.array_position("names", name) - 1).cast("int")
        for column, name in EXPORT_HEADERS.items()
    }
    parsed = files.withColumn("names", F.transform(fields, csv_records.unquoted))
    return parsed.withColumns(
        {"width": F.size("names"), **indexes, "fault": header_error}
    ).drop("names")


def _extract_reviews_and_rejects(rows: DataFrame) -> DataFrame:
    """Parse records into review columns and flag rejects. Invalid files keep only their header."""
    record = F.col("record")
    is_header = F.zeroifnull("position") == 0
    reason = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("is_too_long"), _TOO_LONG)
        .when(F.array_join("fields", ",") != record, "unclosed quote")
        .when(F.size("fields") > F.col("width"), "more fields than the header")
    )
    parsed = (
        rows.filter(is_header == F.col("fault").isNotNull())
        .withColumn("is_too_long", csv_records.is_too_long(record))
        .withColumn("record", csv_records.strip_trailing_cr(record))
        .withColumn("fields", csv_records.split_fields(record))
        .withColumn("reason", reason)
        .withColumns(
            {
                c: csv_records.unquoted(F.get("fields", f"{c}_at"))
                for c in EXPORT_HEADERS
            }
        )
    )
    return parsed.select(
        "file_name",
        F.concat_ws(":", "file_name", "position").alias("review_id"),
        *[null_if_missing(F.col(c)).alias(c) for c in EXPORT_HEADERS],
        "reason",
        F.when(F.col("reason") != _TOO_LONG, F.rtrim(record, F.lit("\r\n"))).alias(
            "record"
        ),
    )


def _file_id(file_name: Column) -> Column:
    """Parse the id from a name like ``17.csv``, falling back to a hash of the name."""
    numeric_id = F.regexp_extract(file_name, r"\A(0|-?[1-9]\d*)\.csv\z", 1).try_cast(
        "bigint"
    )
    return F.coalesce(numeric_id, F.xxhash64(file_name))
