"""Jobs that ingest and export reviews and merge changes into the review table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.changes import ReviewTable
from starsift.operators.preparation import audit_fields
from starsift.sources import csv_exports
from starsift.sources.scratch import working_folder
from starsift.sources.store import Store
from starsift.sources.tables import read_table, read_texts
from starsift.sources.uploads import write_uploads


def load_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded CSV exports into a single table and quarantine malformed input.

    Schemas vary between exports, so each file is parsed using its own header. Returns one row per
    record, including duplicates, with missing-value markers converted to null. Files missing a
    title, text or rating column, and records with extra fields, are quarantined with a reason.
    """
    store = Store.open(spark, output_dir, "load_review_files")
    uploads = read_texts(spark, data_dir, "review_files")
    upload_dir = write_uploads(uploads, working_folder(spark, "uploads"))
    return csv_exports.load_exports(upload_dir, store).select(
        "file_id", *csv_exports.EXPORT_HEADERS
    )


def export_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the reviews to CSV, overwriting any previous export, and read them back.

    Intended for tools that expect the export format. The result verifies the round trip: all values
    are preserved, except that empty strings are read back as null.
    """
    store = Store.open(spark, output_dir, "export_reviews_csv")
    with store.publish("export") as export_dir:
        csv_exports.write_export(
            read_texts(spark, data_dir, "product_reviews"), export_dir
        )
    return csv_exports.read_export(spark, store.current("export"))


def merge_review_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Idempotently merge the change feed's inserts, updates and deletes into the review table.

    Each review reflects its latest event, regardless of arrival order or batching. Returns one row
    per non-deleted review, with its sentiment and the event that last changed it.

    If ``buckets`` is set (about one per 64 MB), a new table is bucketed by ID so that later merges
    do not shuffle it. This requires permission to create tables in the catalog.
    """
    store = Store.open(spark, output_dir, "merge_review_changes")
    table = ReviewTable(store, buckets=buckets)
    table.create(read_table(spark, data_dir, "product_reviews"))
    table.merge(read_table(spark, data_dir, "review_feed"))
    return table.read()


def audit_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, blank and invalid values in each raw field.

    Run this before preparing new data, since preparation silently fills in or mislabels such
    values. Returns one row per field, with five counts that sum to the number of reviews.
    """
    return audit_fields(read_texts(spark, data_dir, "product_reviews"))
