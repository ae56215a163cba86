"""Parity tests comparing corpus jobs with their SQL equivalents in DuckDB."""

import duckdb
import pytest

from starsift.llm import jobs, jobs_sql
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            jobs.near_duplicate_components,
            "documents",
            jobs_sql.NEAR_DUPLICATE_COMPONENTS,
        ),
        (jobs.archive_pages, "pages", jobs_sql.ARCHIVED_PAGES),
    ],
    ids=["components", "archives"],
)
def test_job_matches_reference_sql(spark, medium_tables, job, table, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_tables}/{table}.parquet").create_view(table)
        expected = conn.sql(statement).to_arrow_table()
    actual = job(spark, medium_tables).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
