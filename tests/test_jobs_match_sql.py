"""Test that every job with an exactly defined result matches its DuckDB reference query."""

import pytest

from starsift.plans.catalog import JOBS
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_job_matches_reference_sql(spark, request, tables, job):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[job](spark, data_dir), STATEMENTS[job], data_dir)
