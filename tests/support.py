"""Helpers for building test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources import filesystem
from starsift.sources.small_tables import create_small_df
from starsift.sources.tables import SCHEMAS


def write_table(path: Path, name: str, rows) -> None:
    """Write tuples as a Parquet file with the schema of the input table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_review_row(review_id, text="fine", rating="5", title=None, product_id=1):
    """Build a ``product_reviews`` row."""
    return (review_id, product_id, None, title, text, rating, None)


def create_input_df(spark, name: str, rows) -> DataFrame:
    """Create a DataFrame from tuples with the schema of the input table ``name``."""
    return create_small_df(spark, rows, SCHEMAS[name])


def evaluate(spark, column_fn, values) -> list:
    """Apply a column function to the given strings and return the results in input order."""
    df = create_small_df(
        spark, enumerate(values), "position int, value string"
    ).repartition(2)
    results = df.select("position", column_fn(F.col("value"))).collect()
    return [result for _, result in sorted(results)]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in an in-memory DuckDB, with the tables in ``data_dir`` as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples. The sort key rounds floats to tolerate floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def sort_key(row):
        return repr(
            [f"{value:.6f}" if isinstance(value, float) else value for value in row]
        )

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, comparing floats with a relative tolerance of 1e-9."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for left, right in zip(actual, expected):
        assert all(map(values_match, left, right)), f"{left!r} != {right!r}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL output."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing(table: str):
    """Inject and expect a failure after ``table`` is written but before the version is committed."""
    original_touch = filesystem.touch

    def failing_touch(spark, path):
        if f"/{table}/" in path:
            raise OSError("stopped by the test")
        original_touch(spark, path)

    with patch.object(filesystem, "touch", failing_touch):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
