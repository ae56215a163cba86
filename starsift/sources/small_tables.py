"""Size checks that guard every collect and broadcast.

No table is assumed to be small. Each function measures the table first and has a fallback for
when it exceeds the limit.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.scratch import materialize


class SizeLimit(NamedTuple):
    """Maximum row count and JSON-serialized size in bytes for a table to count as small."""

    rows: int
    bytes: int


COLLECT_LIMIT = SizeLimit(rows=200_000, bytes=32 << 20)
BROADCAST_LIMIT = SizeLimit(rows=2_000_000, bytes=256 << 20)
FILTER_LIMIT = SizeLimit(rows=100, bytes=1 << 16)


def is_small(df: DataFrame, limit: SizeLimit | None = None) -> bool:
    """Return whether ``df`` is within ``limit``, aggregating row sizes without collecting rows."""
    limit = limit or COLLECT_LIMIT
    row_sizes = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("size"))
    num_rows, num_bytes = (
        row_sizes.limit(limit.rows + 1).agg(F.count("*"), F.sum("size")).first()
    )
    return num_rows <= limit.rows and (num_bytes or 0) <= limit.bytes


def collect_if_small(df: DataFrame, limit: SizeLimit | None = None) -> pa.Table | None:
    """Collect ``df`` if small, else return None. It is read twice, so materialize it first."""
    if not is_small(df, limit):
        return None
    # Arrow cannot represent non-nullable fields inside a null struct.
    row = F.struct("*").cast(df.schema.toNullable()).alias("row")
    return df.select(row).select("row.*").toArrow()


def compute_once(df: DataFrame) -> DataFrame:
    """Materialize a summary for reuse, coalescing it to a single partition if it is small."""
    materialized = materialize(df)
    return materialized.coalesce(1) if is_small(materialized) else materialized


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if within ``BROADCAST_LIMIT``."""
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if is_small(materialized, BROADCAST_LIMIT)
        else materialized
    )


def with_details(df: DataFrame, details: DataFrame, id_col: str) -> DataFrame:
    """Inner join ``df`` with ``details`` on ``id_col``.

    A small set of ids is also pushed down as a filter, so the scan skips non-matching row groups.
    """
    df = materialize(df)
    rows = collect_if_small(df, FILTER_LIMIT)
    if rows is None:
        return df.join(details, id_col)
    # Parquet pushdown reduces a long IN list to its min and max, but checks equalities individually.
    id_filter = reduce(
        or_, [F.col(id_col) == i for i in rows[id_col].to_pylist()], F.lit(False)
    )
    return F.broadcast(df).join(details.where(id_filter), id_col)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame, using Arrow to avoid a Python worker stage."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)
