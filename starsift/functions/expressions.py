"""Expression helpers shared by the other column functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.labels import SENTIMENTS

SECONDS_PER_DAY = 86_400


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once per row, however often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas and conditional branches.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def count_by_label(
    label_col: str, prefix: str = "", labels: Sequence[str] = SENTIMENTS
) -> list[Column]:
    """Return one row count aggregate per label, aliased as ``<prefix><label>``."""
    return [
        F.count_if(F.col(label_col) == label).alias(prefix + label) for label in labels
    ]


def stack_columns(**columns: Column) -> Column:
    """Return a generator expression that unpivots each column into a ``name, value`` row.

    Avoids ``unpivot``, whose generated code fails to compile for arrays on Spark 4.1.
    """
    stack_args = [
        arg for name, value in columns.items() for arg in (F.lit(name), value)
    ]
    return F.stack(F.lit(len(columns)), *stack_args)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def deterministic_random(row_id: Column | str, seed: int, salt: str) -> Column:
    """Hash the row ID, seed and salt into a deterministic pseudo-random 64-bit integer.

    Unlike ``rand``, this is stable across task retries and input orderings. Different salts give
    independent draws, so sampling does not bias a later split with the same seed.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), row_id)
