"""Exceptions and validation for job inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


class NotFittedError(RuntimeError):
    """Raised when a vocabulary or model is requested before it has been fitted and saved."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> None:
    """Raise :class:`MissingColumnsError` listing any ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the column(s) {', '.join(missing)}"
        )
