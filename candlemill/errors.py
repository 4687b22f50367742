"""Exceptions that abort a job before it modifies any output."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class JobStopped(Exception):
    """Raised when a job cannot run with the given input."""


class InvalidInputError(JobStopped):
    """Raised when a required table, model or column is missing or malformed."""


class InsufficientDataError(JobStopped):
    """Raised when the input has too few rows to train on."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``InvalidInputError`` if ``df`` is missing any required column."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise InvalidInputError(
            f"required columns are missing: {', '.join(missing_columns)}"
        )
