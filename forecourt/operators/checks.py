"""Data quality checks that fail a job before it publishes an invalid table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """Raised when data violates a constraint that downstream steps rely on."""


def require_same_row_count(step: str, before: int, after: int) -> None:
    """Raise ``DataCheckError`` with both counts if a step changed the row count."""
    if before != after:
        raise DataCheckError(f"{step} changed the row count from {before} to {after}")


def require_domain(df: DataFrame, column: str, allowed: Sequence[object]) -> None:
    """Raise ``DataCheckError`` if the column contains nulls or values outside ``allowed``."""
    invalid_count = df.filter(~F.col(column).isin(*allowed).eqNullSafe(True)).count()
    if invalid_count:
        raise DataCheckError(
            f"{invalid_count} rows have a {column} outside {list(allowed)}"
        )
