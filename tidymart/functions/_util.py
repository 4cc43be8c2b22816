"""Small helpers shared by the column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fail the query, give NULL, or give the error's message (and NULL for good values).
ON_ERROR_CHOICES = ("raise", "null", "report")


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, got {on_error!r}")


def fail_or_null(bad: Column, value: Column, message: Column, on_error: str) -> Column:
    """``value`` unless ``bad`` holds; then raise ``message`` or give NULL, as ``on_error`` says.
    With "report", the message itself where ``bad`` holds, else NULL."""
    check_on_error(on_error)
    if on_error == "report":
        return F.when(bad, message)
    if on_error == "null":
        return F.when(bad, F.lit(None)).otherwise(value)
    return F.when(bad, F.raise_error(message)).otherwise(value)


def check_column_arg(col) -> None:
    if isinstance(col, str) and not col.strip():
        raise ValueError("column name must be a non-empty string")
    if not isinstance(col, (str, Column)):
        raise ValueError(f"column must be a name or a Column, got {type(col).__name__}")
