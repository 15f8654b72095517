"""Helpers for referencing and comparing columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, treating two nulls as equal."""
    return ~as_column(left).eqNullSafe(as_column(right))
