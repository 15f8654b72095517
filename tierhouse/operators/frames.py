"""DataFrame helpers for projection, casting and unions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tierhouse.functions.columns import ColumnOrName, as_column, quoted
from tierhouse.functions.json_values import ROW_IMAGE_OPTIONS
from tierhouse.functions.times import parse_timestamp


class MissingColumnError(ValueError):
    """Raised when an input is missing a column required by its target."""


def project(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select the given columns or expressions, each aliased to its key in the mapping."""
    return df.select(*[as_column(value).alias(name) for name, value in columns.items()])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each one's key in the mapping."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of control values via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def cast_to_strings(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast columns to strings for staging, except timestamps and those in ``keep``. Nulls are preserved."""
    string_cols = {}
    for field in df.schema:
        if field.name not in keep and not isinstance(
            field.dataType, (StringType, TimestampNTZType)
        ):
            value = quoted(field.name)
            is_nested = isinstance(field.dataType, (StructType, ArrayType, MapType))
            string_cols[field.name] = (
                to_json(value, ROW_IMAGE_OPTIONS) if is_nested else value.cast("string")
            )
    return df.withColumns(string_cols)


def require_columns(
    present: Collection[str], required: Iterable[str], source_name: str
) -> None:
    """Raise :class:`MissingColumnError` unless every required column is present."""
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnError(f"{source_name} lacks {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to ``schema``, matching by name.

    Extra columns are dropped, missing columns raise an error, and values that cannot be cast become null.
    """
    require_columns(df.columns, schema.names, "the input")

    def cast_column(name: str, target_type: DataType) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        if is_string and isinstance(target_type, (TimestampNTZType, DateType)):
            return parse_timestamp(quoted(name)).cast(target_type)
        return quoted(name).try_cast(target_type)

    return project(
        df, {field.name: cast_column(field.name, field.dataType) for field in schema}
    )
