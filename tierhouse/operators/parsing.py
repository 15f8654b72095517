"""Strict JSON column parsing that avoids repeated evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

END_MARKER = '"end of one JSON value"'


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a column's expression into every filter that references it, which would parse the same
    JSON repeatedly. It does not inline through generators, so exploding a one-element array acts as a barrier.
    """
    return df.withColumn(output_col, expr).withColumn(
        output_col, explode(array(output_col))
    )


def with_parsed_json(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Parse ``json_col`` into a variant column that is null unless the input is exactly one complete JSON value.

    Spark stops reading after the first value. To detect trailing content, the input is wrapped in a JSON array
    and followed by a sentinel, which must then parse as the second element.
    """
    wrapped = df.withColumn(
        output_col, try_parse_json(concat(lit("["), json_col, lit(f",{END_MARKER}]")))
    )
    value, sentinel = (
        try_variant_get(output_col, f"$[{index}]", "variant") for index in (0, 1)
    )
    return evaluate_once(
        wrapped, output_col, when(to_json(sentinel) == END_MARKER, value)
    )
