"""Normalization of documents with a declared schema into a flat parent table and one child table per array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when
from pyspark.sql.types import ArrayType, DataType, StructType

from tierhouse.functions.columns import quoted


def array_fields(documents: DataFrame) -> list[str]:
    """Return the names of the top-level array fields, which become child tables."""
    return [
        field.name
        for field in documents.schema
        if isinstance(field.dataType, ArrayType)
    ]


def extract_first_field(value: Column, data_type: DataType) -> Column:
    """Recursively extract a struct's first declared field, which documents use as a foreign key."""
    while isinstance(data_type, StructType):
        value = value[data_type[0].name]
        data_type = data_type[0].dataType
    return value


def flatten_parent_rows(documents: DataFrame, join_key: str) -> DataFrame:
    """Flatten each document to one row, replacing non-null arrays with their child rows' ``join_key`` value."""
    child_refs = {
        name: when(quoted(name).isNotNull(), col(join_key).cast("string"))
        for name in array_fields(documents)
    }
    struct_fields = [
        field for field in documents.schema if isinstance(field.dataType, StructType)
    ]
    foreign_keys = {
        field.name: extract_first_field(quoted(field.name), field.dataType)
        for field in struct_fields
    }
    return documents.withColumns(child_refs | foreign_keys)


def child_rows(
    documents: DataFrame, array_col: str, join_keys: Sequence[str]
) -> DataFrame:
    """Explode an array into rows with the ``join_keys``, a zero-based ``pos`` and the element's fields.

    Null elements keep their row. Non-struct elements go in a column named ``value``.
    """
    elements = documents.select(
        *join_keys, posexplode(quoted(array_col)).alias("pos", "value")
    )
    if isinstance(elements.schema["value"].dataType, StructType):
        return elements.select(*join_keys, "pos", "value.*")
    return elements


def normalize(
    documents: DataFrame, name: str, join_keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Split documents into child tables, keyed ``name.field``, and a parent table, keyed ``name``.

    ``join_keys`` must identify a document version and start with the document id.
    """
    children = {
        f"{name}.{field}": child_rows(documents, field, join_keys)
        for field in array_fields(documents)
    }
    return {**children, name: flatten_parent_rows(documents, join_keys[0])}
