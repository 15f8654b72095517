"""Builders for Data Vault hubs, satellites and links. Each table has its hash key as the first column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tierhouse.functions.columns import ColumnOrName
from tierhouse.functions.hashing import hash_key
from tierhouse.functions.times import timestamp_lit
from tierhouse.operators.frames import project

# The record source written to every vault row unless a load overrides it.
DEFAULT_SOURCE = "source_system"

# The source line number of a row. If present in the input, it is kept as the last column of every table.
SOURCE_LINE = "source_line"


def _project_with_source_line(
    df: DataFrame, columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    return project(
        df,
        {**columns, SOURCE_LINE: SOURCE_LINE} if SOURCE_LINE in df.columns else columns,
    )


def build_hub(
    df: DataFrame,
    key: str,
    id_column: str,
    business_key: str,
    **attributes: ColumnOrName,
) -> DataFrame:
    """Build a hub row per entity: its hash key, its business key as a string and its immutable attributes."""
    return _project_with_source_line(
        df,
        {
            key: hash_key(id_column),
            business_key: col(id_column).cast("string"),
            **attributes,
        },
    )


def build_satellite(
    df: DataFrame, key: str, id_column: str, **attributes: ColumnOrName
) -> DataFrame:
    """Build a satellite of descriptive attributes, with the same hash key as its hub."""
    return _project_with_source_line(df, {key: hash_key(id_column), **attributes})


def build_link(
    df: DataFrame,
    key: str,
    key_parts: Sequence[ColumnOrName],
    hub_keys: Mapping[str, str],
) -> DataFrame:
    """Build a link row per relationship. ``hub_keys`` maps hub keys to id columns; rows with a null id are dropped."""
    hub_hashes = {name: hash_key(id_column) for name, id_column in hub_keys.items()}
    return _project_with_source_line(
        df.dropna(subset=list(hub_keys.values())),
        {key: hash_key(*key_parts), **hub_hashes},
    )


def add_lineage_columns(
    df: DataFrame, loaded_at: datetime, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Add the record source and the run's load timestamp."""
    return df.withColumns(
        {"source": lit(source), "load_date": timestamp_lit(loaded_at)}
    )
