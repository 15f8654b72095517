"""Deduplication, snapshot selection and incremental filters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number

from tierhouse.functions.columns import ColumnOrName, as_column
from tierhouse.functions.times import timestamp_lit


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key, ranked by ``order_by`` descending with nulls last.

    Spark plans the rank filter as a window group limit on both sides of the shuffle. Each task shuffles at
    most one row per key, so keys with many versions do not cause skew.
    """
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    )
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Keep the row with the highest ``order_column`` for each id, dropping rows with a null id."""
    return latest_per_key(
        df.where(col(id_column).isNotNull()), [id_column], [order_column]
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``.

    An anti join alone would shuffle the whole table for every batch. Filtering the table to the batch's keys
    first means Spark only has to scan its key columns when the batch is small.
    """
    existing_keys = existing_df.select(*keys).join(df, list(keys), "left_semi")
    return df.join(existing_keys, list(keys), "left_anti")


def get_latest_snapshot(df: DataFrame, load_column: str = "load_no") -> DataFrame:
    """Return the rows with the highest load number."""
    return df.where(col(load_column) == df.agg(F.max(load_column)).scalar())


def is_after_watermark(timestamp: ColumnOrName, watermark: datetime | None) -> Column:
    """Check whether a timestamp is strictly after the watermark, which is None for a source with no rows yet."""
    return (
        as_column(timestamp).isNotNull()
        if watermark is None
        else as_column(timestamp) > timestamp_lit(watermark)
    )
