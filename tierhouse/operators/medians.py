"""Exact medians of large groups, without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

BUCKET_BITS = 12


def summarize_integer_column(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``count``, ``mean``, lower ``median`` and ``max`` of a non-null integer column per group.

    Rows are aggregated into a histogram, then into buckets of 4,096 consecutive values. A cumulative count
    over a group's buckets locates the one containing the median, and only that bucket is scanned.
    """
    buckets = (
        df.groupBy(*keys, col(value_col).cast("bigint").alias("value"))
        .agg(count("*").alias("rows"))
        .groupBy(*keys, shiftright("value", BUCKET_BITS).alias("bucket"))
        .agg(
            sort_array(collect_list(struct("value", "rows"))).alias("histogram"),
            F.sum("rows").alias("size"),
            F.sum(col("value").cast("decimal(19,0)") * col("rows")).alias("total"),
            F.max("value").alias("highest"),
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_stats = buckets.withColumns(
        {
            "before": F.sum("size").over(running_window) - col("size"),
            "count": F.sum("size").over(group_window),
            "mean": F.sum("total").over(group_window).cast("double")
            / F.sum("size").over(group_window),
            "max": F.max("highest").over(group_window),
        }
    )
    rank_in_bucket = shiftright(col("count") + 1, 1) - col("before")

    def advance_to_median(acc: Column, entry: Column) -> Column:
        updated = struct(
            (acc["left"] - entry["rows"]).alias("left"), entry["value"].alias("value")
        )
        return when(acc["left"] > 0, updated).otherwise(acc)

    initial = struct(
        rank_in_bucket.alias("left"), lit(None).cast("bigint").alias("value")
    )
    median = aggregate("histogram", initial, advance_to_median)["value"]
    return with_stats.where(rank_in_bucket.between(1, col("size"))).select(
        *keys, "count", "mean", median.alias("median"), "max"
    )
