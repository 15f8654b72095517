"""Deduplication and validation of delivery service snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from tierhouse.functions.times import parse_timestamp
from tierhouse.operators.versions import deduplicate_by_id

# Validation bounds: the warehouse calendar starts after this year, and the rating range is inclusive.
LAST_EXCLUDED_YEAR = 2022
RATING_SCALE = (1, 10)

TIME_COLUMNS = ("order_date_created", "delivery_time")


def with_parsed_times(df: DataFrame) -> DataFrame:
    """Parse the creation and delivery timestamps. Unparseable values become null."""
    return df.withColumns({name: parse_timestamp(name) for name in TIME_COLUMNS})


def snapshot_deliveries(snapshot: DataFrame) -> DataFrame:
    """Return the latest record per delivery in a snapshot, valid or not, with parsed timestamps."""
    return deduplicate_by_id(with_parsed_times(snapshot), "delivery_id", "record_no")


def snapshot_couriers(snapshot: DataFrame) -> DataFrame:
    """Return the latest record per courier in a snapshot."""
    return deduplicate_by_id(snapshot, "deliveryman_id", "record_no")


def range_rules() -> dict[str, Column]:
    """Return the range checks for parsed records. Only ``creation_year`` excludes a delivery from the star schema."""
    return {
        "creation_year": year("order_date_created") > LAST_EXCLUDED_YEAR,
        "rating_range": col("rating").between(*RATING_SCALE),
        "time_order": col("delivery_time") >= col("order_date_created"),
    }


def invalid_reason() -> Column:
    """Return the rejection reason for a delivery with parsed timestamps, or null if it is valid."""
    return (
        when(col("order_date_created").isNull(), "unreadable creation time")
        .when(col("delivery_time").isNull(), "unreadable delivery time")
        .when(
            ~range_rules()["creation_year"],
            f"created in {LAST_EXCLUDED_YEAR} or earlier",
        )
    )


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that can be loaded into the star schema."""
    return deliveries.where(invalid_reason().isNull())


def invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the rejected deliveries with a ``reason`` column."""
    return deliveries.withColumn("reason", invalid_reason()).where(
        col("reason").isNotNull()
    )
