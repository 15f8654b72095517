"""Predefined queries that decode and flatten source data. Each takes a Spark session and a landing folder."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when
from pyspark.sql.types import StructType

from tierhouse.functions.json_values import (
    as_export_time,
    variant_to_array,
    as_string,
    get_variant_field,
)
from tierhouse.functions.times import parse_timestamp
from tierhouse.operators.nesting import child_rows, flatten_parent_rows
from tierhouse.operators.numbering import add_row_numbers
from tierhouse.operators.schemaless import profile_child_columns
from tierhouse.sources.documents import (
    current_orders,
    parse_lines,
    get_valid_lines,
    repaired_statuses,
)
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.jdbc import Database, default_database
from tierhouse.storage.scratch import materialize


def decode_extended_json(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ID, update time, name and menu size from each exported line, flagging malformed lines."""
    is_valid = col("doc_id").isNotNull()
    fields = {
        "update_time": as_export_time(get_variant_field("body", "update_time")),
        "name": as_string(get_variant_field("body", "name")),
        "menu_items": array_size(variant_to_array(get_variant_field("body", "menu"))),
    }
    return parse_lines(Extracts(spark, folder).table("doc_exports")).select(
        "line_no",
        "collection_name",
        is_valid.alias("readable"),
        "doc_id",
        *[when(is_valid, value).alias(name) for name, value in fields.items()],
    )


def infer_child_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer child tables and columns from the exported collections' arrays to expose schema drift."""
    return profile_child_columns(
        get_valid_lines(Extracts(spark, folder).table("doc_exports"))
    )


def child_ordered_dish(spark: SparkSession, folder: str) -> DataFrame:
    """Explode current orders into one row per line item."""
    return child_rows(
        Extracts(spark, folder).orders(), "ordered_dish", ["order_id"]
    ).withColumnRenamed("id", "dish_id")


def child_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Explode current orders into one row per status history entry, with timestamps repaired and parsed."""
    orders = (
        Extracts(spark, folder).orders().withColumn("statuses", repaired_statuses())
    )
    statuses = child_rows(orders, "statuses", ["order_id"]).withColumnRenamed(
        "time", "time_text"
    )
    return statuses.withColumn("status_time", parse_timestamp("time_text"))


def child_menu(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each restaurant's current menu into one row per item."""
    menu_items = child_rows(
        Extracts(spark, folder).documents("restaurants"), "menu", ["doc_id"]
    )
    return menu_items.withColumnsRenamed({"doc_id": "restaurant_id", "_id": "dish_id"})


def document_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten orders and number them from 1 in ID order, for consumers that join child rows by ordinal, not ID."""
    array_columns = ("ordered_dish", "statuses")
    flattened_df = flatten_parent_rows(
        Extracts(spark, folder).table("order_docs"), "order_id"
    )
    orders = current_orders(flattened_df).select(
        "order_id", "restaurant", "client", *array_columns, "order_date", "update_time"
    )
    numbered_df = add_row_numbers(orders, ["order_id"], "ordinal").select(
        "order_id", "ordinal", *orders.columns[1:]
    )
    return numbered_df.withColumns(
        {
            name: when(col(name).isNotNull(), col("ordinal").cast("string"))
            for name in array_columns
        }
    )


def database_round_trip(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Publish the payments twice to a database table with a different column order, then read it back."""
    payments = Extracts(spark, folder).table("src_payment")
    with nullcontext(database) if database else default_database(spark) as target:
        target.create_if_absent(
            "published_payment",
            StructType(sorted(payments.schema, key=lambda field: field.name)),
        )
        for _ in ("publish", "republish"):
            target.replace_rows("published_payment", payments)
        return materialize(
            target.read_table("published_payment", payments.schema, "payment_id")
        )
