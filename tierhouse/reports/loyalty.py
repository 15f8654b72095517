"""Reports on the loyalty programme, built from its tables and change log history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from tierhouse.functions.pay import to_money
from tierhouse.functions.times import month_start
from tierhouse.operators.sequences import as_of_join, detect_state_changes
from tierhouse.operators.skew import lookup
from tierhouse.operators.versions import latest_per_key
from tierhouse.sources.change_log import (
    ENTRY_ORDER,
    decode_tables,
    logged_rows,
    usable_entries,
)
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import materialize, materialize_with_metrics


def client_category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each loyalty client's SCD Type 2 category history. Periods are contiguous and the last is open-ended."""
    entries = logged_rows(Extracts(spark, folder).table("change_log"), "client").drop(
        "bonus_balance"
    )
    deduplicated = materialize(
        latest_per_key(entries, ["client_id", "log_time"], ["log_id"]).drop("log_id")
    )
    return detect_state_changes(
        deduplicated, ["client_id"], "log_time", ["category_id"]
    ).select(
        "client_id",
        "version",
        "category_id",
        col("log_time").alias("valid_from"),
        col("superseded_at").alias("valid_to"),
    )


def month_end_bonus_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-end client count and outstanding bonus balance for each category.

    A client's state is carried forward until the next month with a log entry. States are aggregated by category
    and month range before the ranges are exploded, so inactive months add no per-client work.
    """
    entries = logged_rows(Extracts(spark, folder).table("change_log"), "client")
    month_end = latest_per_key(
        entries.withColumn("since", month_start("log_time")),
        ["client_id", "since"],
        ENTRY_ORDER,
    )
    end_month = add_months(
        lead("since").over(Window.partitionBy("client_id").orderBy("since")), -1
    )
    month_ranges, metrics = materialize_with_metrics(
        month_end.withColumn("until", end_month)
        .groupBy("category_id", "since", "until")
        .agg(count("*").alias("clients"), F.sum("bonus_balance").alias("balance")),
        last_month=F.max("since"),
    )
    months = sequence(
        "since", coalesce("until", lit(metrics["last_month"])), expr("INTERVAL 1 MONTH")
    )
    return (
        month_ranges.withColumn("month_start", explode(months))
        .groupBy("month_start", "category_id")
        .agg(
            F.sum("clients").alias("clients"),
            to_money(F.sum("balance")).alias("total_balance"),
        )
    )


def payments_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each payment with the dish price and the client's category and balance as of the order time."""
    extracts = Extracts(spark, folder)
    entries = materialize(decode_tables(extracts.table("change_log"), "dish", "client"))
    dishes = usable_entries(entries, "dish").drop("name")
    clients = usable_entries(entries, "client")
    payments = extracts.table("src_payment").select(
        "payment_id", "client_id", "dish_id", "dish_amount", "order_time"
    )
    priced = materialize(
        as_of_join(payments, dishes, "dish_id", "order_time", *ENTRY_ORDER)
    )
    return as_of_join(priced, clients, "client_id", "order_time", *ENTRY_ORDER).select(
        "payment_id",
        "price",
        "category_id",
        "bonus_balance",
        (col("price") * col("dish_amount")).alias("list_total"),
    )


def loyalty_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly payments, bills, paying clients, revenue and tips by the client's current category."""
    extracts = Extracts(spark, folder)
    categories = extracts.table("src_category").select(
        "category_id", col("name").alias("category_name")
    )
    clients = extracts.table("src_client").join(categories, "category_id")
    payments = lookup(
        extracts.table("src_payment"),
        clients,
        ["client_id"],
        spread_by=["payment_id"],
        how="left",
    )
    return payments.groupBy(
        month_start("order_time").alias("month_start"), "category_id", "category_name"
    ).agg(
        count("*").alias("payments"),
        count_distinct("order_id").alias("bills"),
        count_distinct("client_id").alias("clients"),
        to_money(F.sum("order_sum")).alias("revenue"),
        to_money(F.sum("tips")).alias("tips"),
    )
