"""The courier income mart: monthly deliveries and earnings per courier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tierhouse.functions.pay import (
    company_commission,
    courier_payout,
    mean_rating,
    to_money,
    parse_money,
)
from tierhouse.functions.times import date_parts
from tierhouse.operators.checks import find_null_violations
from tierhouse.operators.numbering import assign_surrogate_ids
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.plans.star import COURIERS, read_current_facts
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.warehouse import Transaction, Snapshot

INCOME_MART = "marts/deliveryman_income"
INCOME_HISTORY = "marts/deliveryman_income_history"
INCOME_NULL_REPORT = "reports/deliveryman_income_nulls"

COURIER_MONTH = ("deliveryman_id", "year", "month")


def join_order_cost(
    deliveries: DataFrame, orders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Inner join deliveries to orders, adding the order ``cost`` and the delivery ``year`` and ``month``."""
    costs = orders.select("order_id", to_money("cost").alias("cost"))
    priced_deliveries = lookup(
        deliveries, costs, ["order_id"], spread_by=["delivery_id"], hot=hot_keys
    )
    return priced_deliveries.withColumns(date_parts("delivery_time")).drop("day")


def get_priced_deliveries(extracts: Extracts) -> DataFrame:
    """Return a landing folder's valid deliveries with cost and month, for reports that bypass the star schema."""
    hot_keys = HotKeys.find(extracts.table("api_delivery"), ["order_id"])
    return join_order_cost(extracts.deliveries(), extracts.orders(), hot_keys)


def compute_monthly_totals(
    priced_deliveries: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Aggregate deliveries per known courier and month. Couriers are joined after the aggregation."""
    rating = col("rating").try_cast("int")
    totals = priced_deliveries.groupBy(*COURIER_MONTH).agg(
        count("*").alias("deliveries"),
        F.sum("cost").alias("turnover"),
        F.sum(rating).alias("rating_sum"),
        count(rating).alias("rating_count"),
        F.sum(parse_money("tips")).alias("tips"),
    )
    return totals.join(couriers.select("deliveryman_id", "name"), "deliveryman_id")


def build_monthly_statements(
    priced_deliveries: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Build one income statement per known courier and delivery month."""
    turnover = col("turnover")
    rating_totals = (col("rating_sum"), col("rating_count"))
    return compute_monthly_totals(priced_deliveries, couriers).select(
        "deliveryman_id",
        col("name").alias("deliveryman_name"),
        "year",
        "month",
        col("deliveries").alias("orders_amount"),
        to_money(turnover).alias("orders_total_cost"),
        mean_rating(*rating_totals).alias("rating"),
        company_commission(turnover).alias("company_commission"),
        courier_payout(turnover, *rating_totals).alias("deliveryman_order_income"),
        to_money("tips").alias("tips"),
    )


def build_statements_from_star(
    snapshot: Snapshot, year_month: tuple[int, int] | None = None
) -> DataFrame:
    """Build statements from the stored star schema for one ``(year, month)``, or for all months."""
    facts = read_current_facts(
        snapshot, year_month[0] * 100 + year_month[1] if year_month else None
    )
    priced_deliveries = facts.withColumns(date_parts("delivery_time"))
    return build_monthly_statements(
        priced_deliveries,
        COURIERS.read(snapshot).withColumnRenamed("id", "deliveryman_id"),
    )


def publish_income(txn: Transaction, year: int, month: int) -> None:
    """Overwrite the mart with one month's statements, and report those that contain nulls."""
    statements = build_statements_from_star(txn, (year, month))
    txn.replace(
        INCOME_MART,
        assign_surrogate_ids(statements, ["deliveryman_id"], "id").select(
            "id", *statements.columns
        ),
    )
    txn.replace(
        INCOME_NULL_REPORT,
        find_null_violations(
            txn.read(INCOME_MART), "deliveryman_id", statements.columns
        ),
    )


def backfill_income(txn: Transaction) -> None:
    """Overwrite the income history with the statements for all months, partitioned by month."""
    txn.replace_split(
        INCOME_HISTORY,
        build_statements_from_star(txn),
        col("year").cast("int") * 100 + col("month"),
    )


def recompute_income_month(txn: Transaction, year: int, month: int) -> None:
    """Overwrite one monthly partition of the income history, leaving the other partitions' files untouched."""
    txn.replace_parts(
        INCOME_HISTORY,
        build_statements_from_star(txn, (year, month)),
        year * 100 + month,
    )
