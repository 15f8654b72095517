"""Incremental aggregation of courier income, with retractions."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, stack, struct, when
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.columns import differs
from tierhouse.functions.pay import courier_payout, to_money
from tierhouse.functions.times import date_parts
from tierhouse.plans.batches import Batch
from tierhouse.plans.courier_income import COURIER_MONTH
from tierhouse.sources.deliveries import invalid_reason, with_parsed_times
from tierhouse.storage.scratch import materialize_with_metrics
from tierhouse.storage.warehouse import Transaction, Warehouse
from tierhouse.streaming.matching import join_to_orders
from tierhouse.streaming.sinks import start_stream
from tierhouse.streaming.state import chained_state, track_max_row_changes

# This snapshot of the orders is part of the stream's checkpoint, which references its files.
ORDER_COSTS = "checkpoints/courier_income_costs"
RUNNING_INCOME = "live/courier_income"

# Stored with each courier's monthly totals so that they can be updated incrementally.
COUNTER_COLUMNS = ("cost_count", "rating_sum", "rating_count")


def _signed_contributions(records: DataFrame) -> DataFrame:
    """Emit each changed delivery's new contribution (``sign`` 1) and a retraction of the old one (``sign`` -1)."""
    is_eligible = invalid_reason().isNull() & col("deliveryman_id").isNotNull()
    contribution = when(
        is_eligible, struct(*COURIER_MONTH, "order_id", "rating")
    ).alias("share")
    parsed = with_parsed_times(records.dropna(subset=["delivery_id"])).withColumns(
        date_parts("delivery_time")
    )
    versions = parsed.select("delivery_id", "load_no", "record_no", contribution)
    updates = track_max_row_changes(
        versions, ["delivery_id"], [col("load_no"), col("record_no")]
    )
    signed_contribution = stack(
        lit(2), lit(1), "new.share", lit(-1), "old.share"
    ).alias("sign", "share")
    changes = updates.where(differs("new.share", "old.share")).select(
        "new.delivery_id", signed_contribution
    )
    return changes.select("delivery_id", "sign", "share.*")


def _cost_stream(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return a stream that emits the order costs once, so that they can be looked up by key in the state store."""
    costs = orders.select("order_id", to_money("cost").alias("cost"))
    if not warehouse.folder.exists(f"{ORDER_COSTS}.ready"):
        attempt_path = f"{ORDER_COSTS}_{uuid4().hex}"
        costs.write.parquet(warehouse.folder / attempt_path)
        warehouse.folder.create_text(f"{ORDER_COSTS}.ready", attempt_path)
    costs_path = warehouse.folder / warehouse.folder.read_text(f"{ORDER_COSTS}.ready")
    return orders.sparkSession.readStream.schema(costs.schema).parquet(costs_path)


def _update_income(txn: Transaction, contributions: DataFrame, batch: Batch) -> None:
    """Add signed contributions to the monthly totals, reading and writing only the affected partitions."""
    sign = col("sign")
    month = col("year").cast("int") * 100 + col("month")
    measures = {
        "orders_amount": sign,
        "orders_total_cost": to_money(col("cost") * sign),
        "cost_count": col("cost").isNotNull().cast("int") * sign,
        "rating_sum": col("rating").cast("bigint") * sign,
        "rating_count": col("rating").isNotNull().cast("int") * sign,
    }
    deltas = contributions.groupBy(*COURIER_MONTH).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    deltas, metrics = materialize_with_metrics(deltas, months=collect_set(month))
    if txn.has(RUNNING_INCOME):
        existing = txn.read(
            RUNNING_INCOME,
            set(metrics["months"]).intersection(txn.parts(RUNNING_INCOME)),
        )
        deltas = deltas.unionByName(existing.select(*deltas.columns))

    total_cost = to_money(when(col("cost_count") > 0, col("orders_total_cost")))
    income = courier_payout(total_cost, col("rating_sum"), col("rating_count"))
    totals = deltas.groupBy(*COURIER_MONTH).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    totals = totals.withColumns(
        {"orders_total_cost": total_cost, "deliveryman_order_income": income}
    )
    affected_partitions = metrics["months"] if txn.has(RUNNING_INCOME) else None
    txn.replace_split(
        RUNNING_INCOME,
        totals.where(col("orders_amount") > 0),
        month,
        affected_partitions,
    )


def track_courier_income(
    records: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain monthly courier income from streaming delivery records and a static ``orders`` table.

    A corrected or reassigned delivery retracts its previous contribution, so each batch writes only the
    affected months. The orders are read once, when the stream first starts, and are never refreshed.
    """
    contributions = join_to_orders(
        _signed_contributions(records), records, _cost_stream(orders, warehouse)
    )
    with chained_state(records.sparkSession):
        return start_stream(
            contributions,
            warehouse,
            "courier_income",
            _update_income,
            interval,
            mode="append",
        )
