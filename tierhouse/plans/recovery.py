"""A fault injection scenario showing that the incremental load recovers from mid-run failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tierhouse.functions.pay import to_money
from tierhouse.operators.frames import union_with_label
from tierhouse.plans import star
from tierhouse.plans.loads import reload_star, update_star
from tierhouse.plans.replay import simulate_runs
from tierhouse.plans.staging import staging_table
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import create_scratch_folder
from tierhouse.storage.warehouse import Snapshot, Warehouse, WriteListener


class InjectedFailure(Exception):
    """Raised to simulate a mid-run failure."""


def inject_failure_at(event: str, table: str) -> WriteListener:
    """Return a listener that fails the run just before ('writing') or after ('written') a write to ``table``."""

    def listener(*event_args: str) -> None:
        if event_args == (event, table):
            raise InjectedFailure(f"stopped at {event} {table}")

    return listener


def count_rows_per_order(snapshot: Snapshot) -> DataFrame:
    """Return each order dimension row with its counts of staged versions, child rows and current facts."""
    staged_tables = {
        "staged_versions": "orders",
        "dish_rows": "orders.ordered_dish",
        "status_rows": "orders.statuses",
    }
    order_ids_by_label = {
        label: snapshot.read(staging_table(name)).select(
            col("doc_id").alias("order_id")
        )
        for label, name in staged_tables.items()
    }
    order_ids_by_label["facts"] = star.read_current_facts(snapshot).select("order_id")
    counts = (
        union_with_label(order_ids_by_label, "trace")
        .groupBy("order_id")
        .agg(
            *[
                count_if(col("trace") == label).alias(label)
                for label in order_ids_by_label
            ]
        )
    )
    orders = star.ORDERS.read(snapshot).select(
        "order_id", to_money("cost").alias("cost"), "final_status"
    )
    return orders.join(counts, "order_id", "left")


def star_delta_restart(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Fail the last load twice, complete it, rerun it, and return the row counts per order.

    The first failure occurs after an order's child rows are written but before its parent row is; the second
    after the facts are written but before their batch is marked consumed. Each attempt uses only persisted state.
    """
    path = create_scratch_folder(spark, "warehouse")
    *earlier_runs, (last_loaded_at, last_sources) = simulate_runs(
        Extracts(spark, landing_folder).tables("order_docs", "api_delivery")
    )
    load_fn = reload_star
    for loaded_at, sources in earlier_runs:
        load_fn(Warehouse(spark, path), sources, loaded_at)
        load_fn = update_star
    for event, table in (("writing", staging_table("orders")), ("written", star.FACTS)):
        before = Warehouse(spark, path).snapshot()
        try:
            load_fn(
                Warehouse(spark, path, inject_failure_at(event, table)),
                last_sources,
                last_loaded_at,
            )
        except InjectedFailure:
            continue
        # A run may only avoid the injected failure if it had nothing to write to that table.
        if Warehouse(spark, path).snapshot().catalog["tables"].get(
            table
        ) != before.catalog["tables"].get(table):
            raise RuntimeError(f"the drill changed {table} without being stopped")
    for _ in ("restart", "repeat"):
        load_fn(Warehouse(spark, path), last_sources, last_loaded_at)
    return count_rows_per_order(Warehouse(spark, path).snapshot())
