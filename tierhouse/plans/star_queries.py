"""End-to-end queries for the delivery warehouse.

Each query takes a Spark session and a landing directory, runs its job in a new scratch warehouse and returns the
stored output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.defaults import REPORT_MONTH, REPORT_YEAR
from tierhouse.operators.nesting import flatten_parent_rows
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.operators.versions import get_latest_snapshot
from tierhouse.plans import star
from tierhouse.plans.batches import Batch, mark_consumed, pending_batches
from tierhouse.plans.courier_income import (
    INCOME_HISTORY,
    INCOME_MART,
    backfill_income,
    publish_income,
)
from tierhouse.plans.loads import (
    delivery_delta_load,
    delivery_full_load,
    export_full_load,
)
from tierhouse.plans.recovery import count_rows_per_order
from tierhouse.plans.replay import FULL_BATCH, iter_load_batches, simulate_runs
from tierhouse.plans.staging import stage_snapshots, stage_tables, staging_table
from tierhouse.sources.deliveries import snapshot_deliveries, valid_deliveries
from tierhouse.sources.documents import decode_all_collections, order_docs_to_collection
from tierhouse.sources.extracts import Extracts, Sources
from tierhouse.sources.schemas import DELIVERY_SOURCES
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_warehouse,
)
from tierhouse.storage.warehouse import Transaction, Warehouse

STAR_SOURCES = ("order_docs", "doc_exports", "api_delivery", "api_deliveryman")


def star_full_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load all three source systems into staging and the star schema, and return the month's courier income."""
    locations = {
        table: Extracts(spark, landing_dir).location(table)
        for table in DELIVERY_SOURCES
    }
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    return delivery_full_load(
        spark, locations, warehouse_dir, FULL_BATCH.loaded_at, REPORT_YEAR, REPORT_MONTH
    ).drop("id")


def star_load_from_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the warehouse from raw exports of all collections, and return each order's attributes and row counts."""
    warehouse = create_scratch_warehouse(spark)
    export_full_load(
        Extracts(spark, landing_dir),
        warehouse.folder.path,
        FULL_BATCH.loaded_at,
        REPORT_YEAR,
        REPORT_MONTH,
    )
    snapshot = warehouse.snapshot()
    staged_df = snapshot.read(staging_table("orders")).select(
        "doc_id", "client", "restaurant", "order_date"
    )
    orders_df = keys_df = staged_df.toDF(
        "order_id", "client_id", "restaurant_id", "order_date"
    )
    for dimension, name_col in (
        (star.CLIENTS, "client_name"),
        (star.RESTAURANTS, "restaurant_name"),
    ):
        names_df = snapshot.read(dimension.table).select(
            dimension.key, col("name").alias(name_col)
        )
        hot_keys = HotKeys.find(keys_df, [dimension.key])
        orders_df = lookup(
            orders_df,
            names_df,
            hot_keys.keys,
            spread_by=["order_id"],
            how="left",
            hot=hot_keys,
        )
    enriched_df = orders_df.select(
        "order_id",
        "client_id",
        "client_name",
        "restaurant_id",
        "restaurant_name",
        "order_date",
    )
    counts_df = count_rows_per_order(snapshot).select(
        "order_id", "final_status", "cost", "dish_rows", "status_rows", "facts"
    )
    return enriched_df.join(counts_df, "order_id")


def star_delta_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the first extract in full and later extracts incrementally, and return the month's courier income."""
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    (first_loaded_at, first_sources), *delta_runs = simulate_runs(
        Extracts(spark, landing_dir).tables(*DELIVERY_SOURCES)
    )
    mart_df = delivery_full_load(
        spark, first_sources, warehouse_dir, first_loaded_at, REPORT_YEAR, REPORT_MONTH
    )
    for loaded_at, sources in delta_runs:
        mart_df = delivery_delta_load(
            spark, sources, warehouse_dir, loaded_at, REPORT_YEAR, REPORT_MONTH
        )
    return mart_df.drop("id")


def _stage_unfiltered(warehouse: Warehouse, sources: Sources, batch: Batch) -> None:
    """Stage the star schema's five input tables, keeping every document version and ignoring watermarks."""
    parent_tables = {
        name: flatten_parent_rows(docs_df, "doc_id")
        for name, docs_df in decode_all_collections(sources).items()
    }
    with warehouse.publishing() as txn:
        run_in_parallel(
            txn.spark,
            [
                lambda: stage_tables(txn, parent_tables, batch),
                lambda: stage_snapshots(txn, sources, batch),
            ],
        )


def _build_star_warehouse(spark: SparkSession, landing_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    _stage_unfiltered(
        warehouse, Extracts(spark, landing_dir).tables(*STAR_SOURCES), FULL_BATCH
    )
    with warehouse.publishing() as txn:
        star.rebuild_star(txn)
    return warehouse


def wide_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild the star schema and denormalize it to one row per delivery, for tools that do not support joins."""
    return star.denormalize_facts(_build_star_warehouse(spark, landing_dir).snapshot())


def star_build_full(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild the star schema from staging and return each fact with its time dimension timestamp."""
    warehouse = _build_star_warehouse(spark, landing_dir)
    dim_time_df = warehouse.read(star.DIM_TIME).select(
        col("id").alias("date_id"), "time_mark"
    )
    facts_df = lookup(
        warehouse.read(star.FACTS),
        dim_time_df,
        ["date_id"],
        spread_by=["id"],
        how="left",
    )
    return facts_df.select(*star.FACT_COLUMNS, "time_mark").drop("first_load")


def star_build_delta(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stage each load as a batch, promote it into the star schema, and return the fact table."""
    warehouse = create_scratch_warehouse(spark)
    for batch, sources in iter_load_batches(
        Extracts(spark, landing_dir).tables(*STAR_SOURCES)
    ):
        _stage_unfiltered(warehouse, sources, batch)
        with warehouse.publishing() as txn:
            star.promote_pending(txn)
    return warehouse.read(star.FACTS).select(*star.FACT_COLUMNS)


def _build_income_warehouse(spark: SparkSession, landing_dir: str) -> Warehouse:
    """Build a warehouse with the star schema tables needed for courier income, directly from the extracts."""
    extracts = Extracts(spark, landing_dir)
    warehouse = create_scratch_warehouse(spark)
    sources = {
        star.ORDERS.source: flatten_parent_rows(
            order_docs_to_collection(extracts.table("order_docs")), "doc_id"
        ),
        star.DELIVERIES.source: materialize(
            snapshot_deliveries(get_latest_snapshot(extracts.table("api_delivery")))
        ),
        star.COURIERS.source: extracts.couriers(),
    }
    with warehouse.publishing() as txn:
        star.merge_batch(txn, sources, FULL_BATCH.number)
    return warehouse


def mart_courier_income(
    spark: SparkSession,
    landing_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
) -> DataFrame:
    """Publish each courier's monthly statement: orders, turnover, rating, commission, payout and tips."""
    warehouse = _build_income_warehouse(spark, landing_dir)
    with warehouse.publishing() as txn:
        publish_income(txn, year, month)
    return warehouse.read(INCOME_MART)


def courier_income_backfill(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Backfill and return all monthly statements, stored so that each month can be overwritten independently."""
    warehouse = _build_income_warehouse(spark, landing_dir)
    with warehouse.publishing() as txn:
        backfill_income(txn)
    return warehouse.read(INCOME_HISTORY)


def dim_clients_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Upsert client documents batch by batch, keeping the latest version of each client."""
    warehouse = create_scratch_warehouse(spark)
    for batch, sources in iter_load_batches(
        Extracts(spark, landing_dir).tables("doc_exports")
    ):
        with warehouse.publishing() as txn:
            star.load_from_exports(txn, star.CLIENTS, sources["doc_exports"], batch)
    return star.CLIENTS.read(warehouse.snapshot())


def dim_restaurants_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the restaurant dimension from the exported documents of all loads."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publishing() as txn:
        star.load_from_exports(
            txn,
            star.RESTAURANTS,
            Extracts(spark, landing_dir).table("doc_exports"),
            FULL_BATCH,
        )
    return star.RESTAURANTS.read(warehouse.snapshot())


def dim_orders_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Upsert order versions batch by batch, handling duplicates, corrections and redelivered stale versions."""
    warehouse = create_scratch_warehouse(spark)
    for _, sources in iter_load_batches(
        Extracts(spark, landing_dir).tables("order_docs")
    ):
        with warehouse.publishing() as txn:
            star.ORDERS.load(
                txn,
                flatten_parent_rows(
                    order_docs_to_collection(sources["order_docs"]), "doc_id"
                ),
            )
    return star.ORDERS.read(warehouse.snapshot())


def _apply_snapshots(
    spark: SparkSession,
    landing_dir: str,
    source_name: str,
    apply_batch: Callable[[Transaction, DataFrame, int], None],
) -> Warehouse:
    """Stage each snapshot of a REST table and apply pending batches, then run once more with none pending."""
    warehouse = create_scratch_warehouse(spark)
    table = staging_table(source_name)

    def apply_pending_batches() -> None:
        with warehouse.publishing() as txn:
            for batch_number in pending_batches(txn, table):
                apply_batch(txn, txn.read(table, [batch_number]), batch_number)
                mark_consumed(txn, table, [batch_number])

    for batch, sources in iter_load_batches(
        Extracts(spark, landing_dir).tables(source_name)
    ):
        with warehouse.publishing() as staging_txn:
            stage_snapshots(staging_txn, sources, batch)
        apply_pending_batches()
    apply_pending_batches()
    return warehouse


def dim_delivery_replace(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Overwrite the delivery dimension with the valid deliveries from each successive snapshot."""
    return star.DELIVERIES.read(
        _apply_snapshots(
            spark, landing_dir, "api_delivery", star.replace_deliveries
        ).snapshot()
    )


def dim_deliveryman_replace(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Overwrite the courier dimension with each successive snapshot, applying deletions and name changes."""
    warehouse = _apply_snapshots(
        spark,
        landing_dir,
        "api_deliveryman",
        lambda txn, couriers_df, _: star.COURIERS.load(txn, couriers_df),
    )
    return star.COURIERS.read(warehouse.snapshot())


def dim_time_append(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Append to the time dimension from each snapshot, assigning gapless IDs that continue across loads."""
    warehouse = create_scratch_warehouse(spark)
    for batch, sources in iter_load_batches(
        Extracts(spark, landing_dir).tables("api_delivery")
    ):
        with warehouse.publishing() as txn:
            star.append_times(
                txn,
                valid_deliveries(snapshot_deliveries(sources["api_delivery"])),
                batch.number,
            )
    return warehouse.read(star.DIM_TIME)
