"""Predefined queries that run the staging jobs and the state tracking behind incremental loads.

Each takes a Spark session and a landing folder, runs its job in a new scratch warehouse and returns the stored
output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit, split

from tierhouse.defaults import EXTRACT_TIMES
from tierhouse.functions.times import timestamp_lit
from tierhouse.operators.frames import create_literal_df, union_all, union_with_label
from tierhouse.operators.versions import is_after_watermark, deduplicate_by_id
from tierhouse.plans import staging, watermarks
from tierhouse.plans.batches import Batch, mark_consumed, pending_batches
from tierhouse.plans.replay import FULL_BATCH, iter_load_batches, filter_by_load
from tierhouse.plans.replicas import (
    capture_snapshot,
    cdc_table_name,
    merge_log_batch,
    replica_table_name,
)
from tierhouse.plans.responses import stage_responses
from tierhouse.plans.staging import staging_table
from tierhouse.plans.staging_views import (
    backlog,
    staged_loyalty_rows,
    with_child_counts,
)
from tierhouse.plans.star import promote_pending
from tierhouse.plans.undeclared import (
    stage_schemaless_collections,
    stage_undeclared_collection,
    read_stored_cells,
    undeclared_table,
)
from tierhouse.sources.change_log import loyalty_columns
from tierhouse.sources.documents import (
    COLLECTIONS,
    decode_lines,
    decode_all_collections,
    get_exports_by_collection,
    order_docs_to_collection,
)
from tierhouse.sources.extracts import Extracts, Sources
from tierhouse.sources.rest import RESOURCES
from tierhouse.sources.schemas import LOYALTY_TABLES
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import create_scratch_warehouse
from tierhouse.storage.warehouse import Transaction, Snapshot, Warehouse

CONSUMPTION_LOG = "control/consumption"

STAGED_RECORDS_SCHEMA = """
    resource string, record_id string, name string, order_id string, order_date_created timestamp_ntz,
    deliveryman_id string, delivery_address string, delivery_time timestamp_ntz, rating string, tips string"""


def _read_staged_documents(snapshot: Snapshot) -> DataFrame:
    collections = {
        "orders": with_child_counts(
            snapshot, "orders", child_rows=["ordered_dish", "statuses"]
        ),
        "restaurants": with_child_counts(snapshot, "restaurants", child_rows=["menu"]),
        "clients": snapshot.read(staging_table("clients")).withColumn(
            "child_rows", lit(0)
        ),
    }
    return union_with_label(collections, "collection_name")


def stage_relational_full(spark: SparkSession, folder: str) -> DataFrame:
    """Fully load the four loyalty tables into staging, set their change log watermarks and return the staged rows."""
    warehouse = create_scratch_warehouse(spark)
    sources = Extracts(spark, folder).tables(*LOYALTY_TABLES.values(), "change_log")
    with warehouse.publishing() as txn:
        staging.stage_loyalty_tables(txn, sources, FULL_BATCH)
    return staged_loyalty_rows(warehouse.snapshot()).select(
        "table_name", "row_id", *loyalty_columns()
    )


def stage_change_log_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Set watermarks to the first extract time, stage the change log in two runs and return the appended rows."""
    warehouse = create_scratch_warehouse(spark)
    log_df = Extracts(spark, folder).table("change_log")
    start, middle, end = EXTRACT_TIMES.values()
    with warehouse.publishing() as txn:
        for source in watermarks.LOG_SOURCES:
            watermarks.set_mark(txn, source, start)
    for batch, visible_df in (
        (Batch(1, middle), log_df.where(col("log_time") <= timestamp_lit(middle))),
        (Batch(2, end), log_df),
    ):
        with warehouse.publishing() as txn:
            staging.stage_log_changes(txn, visible_df, batch)
    appended_df = staged_loyalty_rows(warehouse.snapshot())
    return appended_df.select(
        "log_id", "table_name", "log_time", "batch_no", *loyalty_columns()
    )


def stage_documents_full(spark: SparkSession, folder: str) -> DataFrame:
    """Fully load the three collections and return each staged parent row with its child row count."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publishing() as txn:
        staging.stage_documents(
            txn, Extracts(spark, folder).tables("order_docs", "doc_exports"), FULL_BATCH
        )
    return _read_staged_documents(warehouse.snapshot()).select(
        "collection_name",
        "doc_id",
        "update_time",
        "name",
        "restaurant",
        "client",
        "child_rows",
    )


def _stage_incrementally(
    sources: Sources,
    get_table_name: Callable[[str], str],
    stage_fn: Callable[[Transaction, str, DataFrame, Batch], DataFrame | None],
) -> Snapshot:
    """Stage each collection's loads in order: in full while its table is missing or empty, then incrementally."""
    warehouse = create_scratch_warehouse(next(iter(sources.values())).sparkSession)

    def stage_batch(
        txn: Transaction, name: str, df: DataFrame, batch: Batch
    ) -> DataFrame | None:
        is_initial_load = (
            not txn.has(get_table_name(name))
            or txn.read(get_table_name(name)).isEmpty()
        )
        return stage_fn(txn, name, df, replace(batch, full=is_initial_load))

    for batch, batch_sources in iter_load_batches(sources):
        with warehouse.publishing() as txn:
            tasks = [
                partial(stage_batch, txn, name, df, batch)
                for name, df in batch_sources.items()
            ]
            staging.stage_with_quarantine(txn, tasks, batch)
    return warehouse.snapshot()


def stage_documents_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each collection's first load in full and later loads incrementally; return every staged version."""

    def decode_and_stage(
        txn: Transaction, name: str, df: DataFrame, batch: Batch
    ) -> DataFrame | None:
        documents_df = (
            order_docs_to_collection(df) if name == "orders" else decode_lines(df, name)
        )
        return staging.stage_collection(txn, name, documents_df, batch)

    extracts = Extracts(spark, folder)
    sources = get_exports_by_collection(extracts.tables("doc_exports")) | {
        "orders": extracts.table("order_docs")
    }
    return _read_staged_documents(
        _stage_incrementally(sources, staging_table, decode_and_stage)
    ).select("collection_name", "doc_id", "load_no", "update_time", "child_rows")


def normalize_any_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the exported collections without a declared schema, and return every non-null stored cell."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publishing() as txn:
        stage_schemaless_collections(
            txn, Extracts(spark, folder).table("doc_exports"), FULL_BATCH
        )
    return read_stored_cells(warehouse.snapshot()).drop("load_no")


def stage_evolving_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage raw exports incrementally with schema evolution, and return every non-null cell of the child tables."""
    sources = get_exports_by_collection(
        Extracts(spark, folder).tables("order_exports", "doc_exports")
    )
    cells_df = read_stored_cells(
        _stage_incrementally(sources, undeclared_table, stage_undeclared_collection)
    )
    collection, array_field = (
        get(split("target_table", r"\.", 2), index) for index in (0, 1)
    )
    return cells_df.where(col("target_table").contains(".")).select(
        collection.alias("collection_name"),
        array_field.alias("array_field"),
        *cells_df.drop("target_table").columns,
    )


def stage_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw REST responses one fetch at a time, and return the union of both resources' staging tables."""
    warehouse = create_scratch_warehouse(spark)
    stage_responses(
        warehouse, Extracts(spark, folder).table("api_responses"), FULL_BATCH.loaded_at
    )
    snapshot = warehouse.snapshot()
    staged_dfs = [
        snapshot.read(staging_table(table))
        .withColumn("resource", lit(resource))
        .withColumnRenamed(key, "record_id")
        for resource, (table, key) in RESOURCES.items()
        if snapshot.has(staging_table(table))
    ]
    empty_df = create_literal_df(spark, [], STAGED_RECORDS_SCHEMA)
    return union_all([empty_df, *staged_dfs]).select(*empty_df.columns)


def source_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Advance every source's watermark at each extract time using only new rows, and return the watermark history."""
    warehouse = create_scratch_warehouse(spark)
    extracts = Extracts(spark, folder)
    log_df = extracts.table("change_log").select(
        col("table_name").alias("source"), col("log_time").alias("time")
    )
    log_df = log_df.where(col("source").isin(*LOYALTY_TABLES))
    collections = decode_all_collections(extracts.tables("order_docs", "doc_exports"))
    documents_df = union_with_label(
        {
            name: df.select("load_no", col("update_time").alias("time"))
            for name, df in collections.items()
        },
        "source",
    )
    for run_no, run_time in EXTRACT_TIMES.items():
        last_run_time = EXTRACT_TIMES.get(run_no - 1)
        new_entries_df = log_df.where(
            is_after_watermark("time", last_run_time)
            & (col("time") <= timestamp_lit(run_time))
        )
        new_documents_df = (
            filter_by_load(documents_df, run_no)
            if last_run_time
            else documents_df.where(col("load_no") <= run_no)
        )
        latest_times = watermarks.newest_times(
            union_all([new_entries_df, new_documents_df]), col("source"), "time"
        )
        with warehouse.publishing() as txn:
            for source in (*LOYALTY_TABLES, *COLLECTIONS):
                watermarks.advance_mark(txn, source, latest_times.get(source))
            watermarks.record_marks(txn, run_no)
    return warehouse.read(watermarks.MARK_HISTORY)


def _audit_consumption(
    warehouse: Warehouse, consumer: str, latest_only: bool = False
) -> None:
    """Consume the pending batches of every staging table and log the row count of each batch."""
    with warehouse.publishing() as txn:
        consumed_dfs = {}
        for table in txn.tables(staging.STAGING_PREFIX):
            if batch_numbers := pending_batches(txn, table, latest_only):
                consumed_dfs[table.removeprefix(staging.STAGING_PREFIX)] = txn.read(
                    table, batch_numbers
                ).select("batch_no")
                mark_consumed(txn, table, batch_numbers)
        if consumed_dfs:
            grouped = union_with_label(consumed_dfs, "table_name").groupBy(
                "table_name", "batch_no"
            )
            audit_df = grouped.agg(
                lit(consumer).alias("consumed_by"), count("*").alias("rows_read")
            )
            txn.append(CONSUMPTION_LOG, audit_df, len(txn.parts(CONSUMPTION_LOG)))


def batch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Consume staged batches with a full run, two latest-only runs and a catch-up run; return the consumption log."""
    warehouse = create_scratch_warehouse(spark)
    sources = Extracts(spark, folder).tables(
        "order_docs", "doc_exports", "api_delivery", "api_deliveryman"
    )
    loads = list(iter_load_batches(sources))
    batches_by_source = {
        name: [(batch, dfs[name]) for batch, dfs in loads if name in dfs]
        for name in sources
    }

    def stage_batches(batch_slice: slice) -> None:
        with warehouse.publishing() as txn:

            def append_batches(name: str) -> None:
                for batch, df in batches_by_source[name][batch_slice]:
                    batch.write(txn, staging_table(name), df)

            run_in_parallel(
                spark, [partial(append_batches, name) for name in batches_by_source]
            )

    stage_batches(slice(0, 1))
    _audit_consumption(warehouse, "full")
    stage_batches(slice(1, None))
    _audit_consumption(warehouse, "latest", latest_only=True)
    _audit_consumption(warehouse, "latest", latest_only=True)
    _audit_consumption(warehouse, "catch_up")
    return warehouse.read(CONSUMPTION_LOG).withColumnRenamed("batch_no", "load_no")


def capture_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare successive delivery snapshots and return the stored CDC log of inserts and updates."""
    warehouse = create_scratch_warehouse(spark)
    for batch, batch_sources in iter_load_batches(
        Extracts(spark, folder).tables("api_delivery")
    ):
        snapshot_df = deduplicate_by_id(
            batch_sources["api_delivery"], "delivery_id", "record_no"
        ).drop("record_no", "load_no")
        with warehouse.publishing() as txn:
            capture_snapshot(
                txn, "api_delivery", snapshot_df, "delivery_id", batch.number
            )
    return warehouse.read(cdc_table_name("api_delivery"))


def change_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the payment log into a typed replica in three batches, replay the second, and return the replica."""
    warehouse = create_scratch_warehouse(spark)
    log_df = Extracts(spark, folder).table("change_log")
    after_first, after_second = (
        is_after_watermark("log_time", EXTRACT_TIMES[load_no]) for load_no in (1, 2)
    )
    batch_filters = {1: ~after_first, 2: after_first & ~after_second, 3: after_second}
    for batch_no in (1, 2, 3, 2):
        with warehouse.publishing() as txn:
            merge_log_batch(
                txn, "payment", log_df.where(batch_filters[batch_no]), batch_no
            )
    return warehouse.read(replica_table_name("payment")).drop("log_time")


def staging_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each load of orders, promote all but the latest to the star schema, and count staged rows by flag."""
    warehouse = create_scratch_warehouse(spark)
    for index, (batch, batch_sources) in enumerate(
        iter_load_batches(Extracts(spark, folder).tables("order_docs"))
    ):
        with warehouse.publishing() as txn:
            promote_pending(txn)
            staging.stage_documents(txn, batch_sources, replace(batch, full=index == 0))
    return backlog(warehouse.snapshot())
