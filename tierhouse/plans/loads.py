"""Scheduler entry points for the end-to-end loads.

A load is identified by its load time. It commits layer by layer, so an interrupted load leaves every layer
consistent. Loads are idempotent: rerunning with the same load time completes the load without duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.times import as_utc
from tierhouse.plans.age_groups import AGE_MART, DEFAULT_TOP_GROUPS, publish_age_groups
from tierhouse.plans.batches import Batch
from tierhouse.plans.courier_income import INCOME_MART, publish_income
from tierhouse.plans.staging import (
    ChatFolder,
    next_batch_number,
    stage_chat_files,
    stage_delivery_sources,
)
from tierhouse.plans.star import promote_pending, rebuild_star
from tierhouse.plans.vault import ORPHAN_REPORT, rebuild_vault
from tierhouse.plans.vault_delta import load_vault_increment
from tierhouse.plans.watermarks import MissingMarkError
from tierhouse.sources.extracts import Extracts, Sources, open_sources
from tierhouse.sources.schemas import EXPORT_SOURCES
from tierhouse.storage.scratch import scratch_scope
from tierhouse.storage.warehouse import Transaction, Snapshot, Warehouse

LAST_RUN = "last_delivery_run"


def _get_last_run(snapshot: Snapshot) -> Batch | None:
    run = snapshot.state(LAST_RUN)
    return (
        Batch(run["number"], datetime.fromisoformat(run["loaded_at"])) if run else None
    )


def _stage_run(txn: Transaction, sources: Sources, batch: Batch) -> None:
    stage_delivery_sources(txn, sources, batch)
    txn.state(LAST_RUN).update(
        number=batch.number, loaded_at=batch.loaded_at.isoformat()
    )


def reload_star(warehouse: Warehouse, sources: Sources, loaded_at: datetime) -> None:
    """Overwrite staging and the star schema atomically, so an incremental load never sees them out of sync."""
    loaded_at = as_utc(loaded_at)
    with scratch_scope(warehouse.spark), warehouse.publishing() as txn:
        last_run = _get_last_run(txn)
        batch_no = (
            last_run.number
            if last_run and last_run.loaded_at == loaded_at
            else next_batch_number(txn)
        )
        _stage_run(txn, sources, Batch(batch_no, loaded_at, full=True))
        rebuild_star(txn)


def update_star(warehouse: Warehouse, sources: Sources, loaded_at: datetime) -> None:
    """Stage source changes, unless this load or a later one already did, and promote all pending batches."""
    loaded_at = as_utc(loaded_at)
    with scratch_scope(warehouse.spark), warehouse.publishing() as txn:
        last_run = _get_last_run(txn)
        if last_run is None:
            raise MissingMarkError(f"{warehouse.folder.path} has had no full load")
        if loaded_at > last_run.loaded_at:
            _stage_run(txn, sources, Batch(next_batch_number(txn), loaded_at))
    with scratch_scope(warehouse.spark), warehouse.publishing() as txn:
        promote_pending(txn)


def _republish_income(warehouse: Warehouse, year: int, month: int) -> DataFrame:
    with warehouse.publishing() as txn:
        publish_income(txn, year, month)
    return warehouse.read(INCOME_MART)


def delivery_full_load(
    spark: SparkSession,
    sources: Mapping[str, str | DataFrame],
    warehouse_folder: str,
    loaded_at: datetime,
    year: int,
    month: int,
) -> DataFrame:
    """Run a full load of the delivery warehouse and return the published courier income for one month.

    ``sources`` maps each raw table name to a Parquet path or a DataFrame.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    reload_star(warehouse, open_sources(spark, sources), loaded_at)
    return _republish_income(warehouse, year, month)


def delivery_delta_load(
    spark: SparkSession,
    sources: Mapping[str, str | DataFrame],
    warehouse_folder: str,
    loaded_at: datetime,
    year: int,
    month: int,
) -> DataFrame:
    """Incrementally load the delivery warehouse and return the republished courier income for one month."""
    warehouse = Warehouse(spark, warehouse_folder)
    update_star(warehouse, open_sources(spark, sources), loaded_at)
    return _republish_income(warehouse, year, month)


def export_full_load(
    extracts: Extracts,
    warehouse_folder: str,
    loaded_at: datetime,
    year: int,
    month: int,
) -> DataFrame:
    """Run :func:`delivery_full_load` with all three collections as raw exports and every source required.

    ``extracts`` provides the source location, the file names and the change log's column names.
    """
    return delivery_full_load(
        extracts.spark,
        extracts.tables(*EXPORT_SOURCES),
        warehouse_folder,
        loaded_at,
        year,
        month,
    )


def messaging_full_load(
    spark: SparkSession,
    chat_folder: ChatFolder,
    warehouse_folder: str,
    loaded_at: datetime,
    year: int,
    groups: int = DEFAULT_TOP_GROUPS,
) -> DataFrame:
    """Load the messaging warehouse from its CSV files and return the published age mart."""
    warehouse = Warehouse(spark, warehouse_folder)
    with scratch_scope(warehouse.spark), warehouse.publishing() as txn:
        stage_chat_files(txn, chat_folder, Batch(1, loaded_at, full=True))
        rebuild_vault(txn, loaded_at)
    with warehouse.publishing() as txn:
        publish_age_groups(txn, year, groups)
    return warehouse.read(AGE_MART).orderBy("age_group")


def messaging_delta_load(
    spark: SparkSession,
    sources: Mapping[str, str | DataFrame],
    warehouse_folder: str,
    loaded_at: datetime,
) -> DataFrame:
    """Load new records from the three messaging files into the vault and return its orphan report."""
    warehouse = Warehouse(spark, warehouse_folder)
    with scratch_scope(warehouse.spark), warehouse.publishing() as txn:
        load_vault_increment(txn, open_sources(spark, sources), loaded_at)
    return warehouse.read(ORPHAN_REPORT)
