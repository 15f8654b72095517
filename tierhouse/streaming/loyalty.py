"""Streaming jobs that consume the loyalty database's change log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from tierhouse.operators.frames import union_all
from tierhouse.operators.versions import exclude_existing_keys
from tierhouse.plans.batches import Batch
from tierhouse.plans.staging import (
    next_batch_number,
    quarantine_table_name,
    stage_log_entries,
    staging_table,
)
from tierhouse.sources.change_log import ENTRY_ORDER, logged_rows
from tierhouse.sources.schemas import LOYALTY_TABLES
from tierhouse.storage.warehouse import Transaction, Warehouse
from tierhouse.streaming.sinks import ChangeTable, start_stream, build_range_filter

CLIENT_ACCOUNTS = ChangeTable(
    "live/client_accounts",
    """client_id bigint, bonus_balance decimal(10,2), category_id bigint, log_time timestamp_ntz, log_id bigint,
    changes bigint""",
    keys=("client_id",),
)


def _route_new_entries(txn: Transaction, entries: DataFrame, batch: Batch) -> None:
    tables = [*map(staging_table, LOYALTY_TABLES), quarantine_table_name("change_log")]
    if staged_ids := [
        txn.read(table).select("log_id") for table in tables if txn.has(table)
    ]:
        entries = exclude_existing_keys(
            entries,
            union_all(staged_ids).where(build_range_filter(entries, "log_id")),
            ["log_id"],
        )
    stage_log_entries(txn, entries, replace(batch, number=next_batch_number(txn)))


def route_change_log(
    change_log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Route each entry not yet staged to its staging table or to quarantine, however late it arrives."""
    return start_stream(
        change_log, warehouse, "change_log", _route_new_entries, interval
    )


def upsert_client_accounts(
    change_log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each loyalty account's latest values and log entry count. The state store holds one row per client."""
    latest = F.max(struct(*ENTRY_ORDER, "bonus_balance", "category_id")).alias("newest")
    accounts = (
        logged_rows(change_log, "client")
        .groupBy("client_id")
        .agg(latest, count("*").alias("changes"))
    )
    updates = accounts.select("client_id", "newest.*", "changes")
    return start_stream(
        updates, warehouse, "client_accounts", CLIENT_ACCOUNTS.write, interval
    )
