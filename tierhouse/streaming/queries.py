"""Entry points that run the streaming jobs to completion.

Each takes a session and a landing folder, streams all available raw data into a new scratch warehouse,
and returns the resulting table. Given a ``warehouse``, it resumes from the previous call's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import create_scratch_warehouse
from tierhouse.storage.warehouse import Snapshot, Warehouse
from tierhouse.streaming import (
    activity,
    documents,
    income,
    loyalty,
    matching,
    sessions,
    vault,
)

# Maximum input size per micro-batch, unless a single file is larger.
MAX_BYTES_PER_TRIGGER = 256 << 30


def _run_until_caught_up(
    start_query: Callable[..., StreamingQuery],
    *inputs: DataFrame,
    warehouse: Warehouse | None,
) -> Snapshot:
    warehouse = warehouse or create_scratch_warehouse(inputs[0].sparkSession)
    start_query(*inputs, warehouse).awaitTermination()
    return warehouse.snapshot()


def _read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return Extracts(spark, folder).stream(
        table, maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER
    )


def stream_client_upsert(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert loyalty accounts from the change log, handling out-of-order entries."""
    snapshot = _run_until_caught_up(
        loyalty.upsert_client_accounts,
        _read_stream(spark, folder, "change_log"),
        warehouse=warehouse,
    )
    return loyalty.CLIENT_ACCOUNTS.read(snapshot)


def stream_delivery_order_match(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the delivery and order streams, and return the deduplicated pairs."""
    inputs = (
        _read_stream(spark, folder, "api_delivery"),
        _read_stream(spark, folder, "order_docs"),
    )
    return matching.read_matched_pairs(
        _run_until_caught_up(
            matching.match_deliveries_to_orders, *inputs, warehouse=warehouse
        )
    )


def stream_courier_income(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain monthly courier income from delivery records, retracting amounts that are later corrected."""
    inputs = (
        _read_stream(spark, folder, "api_delivery"),
        Extracts(spark, folder).orders(),
    )
    snapshot = _run_until_caught_up(
        income.track_courier_income, *inputs, warehouse=warehouse
    )
    return snapshot.read(income.RUNNING_INCOME).drop(*income.COUNTER_COLUMNS)


def stream_vault_append(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally load the Data Vault message hub and group link from chat messages, and return the link."""
    snapshot = _run_until_caught_up(
        vault.grow_vault,
        _read_stream(spark, folder, "chat_messages"),
        warehouse=warehouse,
    )
    return vault.GROUP_LINK.read(snapshot).select(
        "hk_l_group_id", "hk_msg_id", "hk_group_id", "source"
    )


def stream_group_activity(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count distinct messages and senders per group and day, handling late and duplicate records."""
    snapshot = _run_until_caught_up(
        activity.count_group_activity,
        _read_stream(spark, folder, "chat_messages"),
        warehouse=warehouse,
    )
    return activity.DAILY_ACTIVITY.read(snapshot)


def stream_chat_sessions(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize each group's messages, starting a new session after more than 30 minutes of inactivity."""
    snapshot = _run_until_caught_up(
        sessions.split_sessions,
        _read_stream(spark, folder, "chat_messages"),
        warehouse=warehouse,
    )
    return sessions.SESSIONS.read(snapshot).drop("sightings")
