"""Streaming ingestion of order documents into staging tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.operators.nesting import normalize
from tierhouse.operators.versions import latest_per_key, exclude_existing_keys
from tierhouse.plans.batches import Batch
from tierhouse.plans.staging import (
    STREAMED_COLLECTIONS,
    next_batch_number,
    stage_tables,
    staging_table,
)
from tierhouse.sources.documents import (
    VERSION_KEY,
    VERSION_ORDER,
    order_docs_to_collection,
)
from tierhouse.storage.scratch import cached
from tierhouse.storage.warehouse import Transaction, Warehouse
from tierhouse.streaming.sinks import start_stream, build_range_filter


def _stage_new_versions(txn: Transaction, order_docs: DataFrame, batch: Batch) -> None:
    parent_table = staging_table("orders")
    versions = latest_per_key(
        order_docs_to_collection(order_docs), VERSION_KEY, VERSION_ORDER
    )
    if txn.has(parent_table):
        staged = txn.read(parent_table).where(build_range_filter(order_docs, "load_no"))
        versions = exclude_existing_keys(versions, staged, VERSION_KEY)
    with cached(versions) as new_versions:
        stage_tables(
            txn,
            normalize(new_versions, "orders", VERSION_KEY),
            replace(batch, number=next_batch_number(txn)),
        )
    txn.state(STREAMED_COLLECTIONS)["orders"] = True


def normalize_orders(
    order_docs: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Stage each version of an order once, as a parent row with child rows for its dishes and statuses."""
    return start_stream(
        order_docs, warehouse, "order_documents", _stage_new_versions, interval
    )
