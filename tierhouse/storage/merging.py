"""Upserts and deletes for month-partitioned tables that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    lit,
    month,
    struct,
    year,
    zeroifnull,
)

from tierhouse.functions.columns import ColumnOrName, as_column
from tierhouse.operators.versions import latest_per_key
from tierhouse.storage.scratch import materialize_with_metrics
from tierhouse.storage.warehouse import Transaction

# Column in a change set that holds the partition of the existing row; null for a new key.
OLD_PARTITION_COLUMN = "_old_part"


def month_partition(timestamp: ColumnOrName) -> Column:
    """Return the month of a timestamp as a ``yyyyMM`` integer, or 0 for null."""
    date = as_column(timestamp).cast("date")
    return zeroifnull(year(date) * 100 + month(date))


def apply_changes(
    txn: Transaction,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    part: Column,
    removed: Column | None = None,
) -> None:
    """Upsert ``changes`` by key, deleting the existing row instead where ``removed`` is true.

    If a row can move between partitions, ``changes`` must give its existing partition in ``OLD_PARTITION_COLUMN``.
    """
    is_upsert = lit(True) if removed is None else ~removed
    if not txn.has(table):
        txn.replace_split(table, changes.where(is_upsert), part)
        return
    old_partition = (
        OLD_PARTITION_COLUMN if OLD_PARTITION_COLUMN in changes.columns else part
    )
    changes, metrics = materialize_with_metrics(
        changes, old=collect_set(old_partition), new=collect_set(part)
    )
    if affected_partitions := {*metrics["old"], *metrics["new"]}:
        existing = txn.read(table, affected_partitions.intersection(txn.parts(table)))
        merged = (
            changes.where(is_upsert)
            .select(*existing.columns)
            .unionByName(existing.join(changes, list(keys), "left_anti"))
        )
        txn.replace_split(table, merged, part, only=affected_partitions)


def upsert_newest(
    txn: Transaction, table: str, versions: DataFrame, key: str, order: Sequence[str]
) -> None:
    """Upsert the latest version of each key by ``order``, partitioning by the month of the timestamp ``order[0]``.

    The target table is scanned for its keys and versions but not shuffled if the batch is small. A stale or
    replayed batch writes nothing.
    """
    latest = latest_per_key(versions, [key], order)
    partition = month_partition(order[0])
    if not txn.has(table):
        txn.replace_split(table, latest, partition)
        return
    existing = txn.read(table).select(
        key, struct(*order).alias("_stored"), partition.alias(OLD_PARTITION_COLUMN)
    )
    joined = latest.join(existing.join(versions, key, "left_semi"), key, "left")
    apply_changes(
        txn,
        table,
        joined.where(isnull(OLD_PARTITION_COLUMN) | (struct(*order) > col("_stored"))),
        [key],
        partition,
    )
