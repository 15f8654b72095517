"""Staged batches and the state that tracks which of them the downstream layer has consumed."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tierhouse.functions.times import timestamp_lit
from tierhouse.storage.warehouse import Transaction, Snapshot

CONSUMED_BATCHES = "consumed_batches"


@dataclass(frozen=True)
class Batch:
    """The batch loaded by one run. A ``full`` batch overwrites its target tables; otherwise it is appended."""

    number: int
    loaded_at: datetime
    full: bool = False

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the audit columns: ``batch_no``, the batch's ``inserted_at`` and ``flag`` set to false."""
        return df.withColumns(
            {
                "batch_no": lit(self.number),
                "inserted_at": timestamp_lit(self.loaded_at),
                "flag": lit(False),
            }
        )

    def write(self, txn: Transaction, table: str, df: DataFrame) -> None:
        """Write ``df`` with audit columns as this batch of a table, creating the table on the first write."""
        if self.full:
            txn.replace(table, self.stamp(df), self.number)
            txn.state(CONSUMED_BATCHES).pop(table, None)
        else:
            txn.append(table, self.stamp(df), self.number)


def consumed_batches(snapshot: Snapshot, table: str) -> list[int]:
    """Return the consumed batch numbers of a staging table."""
    return snapshot.state(CONSUMED_BATCHES).get(table, [])


def pending_batches(
    snapshot: Snapshot, table: str, latest_only: bool = False
) -> list[int]:
    """Return the unconsumed batch numbers. With ``latest_only``, consider only the latest staged batch."""
    staged = snapshot.parts(table)
    consumed = set(consumed_batches(snapshot, table))
    return [
        batch_no
        for batch_no in (staged[-1:] if latest_only else staged)
        if batch_no not in consumed
    ]


def mark_consumed(txn: Transaction, table: str, batches: Iterable[int]) -> None:
    """Mark batches as consumed. This is committed atomically with the transaction's other writes."""
    consumed = sorted({*consumed_batches(txn, table), *batches})
    if consumed:
        txn.state(CONSUMED_BATCHES)[table] = consumed


def merge_consumed(txn: Transaction, table: str, after: int = 0) -> None:
    """Compact consumed batches numbered above ``after`` into one part, to limit small files from frequent loads."""
    consumed = consumed_batches(txn, table)
    to_compact = [batch_no for batch_no in consumed if batch_no > after]
    if len(to_compact) > 1:
        txn.replace_parts(
            table, txn.read(table, to_compact), to_compact[-1], absorbing=to_compact
        )
        txn.state(CONSUMED_BATCHES)[table] = [
            *consumed[: -len(to_compact)],
            to_compact[-1],
        ]


def read_with_flags(snapshot: Snapshot, table: str) -> DataFrame:
    """Read a staging table with ``flag`` set on consumed rows. It is derived from state, so no file is rewritten."""
    return snapshot.read(table).withColumn(
        "flag", ~col("batch_no").isin(pending_batches(snapshot, table))
    )
