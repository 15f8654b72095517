"""Change data capture (CDC): apply a change log to a replica table, and derive a change log from snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierhouse.operators.changes import diff_snapshots
from tierhouse.plans.staging import quarantine_table_name
from tierhouse.sources.change_log import (
    ENTRY_ORDER,
    decode_tables,
    unusable_entries,
    usable_entries,
)
from tierhouse.storage.merging import upsert_newest
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import cached
from tierhouse.storage.warehouse import Transaction


def replica_table_name(table: str) -> str:
    """Return the name of the warehouse replica of a table in the change log."""
    return f"replicas/{table}"


def cdc_table_name(name: str) -> str:
    """Return the name of the warehouse table that stores the changes captured from a source's snapshots."""
    return f"changes/{name}"


def merge_log_batch(
    txn: Transaction, table: str, change_log: DataFrame, batch_no: int
) -> None:
    """Upsert change log entries into a typed replica of ``table`` and quarantine invalid entries.

    The replica tracks which entry each row came from, so out-of-order and duplicate batches are safe.
    """
    replica_table = replica_table_name(table)
    with cached(decode_tables(change_log, table)) as decoded:
        row_images = usable_entries(decoded, table)
        run_in_parallel(
            txn.spark,
            [
                partial(
                    upsert_newest,
                    txn,
                    replica_table,
                    row_images,
                    row_images.columns[0],
                    ENTRY_ORDER,
                ),
                partial(
                    txn.replace_parts,
                    quarantine_table_name(replica_table),
                    unusable_entries(decoded),
                    batch_no,
                ),
            ],
        )


def capture_snapshot(
    txn: Transaction, name: str, snapshot: DataFrame, key: str, load_no: int
) -> None:
    """Append the diff against the previous snapshot to the CDC table, and store ``snapshot`` as the new baseline.

    The snapshot must have one row per ``key``. It is ignored if it is not newer than the previous one.
    """
    cdc_table = cdc_table_name(name)
    baseline_table = f"{cdc_table}.last_snapshot"
    if any(
        captured_load_no >= load_no for captured_load_no in txn.parts(baseline_table)
    ):
        return
    previous_snapshot = (
        txn.read(baseline_table)
        if txn.has(baseline_table)
        else snapshot.where(lit(False))
    )
    txn.replace(baseline_table, snapshot, load_no)
    changes = diff_snapshots(previous_snapshot, txn.read(baseline_table), key)
    txn.append(cdc_table, changes.select(lit(load_no).alias("load_no"), "*"), load_no)
