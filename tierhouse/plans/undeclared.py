"""Staging for document collections without a declared schema.

Values are stored as strings in the ``cells`` map column, so any load can introduce any number of new keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tierhouse.operators.frames import create_literal_df, union_with_label
from tierhouse.operators.schemaless import parent_records
from tierhouse.plans.batches import Batch
from tierhouse.plans.staging import (
    drop_child_tables,
    advance_source_watermark,
    materialize_new_versions,
    get_rejected_lines,
    stage_found_arrays,
    stage_with_quarantine,
)
from tierhouse.sources.documents import decode_lines
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.warehouse import Transaction, Snapshot

SCHEMALESS_PREFIX = "undeclared/"

CELL_SCHEMA = "target_table string, doc_id string, load_no int, pos int, column_name string, cell string"


def undeclared_table(collection: str) -> str:
    """Return a collection's parent table name, which is also its watermark key."""
    return SCHEMALESS_PREFIX + collection


def stage_undeclared_collection(
    txn: Transaction, name: str, exports: DataFrame, batch: Batch
) -> DataFrame | None:
    """Stage a collection as a parent table and one child table per array, and return any malformed lines.

    A full batch overwrites the tables with the current documents. An incremental batch appends documents updated
    after the collection's watermark. No tables are written if there are no documents.
    """
    parent_table = undeclared_table(name)
    lines_df, metrics = materialize_new_versions(
        txn, parent_table, decode_lines(exports, name, declared=False), batch
    )
    if metrics["versions"]:
        if batch.full:
            drop_child_tables(txn, parent_table)
        versions_df = lines_df.dropna(subset=["doc_id"])
        run_in_parallel(
            txn.spark,
            [
                partial(batch.write, txn, parent_table, parent_records(versions_df)),
                partial(stage_found_arrays, txn, parent_table, versions_df, batch),
            ],
        )
    if metrics["versions"] or not txn.has(parent_table):
        advance_source_watermark(txn, parent_table, metrics)
    return get_rejected_lines(lines_df, name) if metrics["rejected"] else None


def stage_schemaless_collections(
    txn: Transaction, exports: DataFrame, batch: Batch
) -> None:
    """Stage every collection found in the exports and quarantine malformed lines."""
    collection_names = [
        name for (name,) in exports.select("collection_name").distinct().collect()
    ]
    tasks = [
        partial(stage_undeclared_collection, txn, name, exports, batch)
        for name in collection_names
    ]
    stage_with_quarantine(txn, tasks, batch)


def read_stored_cells(snapshot: Snapshot) -> DataFrame:
    """Return one row per non-null cell in the schemaless tables. Parent table cells have ``pos`` 0."""

    def explode_cells(df: DataFrame) -> DataFrame:
        pos = col("pos") if "pos" in df.columns else lit(0)
        return df.select(
            "doc_id",
            "load_no",
            pos.alias("pos"),
            explode("cells").alias("column_name", "cell"),
        )

    tables = {
        table.removeprefix(SCHEMALESS_PREFIX): explode_cells(snapshot.read(table))
        for table in snapshot.tables(SCHEMALESS_PREFIX)
    }
    if not tables:
        return create_literal_df(snapshot.spark, [], CELL_SCHEMA)
    return union_with_label(tables, "target_table").dropna(subset=["cell"])
