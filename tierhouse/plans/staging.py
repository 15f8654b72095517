"""The staging layer: flat, mostly string-typed tables that retain every version received from a source.

Each job writes within a transaction, so its rows, quarantined records and watermarks are committed atomically.
Watermarks are computed from the staged rows, never by re-reading a source that may have changed since.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import LongType

from tierhouse.functions.times import timestamp_lit, time_text
from tierhouse.operators.checks import (
    find_bound_violations,
    numeric_type_bound,
    find_null_id_rows,
)
from tierhouse.operators.frames import cast_to_strings, union_all
from tierhouse.operators.nesting import normalize
from tierhouse.operators.schemaless import child_records
from tierhouse.operators.versions import is_after_watermark, latest_per_key
from tierhouse.plans.batches import Batch
from tierhouse.plans.watermarks import (
    LOG_SOURCES,
    advance_mark,
    after_log_marks,
    newest_log_times,
    set_mark,
    stored_mark,
)
from tierhouse.sources.change_log import (
    decode_entries,
    unusable_entries,
    usable_entries,
)
from tierhouse.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv
from tierhouse.sources.deliveries import snapshot_couriers, snapshot_deliveries
from tierhouse.sources.documents import (
    COLLECTIONS,
    VERSION_KEY,
    VERSION_ORDER,
    decode_lines,
    get_exports_by_collection,
    order_docs_to_collection,
)
from tierhouse.sources.extracts import Sources
from tierhouse.sources.messaging import CHAT_FILES, ChatFile
from tierhouse.sources.schemas import LOYALTY_TABLES, get_raw_schema
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import cached, materialize_with_metrics
from tierhouse.storage.warehouse import Transaction, Snapshot

STAGING_PREFIX = "staging/"
EXPORT_QUARANTINE_TABLE = "quarantine/doc_exports"

# State key for the latest extract loaded for each collection.
LAST_LOADS = "last_loads"
# State key for collections with versions staged by a stream, which may be newer than the watermark.
STREAMED_COLLECTIONS = "streamed_collections"

# Lineage columns, which stay numeric instead of being cast to strings.
POSITION_COLUMNS = ("load_no", "arrival", "pos", "record_no", "log_id")

# Maps each REST table to its id column and deduplication function.
SNAPSHOT_TABLES = {
    "api_delivery": ("delivery_id", snapshot_deliveries),
    "api_deliveryman": ("deliveryman_id", snapshot_couriers),
}


def staging_table(name: str) -> str:
    """Return the staging table name for a source table, a collection or one of its arrays."""
    return STAGING_PREFIX + name


def quarantine_table_name(name: str) -> str:
    """Return the name of the table that stores a source's rejected rows, each with a ``reason``."""
    return f"quarantine/{name}"


def next_batch_number(snapshot: Snapshot) -> int:
    """Return the highest staged batch number plus one, across both batch and streaming writes."""
    return (
        max(
            (
                batch_no
                for table in snapshot.tables(STAGING_PREFIX)
                for batch_no in snapshot.parts(table)
            ),
            default=0,
        )
        + 1
    )


def stage_tables(
    txn: Transaction, tables: Mapping[str, DataFrame], batch: Batch
) -> None:
    """Cast each DataFrame's non-lineage columns to strings and write it to its staging table as one batch."""
    string_dfs = {
        staging_table(name): cast_to_strings(df, POSITION_COLUMNS)
        for name, df in tables.items()
    }
    run_in_parallel(
        txn.spark,
        [partial(batch.write, txn, table, df) for table, df in string_dfs.items()],
    )


def stage_loyalty_tables(txn: Transaction, sources: Sources, batch: Batch) -> None:
    """Overwrite the four loyalty staging tables and set their watermarks from the change log.

    The log is read first, so a change made during the copy is restaged by the next incremental load rather than lost.
    Without a log the watermarks are null, so a later incremental load stages the entire log.
    """
    if missing := [table for table in LOYALTY_TABLES.values() if table not in sources]:
        raise ValueError(
            f"the loyalty tables are loaded together, but the sources lack {', '.join(missing)}"
        )
    latest_times = (
        newest_log_times(sources["change_log"]) if "change_log" in sources else {}
    )
    null_log_columns = {
        "log_time": timestamp_lit(None),
        "log_id": lit(None).cast("bigint"),
    }
    loyalty_dfs = {
        name: sources[table].withColumns(null_log_columns)
        for name, table in LOYALTY_TABLES.items()
    }
    stage_tables(txn, loyalty_dfs, replace(batch, full=True))
    txn.drop(quarantine_table_name("change_log"))
    for source in LOG_SOURCES:
        set_mark(txn, source, latest_times.get(source))


def stage_log_entries(txn: Transaction, log_df: DataFrame, batch: Batch) -> None:
    """Append change log entries to their staging tables, quarantine invalid ones and advance the watermarks."""
    with cached(decode_entries(log_df)) as decoded_df:
        latest_times = newest_log_times(decoded_df)
        if not latest_times and all(
            txn.has(staging_table(table)) for table in LOYALTY_TABLES
        ):
            return
        valid_dfs = {
            table: usable_entries(decoded_df, table) for table in LOYALTY_TABLES
        }
        run_in_parallel(
            txn.spark,
            [
                partial(stage_tables, txn, valid_dfs, batch),
                partial(
                    batch.write,
                    txn,
                    quarantine_table_name("change_log"),
                    unusable_entries(decoded_df),
                ),
            ],
        )
    for source, latest_time in latest_times.items():
        advance_mark(txn, source, latest_time)


def stage_log_changes(txn: Transaction, log_df: DataFrame, batch: Batch) -> None:
    """Stage the change log entries that are newer than their table's stored watermark."""
    stage_log_entries(txn, log_df.where(after_log_marks(txn)), batch)


def materialize_new_versions(
    txn: Transaction, source: str, documents: DataFrame, batch: Batch
) -> tuple[DataFrame, dict[str, Any]]:
    """Deduplicate and materialize the document versions to stage in a batch, and return them with metrics.

    A full batch selects the latest version of each document. An incremental batch selects versions updated after the
    watermark that no stream has staged yet, and skips extracts older than the last one loaded. Lines without a
    ``doc_id`` bypass the watermark filter. The metrics hold the inputs to :func:`advance_source_watermark` and the
    counts of valid ``versions``, ``rejected`` lines and versions with raw document text (``with_text``).
    """
    is_rejected = isnull("doc_id")
    watermark = None
    last_load = None
    if not batch.full:
        watermark = stored_mark(txn, source)
        last_load = txn.state(LAST_LOADS).get(source)
        documents = documents.where(
            is_rejected | is_after_watermark("update_time", watermark)
        )
        if last_load is not None:
            documents = documents.where(F.col("load_no") >= last_load)
    dedup_keys = [
        *(["doc_id"] if batch.full else VERSION_KEY),
        when(is_rejected, F.col("arrival")),
    ]
    versions_df = latest_per_key(documents, dedup_keys, VERSION_ORDER)
    if not batch.full and source in txn.state(STREAMED_COLLECTIONS):
        streamed_df = txn.read(staging_table(source)).where(
            is_after_watermark("update_time", watermark)
        )
        versions_df = versions_df.join(streamed_df, list(VERSION_KEY), "left_anti")
    return materialize_with_metrics(
        versions_df,
        mark=time_text(
            greatest(
                F.max(when(~is_rejected, F.col("update_time"))),
                timestamp_lit(watermark),
            )
        ),
        last_load=greatest(F.max("load_no"), lit(last_load)),
        versions=count("doc_id"),
        rejected=count_if(is_rejected),
        with_text=count_if(
            ~is_rejected
            & (F.col("doc").isNotNull() if "doc" in versions_df.columns else lit(False))
        ),
    )


def advance_source_watermark(
    txn: Transaction, source: str, metrics: Mapping[str, Any]
) -> None:
    """Update a source's watermark and last load number from the :func:`materialize_new_versions` metrics."""
    set_mark(
        txn,
        source,
        datetime.fromisoformat(metrics["mark"]) if metrics["mark"] else None,
    )
    txn.state(LAST_LOADS)[source] = metrics["last_load"]


def stage_collection(
    txn: Transaction, name: str, documents: DataFrame, batch: Batch
) -> DataFrame | None:
    """Stage a decoded collection as a parent table and one child table per array, declared or not.

    A full batch overwrites the tables and drops obsolete child tables. An incremental batch appends the result of
    :func:`materialize_new_versions`, or writes nothing if it is empty. Returns the malformed lines, if any.
    """
    if batch.full:
        drop_child_tables(txn, staging_table(name))
    lines_df, metrics = materialize_new_versions(txn, name, documents, batch)
    versions_df = lines_df.dropna(subset=["doc_id"])
    tasks = []
    if metrics["versions"] or batch.full:
        tasks.append(
            partial(
                stage_tables,
                txn,
                normalize(versions_df.drop("reason", "doc"), name, VERSION_KEY),
                batch,
            )
        )
    if metrics["with_text"]:
        raw_docs_df = versions_df.dropna(subset=["doc"])
        tasks.append(
            partial(
                stage_found_arrays,
                txn,
                staging_table(name),
                raw_docs_df,
                batch,
                COLLECTIONS[name],
            )
        )
    run_in_parallel(txn.spark, tasks)
    advance_source_watermark(txn, name, metrics)
    return get_rejected_lines(lines_df, name) if metrics["rejected"] else None


def stage_found_arrays(
    txn: Transaction,
    parent_table: str,
    documents: DataFrame,
    batch: Batch,
    declared: Collection[str] = (),
) -> None:
    """Stage each array that is not ``declared`` as a child table, creating it when the array first appears.

    Each element is stored as a string map in ``cells``, so new keys need no schema change. An array that is
    empty in every document gets a table only in a full batch.
    """
    records_df = child_records(documents, declared).where(
        F.col("pos").isNotNull() | batch.full
    )
    records_df, metrics = materialize_with_metrics(
        records_df, arrays=collect_set("array_field")
    )

    def stage_array(array_field: str) -> None:
        elements_df = records_df.where(F.col("array_field") == array_field).dropna(
            subset=["pos"]
        )
        batch.write(
            txn, f"{parent_table}.{array_field}", elements_df.drop("array_field")
        )

    run_in_parallel(
        txn.spark,
        [partial(stage_array, array_field) for array_field in metrics["arrays"]],
    )


def drop_child_tables(txn: Transaction, parent_table: str) -> None:
    """Drop a parent table's child tables before a reload that may produce different ones."""
    for table in txn.tables(f"{parent_table}."):
        txn.drop(table)


def get_rejected_lines(lines: DataFrame, collection: str) -> DataFrame:
    """Return a collection's malformed lines with their lineage, raw text and rejection ``reason``."""
    lineage_columns = [
        F.col("arrival").alias("line_no"),
        "load_no",
        lit(collection).alias("collection_name"),
    ]
    return lines.where(isnull("doc_id")).select(*lineage_columns, "doc", "reason")


def quarantine_lines(txn: Transaction, lines: DataFrame, batch: Batch) -> None:
    """Quarantine malformed export lines, deduplicating by line number as they have no timestamp to watermark."""
    if batch.full or not txn.has(EXPORT_QUARANTINE_TABLE):
        batch.write(txn, EXPORT_QUARANTINE_TABLE, lines)
        return
    new_lines_df = lines.join(
        txn.read(EXPORT_QUARANTINE_TABLE),
        ["line_no", "load_no", "collection_name"],
        "left_anti",
    )
    new_lines_df, metrics = materialize_with_metrics(new_lines_df, lines=count("*"))
    if metrics["lines"]:
        batch.write(txn, EXPORT_QUARANTINE_TABLE, new_lines_df)


def stage_with_quarantine(
    txn: Transaction, tasks: Iterable[Callable[[], DataFrame | None]], batch: Batch
) -> None:
    """Run the per-collection staging tasks in parallel and quarantine their rejected lines in one write."""
    rejected_dfs = [df for df in run_in_parallel(txn.spark, tasks) if df is not None]
    if rejected_dfs:
        quarantine_lines(txn, union_all(rejected_dfs), batch)
    elif batch.full:
        txn.drop(EXPORT_QUARANTINE_TABLE)


def stage_documents(txn: Transaction, sources: Sources, batch: Batch) -> None:
    """Stage every collection in ``sources``. Each export line is decoded once."""
    if {"order_docs", "order_exports"} <= sources.keys():
        raise ValueError("orders must come either decoded or as exports")
    collections = {
        name: decode_lines(lines_df, name)
        for name, lines_df in get_exports_by_collection(sources).items()
    }
    if "order_docs" in sources:
        collections["orders"] = order_docs_to_collection(sources["order_docs"])
    tasks = [
        partial(stage_collection, txn, name, df, batch)
        for name, df in collections.items()
    ]
    stage_with_quarantine(txn, tasks, batch)


def stage_snapshots(txn: Transaction, sources: Sources, batch: Batch) -> None:
    """Stage the latest snapshot of each REST table in ``sources`` and quarantine records without an id."""

    def stage_snapshot(table: str) -> None:
        (id_column, deduplicate), records_df = SNAPSHOT_TABLES[table], sources[table]
        snapshot_df = records_df.where(
            F.col("load_no") == records_df.agg(F.max("load_no")).first()[0]
        )
        run_in_parallel(
            txn.spark,
            [
                partial(
                    stage_tables,
                    txn,
                    {table: deduplicate(snapshot_df.drop("element"))},
                    batch,
                ),
                partial(
                    batch.write,
                    txn,
                    quarantine_table_name(table),
                    find_null_id_rows(snapshot_df, id_column),
                ),
            ],
        )

    run_in_parallel(
        txn.spark,
        [
            partial(stage_snapshot, table)
            for table in SNAPSHOT_TABLES
            if table in sources
        ],
    )


def stage_delivery_sources(txn: Transaction, sources: Sources, batch: Batch) -> None:
    """Stage each of the three delivery systems present in ``sources``. REST staging is always overwritten."""
    tasks = [
        partial(stage_documents, txn, sources, batch),
        partial(stage_snapshots, txn, sources, replace(batch, full=True)),
    ]
    if batch.full and sources.keys() & {"change_log", *LOYALTY_TABLES.values()}:
        tasks.append(partial(stage_loyalty_tables, txn, sources, batch))
    elif "change_log" in sources:
        tasks.append(partial(stage_log_changes, txn, sources["change_log"], batch))
    run_in_parallel(txn.spark, tasks)


@dataclass(frozen=True)
class ChatFolder:
    """Location of the messaging inputs, each a CSV file or a directory of them, named ``<table>.csv`` by default.

    Set ``number_lines`` if the files have no ``line_no`` column; file order then determines the latest line. Disable
    ``line_breaks`` if there are no multiline fields, so large files are split across tasks in a single scan.
    """

    path: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    number_lines: bool = False
    line_breaks: bool = True

    def read(self, spark: SparkSession, file: ChatFile) -> DataFrame:
        """Read one messaging file as strings, including corrupt records."""
        file_path = (
            f"{self.path}/{self.file_names.get(file.table, f'{file.table}.csv')}"
        )
        line_no_column = "line_no" if self.number_lines else None
        columns = [
            name for name in get_raw_schema(file.table).names if name != line_no_column
        ]
        return read_csv(
            spark,
            file_path,
            columns,
            line_no_column,
            keep_broken=True,
            line_breaks=self.line_breaks,
        )


def find_lines_without_id(file: ChatFile, lines: DataFrame) -> DataFrame:
    """Return the lines with a missing or invalid id, cast to strings and with a rejection ``reason``."""
    is_corrupt = (
        F.col(CORRUPT_RECORD_COLUMN).isNotNull()
        if CORRUPT_RECORD_COLUMN in lines.columns
        else lit(False)
    )
    reason = when(is_corrupt, "wrong number of fields").otherwise(f"no {file.key}")
    return cast_to_strings(
        lines.where(F.col(file.key).try_cast("bigint").isNull())
    ).withColumn("reason", reason)


def stage_chat_file(
    txn: Transaction, file: ChatFile, folder: ChatFolder, batch: Batch
) -> None:
    """Overwrite one typed staging table from CSV, along with its quarantine table and constraint violation report."""
    lines_df = folder.read(txn.spark, file)
    schema = get_raw_schema(file.table)
    numeric_bounds = {
        col.name: numeric_type_bound("bigint", "bad_number")
        for col in schema
        if col.dataType == LongType()
    }
    violations_df = find_bound_violations(
        lines_df, "line_no", file.bounds() | numeric_bounds
    )
    tables = {
        staging_table(file.table): file.current(lines_df),
        quarantine_table_name(file.table): find_lines_without_id(file, lines_df),
        f"reports/{file.table}_misfits": violations_df.withColumn(
            "row_no", F.col("row_no").try_cast("bigint")
        ),
    }
    overwrite = replace(batch, full=True).write
    run_in_parallel(
        txn.spark, [partial(overwrite, txn, table, df) for table, df in tables.items()]
    )


def stage_chat_files(txn: Transaction, folder: ChatFolder, batch: Batch) -> None:
    """Stage the three messaging files."""
    run_in_parallel(
        txn.spark,
        [partial(stage_chat_file, txn, file, folder, batch) for file in CHAT_FILES],
    )
