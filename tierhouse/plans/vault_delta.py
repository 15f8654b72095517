"""Incremental, append-only loads of the messaging vault from new source lines."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    broadcast,
    col,
    count,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tierhouse.functions.hashing import hash_key
from tierhouse.operators.frames import union_all
from tierhouse.operators.sequences import detect_state_changes
from tierhouse.operators.skew import HotKeys
from tierhouse.operators.vault import SOURCE_LINE, add_lineage_columns
from tierhouse.operators.versions import latest_per_key, exclude_existing_keys
from tierhouse.plans.batches import Batch
from tierhouse.plans.staging import (
    find_lines_without_id,
    quarantine_table_name,
    staging_table,
)
from tierhouse.plans.vault import (
    HUB_KEYS,
    LAST_LINES,
    ORPHAN_REPORT,
    VAULT_PREFIX,
    get_bucket_key,
    vault_orphans,
    build_vault_tables,
)
from tierhouse.sources.extracts import Sources
from tierhouse.sources.messaging import CHAT_FILES, ChatFile
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import materialize, materialize_with_metrics
from tierhouse.storage.warehouse import TABLE_COMPRESSION, Transaction

# Width of the hash fingerprints used to count ID occurrences.
FINGERPRINT_BITS = 40
# Maximum number of recurring ID fingerprints to broadcast. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000


def load_vault_increment(
    txn: Transaction, sources: Sources, loaded_at: datetime
) -> None:
    """Append new hub and link keys, and a satellite version for every line that changes an attribute.

    Line numbers increase across runs, so previously ingested lines are skipped and reruns are idempotent.
    Each new row records its line number in ``source_line``.
    """
    tables = [
        *txn.tables(VAULT_PREFIX),
        *[quarantine_table_name(file.table) for file in CHAT_FILES],
    ]
    batch = Batch(
        max((part for table in tables for part in txn.parts(table)), default=0) + 1,
        loaded_at,
    )
    ingested = run_in_parallel(
        txn.spark,
        [
            partial(_ingest_new_lines, txn, file, sources[file.table], batch)
            for file in CHAT_FILES
        ],
    )
    line_dfs, line_counts = zip(*ingested)
    if not any(line_counts) and txn.has(ORPHAN_REPORT):
        return
    split_tasks = [
        partial(_split_for_change_detection, txn, *args)
        for args in zip(CHAT_FILES, HUB_KEYS.values(), line_dfs)
    ]
    unique_dfs, recurring_dfs, histories = zip(*run_in_parallel(txn.spark, split_tasks))
    inserts = build_vault_tables(*unique_dfs)
    candidates = build_vault_tables(*recurring_dfs)
    existing = {name: df for history in histories for name, df in history.items()}

    def append_new_rows(name: str) -> None:
        filter_new_rows = (
            _changed_versions if name.startswith("s_") else _filter_new_keys
        )
        new_df = union_all(
            [inserts[name], filter_new_rows(candidates[name], existing.get(name))]
        )
        txn.append(
            VAULT_PREFIX + name, add_lineage_columns(new_df, loaded_at), batch.number
        )

    run_in_parallel(txn.spark, [partial(append_new_rows, name) for name in candidates])
    tables_to_check = {
        name: txn.read(
            VAULT_PREFIX + name, None if name in HUB_KEYS else [batch.number]
        )
        for name in candidates
    }
    previous_report_df = txn.read(ORPHAN_REPORT) if txn.has(ORPHAN_REPORT) else None
    if "h_chats" in existing and (
        previous_report_df is None
        or previous_report_df.where(col("column_name") == "hk_msg_id").isEmpty()
    ):
        # A message is referenced only by its own source lines, so the batch cannot reference other stored messages.
        tables_to_check["h_chats"] = union_all(
            [txn.read(VAULT_PREFIX + "h_chats", [batch.number]), existing["h_chats"]]
        )
    txn.replace(ORPHAN_REPORT, vault_orphans(tables_to_check, previous_report_df))


def _ingest_new_lines(
    txn: Transaction, file: ChatFile, lines: DataFrame, batch: Batch
) -> tuple[DataFrame, int]:
    """Return a file's new typed lines that have an ID, and the total new line count. Quarantine lines without an ID."""
    watermark = txn.state(LAST_LINES).get(file.table)
    line_no = col("line_no").try_cast("bigint")
    if watermark is None and txn.has(staging_table(file.table)):
        watermark = txn.read(staging_table(file.table)).agg(F.max("line_no")).first()[0]
    if watermark is not None:
        lines = lines.where(line_no.isNull() | (line_no > watermark))
    lines, metrics = materialize_with_metrics(
        lines, TABLE_COMPRESSION, count=count(line_no), last=F.max(line_no)
    )
    if metrics["count"]:
        txn.state(LAST_LINES)[file.table] = metrics["last"]
        batch.write(
            txn, quarantine_table_name(file.table), find_lines_without_id(file, lines)
        )
    return (
        file.typed(lines)
        .dropna(subset=[file.key])
        .withColumnRenamed("line_no", SOURCE_LINE),
        metrics["count"],
    )


def _split_for_change_detection(
    txn: Transaction, file: ChatFile, key: str, lines: DataFrame
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Return the lines with a new, unique ID, the remaining lines, and the remaining IDs' existing rows by table.

    New, unique IDs need no change detection, so their hash keys and text are not shuffled. IDs are counted by
    short fingerprints; a collision is harmless and only sends the affected lines through change detection.
    """
    tables = {
        table.removeprefix(VAULT_PREFIX): txn.read(table)
        for table in txn.tables(VAULT_PREFIX)
    }
    existing = {name: df for name, df in tables.items() if get_bucket_key(df) == key}
    source_fingerprint, target_fingerprint = (
        shiftrightunsigned(xxhash64(value), 64 - FINGERPRINT_BITS)
        for value in (hash_key(file.key), key)
    )
    fingerprint_dfs = [
        lines.select(source_fingerprint, lit(True)),
        *[df.select(target_fingerprint, lit(False)) for df in existing.values()],
    ]
    by_fingerprint = union_all(
        df.toDF("print", "arrived") for df in fingerprint_dfs
    ).groupBy("print")
    by_fingerprint = by_fingerprint.agg(
        (bool_or("arrived") & (count("*") > 1)).alias("recurs")
    )
    recurring_df, metrics = materialize_with_metrics(
        by_fingerprint.where("recurs").select("print"), ids=count("*")
    )
    if metrics["ids"] <= MAX_BROADCAST_IDS:
        recurring_df = broadcast(recurring_df)

    flagged_df = materialize(
        lines.join(recurring_df, source_fingerprint == col("print"), "left"),
        TABLE_COMPRESSION,
    )
    is_unique = isnull("print") & col(SOURCE_LINE).isNotNull()
    history = {}
    for name, df in existing.items():
        matched_df = df.join(
            recurring_df, target_fingerprint == col("print"), "left_semi"
        )
        history[name] = materialize(
            matched_df if name.startswith("s_") else matched_df.select(df.columns[0]),
            TABLE_COMPRESSION,
        )
    return (
        flagged_df.where(is_unique).drop("print"),
        flagged_df.where(~is_unique).drop("print"),
        history,
    )


def _filter_new_keys(rows: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    earliest_df = latest_per_key(rows, rows.columns[:1], [bitwise_not(SOURCE_LINE)])
    return (
        earliest_df
        if existing_df is None
        else exclude_existing_keys(earliest_df, existing_df, rows.columns[:1])
    )


def _changed_versions(rows: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    key, *attribute_cols, _ = rows.columns
    timeline_df = rows
    if existing_df is not None:
        order_cols = [
            SOURCE_LINE if SOURCE_LINE in existing_df.columns else "load_date"
        ]
        # Each key's latest stored version gets a null source line, so it sorts first in the timeline.
        latest_df = latest_per_key(
            existing_df.join(rows.select(key).distinct(), key, "left_semi"),
            [key],
            order_cols,
        )
        timeline_df = union_all([rows, latest_df.select(key, *attribute_cols)])
    versions_df = detect_state_changes(
        timeline_df, [key], SOURCE_LINE, attribute_cols, HotKeys.find(rows, [key])
    )
    return versions_df.dropna(subset=[SOURCE_LINE]).select(*rows.columns)
