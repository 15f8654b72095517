"""Incremental Data Vault loading from a stream of message lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tierhouse.operators.vault import add_lineage_columns
from tierhouse.operators.versions import exclude_existing_keys
from tierhouse.plans.batches import Batch
from tierhouse.plans.vault import (
    STREAMED_PARTS,
    VAULT_PREFIX,
    build_message_hub_and_links,
)
from tierhouse.sources.messaging import MESSAGES
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import materialize
from tierhouse.storage.warehouse import Transaction, Warehouse
from tierhouse.streaming.sinks import AppendTable, start_stream

LINEAGE_SCHEMA = "source string, load_date timestamp_ntz"
MESSAGE_HUB = AppendTable(
    f"{VAULT_PREFIX}h_chats",
    f"hk_msg_id string, msg_id string, msg_time timestamp_ntz, {LINEAGE_SCHEMA}",
)
GROUP_LINK = AppendTable(
    f"{VAULT_PREFIX}l_groups",
    f"hk_l_group_id string, hk_group_id string, hk_msg_id string, {LINEAGE_SCHEMA}",
)


def _append_new_keys(
    txn: Transaction, deduplicated_df: DataFrame, batch: Batch
) -> None:
    deduplicated_df = materialize(deduplicated_df)

    def append_to_table(table: AppendTable, messages_df: DataFrame) -> None:
        vault_df = build_message_hub_and_links(messages_df)[
            table.name.removeprefix(VAULT_PREFIX)
        ]
        streamed_parts = txn.state(STREAMED_PARTS).setdefault(table.name, [])
        if batch_loaded_parts := set(txn.parts(table.name)).difference(streamed_parts):
            vault_df = exclude_existing_keys(
                vault_df, txn.read(table.name, batch_loaded_parts), vault_df.columns[:1]
            )
        table.write(txn, add_lineage_columns(vault_df, batch.loaded_at), batch)
        streamed_parts.extend(txn.written_parts(table.name))

    hub_df = deduplicated_df.where(isnull("msg_group_id"))
    link_df = deduplicated_df.dropna(subset=["msg_group_id"])
    run_in_parallel(
        txn.spark,
        [
            partial(append_to_table, MESSAGE_HUB, hub_df),
            partial(append_to_table, GROUP_LINK, link_df),
        ],
    )


def grow_vault(
    lines: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends missing keys to the message hub and group link, however the vault was first loaded.

    The state store deduplicates streamed keys, so only batch-loaded parts of the vault are checked for existing keys.
    """
    messages_df = (
        MESSAGES.typed(lines)
        .dropna(subset=["msg_id"])
        .drop("line_no", "msg_to", "text_message")
    )
    # Emit each line twice: with its group ID for the link, and with a null group ID for the hub.
    exploded_df = messages_df.withColumn(
        "msg_group_id", explode(array(lit(None), "msg_group_id"))
    )
    deduplicated_df = exploded_df.dropDuplicates(["msg_id", "msg_group_id"])
    return start_stream(
        deduplicated_df, warehouse, "message_vault", _append_new_keys, trigger_interval
    )
