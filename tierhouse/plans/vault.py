"""The messaging Data Vault: three hubs, three links and three satellites."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, unhex

from tierhouse.functions.hashing import hash_key, format_key_timestamp
from tierhouse.operators.checks import find_orphan_keys, require_keys
from tierhouse.operators.frames import union_all
from tierhouse.operators.vault import (
    build_hub,
    build_link,
    build_satellite,
    add_lineage_columns,
)
from tierhouse.plans.staging import staging_table
from tierhouse.sources.messaging import CHAT_FILES
from tierhouse.storage.buckets import BucketSpec
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.warehouse import Transaction, Snapshot

VAULT_PREFIX = "vault/"
ORPHAN_REPORT = "reports/vault_orphans"

HUB_KEYS = {
    "h_people": "hk_person_id",
    "h_groups": "hk_group_id",
    "h_chats": "hk_msg_id",
}

# Per-file watermark: the last line number ingested into the vault by incremental loads.
LAST_LINES = "vault_last_lines"
# Per-table parts written by a streaming query. Their keys are already in its state store.
STREAMED_PARTS = "streamed_vault_parts"

# The source files have no status column, so groups and messages get a constant status.
GROUP_STATUS = "active"
MESSAGE_STATUS = "sent"

# Approximate maximum rows per bucket in a rebuild. Bounded because a join task sorts one bucket of each table.
BUCKET_ROWS = 150_000

# Vault tables by name.
VaultTables = Mapping[str, DataFrame]


def build_person_tables(people: DataFrame) -> VaultTables:
    """Build the person hub and its satellite."""
    return {
        "h_people": build_hub(people, "hk_person_id", "id", "person_id"),
        "s_person_info": build_satellite(
            people,
            "hk_person_id",
            "id",
            name="name",
            date_of_birthday="date_of_birthday",
            country="country",
            phone="phone",
            email="e_mail",
        ),
    }


def build_group_tables(groups: DataFrame) -> VaultTables:
    """Build the group hub, its satellite and the owner link."""
    owner_hub_keys = {"hk_person_id": "owner_id", "hk_group_id": "id"}
    return {
        "h_groups": build_hub(
            groups, "hk_group_id", "id", "group_id", created_date="created_date"
        ),
        "s_group_info": build_satellite(
            groups, "hk_group_id", "id", title="group_name", status=lit(GROUP_STATUS)
        ),
        "l_chat_owners": build_link(
            groups, "hk_l_owner_id", ["owner_id", "id"], owner_hub_keys
        ),
    }


def build_message_hub_and_links(messages: DataFrame) -> VaultTables:
    """Build the message hub and the group and sender links. The message text is not required."""
    group_hub_keys = {"hk_group_id": "msg_group_id", "hk_msg_id": "msg_id"}
    sender_hub_keys = {"hk_person_id": "msg_from", "hk_msg_id": "msg_id"}
    return {
        "h_chats": build_hub(
            messages, "hk_msg_id", "msg_id", "msg_id", msg_time="msg_time"
        ),
        "l_groups": build_link(
            messages, "hk_l_group_id", ["msg_id", "msg_group_id"], group_hub_keys
        ),
        "l_person_chat": build_link(
            messages,
            "hk_l_person_chat",
            ["msg_id", format_key_timestamp("msg_time")],
            sender_hub_keys,
        ),
    }


def build_message_tables(messages: DataFrame) -> VaultTables:
    """Build the message hub, its two links and its satellite."""
    satellite_df = build_satellite(
        messages,
        "hk_msg_id",
        "msg_id",
        text_msg="text_message",
        msg_from=col("msg_from").cast("string"),
        msg_to=col("msg_to").cast("string"),
        status=lit(MESSAGE_STATUS),
    )
    return {**build_message_hub_and_links(messages), "s_chat_info": satellite_df}


def build_vault_tables(
    people: DataFrame, groups: DataFrame, messages: DataFrame
) -> VaultTables:
    """Build all nine vault tables from the current record of each person, group and message."""
    return {
        **build_person_tables(people),
        **build_group_tables(groups),
        **build_message_tables(messages),
    }


def read_vault_tables(snapshot: Snapshot) -> VaultTables:
    """Read all vault tables in a warehouse snapshot."""
    return {
        table.removeprefix(VAULT_PREFIX): snapshot.read(table)
        for table in snapshot.tables(VAULT_PREFIX)
    }


def foreign_keys(tables: VaultTables) -> list[tuple[str, str]]:
    """Return a (table name, hub key) pair for each foreign key in the satellites and links."""
    child_columns = {
        name: df.columns for name, df in tables.items() if name not in HUB_KEYS
    }
    return [
        (name, key)
        for name, columns in child_columns.items()
        for key in HUB_KEYS.values()
        if key in columns
    ]


def get_bucket_key(df: DataFrame) -> str:
    """Return the hub key column of a vault table's source entity. Rows with the same primary key share its value."""
    return next(
        key for key in ("hk_msg_id", "hk_group_id", "hk_person_id") if key in df.columns
    )


def vault_orphans(
    tables: VaultTables,
    previous_report_df: DataFrame | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Find the hash keys missing from their hub for every foreign key, rechecking those in ``previous_report_df``.

    Keys are shuffled once, as binary, which is half the size of the hex string. If the tables are ``bucketed``,
    the bucket key (see :func:`get_bucket_key`) is compared as stored, which avoids the shuffle.
    """
    hubs = {key: tables[name] for name, key in HUB_KEYS.items()}

    def check_foreign_key(table: str, key: str) -> DataFrame:
        is_bucket_key = bucketed and key == get_bucket_key(tables[table])
        to_join_key, hex_key = (
            (col, col("key")) if is_bucket_key else (unhex, lower(F.hex("key")))
        )
        child_keys_df, hub_keys_df = (
            df.select(to_join_key(key).alias("key"))
            for df in (tables[table], hubs[key])
        )
        previous_orphans_df = None
        if previous_report_df is not None:
            previous_orphans_df = previous_report_df.where(
                (col("table_name") == table) & (col("column_name") == key)
            )
            previous_orphans_df = previous_orphans_df.select(
                to_join_key("missing_key").alias("key"), "orphan_rows"
            )
        orphans_df = find_orphan_keys(
            child_keys_df, hub_keys_df, previous_orphans_df
        ).select(lit(table), lit(key), hex_key, "orphan_rows")
        return orphans_df.toDF(
            "table_name", "column_name", "missing_key", "orphan_rows"
        )

    return union_all(
        check_foreign_key(table, key) for table, key in foreign_keys(tables)
    )


def replace_vault_tables(
    txn: Transaction,
    tables: VaultTables,
    loaded_at: datetime,
    buckets: Mapping[str, BucketSpec] | None = None,
) -> None:
    """Overwrite the given vault tables, bucketing each by :func:`get_bucket_key` if ``buckets`` is provided.

    Raises on a null or duplicate primary key, so that nothing is published.
    """

    def write_table(name: str, df: DataFrame) -> None:
        txn.replace(
            VAULT_PREFIX + name,
            add_lineage_columns(df, loaded_at),
            buckets=buckets[get_bucket_key(df)] if buckets else None,
        )

    run_in_parallel(
        txn.spark, [partial(write_table, name, df) for name, df in tables.items()]
    )
    bucketed_by_pk = [
        name
        for name, df in tables.items()
        if buckets and buckets[get_bucket_key(df)].column == df.columns[0]
    ]
    require_keys(
        [
            (name, txn.read(VAULT_PREFIX + name), df.columns[0])
            for name, df in tables.items()
        ],
        bucketed_by_pk,
    )


def rebuild_vault(txn: Transaction, loaded_at: datetime) -> None:
    """Rebuild the whole vault from staging. Orphaned link rows are kept and reported.

    Each hub is co-bucketed with the satellite and links from the same source, so joining them needs no shuffle.
    Source rows are repartitioned into buckets while they still hold short IDs instead of hash keys.
    """
    partitioned_dfs, buckets = [], {}
    for file, key in zip(CHAT_FILES, HUB_KEYS.values()):
        staged_df = txn.read(staging_table(file.table))
        buckets[key] = BucketSpec(staged_df.count() // BUCKET_ROWS + 1, key)
        partitioned_dfs.append(
            staged_df.repartition(buckets[key].number, hash_key(file.key))
        )
    replace_vault_tables(txn, build_vault_tables(*partitioned_dfs), loaded_at, buckets)
    txn.replace(ORPHAN_REPORT, vault_orphans(read_vault_tables(txn), bucketed=True))
    for section in (LAST_LINES, STREAMED_PARTS):
        txn.state(section).clear()


def denormalize_hub(
    tables: VaultTables, hub_name: str, *related_tables: str
) -> DataFrame:
    """Left join a hub to the satellites and links in ``related_tables``, placing the hub's ``source`` column last."""
    df = tables[hub_name].drop("load_date")
    for name in related_tables:
        df = df.join(
            tables[name].drop("source", "load_date"), HUB_KEYS[hub_name], "left"
        )
    return df.select(*[name for name in df.columns if name != "source"], "source")
