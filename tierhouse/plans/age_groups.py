"""The age mart: age distribution of message senders in the most active groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, unhex

from tierhouse.functions.ages import age_band, age_in_years
from tierhouse.functions.columns import ColumnOrName
from tierhouse.plans.vault import VaultTables, read_vault_tables
from tierhouse.storage.warehouse import Transaction

AGE_MART = "marts/user_age_groups"
AGE_MART_INPUTS = ("h_chats", "l_groups", "l_person_chat", "s_person_info")

DEFAULT_TOP_GROUPS = 5
MAX_BROADCAST_GROUPS = 100_000


def busiest_groups(
    messages: DataFrame,
    group_column: str,
    tie_breaker: ColumnOrName,
    top_n: int = DEFAULT_TOP_GROUPS,
) -> DataFrame:
    """Return the ``top_n`` groups by row count, with the count in a ``messages`` column."""
    counts = (
        messages.dropna(subset=[group_column])
        .groupBy(group_column)
        .agg(count("*").alias("messages"))
    )
    top_groups = counts.orderBy(desc("messages"), tie_breaker).limit(top_n)
    return broadcast(top_groups) if top_n <= MAX_BROADCAST_GROUPS else top_groups


def get_top_group_senders(
    vault: VaultTables, year: int, groups: int = DEFAULT_TOP_GROUPS
) -> DataFrame:
    """Return the satellite row, ``age`` and ``age_group`` of each known sender in the most active groups."""
    group_messages = vault["l_groups"].join(vault["h_chats"], "hk_msg_id", "left_semi")
    # The binary key sorts the same way as its hex string and is half the size to shuffle.
    group_key = unhex("hk_group_id")
    top_groups = busiest_groups(
        group_messages.select(group_key.alias("group_key")),
        "group_key",
        "group_key",
        groups,
    )
    top_group_messages = vault["l_groups"].join(
        top_groups, group_key == col("group_key"), "left_semi"
    )
    senders = vault["l_person_chat"].join(top_group_messages, "hk_msg_id", "left_semi")
    message_counts = senders.groupBy("hk_person_id").agg(count("*").alias("messages"))
    age = age_in_years("date_of_birthday", year)
    return (
        vault["s_person_info"]
        .join(message_counts, "hk_person_id")
        .withColumns({"age": age, "age_group": age_band(age)})
    )


def user_age_groups(
    vault: VaultTables, year: int, groups: int = DEFAULT_TOP_GROUPS
) -> DataFrame:
    """Return ``age_group, user_count`` for the senders in the most active groups."""
    return (
        get_top_group_senders(vault, year, groups)
        .groupBy("age_group")
        .agg(count("*").alias("user_count"))
    )


def publish_age_groups(
    txn: Transaction, year: int, groups: int = DEFAULT_TOP_GROUPS
) -> None:
    """Rebuild the mart from the stored vault, with ages as of ``year``."""
    txn.replace(AGE_MART, user_age_groups(read_vault_tables(txn), year, groups))
