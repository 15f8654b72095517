"""End-to-end queries for the messaging vault.

Each query takes a Spark session and a landing directory, runs its job in a new scratch warehouse and returns the
stored output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tierhouse.defaults import AGE_REPORT_YEAR
from tierhouse.operators.frames import union_with_label
from tierhouse.operators.vault import SOURCE_LINE
from tierhouse.plans import vault
from tierhouse.plans.age_groups import (
    AGE_MART,
    AGE_MART_INPUTS,
    DEFAULT_TOP_GROUPS,
    get_top_group_senders,
    publish_age_groups,
)
from tierhouse.plans.loads import messaging_delta_load
from tierhouse.plans.replay import FULL_BATCH, get_extract_time
from tierhouse.plans.staging import staging_table
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.messaging import CHAT_FILES
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import materialize, create_scratch_warehouse
from tierhouse.storage.warehouse import Warehouse


def _published(spark: SparkSession, tables: vault.VaultTables) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publishing() as txn:
        vault.replace_vault_tables(txn, tables, FULL_BATCH.loaded_at)
    return warehouse


def vault_people(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the person hub and its satellite, and return one denormalized row per person."""
    warehouse = _published(
        spark, vault.build_person_tables(Extracts(spark, landing_dir).people())
    )
    return vault.denormalize_hub(
        vault.read_vault_tables(warehouse.snapshot()), "h_people", "s_person_info"
    )


def vault_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the group hub, its satellite and the owner link, and return one denormalized row per group."""
    warehouse = _published(
        spark, vault.build_group_tables(Extracts(spark, landing_dir).groups())
    )
    return vault.denormalize_hub(
        vault.read_vault_tables(warehouse.snapshot()),
        "h_groups",
        "s_group_info",
        "l_chat_owners",
    )


def vault_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild all nine vault tables from staging, and return the message hub joined to its satellite and links."""
    extracts = Extracts(spark, landing_dir)
    warehouse = create_scratch_warehouse(spark)
    staging_tables = {
        staging_table(file.table): file.current(extracts.table(file.table))
        for file in CHAT_FILES
    }
    with warehouse.publishing() as txn:
        run_in_parallel(
            spark,
            [
                partial(FULL_BATCH.write, txn, table, df)
                for table, df in staging_tables.items()
            ],
        )
        vault.rebuild_vault(txn, FULL_BATCH.loaded_at)
    vault_tables = vault.read_vault_tables(warehouse.snapshot())
    return vault.denormalize_hub(
        vault_tables, "h_chats", "s_chat_info", "l_groups", "l_person_chat"
    )


def _build_age_mart_warehouse(spark: SparkSession, landing_dir: str) -> Warehouse:
    """Build a warehouse with the four vault tables that the age mart reads."""
    extracts = Extracts(spark, landing_dir)
    messages_df = materialize(
        extracts.messages().select("msg_id", "msg_time", "msg_from", "msg_group_id")
    )
    tables = {
        **vault.build_person_tables(extracts.people()),
        **vault.build_message_hub_and_links(messages_df),
    }
    return _published(spark, {name: tables[name] for name in AGE_MART_INPUTS})


def busiest_group_writers(
    spark: SparkSession,
    landing_dir: str,
    year: int = AGE_REPORT_YEAR,
    num_groups: int = DEFAULT_TOP_GROUPS,
) -> DataFrame:
    """Return the senders counted in the age mart, found by joining the most active groups through the vault links."""
    senders_df = get_top_group_senders(
        vault.read_vault_tables(
            _build_age_mart_warehouse(spark, landing_dir).snapshot()
        ),
        year,
        num_groups,
    )
    return senders_df.select(
        "hk_person_id", "name", "country", "age", "age_group", "messages"
    )


def mart_user_age_groups(
    spark: SparkSession,
    landing_dir: str,
    year: int = AGE_REPORT_YEAR,
    num_groups: int = DEFAULT_TOP_GROUPS,
) -> DataFrame:
    """Publish sender counts by age band for the most active groups in the vault."""
    warehouse = _build_age_mart_warehouse(spark, landing_dir)
    with warehouse.publishing() as txn:
        publish_age_groups(txn, year, num_groups)
    return warehouse.read(AGE_MART).orderBy("age_group")


def vault_delta_load(
    spark: SparkSession, landing_dir: str, num_batches: int = 3
) -> DataFrame:
    """Load the files in batches by ascending line number, and return every vault row with its source line."""
    warehouse = create_scratch_warehouse(spark)
    sources = Extracts(spark, landing_dir).tables(*[file.table for file in CHAT_FILES])
    line_ranges = {
        name: df.agg(F.min("line_no"), F.max("line_no")).fillna(0).first()
        for name, df in sources.items()
    }
    for batch_index in range(num_batches):
        batch_sources = {}
        for name, (min_line, max_line) in line_ranges.items():
            start, stop = (
                min_line + (max_line - min_line + 1) * i // num_batches
                for i in (batch_index, batch_index + 1)
            )
            batch_sources[name] = sources[name].where(
                col("line_no").between(start, stop - 1)
            )
        messaging_delta_load(
            spark,
            batch_sources,
            warehouse.folder.path,
            get_extract_time(batch_index + 1),
        )

    def select_lineage(df: DataFrame) -> DataFrame:
        # For links, this order puts the source entity's hub key before the linked hub key.
        key_cols = [
            col(key)
            for key in ("hk_msg_id", "hk_group_id", "hk_person_id")
            if key in df.columns
        ]
        hub_key, linked_key = [*key_cols, lit(None).cast("string")][:2]
        return df.select(SOURCE_LINE, hub_key, linked_key).toDF(
            "line_no", "hub_key", "linked_key"
        )

    tables = vault.read_vault_tables(warehouse.snapshot())
    return union_with_label(
        {name: select_lineage(df) for name, df in tables.items()}, "table_name"
    )
