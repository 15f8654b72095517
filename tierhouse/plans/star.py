"""The delivery star schema: five descriptive dimensions, a time dimension and one fact row per matched delivery.

Large tables are partitioned by month, so incremental loads and monthly reports touch only the relevant partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tierhouse.functions.columns import differs
from tierhouse.functions.pay import to_money, parse_money
from tierhouse.functions.times import date_parts, timestamp_lit, time_of_day
from tierhouse.operators.checks import find_null_violations, require_keys
from tierhouse.operators.frames import (
    cast_to_strings,
    project,
    create_literal_df,
    union_with_label,
)
from tierhouse.operators.nesting import flatten_parent_rows
from tierhouse.operators.numbering import (
    assign_surrogate_ids,
    get_max_id,
    add_row_numbers,
)
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.plans.batches import Batch, mark_consumed, pending_batches
from tierhouse.plans.staging import (
    POSITION_COLUMNS,
    STAGING_PREFIX,
    quarantine_lines,
    quarantine_table_name,
    get_rejected_lines,
    staging_table,
)
from tierhouse.sources.deliveries import invalid_deliveries, valid_deliveries
from tierhouse.sources.documents import VERSION_ORDER, decode_lines
from tierhouse.storage.merging import (
    OLD_PARTITION_COLUMN,
    apply_changes,
    month_partition,
    upsert_newest,
)
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import materialize
from tierhouse.storage.warehouse import Transaction, Snapshot

DIM_TIME = "star/dim_time"
FACTS = "star/fact_delivery"
INVALID_DELIVERIES = quarantine_table_name("invalid_deliveries")
NULL_REPORT = "reports/star_nulls"

FACT_FOREIGN_KEYS = (
    "date_id",
    "client_id",
    "restaurant_id",
    "deliveryman_id",
    "order_id",
)
FACT_ATTRIBUTES = (*FACT_FOREIGN_KEYS, "valid_from", "valid_to")
FACT_COLUMNS = ("id", "delivery_id", *FACT_ATTRIBUTES, "first_load")

# Facts are partitioned by delivery month and include every order column that the income mart needs.
FACT_MONTH = "delivery_month"
FACT_VALUE_COLUMNS = (*FACT_ATTRIBUTES, "cost", FACT_MONTH)


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is built from a staging table.

    A ``versioned`` dimension is upserted from changes and retains the version ordering columns. The others are
    overwritten from full snapshots and partitioned by the month of the ``split_by`` timestamp, if set. ``carried``
    columns are passed through for use by the fact table.
    """

    name: str
    source: str
    key: str
    source_key: str
    mandatory: Sequence[str]
    optional: Sequence[str] = ()
    carried: Mapping[str, str] = field(default_factory=dict)
    versioned: bool = False
    split_by: str | None = None

    @property
    def table(self) -> str:
        """The dimension's warehouse table name."""
        return f"star/{self.name}"

    @property
    def columns(self) -> list[str]:
        """The key and attribute column names."""
        return [self.key, *self.mandatory, *self.optional]

    def rows(self, staged_df: DataFrame) -> DataFrame:
        """Project flat source rows to the dimension's stored schema."""
        retained_columns = [
            *self.mandatory,
            *self.optional,
            *(VERSION_ORDER if self.versioned else ()),
        ]
        column_mapping = {
            self.key: self.source_key,
            **{name: name for name in retained_columns},
            **self.carried,
        }
        return cast_to_strings(project(staged_df, column_mapping), POSITION_COLUMNS)

    def load(self, txn: Transaction, staged_df: DataFrame) -> None:
        """Upsert the latest version of each key if versioned; otherwise overwrite the table with a snapshot."""
        dimension_df = self.rows(staged_df)
        if self.versioned:
            upsert_newest(txn, self.table, dimension_df, self.key, VERSION_ORDER)
        elif self.split_by:
            txn.replace_split(self.table, dimension_df, month_partition(self.split_by))
        else:
            txn.replace(self.table, dimension_df)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the stored dimension's key and attribute columns."""
        return snapshot.read(self.table).select(*self.columns)


CLIENTS = Dimension(
    "dim_clients",
    source="clients",
    key="client_id",
    source_key="doc_id",
    mandatory=("name", "phone", "birthday", "email", "login", "address"),
    versioned=True,
)
RESTAURANTS = Dimension(
    "dim_restaurants",
    source="restaurants",
    key="restaurant_id",
    source_key="doc_id",
    mandatory=("name", "phone", "email", "founding_day"),
    versioned=True,
)
ORDERS = Dimension(
    "dim_orders",
    source="orders",
    key="order_id",
    source_key="doc_id",
    mandatory=(
        "payed_by_bonuses",
        "cost",
        "payment",
        "bonus_for_visit",
        "final_status",
    ),
    carried={"client_id": "client", "restaurant_id": "restaurant"},
    versioned=True,
)
DELIVERIES = Dimension(
    "dim_delivery",
    source="api_delivery",
    key="delivery_id",
    source_key="delivery_id",
    mandatory=("delivery_address", "delivery_time", "order_date_created"),
    optional=("rating", "tips"),
    carried={"order_id": "order_id"},
    split_by="delivery_time",
)
COURIERS = Dimension(
    "dim_deliveryman",
    source="api_deliveryman",
    key="id",
    source_key="deliveryman_id",
    mandatory=("name",),
)
DIMENSIONS = (CLIENTS, RESTAURANTS, ORDERS, DELIVERIES, COURIERS)


def load_from_exports(
    txn: Transaction, dimension: Dimension, exports_df: DataFrame, batch: Batch
) -> None:
    """Upsert a dimension directly from export lines, quarantining malformed ones. A full batch rebuilds it."""
    if batch.full:
        txn.drop(dimension.table)
    lines_df = materialize(
        flatten_parent_rows(decode_lines(exports_df, dimension.source), "doc_id")
    )
    run_in_parallel(
        txn.spark,
        [
            partial(dimension.load, txn, lines_df.dropna(subset=["doc_id"])),
            partial(
                quarantine_lines,
                txn,
                get_rejected_lines(lines_df, dimension.source),
                batch,
            ),
        ],
    )


def replace_deliveries(txn: Transaction, snapshot_df: DataFrame, batch_no: int) -> None:
    """Overwrite the delivery dimension with a staged snapshot's valid deliveries and quarantine invalid ones."""
    run_in_parallel(
        txn.spark,
        [
            partial(DELIVERIES.load, txn, valid_deliveries(snapshot_df)),
            partial(
                txn.replace_parts,
                INVALID_DELIVERIES,
                invalid_deliveries(snapshot_df),
                batch_no,
            ),
        ],
    )


def append_times(txn: Transaction, deliveries: DataFrame, batch_no: int) -> None:
    """Append new order creation timestamps of valid deliveries to the time dimension, continuing its id sequence."""
    timestamps_df = deliveries.select(
        col("order_date_created").alias("time_mark")
    ).distinct()
    table_exists = txn.has(DIM_TIME)
    if table_exists:
        timestamps_df = timestamps_df.join(txn.read(DIM_TIME), "time_mark", "left_anti")
    numbered_df = add_row_numbers(
        timestamps_df,
        ["time_mark"],
        "id",
        get_max_id(txn.read(DIM_TIME)) if table_exists else 0,
    )
    if batch_no in txn.parts(DIM_TIME) and numbered_df.isEmpty():
        return
    attributes = {
        **date_parts("time_mark"),
        "time_of_day": time_of_day("time_mark"),
        "first_load": lit(batch_no),
    }
    txn.append(
        DIM_TIME,
        numbered_df.select("id", "time_mark").withColumns(attributes),
        batch_no,
    )


def _find_hot_delivery_keys(deliveries: DataFrame) -> list[HotKeys]:
    tasks = [
        partial(HotKeys.find, deliveries, [key])
        for key in ("order_date_created", "order_id")
    ]
    return run_in_parallel(deliveries.sparkSession, tasks)


def match_deliveries(
    deliveries: DataFrame,
    orders_df: DataFrame,
    times_df: DataFrame,
    hot_key_sets: Sequence[HotKeys],
) -> DataFrame:
    """Look up the dimension foreign keys for each valid delivery that has a matching order."""
    date_ids_df = times_df.select(
        col("time_mark").alias("order_date_created"), col("id").alias("date_id")
    )
    for lookup_df, hot_keys in zip((date_ids_df, orders_df), hot_key_sets):
        deliveries = lookup(
            deliveries,
            lookup_df,
            hot_keys.keys,
            spread_by=["delivery_id"],
            hot=hot_keys,
        )
    derived_columns = {
        "valid_from": col("order_date_created"),
        "valid_to": timestamp_lit(None),
        "cost": to_money("cost"),
    }
    enriched_df = deliveries.withColumns(
        derived_columns | {FACT_MONTH: month_partition("delivery_time")}
    )
    return enriched_df.select("delivery_id", *FACT_VALUE_COLUMNS)


def merge_facts(
    txn: Transaction, matched_df: DataFrame, batch_no: int, max_id: int
) -> None:
    """Upsert one snapshot's matched deliveries into the fact table, rewriting only the changed month partitions.

    Existing facts that match are updated and keep their surrogate id. Those that no longer match are left
    unchanged. A delivery whose order has not arrived yet is inserted from a later snapshot.
    """
    columns = (*FACT_COLUMNS, "cost", FACT_MONTH)
    month = col(FACT_MONTH)
    if not txn.has(FACTS):
        facts_df = assign_surrogate_ids(matched_df, ["delivery_id"], "id").withColumn(
            "first_load", lit(batch_no)
        )
        txn.replace_split(FACTS, facts_df.select(*columns), month)
        return
    old_columns = {
        "old_id": "id",
        "old_load": "first_load",
        "old_content": struct(*FACT_VALUE_COLUMNS),
        OLD_PARTITION_COLUMN: month,
    }
    joined_df = matched_df.join(
        project(txn.read(FACTS), {"delivery_id": "delivery_id", **old_columns}),
        "delivery_id",
        "left",
    )
    changed_df = assign_surrogate_ids(
        joined_df.where(differs(struct(*FACT_VALUE_COLUMNS), "old_content")),
        ["delivery_id"],
        "id",
        max_id,
    )
    preserved_columns = {
        "id": coalesce("old_id", "id"),
        "first_load": coalesce("old_load", lit(batch_no)),
    }
    apply_changes(
        txn, FACTS, changed_df.withColumns(preserved_columns), ["delivery_id"], month
    )


def update_fact_costs(txn: Transaction) -> None:
    """Propagate cost changes to the fact table from the order partitions written in this transaction."""
    orders_df = txn.read(ORDERS.table, txn.written_parts(ORDERS.table))
    costs_df = orders_df.select("order_id", to_money("cost").alias("new_cost"))
    stale_df = lookup(txn.read(FACTS), costs_df, ["order_id"], spread_by=["id"]).where(
        differs("cost", "new_cost")
    )
    updates_df = stale_df.withColumns(
        {"cost": col("new_cost"), OLD_PARTITION_COLUMN: col(FACT_MONTH)}
    )
    apply_changes(txn, FACTS, updates_df, ["delivery_id"], col(FACT_MONTH))


def merge_batch(
    txn: Transaction, staged_dfs: Mapping[str, DataFrame], batch_no: int
) -> None:
    """Merge one batch of flat DataFrames, keyed by source name, into the star schema. Missing sources are skipped."""
    tasks = [
        partial(dimension.load, txn, staged_dfs[dimension.source])
        for dimension in (ORDERS, CLIENTS, RESTAURANTS, COURIERS)
        if dimension.source in staged_dfs
    ]
    if DELIVERIES.source not in staged_dfs:
        run_in_parallel(txn.spark, tasks)
        if ORDERS.source in staged_dfs and txn.has(FACTS):
            update_fact_costs(txn)
        return
    deliveries_df = valid_deliveries(staged_dfs[DELIVERIES.source])
    tasks += [
        partial(replace_deliveries, txn, staged_dfs[DELIVERIES.source], batch_no),
        partial(append_times, txn, deliveries_df, batch_no),
        partial(_find_hot_delivery_keys, deliveries_df),
        lambda: get_max_id(txn.read(FACTS)) if txn.has(FACTS) else 0,
    ]
    *_, hot_key_sets, max_id = run_in_parallel(txn.spark, tasks)
    orders_schema = (
        "order_id string, client_id string, restaurant_id string, cost string"
    )
    orders_df = (
        txn.read(ORDERS.table)
        if txn.has(ORDERS.table)
        else create_literal_df(txn.spark, [], orders_schema)
    )
    merge_facts(
        txn,
        match_deliveries(deliveries_df, orders_df, txn.read(DIM_TIME), hot_key_sets),
        batch_no,
        max_id,
    )


def find_dimension_nulls(dimension_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_key, column_name`` for each null in a mandatory column of the given dimensions."""
    return union_with_label(
        {
            dimension.name: find_null_violations(
                dimension_dfs[dimension.name], dimension.key, dimension.mandatory
            )
            for dimension in DIMENSIONS
            if dimension.name in dimension_dfs
        },
        "table_name",
    )


def validate_star(txn: Transaction, written_only: bool = False) -> None:
    """Report nulls in mandatory columns, and raise on a null or duplicate key so that nothing is committed.

    With ``written_only``, only the partitions written in this transaction are validated.
    """
    tables = [
        table
        for table in (*[dim.table for dim in DIMENSIONS], DIM_TIME, FACTS)
        if txn.has(table)
    ]
    table_dfs = {
        table: txn.read(table, txn.written_parts(table) if written_only else None)
        for table in tables
    }
    nulls_df = find_dimension_nulls(
        {dim.name: table_dfs[dim.table] for dim in DIMENSIONS if dim.table in table_dfs}
    )
    if FACTS in table_dfs:
        fact_nulls_df = find_null_violations(
            table_dfs[FACTS], "delivery_id", FACT_FOREIGN_KEYS
        )
        nulls_df = nulls_df.unionByName(
            fact_nulls_df.withColumn("table_name", lit("fact_delivery"))
        )
    unique_keys = [(dim.table, dim.key) for dim in DIMENSIONS]
    unique_keys += [(DIM_TIME, "id"), (FACTS, "id"), (FACTS, "delivery_id")]
    key_checks = [
        (table, table_dfs[table], key)
        for table, key in unique_keys
        if table in table_dfs
    ]
    run_in_parallel(
        txn.spark,
        [
            partial(txn.replace, NULL_REPORT, nulls_df),
            partial(require_keys, key_checks),
        ],
    )


def rebuild_star(txn: Transaction) -> None:
    """Rebuild the star schema from all staged document versions and the latest REST snapshots."""
    for table in (
        *[dimension.table for dimension in DIMENSIONS],
        DIM_TIME,
        FACTS,
        INVALID_DELIVERIES,
    ):
        txn.drop(table)
    staged_dfs, latest_batch_no = {}, 0
    for dimension in DIMENSIONS:
        table = staging_table(dimension.source)
        if batch_numbers := txn.parts(table):
            staged_dfs[dimension.source] = txn.read(
                table, batch_numbers if dimension.versioned else batch_numbers[-1:]
            )
            latest_batch_no = max(latest_batch_no, batch_numbers[-1])
    merge_batch(txn, staged_dfs, latest_batch_no)
    validate_star(txn)
    _mark_staging_consumed(txn)


def promote_pending(txn: Transaction, latest_only: bool = False) -> None:
    """Merge every pending staging batch into the star schema, oldest first. No-op if none are pending.

    With ``latest_only``, only each table's latest batch is merged and older ones stay pending.
    """
    sources = [dimension.source for dimension in DIMENSIONS]
    pending = {
        source: pending_batches(txn, staging_table(source), latest_only)
        for source in sources
    }
    batch_numbers = sorted(set().union(*pending.values()))
    for batch_no in batch_numbers:
        batch_sources = [source for source in sources if batch_no in pending[source]]
        merge_batch(
            txn,
            {
                source: txn.read(staging_table(source), [batch_no])
                for source in batch_sources
            },
            batch_no,
        )
    if batch_numbers:
        validate_star(txn, written_only=True)
    _mark_staging_consumed(txn, latest_only)


def _mark_staging_consumed(txn: Transaction, latest_only: bool = False) -> None:
    for table in txn.tables(STAGING_PREFIX):
        mark_consumed(txn, table, pending_batches(txn, table, latest_only))


def read_current_facts(snapshot: Snapshot, month: int | None = None) -> DataFrame:
    """Return the facts that match the current delivery dimension, joined with their delivery attributes.

    A delivery that was deleted, became invalid or moved to an unknown order keeps its stored fact, but is excluded
    because no dimension row has the same order. If a delivery ``month`` (``yyyyMM``) is given, only it is read.
    """
    facts_df, deliveries_df = (
        snapshot.read(
            table,
            [
                partition
                for partition in snapshot.parts(table)
                if month in (None, partition)
            ],
        )
        for table in (FACTS, DELIVERIES.table)
    )
    return facts_df.join(deliveries_df, ["delivery_id", "order_id"])


def denormalize_facts(snapshot: Snapshot) -> DataFrame:
    """Join each current fact to the names and measures of all six dimensions, with nulls for missing rows."""
    facts_df = snapshot.read(FACTS)
    lookups_by_key = {
        "order_id": ORDERS.read(snapshot).select(
            "order_id", to_money("cost").alias("cost"), "final_status"
        ),
        "date_id": project(
            snapshot.read(DIM_TIME), {"date_id": "id", "ordered_at": "time_mark"}
        ),
        "client_id": project(
            CLIENTS.read(snapshot), {"client_id": "client_id", "client_name": "name"}
        ),
        "restaurant_id": project(
            RESTAURANTS.read(snapshot),
            {"restaurant_id": "restaurant_id", "restaurant_name": "name"},
        ),
        "deliveryman_id": project(
            COURIERS.read(snapshot),
            {"deliveryman_id": "id", "deliveryman_name": "name"},
        ),
    }
    hot_key_sets = run_in_parallel(
        snapshot.spark,
        [partial(HotKeys.find, facts_df, [key]) for key in lookups_by_key],
    )
    enriched_df = read_current_facts(snapshot).drop("cost")
    for hot_keys, lookup_df in zip(hot_key_sets, lookups_by_key.values()):
        enriched_df = lookup(
            enriched_df,
            lookup_df,
            hot_keys.keys,
            spread_by=["id"],
            how="left",
            hot=hot_keys,
        )
    measures = [
        "delivery_time",
        col("rating").try_cast("int"),
        parse_money("tips").alias("tips"),
    ]
    return enriched_df.select(
        "delivery_id",
        *[name for lookup_df in lookups_by_key.values() for name in lookup_df.columns],
        *measures,
    )
