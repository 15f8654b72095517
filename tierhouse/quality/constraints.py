"""Checks of landing data against the warehouses' declared constraints. Each query returns the violations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tierhouse.operators.checks import (
    VALID_TIMESTAMP,
    find_bound_violations,
    numeric_type_bound,
    find_key_violations,
    find_rule_violations,
    find_null_id_rows,
)
from tierhouse.operators.frames import project, union_all, union_with_label
from tierhouse.operators.versions import get_latest_snapshot
from tierhouse.plans import star, vault
from tierhouse.sources.change_log import decode_entries, unusable_entries
from tierhouse.sources.deliveries import (
    TIME_COLUMNS,
    invalid_deliveries,
    range_rules,
    snapshot_deliveries,
    with_parsed_times,
)
from tierhouse.sources.documents import get_malformed_lines
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.messaging import CHAT_FILES, ChatFile
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import materialize

# The widest decimal type that downstream databases accept for tips.
TIPS_TYPE = "decimal(10,2)"


def check_primary_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the null and duplicate values of every declared key, before deduplication."""
    extracts = Extracts(spark, landing_dir)
    deliveries_df, couriers_df = (
        get_latest_snapshot(extracts.table(table))
        for table in ("api_delivery", "api_deliveryman")
    )
    return find_key_violations(
        [
            *[
                (file.table, extracts.table(file.table), file.key)
                for file in CHAT_FILES
            ],
            ("order_docs", extracts.table("order_docs"), "order_id"),
            ("api_delivery", deliveries_df, "delivery_id"),
            ("api_delivery", deliveries_df, "order_id"),
            ("api_deliveryman", couriers_df, "deliveryman_id"),
        ]
    )


def check_not_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the NOT NULL violations in the source rows of the star schema's dimensions."""
    extracts = Extracts(spark, landing_dir)
    dimension_sources = [
        (star.ORDERS, extracts.orders()),
        (star.DELIVERIES, extracts.deliveries()),
        (star.COURIERS, extracts.couriers()),
        (star.CLIENTS, extracts.documents("clients")),
        (star.RESTAURANTS, extracts.documents("restaurants")),
    ]
    return star.find_dimension_nulls(
        {
            dimension.name: df.withColumnRenamed(dimension.source_key, dimension.key)
            for dimension, df in dimension_sources
        }
    )


def check_ranges(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the range violations in delivery records across all loads. Nulls pass, as in a SQL CHECK constraint."""
    deliveries_df = with_parsed_times(
        Extracts(spark, landing_dir).table("api_delivery")
    )
    return find_rule_violations(deliveries_df, range_rules()).select(
        "record_no", "rule_name", "load_no", "delivery_id"
    )


def check_foreign_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the missing hub keys that the vault's links and satellites would reference, for all nine foreign keys."""

    def materialize_current_keys(file: ChatFile) -> DataFrame:
        """Materialize current rows once for all derived tables, blanking the text columns since no key uses them."""
        lines_df = Extracts(spark, landing_dir).table(file.table)
        return materialize(
            file.current(lines_df.withColumns(dict.fromkeys(file.max_lengths, lit(""))))
        )

    source_dfs = run_in_parallel(
        spark, [partial(materialize_current_keys, file) for file in CHAT_FILES]
    )
    return vault.vault_orphans(vault.build_vault_tables(*source_dfs))


def check_type_bounds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return raw values that exceed their target column's length or numeric range, or are invalid timestamps."""
    extracts = Extracts(spark, landing_dir)
    violations = {
        file.table: find_bound_violations(
            extracts.table(file.table), "line_no", file.bounds()
        )
        for file in CHAT_FILES
    }
    delivery_bounds = {
        **dict.fromkeys(TIME_COLUMNS, VALID_TIMESTAMP),
        "tips": numeric_type_bound(TIPS_TYPE),
    }
    violations["api_delivery"] = find_bound_violations(
        extracts.table("api_delivery"), "record_no", delivery_bounds
    )
    return union_with_label(violations, "table_name")


def rejection_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the rows that loads will quarantine by source and reason, with the first row number in each group."""
    extracts = Extracts(spark, landing_dir)
    deliveries_df, couriers_df = (
        get_latest_snapshot(extracts.table(table))
        for table in ("api_delivery", "api_deliveryman")
    )
    rejections = [
        (
            "change_log",
            unusable_entries(decode_entries(extracts.table("change_log"))),
            "log_id",
        ),
        ("doc_exports", get_malformed_lines(extracts.table("doc_exports")), "line_no"),
        ("api_delivery", find_null_id_rows(deliveries_df, "delivery_id"), "record_no"),
        (
            "api_delivery",
            invalid_deliveries(snapshot_deliveries(deliveries_df)),
            "record_no",
        ),
        (
            "api_deliveryman",
            find_null_id_rows(couriers_df, "deliveryman_id"),
            "record_no",
        ),
        *[
            (
                file.table,
                find_null_id_rows(extracts.table(file.table), file.key),
                "line_no",
            )
            for file in CHAT_FILES
        ],
    ]
    rejected_df = union_all(
        project(
            df, {"table_name": lit(table), "reason": "reason", "row_no": row_no_col}
        )
        for table, df, row_no_col in rejections
    )
    return rejected_df.groupBy("table_name", "reason").agg(
        count("*").alias("rejected_rows"), F.min("row_no").alias("first_row_no")
    )
