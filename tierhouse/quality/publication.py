"""Write-audit-publish: publish a table only if it passes its constraint checks."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from tierhouse.operators.checks import failed_rule_names
from tierhouse.operators.frames import create_literal_df
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.plans.replay import iter_load_batches
from tierhouse.plans.staging import quarantine_table_name
from tierhouse.plans.star import DELIVERIES
from tierhouse.sources.deliveries import (
    TIME_COLUMNS,
    range_rules,
    snapshot_deliveries,
    valid_deliveries,
    with_parsed_times,
)
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import create_scratch_warehouse
from tierhouse.storage.warehouse import Warehouse

FAILED_RULES_COLUMN = "_broken_rules"

ATTEMPT_LOG = "control/publication_attempts"
ATTEMPT_SCHEMA = "load_no int, attempt string, candidate_rows bigint, bad_rows bigint, published boolean, visible_rows bigint"


class PublishResult(NamedTuple):
    """The outcome of a publish attempt."""

    candidate_rows: int
    bad_rows: int
    published: bool


def _find_invalid_rows(
    df: DataFrame, key: str, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Return invalid rows with a ``reason``. Salting cannot spread identical rows, so they are deduplicated and counted."""
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    duplicate_reasons_df = duplicate_keys_df.select(
        key, lit(f"{key} is repeated").alias("reason")
    )
    flagged_df = lookup(
        distinct_df,
        duplicate_reasons_df,
        [key],
        spread_by=df.columns,
        how="left",
        hot=HotKeys.find(df, [key]),
    )
    return (
        flagged_df.withColumn("reason", concat_ws("; ", "reason", FAILED_RULES_COLUMN))
        .where(col("reason") != "")
        .drop(FAILED_RULES_COLUMN)
    )


def audit_and_publish(
    warehouse: Warehouse,
    table: str,
    candidates_df: DataFrame,
    key: str,
    rules: Mapping[str, Column],
) -> PublishResult:
    """Overwrite ``table`` if every candidate row has a unique, non-null ``key`` and passes all rules.

    The candidates are written first, so the audit sees exactly what readers would. If the audit fails, the table is
    left unchanged and the invalid rows are quarantined with their failure reasons.
    """
    failed_rules = failed_rule_names({f"{key} is null": col(key).isNotNull(), **rules})
    is_duplicate = col("holders") > 1
    candidate_table = f"{table}.candidates"
    with warehouse.publishing() as txn:
        txn.replace(
            candidate_table, candidates_df.withColumn(FAILED_RULES_COLUMN, failed_rules)
        )
        staged_df = txn.read(candidate_table)
        key_counts_df = staged_df.groupBy(key).agg(
            count("*").alias("holders"), count(FAILED_RULES_COLUMN).alias("breaking")
        )
        invalid_per_key = when(is_duplicate, col("holders")).otherwise(col("breaking"))
        candidate_count, invalid_count = (
            total or 0
            for total in key_counts_df.agg(
                F.sum("holders"), F.sum(invalid_per_key)
            ).first()
        )
        if invalid_count:
            quarantine_table = quarantine_table_name(table)
            txn.append(
                quarantine_table,
                _find_invalid_rows(staged_df, key, key_counts_df.where(is_duplicate)),
                len(txn.parts(quarantine_table)),
            )
            txn.drop(candidate_table)
        else:
            txn.rename(candidate_table, table, without=[FAILED_RULES_COLUMN])
    return PublishResult(candidate_count, invalid_count, published=not invalid_count)


def checked_publish(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Try to publish each delivery snapshot to the delivery dimension, raw and then cleaned, and log each attempt."""
    warehouse = create_scratch_warehouse(spark)
    rules = {f"{name} is null": col(name).isNotNull() for name in TIME_COLUMNS}
    rules["creation_year"] = range_rules()["creation_year"]
    attempts = []
    for batch, sources in iter_load_batches(
        Extracts(spark, landing_dir).tables("api_delivery")
    ):
        deliveries_df = sources["api_delivery"]
        if deliveries_df.isEmpty():
            continue
        candidates = {
            "raw": with_parsed_times(deliveries_df),
            "cleaned": valid_deliveries(snapshot_deliveries(deliveries_df)),
        }
        for attempt, df in candidates.items():
            result = audit_and_publish(
                warehouse, DELIVERIES.table, DELIVERIES.rows(df), DELIVERIES.key, rules
            )
            snapshot = warehouse.snapshot()
            visible_count = (
                snapshot.read(DELIVERIES.table).count()
                if snapshot.has(DELIVERIES.table)
                else 0
            )
            attempts.append((batch.number, attempt, *result, visible_count))
    with warehouse.publishing() as txn:
        txn.replace(ATTEMPT_LOG, create_literal_df(spark, attempts, ATTEMPT_SCHEMA))
    return warehouse.read(ATTEMPT_LOG)
