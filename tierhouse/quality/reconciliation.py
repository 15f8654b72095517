"""Reconciliation audits that compare two views of the same data and report mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    count_if,
    create_map,
    isnotnull,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from tierhouse.functions.columns import differs
from tierhouse.functions.hashing import hash_key
from tierhouse.functions.pay import courier_payout, to_money
from tierhouse.functions.times import timestamp_lit
from tierhouse.operators.frames import union_with_label
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.operators.versions import latest_per_key
from tierhouse.plans.courier_income import COURIER_MONTH, join_order_cost
from tierhouse.plans.watermarks import DOCUMENT_FLOOR, newest_times
from tierhouse.sources.change_log import (
    ENTRY_ORDER,
    decode_entries,
    loyalty_columns,
    row_id,
)
from tierhouse.sources.extracts import Extracts
from tierhouse.sources.schemas import LOYALTY_TABLES
from tierhouse.storage.scratch import materialize


def delivery_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile orders with valid deliveries to show what the fact table's inner join drops or duplicates."""
    extracts = Extracts(spark, folder)
    delivery_counts = (
        extracts.deliveries().groupBy("order_id").agg(count("*").alias("deliveries"))
    )
    orders = extracts.orders().select(
        "order_id", "final_status", "cost", lit(True).alias("is_known")
    )
    match_status = (
        when(col("is_known").isNull(), "no_order")
        .when(col("deliveries") == 0, "no_delivery")
        .when(col("deliveries") == 1, "matched")
        .otherwise("several_deliveries")
    )
    joined = orders.join(delivery_counts, "order_id", "full").fillna(0, ["deliveries"])
    return joined.select(
        "order_id", "deliveries", "final_status", "cost", match_status.alias("verdict")
    )


def delta_missed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that a watermark-based incremental load leaves missing or stale compared with a full load."""
    versions = Extracts(spark, folder).table("order_docs")
    max_time_by_load = newest_times(versions, col("load_no"), "update_time")
    map_args, watermark = [], DOCUMENT_FLOOR
    for load_no in sorted(max_time_by_load):
        map_args += [lit(load_no), timestamp_lit(watermark)]
        watermark = max(watermark, max_time_by_load[load_no] or watermark)
    load_watermark = try_element_at(
        create_map(*map_args).cast("map<int,timestamp_ntz>"), "load_no"
    )
    is_staged = (col("load_no") == min(max_time_by_load, default=0)) | (
        col("update_time") > load_watermark
    )

    version = struct("update_time", "load_no", "cost", "final_status")
    latest = versions.groupBy("order_id").agg(
        F.max(version).alias("full"), F.max(when(is_staged, version)).alias("staged")
    )
    return latest.where(
        differs(col("full").dropFields("load_no"), col("staged").dropFields("load_no"))
    ).select(
        "order_id",
        when(col("staged").isNull(), "never_staged")
        .otherwise("outdated")
        .alias("problem"),
        *[
            col(side)[name].alias(f"{side}_{name}")
            for side in ("full", "staged")
            for name in ("load_no", "cost")
        ],
    )


def snapshot_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the replayed change log with the loyalty table snapshots to find unlogged deletes and changes."""
    extracts = Extracts(spark, folder)
    keys = ["table_name", "row_id"]
    payload = struct(*loyalty_columns())
    tables = union_with_label(
        {name: extracts.table(table) for name, table in LOYALTY_TABLES.items()},
        "table_name",
    )
    snapshot = tables.withColumn("row_id", row_id()).select(
        *keys, payload.alias("actual")
    )
    changes = (
        decode_entries(extracts.table("change_log"))
        .where(isnull("reason"))
        .withColumn("row_id", row_id())
    )
    replayed = latest_per_key(changes, keys, ENTRY_ORDER).select(
        *keys, payload.alias("logged"), "log_id"
    )
    problem = (
        when(isnull("logged"), "not_logged")
        .when(isnull("actual"), "deleted")
        .otherwise("differs")
    )
    mismatches = snapshot.join(replayed, keys, "full").where(
        differs("actual", "logged")
    )
    return mismatches.select(*keys, problem.alias("problem"), "log_id")


def link_key_collision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find Data Vault link keys that would collide with no delimiter and with owner links keyed by owner only."""
    extracts = Extracts(spark, folder)

    def concat_key_columns(
        df: DataFrame, id_column: str, *key_columns: str
    ) -> DataFrame:
        key_text = concat(*[col(name).cast("string") for name in key_columns])
        return df.select(
            key_text.alias("key_text"), col(id_column).alias("id")
        ).dropna()

    links = {
        "l_groups": concat_key_columns(
            extracts.messages(), "msg_id", "msg_id", "msg_group_id"
        ),
        "l_chat_owners": concat_key_columns(extracts.groups(), "id", "owner_id"),
    }
    return (
        union_with_label(links, "link_name")
        .groupBy("link_name", "key_text")
        .agg(count("*").alias("link_rows"), F.min("id").alias("first_id"))
        .where(col("link_rows") > 1)
        .select(
            "link_name", hash_key("key_text").alias("old_key"), "link_rows", "first_id"
        )
    )


def shared_instant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find courier months that would be overcounted if the time dimension had a row per delivery, not per timestamp.

    Facts join to the time dimension on timestamp, so each of *k* deliveries created at the same time would fan out
    to *k* fact rows and be paid *k* times. This audit weights the facts instead of duplicating them.
    """
    extracts = Extracts(spark, folder)
    deliveries = materialize(
        extracts.deliveries().drop("delivery_address", "tips", "record_no", "load_no")
    )
    timestamp_counts = deliveries.groupBy("order_date_created").agg(
        count("*").alias("copies")
    )
    weighted = lookup(
        deliveries, timestamp_counts, ["order_date_created"], spread_by=["delivery_id"]
    )
    priced = join_order_cost(
        weighted, extracts.orders(), HotKeys.find(deliveries, ["order_id"])
    )

    def compute_income(weight: Column) -> Column:
        turnover = to_money(F.sum(col("cost") * weight.cast("decimal(15,0)")))
        return courier_payout(
            turnover,
            F.sum(col("rating") * weight),
            F.sum(when(isnotnull("rating"), weight)),
        )

    monthly_totals = priced.groupBy(*COURIER_MONTH).agg(
        count("*").alias("orders_amount"),
        F.sum("copies").alias("inflated_orders"),
        compute_income(lit(1)).alias("income"),
        compute_income(col("copies")).alias("inflated_income"),
    )
    overcounted = monthly_totals.where(col("inflated_orders") > col("orders_amount"))
    return overcounted.join(extracts.couriers(), "deliveryman_id", "left_semi")


def order_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize, per restaurant, the orders whose stated cost differs from their line or payment totals.

    Couriers are paid on the stated cost. An order is compared only when all the amounts involved are non-null.
    """
    orders = Extracts(spark, folder).orders()
    sum_type = "decimal(38,2)"
    lines_total = aggregate(
        "ordered_dish",
        lit(0).cast(sum_type),
        lambda acc, line: (acc + line["price"] * line["quantity"]).cast(sum_type),
    )
    discrepancies = orders.select(
        col("restaurant.id").alias("restaurant_id"),
        (col("cost") - lines_total).alias("above_lines"),
        (col("cost") - col("payment") - col("payed_by_bonuses")).alias("unpaid"),
    )
    return discrepancies.groupBy("restaurant_id").agg(
        count("*").alias("orders"),
        count_if(col("above_lines") != 0).alias("unlike_lines"),
        to_money(F.sum("above_lines")).alias("cost_above_lines"),
        count_if(col("unpaid") != 0).alias("unlike_payments"),
        to_money(F.sum("unpaid")).alias("cost_unpaid"),
    )
