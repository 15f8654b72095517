"""Reports on delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    grouping_id,
    hour,
    lit,
    min_by,
    struct,
    weekday,
    when,
    zeroifnull,
)

from tierhouse.functions.columns import differs
from tierhouse.functions.pay import (
    company_commission,
    courier_payout,
    mean_rating,
    to_money,
    pay_tier,
    unbounded_payout,
)
from tierhouse.functions.times import month_start, seconds_between
from tierhouse.operators.frames import union_all
from tierhouse.operators.sequences import KeyedSequences, running_total
from tierhouse.operators.skew import HotKeys
from tierhouse.plans.courier_income import (
    COURIER_MONTH,
    build_monthly_statements,
    compute_monthly_totals,
    get_priced_deliveries,
    join_order_cost,
)
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import materialize


def courier_income_restatement(
    spark: SparkSession, folder: str, old_load: int = 2
) -> DataFrame:
    """Return courier months whose delivery count or income changed since ``old_load``, with the adjustment due."""
    hot_keys = HotKeys.find(Extracts(spark, folder).table("api_delivery"), ["order_id"])

    def get_income(extracts: Extracts, prefix: str) -> DataFrame:
        priced = join_order_cost(extracts.deliveries(), extracts.orders(), hot_keys)
        return build_monthly_statements(priced, extracts.couriers()).select(
            *COURIER_MONTH,
            col("orders_amount").alias(f"{prefix}_orders"),
            col("deliveryman_order_income").alias(f"{prefix}_income"),
        )

    old = get_income(Extracts(spark, folder, last_load=old_load), "old")
    new = get_income(Extracts(spark, folder), "new")
    adjustment = to_money(zeroifnull("new_income") - zeroifnull("old_income"))
    return (
        old.join(new, list(COURIER_MONTH), "full")
        .fillna(0, ["old_orders", "new_orders"])
        .where(
            differs("old_orders", "new_orders") | differs("old_income", "new_income")
        )
        .select(
            *COURIER_MONTH,
            "old_orders",
            "new_orders",
            "old_income",
            "new_income",
            adjustment.alias("adjustment"),
        )
    )


def restaurant_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up delivered-order revenue by restaurant and month, with restaurant subtotals and a grand total."""
    extracts = Extracts(spark, folder)
    month = month_start("order_date_created").alias("month_start")
    delivery_counts = extracts.deliveries().groupBy("order_id", month).count()
    facts = delivery_counts.join(extracts.orders(), "order_id").withColumn(
        "restaurant_id", col("restaurant.id")
    )
    # Spark's rollup emits no grand total for empty input, so add a zero-count placeholder row.
    placeholder = spark.range(1).select(lit(0).alias("count"))
    grain = (
        when(grouping_id() == 0, "month")
        .when(grouping_id() == 1, "restaurant")
        .otherwise("total")
    )
    totals = (
        union_all([facts, placeholder])
        .rollup("restaurant_id", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("deliveries"),
            count_distinct("client.id").alias("clients"),
            to_money(F.sum(col("cost") * col("count").cast("decimal(15,0)"))).alias(
                "revenue"
            ),
        )
        .where((col("deliveries") > 0) | (col("grain") == "total"))
    )
    restaurant_names = extracts.documents("restaurants").select(
        col("doc_id").alias("restaurant_id"), col("name").alias("restaurant_name")
    )
    return totals.join(restaurant_names, "restaurant_id", "left").select(
        "grain",
        "restaurant_id",
        "month_start",
        "restaurant_name",
        "deliveries",
        "clients",
        "revenue",
    )


def payout_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize courier payouts by month and tier, including the net effect of the payout floor and cap."""
    extracts = Extracts(spark, folder)
    turnover = col("turnover")
    ratings = (col("rating_sum"), col("rating_count"))
    monthly_totals = compute_monthly_totals(
        get_priced_deliveries(extracts), extracts.couriers()
    ).withColumns(
        {"tier": pay_tier(*ratings), "payout": courier_payout(turnover, *ratings)}
    )
    bound_effect = col("payout") - unbounded_payout(turnover, col("tier"))
    return monthly_totals.groupBy("year", "month", "tier").agg(
        count("*").alias("couriers"),
        count_if(bound_effect != 0).alias("bounded_couriers"),
        to_money(F.sum(turnover)).alias("turnover"),
        to_money(F.sum(company_commission(turnover))).alias("company_commission"),
        to_money(F.sum("payout")).alias("payouts"),
        to_money(F.sum(bound_effect)).alias("bound_effect"),
    )


def courier_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each courier's peak concurrent deliveries and when it first occurred, to help detect shared accounts."""
    deliveries = Extracts(spark, folder).deliveries().dropna(subset=["deliveryman_id"])
    start_end_events = create_map(
        lit(1), "order_date_created", lit(-1), "delivery_time"
    )
    deltas = (
        deliveries.where(col("order_date_created") < col("delivery_time"))
        .select("deliveryman_id", explode(start_end_events).alias("change", "time"))
        .groupBy("deliveryman_id", "time")
        .agg(F.sum("change").alias("change"))
    )
    timeline = KeyedSequences.of(materialize(deltas), ["deliveryman_id"], ["time"])
    concurrent_counts = timeline.with_columns(open=running_total(col("change"))).rows
    return concurrent_counts.groupBy("deliveryman_id").agg(
        F.max("open").alias("peak_deliveries"),
        min_by("time", struct(-col("open"), "time")).alias("peak_time"),
    )


def hourly_delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries, active couriers, mean duration and mean rating by hour of the week, for shift planning."""
    created_at = col("order_date_created")
    duration_seconds = when(
        col("delivery_time") >= created_at, seconds_between(created_at, "delivery_time")
    )
    return (
        Extracts(spark, folder)
        .deliveries()
        .groupBy(
            (weekday(created_at) + 1).alias("iso_weekday"),
            hour(created_at).alias("hour"),
        )
        .agg(
            count("*").alias("deliveries"),
            count_distinct("deliveryman_id").alias("couriers"),
            (
                F.sum(duration_seconds).cast("double") / 60 / count(duration_seconds)
            ).alias("mean_minutes"),
            mean_rating(F.sum("rating"), count("rating")).alias("mean_rating"),
        )
    )
