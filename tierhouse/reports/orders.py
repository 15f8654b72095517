"""Reports on current orders: dishes, statuses, menus and client retention."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    from_json,
    inline,
    lit,
    map_values,
    min_by,
    months_between,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tierhouse.functions.pay import MONEY_TYPE, to_money
from tierhouse.functions.times import month_start, parse_timestamp, seconds_between
from tierhouse.operators.baskets import association_rules
from tierhouse.operators.frames import union_all
from tierhouse.operators.medians import summarize_integer_column
from tierhouse.operators.nesting import child_rows
from tierhouse.operators.sequences import (
    KeyedSequences,
    as_of_join,
    lead_value,
    detect_state_changes,
)
from tierhouse.operators.skew import lookup
from tierhouse.operators.versions import latest_per_key
from tierhouse.sources.documents import decode_collection, repaired_statuses
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import materialize


def top_dishes_per_restaurant(
    spark: SparkSession, folder: str, top_n: int = 3
) -> DataFrame:
    """Return each restaurant's ``top_n`` dishes by quantity sold, with their order counts and revenue."""
    orders = (
        Extracts(spark, folder)
        .orders()
        .withColumn("restaurant_id", col("restaurant.id"))
    )
    lines = child_rows(
        orders, "ordered_dish", ["order_id", "restaurant_id"]
    ).withColumnRenamed("id", "dish_id")
    sales = (
        lines.dropna(subset=["restaurant_id", "dish_id", "quantity"])
        .groupBy("restaurant_id", "dish_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            count_distinct("order_id").alias("orders"),
            to_money(F.sum(col("price") * col("quantity"))).alias("revenue"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("restaurant_id").orderBy(desc("quantity"), "dish_id")
    )
    return sales.select("restaurant_id", rank.alias("place"), *sales.columns[1:]).where(
        col("place") <= top_n
    )


def status_transitions(orders: DataFrame) -> DataFrame:
    """Return ``from_status, to_status, seconds`` for each status transition, computed within each order's row."""

    def to_event(entry: Column, pos: Column) -> Column:
        # Statuses are listed newest first, so break timestamp ties by descending array position.
        return struct(
            parse_timestamp(entry["time"]).alias("time"),
            (-pos).alias("turn"),
            entry["status"].alias("status"),
        )

    events = F.filter(
        transform(repaired_statuses(), to_event),
        lambda event: event["time"].isNotNull() & event["status"].isNotNull(),
    )
    histories = orders.select(sort_array(events).alias("before"))
    next_events = F.slice("before", 2, size("before")).alias("after")
    transitions = histories.select(inline(arrays_zip("before", next_events))).where(
        col("after").isNotNull()
    )
    return transitions.select(
        col("before.status").alias("from_status"),
        col("after.status").alias("to_status"),
        floor(seconds_between("before.time", "after.time")).alias("seconds"),
    )


def order_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and duration statistics for each status transition, including exact medians."""
    transitions = status_transitions(Extracts(spark, folder).orders())
    return summarize_integer_column(
        transitions, ["from_status", "to_status"], "seconds"
    ).toDF(
        "from_status",
        "to_status",
        "transitions",
        "mean_seconds",
        "median_seconds",
        "max_seconds",
    )


def client_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each monthly cohort of new clients. Window partitions hold at most one row per month."""
    client_months = (
        Extracts(spark, folder)
        .orders()
        .groupBy(
            col("client.id").alias("client_id"),
            month_start("order_date").alias("month"),
        )
        .agg(count("*").alias("orders"), F.sum("cost").alias("revenue"))
        .dropna(subset=["client_id", "month"])
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = client_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_clients"),
        F.sum("orders").alias("orders"),
        to_money(F.sum("revenue")).alias("revenue"),
    )
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", col("active_clients") / cohort_size)


def _get_menu_versions(exports: DataFrame) -> DataFrame:
    items = arrays_zip(
        col("menu._id").alias("dish_id"), col("menu.price").alias("menu_price")
    )
    return decode_collection(exports, "restaurants").select(
        col("doc_id").alias("restaurant_id"),
        "update_time",
        "arrival",
        col("arrival").alias("menu_no"),
        items.alias("items"),
    )


def _get_priced_orders(orders: DataFrame) -> DataFrame:
    lines = arrays_zip(
        col("ordered_dish.id").alias("dish_id"),
        col("ordered_dish.price").alias("paid_price"),
    )
    with_lines = orders.withColumns(
        {"restaurant_id": col("restaurant.id"), "lines": lines}
    )
    return with_lines.select(
        "order_id", "restaurant_id", "order_date", "lines"
    ).dropna()


def menu_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines whose price cannot be verified against the menu as of the order date."""
    extracts = Extracts(spark, folder)
    inputs = (
        _get_menu_versions(extracts.table("doc_exports")),
        _get_priced_orders(extracts.orders()),
    )
    menus, orders = run_in_parallel(spark, [partial(materialize, df) for df in inputs])
    with_menu = as_of_join(
        orders,
        menus.drop("items"),
        "restaurant_id",
        "order_date",
        "update_time",
        "arrival",
    )
    all_lines = child_rows(with_menu, "lines", ["order_id", "menu_no"])
    lines = materialize(all_lines.dropna(subset=["dish_id", "paid_price"]))
    menu_items = (
        child_rows(menus, "items", ["menu_no"])
        .groupBy("menu_no", "dish_id")
        .agg(
            min_by("menu_price", "pos").alias("menu_price"),
            lit(True).alias("is_listed"),
        )
    )
    problem = (
        when(col("menu_no").isNull(), "no_menu")
        .when(col("is_listed").isNull(), "not_on_menu")
        .when(col("menu_price").isNull(), "no_price")
        .when(col("menu_price") != col("paid_price"), "price_differs")
    )
    joined = lookup(
        lines, menu_items, ["menu_no", "dish_id"], spread_by=["order_id"], how="left"
    )
    findings = joined.select(
        "order_id",
        "pos",
        "dish_id",
        "paid_price",
        "menu_price",
        problem.alias("problem"),
    )
    return findings.dropna(subset=["problem"])


def menu_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 price history per restaurant and dish. A period ends when a menu reprices or omits the dish."""
    menus = _get_menu_versions(Extracts(spark, folder).table("doc_exports")).dropna(
        subset=["update_time"]
    )
    menu_key = ["restaurant_id", "update_time"]
    dish_key = ["restaurant_id", "dish_id"]
    timeline = KeyedSequences.of(
        materialize(latest_per_key(menus, menu_key, ["arrival"])),
        menu_key[:1],
        menu_key[1:],
    )
    menus = timeline.with_columns(replaced_at=lead_value(col("update_time"))).rows
    menu_items = child_rows(menus, "items", [*menu_key, "replaced_at"]).dropna(
        subset=["dish_id"]
    )

    # Emit a tombstone per item when its menu is replaced. Its pos is null, so an entry on the next menu overrides it.
    tombstones = menu_items.select(
        *dish_key, col("replaced_at").alias("update_time")
    ).dropna()
    states = union_all([menu_items, tombstones]).groupBy(*dish_key, "update_time")
    states = states.agg(
        min_by("menu_price", "pos").alias("price"),
        (count("pos") > 0).alias("is_listed"),
    )
    periods = detect_state_changes(
        materialize(states),
        dish_key,
        "update_time",
        ["is_listed", "price"],
        counts="is_listed",
    )
    return periods.where("is_listed").select(
        *dish_key,
        "version",
        "price",
        col("update_time").alias("valid_from"),
        col("superseded_at").alias("valid_to"),
    )


def dish_basket_rules(
    spark: SparkSession, folder: str, min_baskets: int = 3
) -> DataFrame:
    """Return association rules for dishes ordered together, with support, confidence and lift."""
    orders = (
        Extracts(spark, folder).orders().select(col("ordered_dish.id").alias("dishes"))
    )
    rules = association_rules(orders, "dishes", min_baskets)
    return rules.withColumnsRenamed({"item": "dish_id", "other": "with_dish_id"})


def total_order_values(df: DataFrame, key_column: str, json_column: str) -> DataFrame:
    """Sum the values of JSON objects that map order ids to amounts, and format each total for reporting.

    Totals are grouped by ``key_column``, so a key with too many orders for one object may span several rows.
    """
    amounts = map_values(
        from_json(json_column, f"map<string,{MONEY_TYPE}>", {"mode": "FAILFAST"})
    )
    exploded = df.select(key_column, posexplode_outer(amounts).alias("pos", "amount"))
    total = to_money(coalesce(F.sum("amount"), lit(0)))
    return exploded.groupBy(key_column).agg(
        count("pos").alias("orders"),
        total.alias("total_order_value"),
        total.cast("string").alias("total_text"),
    )
