"""Approximate reports. Each takes a Spark session and a landing folder and scans all rows, without sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tierhouse.defaults import REPORT_YEAR
from tierhouse.functions.ages import age_band, age_in_years
from tierhouse.functions.columns import ColumnOrName, as_column, quoted
from tierhouse.functions.times import month_start, seconds_between
from tierhouse.operators.frames import union_with_label
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import create_scratch_warehouse

DAILY_CLIENT_SKETCHES = "summaries/daily_clients"

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# A frequent-items sketch of this size has a count error below 0.1% of the rows. A 0.75% threshold therefore
# reports every value above 1% and none below 0.5%.
MAX_TRACKED_ITEMS = 2_048
HEAVY_HITTER_THRESHOLD = 0.0075
MERGE_BUCKETS = 64


def distinct_sketch_agg(value: ColumnOrName) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch that can be stored and merged."""
    value = as_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K)


def build_monthly_sender_sketches(
    messages: DataFrame, people: DataFrame, year: int
) -> DataFrame:
    """Compute the exact group message count and an HLL sketch of known senders per month and age band.

    Returns ``month_start, age_group, messages, writers``. Unlike distinct counts, sketches can be merged, so a
    dashboard can estimate distinct senders over any range of months.
    """
    posts = messages.dropna(subset=["msg_group_id", "msg_time"])
    monthly_counts = posts.groupBy(
        col("msg_from").alias("id"), month_start("msg_time").alias("month_start")
    ).count()
    return (
        monthly_counts.join(people, "id")
        .groupBy(
            "month_start",
            age_band(age_in_years("date_of_birthday", year)).alias("age_group"),
        )
        .agg(
            F.sum("count").alias("messages"), distinct_sketch_agg("id").alias("writers")
        )
    )


def approx_age_groups(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count group messages and estimate distinct senders per month and age band."""
    extracts = Extracts(spark, folder)
    sketches = build_monthly_sender_sketches(
        extracts.messages(), extracts.people(), year
    )
    return sketches.withColumn("user_count", hll_sketch_estimate("writers")).drop(
        "writers"
    )


def build_daily_client_sketches(orders: DataFrame) -> DataFrame:
    """Return the exact order count and an HLL sketch of clients per day, as ``order_day, orders, clients``."""
    valid_df = orders.select(
        col("order_date").cast("date").alias("order_day"), "client.id"
    ).dropna()
    return valid_df.groupBy("order_day").agg(
        count("*").alias("orders"), distinct_sketch_agg("id").alias("clients")
    )


def estimate_rolling_clients(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct clients per day and over a trailing window of ``days``, using only the daily sketches."""
    window_ends = explode(sequence("order_day", date_add("order_day", days - 1))).alias(
        "order_day"
    )
    rolling_df = (
        sketches.select(window_ends, "clients")
        .groupBy("order_day")
        .agg(
            hll_sketch_estimate(hll_union_agg("clients")).alias(f"clients_{days}_days")
        )
    )
    daily_df = sketches.select(
        "order_day", "orders", hll_sketch_estimate("clients").alias("clients_day")
    )
    return daily_df.join(rolling_df, "order_day")


def approx_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily and trailing 30-day active clients."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publishing() as draft:
        draft.replace(
            DAILY_CLIENT_SKETCHES,
            build_daily_client_sketches(Extracts(spark, folder).orders()),
        )
    return estimate_rolling_clients(warehouse.read(DAILY_CLIENT_SKETCHES), days=30)


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivery duration per month."""
    seconds = seconds_between("order_date_created", "delivery_time").cast("double")
    quantiles = percentile_approx(seconds, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        Extracts(spark, folder)
        .deliveries()
        .where(seconds >= 0)
        .groupBy(month_start("delivery_time").alias("month_start"))
        .agg(
            count("*").alias("deliveries"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(df: DataFrame) -> DataFrame:
    """Find the most frequent non-null ``key_value`` strings per ``key_name``, with estimated and total row counts.

    Partial sketches are merged in two stages so that no single task has to merge all of them.
    """
    max_tracked = lit(MAX_TRACKED_ITEMS)
    top_k = lit(int(2 / HEAVY_HITTER_THRESHOLD))
    sketch = call_function("approx_top_k_accumulate", col("key_value"), max_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    return (
        df.dropna()
        .withColumn("lane", pmod(spark_partition_id(), lit(MERGE_BUCKETS)))
        .groupBy("key_name", "lane")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("key_name")
        .agg(
            call_function("approx_top_k_estimate", merged, top_k).alias("top"),
            F.sum("rows").alias("rows"),
        )
        .select(
            "key_name",
            inline("top").alias("key_value", "estimated_rows"),
            col("rows").alias("total_rows"),
        )
        .where(col("estimated_rows") >= HEAVY_HITTER_THRESHOLD * col("total_rows"))
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the groups, senders, restaurants and couriers that account for about 1% or more of the input rows."""
    key_sources = {
        "group": ("chat_messages", "msg_group_id"),
        "sender": ("chat_messages", "msg_from"),
        "restaurant": ("order_docs", "restaurant.id"),
        "courier": ("api_delivery", "deliveryman_id"),
    }
    extracts = Extracts(spark, folder)
    key_dfs = {
        name: extracts.table(table).select(
            col(column).cast("string").alias("key_value")
        )
        for name, (table, column) in key_sources.items()
    }
    return find_heavy_hitters(union_with_label(key_dfs, "key_name"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, max string length and approximate distinct count in one pass."""
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(quoted(field.name).isNull()).alias("null_count"),
            (
                F.max(length(quoted(field.name)))
                if isinstance(field.dataType, StringType)
                else lit(None)
            )
            .cast("int")
            .alias("max_length"),
            hll_sketch_estimate(distinct_sketch_agg(quoted(field.name))).alias(
                "distinct_values"
            ),
        )
        for field in df.schema
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the three large flat inputs before they are loaded."""
    tables = Extracts(spark, folder).tables(
        "api_delivery", "chat_messages", "src_payment"
    )
    return union_with_label(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )
