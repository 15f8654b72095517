"""Top-down forecast of daily orders per restaurant.

Most restaurants have too few orders to estimate their own trend or weekly seasonality. Both are fitted on the
daily totals of all restaurants, and the forecast total is allocated by each restaurant's recent share of orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tierhouse.defaults import REPORT_START
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import materialize_with_metrics

DAYS_PER_WEEK = 7
# All history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 120
# The trend is shrunk towards zero by a prior equivalent to this many days with no trend.
FLAT_PRIOR_DAYS = 4 * DAYS_PER_WEEK


def forecast_totals(orders_by_day: Mapping[int, int], horizon: int) -> list[float]:
    """Forecast totals for days 0 to ``horizon - 1`` from days -1, -2, ... as a linear trend times a weekday factor.

    A day without orders counts as zero, but a whole week without orders is treated as missing data.
    """
    if not orders_by_day:
        return [0.0] * horizon
    days = (
        np.unique(np.array(list(orders_by_day)) // DAYS_PER_WEEK)[:, None]
        * DAYS_PER_WEEK
        + np.arange(DAYS_PER_WEEK)
    ).ravel()
    days = days[days >= min(orders_by_day)]
    orders = np.array([orders_by_day.get(day, 0) for day in days])
    weights = np.exp2((days - days[-1]) / HALF_LIFE_DAYS)
    mean = np.average(orders, weights=weights)
    observed, expected = (
        np.bincount(days % DAYS_PER_WEEK, weights * amount, DAYS_PER_WEEK) + 1
        for amount in (orders, mean)
    )
    seasonality = observed / expected

    mean_day = np.average(days, weights=weights * seasonality[days % DAYS_PER_WEEK])
    sum_of_squares = (weights * seasonality[days % DAYS_PER_WEEK]) @ (
        days - mean_day
    ) ** 2 + FLAT_PRIOR_DAYS**3 / 12
    slope = (weights * orders) @ (days - mean_day) / sum_of_squares
    forecast_days = np.arange(horizon)
    return (
        np.maximum(mean + slope * (days[-1] + 1 + forecast_days - mean_day), 0)
        * seasonality[forecast_days % DAYS_PER_WEEK]
    ).tolist()


def order_demand_forecast(
    spark: SparkSession,
    extracts_dir: str,
    cutoff: date = REPORT_START,
    horizon: int = 2 * DAYS_PER_WEEK,
) -> DataFrame:
    """Return forecast and actual orders for each known restaurant over the ``horizon`` days starting at ``cutoff``."""
    orders = (
        Extracts(spark, extracts_dir)
        .orders()
        .select(
            col("restaurant.id").alias("restaurant_id"),
            datediff("order_date", lit(cutoff)).alias("day"),
        )
    )
    is_before_cutoff = col("day") < 0
    weighted_count = when(
        is_before_cutoff, col("count") * F.pow(lit(2.0), col("day") / HALF_LIFE_DAYS)
    )
    daily_counts, metrics = materialize_with_metrics(
        orders.dropna()
        .where(col("day") < horizon)
        .groupBy("restaurant_id", "day")
        .count(),
        weight=F.sum(weighted_count),
    )
    daily_totals = (
        daily_counts.where(is_before_cutoff).groupBy("day").sum("count").collect()
    )
    predicted_totals = array(*map(lit, forecast_totals(dict(daily_totals), horizon)))
    shares = (
        daily_counts.where(is_before_cutoff)
        .groupBy("restaurant_id")
        .agg((F.sum(weighted_count) / (metrics["weight"] or 1)).alias("share"))
    )
    return (
        shares.select("*", posexplode(predicted_totals).alias("day", "total"))
        .join(daily_counts.where(~is_before_cutoff), ["restaurant_id", "day"], "left")
        .select(
            "restaurant_id",
            date_add(lit(cutoff), col("day")).alias("order_day"),
            zeroifnull("count").alias("actual_orders"),
            (col("share") * col("total")).alias("forecast_orders"),
        )
    )
