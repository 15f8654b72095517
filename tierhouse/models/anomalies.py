"""Anomaly detection that flags courier months for manual review before payout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    log2,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from tierhouse.functions.pay import courier_payout
from tierhouse.models.deliveries import delivery_minutes
from tierhouse.plans.courier_income import COURIER_MONTH, get_priced_deliveries
from tierhouse.sources.deliveries import range_rules
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import materialize

MONTH_KEYS = ["year", "month"]

# The minimum robust z-score for a value to count as an outlier (Iglewicz and Hoaglin, 1993).
OUTLIER_THRESHOLD = 3.5
# The distance from the lower quartile to the median of a standard normal distribution.
NORMAL_QUARTILE = 0.6745
# Prior weight, in couriers, for shrinking a month's peer statistics towards those of all months.
PRIOR_PEERS = 5
# A tip above this multiple of the order's cost is implausible.
MAX_TIP_PER_COST = 20

# The reason reported for each signal when a courier scores far above their peers.
SIGNAL_REASONS = {
    "rating": "ratings unusually high",
    "tip": "tips unusually high",
    "speed": "unusually fast",
}


def _anomaly_signals() -> dict[str, Column]:
    """Return the per-delivery metrics that a courier has an incentive to inflate."""
    return {
        "rating": when(range_rules()["rating_range"], col("rating").cast("double")),
        "tip": when(col("tips") >= 0, log1p("tips")),
        "speed": when(delivery_minutes() >= 0, -log1p(delivery_minutes())),
    }


def _invalid_delivery_conditions() -> dict[str, Column]:
    """Return the predicates that identify invalid deliveries, keyed by the reason to report."""
    return {
        "rating off the scale": ~range_rules()["rating_range"],
        "delivered before it was ordered": ~range_rules()["time_order"],
        "tip far above the order's cost": col("tips")
        > F.abs("cost") * MAX_TIP_PER_COST,
    }


def _aggregate_moments(value: Column) -> Column:
    return struct(
        count(value).alias("n"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
    )


def _aggregate_courier_months(priced_deliveries: DataFrame) -> DataFrame:
    moments = [
        _aggregate_moments(value).alias(name)
        for name, value in _anomaly_signals().items()
    ]
    violations = [
        when(bool_or(condition), reason)
        for reason, condition in _invalid_delivery_conditions().items()
    ]
    violations.append(
        when(count_distinct("order_id") < count("*"), "paid twice for one order")
    )
    return priced_deliveries.groupBy(*COURIER_MONTH).agg(
        count("*").alias("deliveries"),
        courier_payout(F.sum("cost"), F.sum("rating"), count("rating")).alias("payout"),
        array(*violations).alias("impossible"),
        *moments,
    )


def _add_peer_statistics(months: DataFrame, **aggregates: Column) -> DataFrame:
    """Add monthly peer statistics, shrunk towards the global values more strongly for months with few couriers.

    The statistics have one row per calendar month, so they are small enough to broadcast.
    """
    global_stats = months.agg(
        *[value.alias(name) for name, value in aggregates.items()]
    ).first()
    month_weight = count("*") / (count("*") + PRIOR_PEERS)
    shrunk_stats = [
        coalesce(
            month_weight * value + (1 - month_weight) * global_stats[name],
            lit(global_stats[name]),
        ).alias(name)
        for name, value in aggregates.items()
    ]
    return months.join(
        broadcast(months.groupBy(*MONTH_KEYS).agg(*shrunk_stats)), MONTH_KEYS
    )


def _standardize_signals(months: DataFrame) -> DataFrame:
    """Replace each signal with a z-score: the courier's mean minus the pooled mean, in standard errors."""
    pooled_stats, z_scores = {}, {}
    for name in SIGNAL_REASONS:
        moments = col(name)
        mean = col(f"{name}_mean")
        stddev = col(f"{name}_spread")
        pooled_mean = try_divide(F.sum(moments["sum"]), F.sum(moments["n"]))
        variance = (
            try_divide(F.sum(moments["squares"]), F.sum(moments["n"]))
            - pooled_mean * pooled_mean
        )
        pooled_stats |= {
            f"{name}_mean": pooled_mean,
            f"{name}_spread": when(variance > 1e-9, sqrt(variance)),
        }
        z_scores[name] = try_divide(
            moments["sum"] - moments["n"] * mean, stddev * sqrt(moments["n"])
        )
    return (
        _add_peer_statistics(months, **pooled_stats)
        .withColumns(z_scores)
        .drop(*pooled_stats)
    )


def detect_anomalous_months(priced_deliveries: DataFrame) -> DataFrame:
    """Score each courier month against its peers and return those that are outliers or contain invalid records.

    Means are weighted by delivery count, so a single generous client is not treated as evidence. Scores are then
    centred on the peer median and scaled by its distance from the lower quartile, which is robust to inflated values.
    """
    months = _standardize_signals(
        materialize(_aggregate_courier_months(priced_deliveries))
    ).withColumn("volume", log2("deliveries"))
    reasons = {**SIGNAL_REASONS, "volume": "unusually many deliveries"}
    quartiles = {
        f"{name}_q{quartile}": percentile_approx(name, quartile / 4)
        for name in reasons
        for quartile in (1, 2)
    }

    def robust_z_score(name: str) -> Column:
        lower_quartile = col(f"{name}_q1")
        median = col(f"{name}_q2")
        return F.round(
            (col(name) - median)
            / greatest((median - lower_quartile) / NORMAL_QUARTILE, lit(1.0)),
            2,
        )

    outlier_reasons = [
        when(robust_z_score(name) >= OUTLIER_THRESHOLD, reason)
        for name, reason in reasons.items()
    ]
    scored_months = _add_peer_statistics(months, **quartiles).select(
        *COURIER_MONTH,
        "deliveries",
        "payout",
        *[robust_z_score(name).alias(f"{name}_score") for name in reasons],
        concat_ws("; ", *outlier_reasons, "impossible").alias("reasons"),
    )
    return scored_months.where(col("reasons") != "")


def courier_payout_anomalies(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Return current couriers' months with suspicious ratings, tips, durations or volumes, along with the reasons."""
    extracts = Extracts(spark, extracts_dir)
    anomalies = detect_anomalous_months(get_priced_deliveries(extracts))
    courier_names = extracts.couriers().select(
        "deliveryman_id", col("name").alias("deliveryman_name")
    )
    return courier_names.join(anomalies, "deliveryman_id")
