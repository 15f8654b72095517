"""Models that predict delivery duration and the probability of a low rating.

Both models have two stages. The first is a regression on a few low-dimensional features. Streets, restaurants and
couriers have too high a cardinality to be features, so each then gets an adjustment from the residuals of its own
training rows. The adjustments are kept in a table and shrunk towards zero for small samples.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
    posexplode,
    sequence,
    substring_index,
    transform,
    weekday,
    zeroifnull,
)

from tierhouse.defaults import REPORT_START
from tierhouse.functions.pay import LOW_RATING_THRESHOLD
from tierhouse.functions.times import seconds_between
from tierhouse.operators.frames import create_literal_df
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import materialize_with_metrics

DURATION_FACTORS = ("street", "restaurant_id", "deliveryman_id")

# Pseudo-count of zero-residual deliveries used to shrink each adjustment.
PRIOR_DELIVERIES = 10
# The precision of the prior on a courier's effect on the log-odds of a low rating.
COURIER_PRIOR = 1.0
# Slowness rises smoothly from 0 towards 1 with delivery duration, reaching 0.5 at this many minutes.
SLOW_MINUTES = 60


def delivery_minutes() -> Column:
    """Return the minutes from order creation to delivery."""
    return seconds_between("order_date_created", "delivery_time").cast("double") / 60


def _one_hot_encode(value: Column, levels: range) -> Column:
    return transform(
        sequence(lit(levels[0]), lit(levels[-1])),
        lambda level: (value == level).cast("double"),
    )


def _build_duration_dataset(extracts: Extracts) -> DataFrame:
    orders = extracts.orders().select(
        "order_id",
        col("restaurant.id").alias("restaurant_id"),
        zeroifnull(array_size("ordered_dish")).alias("lines"),
    )
    deliveries = extracts.deliveries().select(
        "delivery_id",
        "order_id",
        "deliveryman_id",
        "order_date_created",
        substring_index("delivery_address", ",", 1).alias("street"),
        delivery_minutes().alias("actual_minutes"),
    )
    hot_keys = HotKeys.find(extracts.table("api_delivery"), ["order_id"])
    completed_deliveries = deliveries.where(col("actual_minutes") >= 0)
    return lookup(
        completed_deliveries,
        orders,
        ["order_id"],
        spread_by=["delivery_id"],
        hot=hot_keys,
    )


def delivery_duration_model(
    spark: SparkSession, extracts_dir: str, cutoff: date = REPORT_START
) -> DataFrame:
    """Predict delivery minutes for orders created on or after ``cutoff``, using features known at order time.

    Durations and order sizes are log-transformed so that extreme delays and very large orders do not dominate the fit.
    """
    is_training = col("order_date_created").cast("date") < cutoff
    examples = _build_duration_dataset(Extracts(spark, extracts_dir))
    examples, metrics = materialize_with_metrics(
        examples, training=count_if(is_training)
    )
    if not metrics["training"]:
        return examples.select(
            "delivery_id",
            "actual_minutes",
            lit(None).cast("double").alias("predicted_minutes"),
        )

    features = concat(
        _one_hot_encode(hour("order_date_created"), range(24)),
        _one_hot_encode(weekday("order_date_created"), range(7)),
        array(log1p("lines")),
    )
    features_df = examples.withColumns(
        {"features": array_to_vector(features), "label": log1p("actual_minutes")}
    )
    model = LinearRegression(solver="normal", regParam=0.001).fit(
        features_df.where(is_training)
    )

    def explode_factors(df: DataFrame) -> DataFrame:
        return df.select(
            "*", posexplode(array(*DURATION_FACTORS)).alias("factor", "level")
        )

    residual = col("label") - col("prediction")
    adjustments = (
        explode_factors(model.transform(features_df.where(is_training)))
        .groupBy("factor", "level")
        .agg((F.sum(residual) / (count("*") + PRIOR_DELIVERIES)).alias("adjustment"))
    )
    holdout_df = explode_factors(model.transform(features_df.where(~is_training)))
    predicted_minutes = greatest(
        expm1(F.max("prediction") + zeroifnull(F.sum("adjustment"))), lit(0.0)
    )
    return (
        lookup(
            holdout_df,
            adjustments,
            ["factor", "level"],
            spread_by=["delivery_id"],
            how="left",
        )
        .groupBy("delivery_id", "actual_minutes")
        .agg(predicted_minutes.alias("predicted_minutes"))
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_low_rating_log_odds(training_df: DataFrame) -> Column:
    """Fit the log-odds of a low rating as a function of ``slowness``, using a histogram of the training rows."""
    histogram = training_df.groupBy(
        F.round("slowness", 2), col("is_low").cast("double")
    ).count()
    # A pseudo-count of 0.5 per class keeps the coefficients finite when the training data has only one class.
    prior = create_literal_df(
        training_df.sparkSession,
        [(slowness, label, 0.25) for slowness in (0.1, 0.9) for label in (0.0, 1.0)],
        "slowness double, label double, weight double",
    )
    features_df = prior.union(histogram).withColumn(
        "features", array_to_vector(array("slowness"))
    )
    model = LogisticRegression(weightCol="weight", maxIter=25, tol=1e-4).fit(
        features_df.hint("rebalance")
    )
    return col("slowness") * float(model.coefficients[0]) + model.intercept


def low_rating_model(
    spark: SparkSession, extracts_dir: str, cutoff: date = REPORT_START
) -> DataFrame:
    """Predict the probability that each delivery completed on or after ``cutoff`` is rated in the lowest pay tier."""
    is_before_cutoff = col("delivery_time").cast("date") < cutoff
    is_training = is_before_cutoff & col("is_low").isNotNull()
    examples, metrics = materialize_with_metrics(
        Extracts(spark, extracts_dir)
        .deliveries()
        .select(
            "delivery_id",
            "deliveryman_id",
            "delivery_time",
            (col("rating") < LOW_RATING_THRESHOLD).alias("is_low"),
            (1 - 1 / (1 + (delivery_minutes() / SLOW_MINUTES) ** 2)).alias("slowness"),
        ),
        training=count_if(is_training),
    )
    holdout_df = examples.where(~is_before_cutoff)
    if not metrics["training"]:
        return holdout_df.select(
            "delivery_id", "is_low", lit(None).cast("double").alias("probability")
        )

    log_odds = _fit_low_rating_log_odds(examples.where(is_training))
    base_probability = _sigmoid(log_odds)
    # Estimate each courier's log-odds adjustment with a single Newton step from zero.
    newton_step = F.sum(col("is_low").cast("double") - base_probability) / (
        F.sum(base_probability * (1 - base_probability)) + COURIER_PRIOR
    )
    adjustments = (
        examples.where(is_training)
        .groupBy("deliveryman_id")
        .agg(newton_step.alias("adjustment"))
    )
    return lookup(
        holdout_df,
        adjustments,
        ["deliveryman_id"],
        spread_by=["delivery_id"],
        how="left",
    ).select(
        "delivery_id",
        "is_low",
        _sigmoid(log_odds + zeroifnull("adjustment")).alias("probability"),
    )
