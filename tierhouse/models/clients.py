"""Client segmentation and dish recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    row_number,
    size,
    stddev_pop,
    struct,
    zeroifnull,
)

from tierhouse.defaults import REPORT_START
from tierhouse.functions.pay import to_money
from tierhouse.operators.frames import union_all
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.scratch import materialize_with_metrics

SEGMENT_FEATURES = ("orders", "spend", "recency_days")

# Weights of the three recommendation signals: the client's past orders of the dish, the dish's share of a
# restaurant's orders (per order the client placed there), and its share of all orders.
REPEAT_WEIGHT = 1.0
RESTAURANT_WEIGHT = 2.0
BESTSELLER_WEIGHT = 2.0


def client_segments(
    spark: SparkSession, extracts_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster clients with k-means on order recency, frequency and monetary value (RFM)."""
    orders = (
        Extracts(spark, extracts_dir)
        .orders()
        .select(col("client.id").alias("client_id"), "order_date", "cost")
    )
    clients, metrics = materialize_with_metrics(
        orders.dropna(subset=["client_id", "order_date"])
        .groupBy("client_id")
        .agg(
            count("*").alias("orders"),
            to_money(zeroifnull(F.sum("cost"))).alias("spend"),
            F.max("order_date").cast("date").alias("last_order"),
        ),
        today=F.max("last_order"),
    )
    profiles = clients.withColumn(
        "recency_days", datediff(lit(metrics["today"]), "last_order")
    ).drop("last_order")
    if metrics["today"] is None:
        return profiles.withColumn("segment", lit(0))

    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in SEGMENT_FEATURES
    ]
    moments = profiles.agg(
        *[struct(avg(value), stddev_pop(value)) for value in log_features]
    ).first()
    scaled_features = [
        (value - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for value, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=20, tol=0.01, seed=7
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _top_n_per_group(df: DataFrame, group_col: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows per group by ``score``. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(desc("score"), "dish_id")
    )
    return df.withColumn("place", rank).where(col("place") <= top_n)


def _get_bestsellers(order_lines: DataFrame, order_count: int, top_n: int) -> Column:
    """Return the most frequently ordered dishes and their scores as one small array of candidates for all clients."""
    dish_scores = order_lines.groupBy("dish_id").agg(
        (count("*") * BESTSELLER_WEIGHT / max(order_count, 1)).alias("score")
    )
    top_dishes = dish_scores.orderBy(desc("score"), "dish_id").limit(top_n)
    return top_dishes.agg(collect_list(struct("dish_id", "score"))).scalar()


def dish_recommendations(
    spark: SparkSession, extracts_dir: str, cutoff: date = REPORT_START, top_n: int = 10
) -> DataFrame:
    """Recommend the dishes each client is most likely to order, based on orders before ``cutoff``.

    A dish's score is the maximum of three signals: the client's past orders of it, its popularity at a
    restaurant the client uses, and its global popularity. Because the score is a maximum, a dish outside a
    restaurant's or the global ``top_n`` can never be recommended through that signal, so pruning the
    candidates to those gives the same results as scoring every dish for every client.
    """
    history = (
        Extracts(spark, extracts_dir)
        .orders()
        .where(col("order_date").cast("date") < cutoff)
    )
    baskets = history.select(
        col("client.id").alias("client_id"),
        col("restaurant.id").alias("restaurant_id"),
        array_distinct(array_compact("ordered_dish.id")).alias("dishes"),
    )
    orders, metrics = materialize_with_metrics(
        baskets.where(col("client_id").isNotNull() & (size("dishes") > 0)),
        orders=count("*"),
    )
    order_lines = orders.select(
        "client_id", "restaurant_id", explode("dishes").alias("dish_id")
    )

    repeat_candidates = order_lines.groupBy("client_id", "dish_id").agg(
        (count("*") * REPEAT_WEIGHT).alias("score")
    )
    restaurant_top_dishes = (
        _top_n_per_group(
            order_lines.groupBy("restaurant_id", "dish_id").agg(
                count("*").alias("score")
            ),
            "restaurant_id",
            top_n,
        )
        .join(orders.groupBy("restaurant_id").count(), "restaurant_id")
        .select(
            "restaurant_id", "dish_id", (col("score") / col("count")).alias("share")
        )
    )
    visits = orders.groupBy("client_id", "restaurant_id").agg(
        count("*").alias("visits")
    )
    hot_keys = HotKeys.find(orders, ["restaurant_id"])
    restaurant_candidates = lookup(
        visits,
        restaurant_top_dishes,
        ["restaurant_id"],
        spread_by=["client_id"],
        hot=hot_keys,
    ).select(
        "client_id",
        "dish_id",
        (col("visits") * col("share") * RESTAURANT_WEIGHT).alias("score"),
    )
    bestseller_candidates = (
        orders.select("client_id")
        .distinct()
        .withColumn("offer", _get_bestsellers(order_lines, metrics["orders"], top_n))
    )
    candidates = union_all(
        [
            repeat_candidates,
            restaurant_candidates,
            bestseller_candidates.select("client_id", inline("offer")),
        ]
    )
    scores = candidates.groupBy("client_id", "dish_id").agg(
        F.max("score").alias("score")
    )
    return _top_n_per_group(scores, "client_id", top_n).select(
        "client_id", "place", "dish_id", "score"
    )
