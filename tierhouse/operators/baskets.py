"""Market basket analysis with exact co-occurrence counts.

Items below the minimum support cannot appear in any rule, so they are pruned first. Identical baskets are then
deduplicated and weighted by their count. Pair generation is split into bounded tiles distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
)

from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.storage.scratch import materialize, materialize_with_metrics

TILE_SIZE = 48


def _count_item_pairs(baskets: DataFrame, tile: int) -> DataFrame:
    """Count pairs in sorted ``items``, weighted by ``copies``, as ``item, other, copies`` with ``item < other``."""

    def explode_offsets(start: Column) -> Column:
        return explode(sequence(start, size("items"), lit(tile)))

    tile_offsets = baskets.withColumn("row", explode_offsets(lit(1))).withColumn(
        "column", explode_offsets(col("row"))
    )
    item_slices = F.slice("items", "row", tile).alias("rows"), F.slice(
        "items", "column", tile
    ).alias("columns")
    tiles = tile_offsets.select(*item_slices, "copies").repartition("rows", "columns")
    pairs = tiles.withColumn("item", explode("rows")).withColumn(
        "other", explode("columns")
    )
    return (
        pairs.where(col("item") < col("other"))
        .groupBy("item", "other")
        .agg(F.sum("copies").alias("copies"))
    )


def _add_reverse_pairs(pairs: DataFrame) -> DataFrame:
    reverse_pair = struct(col("other").alias("item"), col("item").alias("other"))
    return pairs.select(inline(array(struct("item", "other"), reverse_pair)), "copies")


def association_rules(
    df: DataFrame, items_col: str, min_count: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Mine association rules, in both directions, for item pairs that occur in at least ``min_count`` baskets.

    The array column ``items_col`` holds each row's basket; null and duplicate items are ignored. Returns
    ``item, other, baskets, confidence, lift``.
    """
    cleaned = df.select(array_distinct(array_compact(items_col)).alias("items"))
    baskets, metrics = materialize_with_metrics(
        cleaned.withColumn("basket", monotonically_increasing_id()),
        baskets=count_if(size("items") > 0),
    )
    basket_items = baskets.select("basket", explode("items").alias("item"))
    support = materialize(
        basket_items.groupBy("item").count().where(col("count") >= min_count)
    )
    hot_keys = HotKeys.find(support, ["item"], weight="count")
    frequent_items = lookup(
        basket_items,
        support,
        ["item"],
        spread_by=["basket"],
        how="left_semi",
        hot=hot_keys,
    )
    pruned_baskets = frequent_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    pair_counts = _count_item_pairs(
        pruned_baskets.groupBy("items").agg(count("*").alias("copies")), tile
    )

    rules = _add_reverse_pairs(pair_counts.where(col("copies") >= min_count))
    confidence = col("copies") / col("item_baskets")
    return (
        rules.join(support.toDF("item", "item_baskets"), "item")
        .join(support.toDF("other", "other_baskets"), "other")
        .select(
            "item",
            "other",
            col("copies").alias("baskets"),
            confidence.alias("confidence"),
            (confidence * metrics["baskets"] / col("other_baskets")).alias("lift"),
        )
    )
