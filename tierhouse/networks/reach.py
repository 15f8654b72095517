"""Multi-source shortest paths by hop count.

Each iteration joins the search frontier with the edges. A long chain would take one iteration per hop, so chains
are first contracted by pointer doubling: an edge with exactly one predecessor edge is replaced by a shortcut from
the start of its chain.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tierhouse.operators.frames import union_all
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.storage.scratch import Iterations, materialize, materialize_with_metrics


def _contract_chains(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Contract chains into one ``src, dst, length`` path per edge, preserving all distances from the origins."""
    in_degrees = edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("ways_in"), array(F.min("src"), F.max("src")).alias("senders")
    )
    candidates = (
        in_degrees.where(col("ways_in") <= 2)
        .join(origins, "node", "left_anti")
        .withColumnRenamed("node", "src")
    )
    # A shortest path never backtracks, so exclude an edge's own destination from its predecessors.
    predecessors = array_except("senders", array("dst"))
    joined = lookup(edges, candidates, ["src"], spread_by=["dst"], how="left")
    joined = materialize(
        joined.select(
            "src",
            "dst",
            when(size(predecessors) == 1, get(predecessors, 0)).alias("before"),
        )
    )

    # Each edge in a chain tracks the ``head`` (first edge) of the known path leading to it.
    head = struct(col("before").alias("src"), col("src").alias("dst"))
    paths = joined.dropna().select(
        struct("src", "dst").alias("edge"), head.alias("head"), lit(2).alias("length")
    )
    checkpointer = Iterations(edges.sparkSession)
    num_active = math.inf
    while num_active:
        prefixes = paths.toDF("head", "earlier_head", "earlier_length")
        doubled = lookup(
            paths, prefixes, ["head"], spread_by=["edge"], how="left"
        ).select(
            "edge",
            coalesce("earlier_head", "head").alias("head"),
            (
                col("length").cast("bigint") + zeroifnull(col("earlier_length") - 1)
            ).alias("length"),
            col("earlier_head").isNotNull().alias("grew"),
        )
        checkpointed, metrics = checkpointer.store(doubled, grew=count_if("grew"))
        # Each doubling completes at least one path, until only paths around unreachable cycles keep growing.
        paths = checkpointed.drop("grew")
        num_active = metrics["grew"] if metrics["grew"] < num_active else 0

    direct_paths = joined.where(isnull("before")).select(
        "src", "dst", lit(1).alias("length")
    )
    return materialize(
        direct_paths.unionByName(paths.select("head.src", "edge.dst", "length"))
    )


def _select_nearest_origin(labels: DataFrame, *ties: str) -> DataFrame:
    return (
        labels.groupBy("node")
        .agg(F.min(struct("hops", "origin", *ties)).alias("best"))
        .select("node", "best.*")
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node, hops, origin`` for every node reachable from ``origins`` along directed edges.

    ``origin`` is the nearest origin by ``hops``, with ties going to the smallest. Each iteration materializes
    only the distance labels it improves.
    """
    initial_labels = origins.select(
        "node", lit(0).cast("bigint").alias("hops"), col("node").alias("origin")
    )
    frontiers = [materialize(initial_labels.distinct())]
    edges = materialize(
        edges.select("src", "dst").where(col("src") != col("dst")).distinct()
    )
    paths = _contract_chains(edges, frontiers[0])
    hot_keys = HotKeys.find(paths, ["src"])
    while True:
        expanded = lookup(
            paths,
            frontiers[-1].withColumnRenamed("node", "src"),
            ["src"],
            spread_by=["dst"],
            hot=hot_keys,
        )
        candidates = expanded.select(
            col("dst").alias("node"),
            (col("hops") + col("length")).alias("hops"),
            "origin",
        )
        visited = union_all(frontiers)
        combined = visited.withColumn("is_new", lit(False)).unionByName(
            candidates.withColumn("is_new", lit(True))
        )
        improved, metrics = materialize_with_metrics(
            _select_nearest_origin(combined, "is_new").where("is_new").drop("is_new"),
            nodes=count("*"),
        )
        if not metrics["nodes"]:
            return _select_nearest_origin(visited).withColumn(
                "hops", col("hops").cast("int")
            )
        frontiers.append(improved)
