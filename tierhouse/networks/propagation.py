"""PageRank and label propagation over weighted edges, run for a fixed number of synchronous iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from tierhouse.networks.edges import symmetrize_edges, message_passing
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.storage.scratch import Iterations, materialize, materialize_with_metrics

CHECKPOINT_INTERVAL = 5


def _build_self_loops(edges: DataFrame, weight: int) -> DataFrame:
    nodes = edges.select(explode(array("src", "dst")).alias("src")).distinct()
    return nodes.select("src", col("src").alias("dst"), lit(weight).alias("weight"))


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores and return ``node, score``.

    Edges must be distinct and have a positive ``weight``. The scores of sinks (nodes without outgoing edges)
    are redistributed across all nodes, so the scores sum to 1.
    """
    edges = materialize(edges)
    # Zero-weight self-loops keep every node in the result and carry its ``is_sink`` flag.
    with_loops = edges.unionByName(_build_self_loops(edges, weight=0))
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    hot_keys = HotKeys.find(edges, ["src"])
    is_loop = col("share") == 0
    transitions, graph_metrics = materialize_with_metrics(
        lookup(
            with_loops,
            out_weights,
            ["src"],
            spread_by=["dst"],
            how="left",
            hot=hot_keys,
        ).select(
            "src",
            "dst",
            zeroifnull(col("weight") / col("total")).alias("share"),
            col("total").isNull().alias("is_sink"),
        ),
        edges=count("*"),
        nodes=count_if(is_loop),
        sinks=count_if("is_sink"),
    )
    base_score = 1 / max(graph_metrics["nodes"], 1)
    scores = transitions.where(is_loop).select(
        col("src").alias("node"), lit(base_score).alias("score")
    )
    sink_mass = graph_metrics["sinks"] * base_score
    checkpointer = Iterations(edges.sparkSession)
    with message_passing(transitions, graph_metrics["edges"], hot_keys) as send:
        for _ in range(iterations):
            score = (
                damping * F.sum(col("share") * col("score"))
                + (1 - damping + damping * sink_mass) * base_score
            )
            messages_by_node = send(scores).groupBy(col("dst").alias("node"))
            checkpointed, metrics = checkpointer.store(
                messages_by_node.agg(
                    score.alias("score"), F.max("is_sink").alias("is_sink")
                ),
                sunk=F.sum(when(col("is_sink"), col("score"))),
            )
            scores, sink_mass = checkpointed.drop("is_sink"), metrics["sunk"] or 0.0
    return scores


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Run weighted label propagation and return ``node, label``.

    Edges are treated as undirected and must not include self-loops. In each iteration, a node adopts the label
    with the most votes. Neighbours vote with their edge ``weight``, a node votes for its own label with
    weight 1, and ties go to the smallest label.
    """
    edges = materialize(edges)
    with_loops = symmetrize_edges(edges).unionByName(_build_self_loops(edges, weight=1))
    graph, graph_metrics = materialize_with_metrics(with_loops, edges=count("*"))
    labels = graph.where(col("src") == col("dst")).select(
        col("src").alias("node"), col("src").alias("label")
    )
    checkpointer = Iterations(edges.sparkSession)
    with message_passing(
        graph, graph_metrics["edges"], HotKeys.find(graph, ["src"])
    ) as send:
        for remaining in reversed(range(iterations)):
            votes = (
                send(labels)
                .groupBy(col("dst").alias("node"), "label")
                .agg(F.sum("weight").alias("votes"))
            )
            labels = votes.groupBy("node").agg(
                F.min(struct(-col("votes"), "label"))["label"].alias("label")
            )
            if remaining % CHECKPOINT_INTERVAL == 0:
                labels, _ = checkpointer.store(labels)
    return labels
