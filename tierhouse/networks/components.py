"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every task contracts the nodes connected by its local edges, and the merged groups become the
nodes of the next, smaller graph. Tasks process whole neighbourhoods, so each iteration is expected to eliminate a
constant fraction of the nodes, and even a long chain needs only O(log n) iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from tierhouse.networks.edges import (
    EDGES_PER_CHUNK,
    MIN_EDGES_PER_TASK,
    symmetrize_edges,
    map_chunks,
)
from tierhouse.operators.skew import lookup
from tierhouse.storage.scratch import materialize, materialize_with_metrics


def _make_local_root_finder(seed: int) -> Callable[[pa.Table], pa.Table]:
    """Build the per-chunk function. As a closure it is pickled by value, so executors do not need this package."""

    def find_roots(edges: pa.Table) -> pa.Table:
        """Return each node's local component root. ``is_guest`` marks nodes with no outgoing edges in this chunk."""
        endpoints = (
            pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        hashes = pd.util.hash_array(
            endpoints.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )
        permutation = np.argsort(
            pd.util.hash_array(hashes + np.uint64(seed)), kind="stable"
        )
        nodes = endpoints.dictionary.take(permutation)
        src, dst = np.split(np.argsort(permutation)[endpoints.indices.to_numpy()], 2)

        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        is_dst_only = np.bincount(src, minlength=len(nodes)) == 0
        return pa.table(
            {"node": nodes, "root": nodes.take(root), "is_guest": is_dst_only}
        )

    return find_roots


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node, component`` for every node in ``edges``, labelling each component with an arbitrary member."""
    node_type = edges.schema["src"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}, is_guest boolean"
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    mappings: list[DataFrame] = []
    edges, metrics = materialize_with_metrics(
        edges.select("src", "dst").distinct(), edges=count("*")
    )
    while metrics["edges"] or not mappings:
        edge_count = 2 * metrics["edges"]
        num_partitions = max(
            min(parallelism, edge_count // MIN_EDGES_PER_TASK + 1),
            math.ceil(edge_count / edges_per_chunk),
        )
        roots = map_chunks(
            symmetrize_edges(edges),
            _make_local_root_finder(seed=len(mappings)),
            schema,
            num_partitions,
            edges_per_chunk,
        )
        # A node has at most one row per chunk, so this window is small even for a high-degree node.
        representative = F.min(struct("is_guest", "root")).over(
            Window.partitionBy("node")
        )["root"]
        has_different_root = col("root") != col("component")
        contracted, metrics = materialize_with_metrics(
            roots.withColumn("component", representative),
            edges=count_if(has_different_root),
        )
        mappings.append(
            contracted.where(~has_different_root & ~col("is_guest"))
            .select("node", "component")
            .distinct()
        )
        edges = (
            contracted.where(has_different_root)
            .select(col("root").alias("src"), col("component").alias("dst"))
            .distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup(
            mapping,
            components.toDF("component", "coarser"),
            ["component"],
            spread_by=["node"],
            how="left",
        )
        components = materialize(
            joined.select("node", coalesce("coarser", "component").alias("component"))
        )
    return components


def label_by_min_node(components: DataFrame) -> DataFrame:
    """Convert ``node, component`` to ``node, smallest, size``, giving each node its component's minimum node and size."""
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return lookup(
        components, component_stats, ["component"], spread_by=["node"]
    ).select("node", "smallest", "size")
