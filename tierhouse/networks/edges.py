"""Edge table partitioning for iterative graph algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from tierhouse.operators.skew import HotKeys
from tierhouse.storage.scratch import cached

# Approximate maximum number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 2_000_000
# Fewer edges than this do not justify the overhead of a separate task.
MIN_EDGES_PER_TASK = 10_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving any additional columns."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(
        inline(array(struct("src", "dst"), reversed_edge)),
        *edges.drop("src", "dst").columns,
    )


def map_chunks(
    edges: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    num_partitions: int,
    edges_per_chunk: int,
) -> DataFrame:
    """Apply ``func`` to bounded chunks of the edges, sorted so that each node's edges are contiguous.

    Range partitioning on ``src, dst`` splits a high-degree node's edges, and sorting makes task retries deterministic.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= edges_per_chunk:
                yield from func(pa.Table.from_batches(buffer)).to_batches()
                buffer, row_count = [], 0
        if row_count:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return (
        edges.repartitionByRange(num_partitions, "src", "dst")
        .sortWithinPartitions("src", "dst")
        .mapInArrow(process_partition, schema)
    )


@contextmanager
def message_passing(
    edges: DataFrame, edge_count: int, hot_keys: HotKeys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins each edge with the state of its source, given as rows keyed by ``node``.

    The ``edge_count`` edges are partitioned and sorted once, with the source nodes in ``hot_keys`` salted, so each
    iteration shuffles only the node states.
    """
    join_keys = hot_keys.join_columns
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_edges = hot_keys.scatter(edges, ["dst"]).repartition(
        min(max_partitions, edge_count // MIN_EDGES_PER_TASK + 1), *join_keys
    )
    with cached(partitioned_edges.sortWithinPartitions(*join_keys)) as cached_edges:
        yield lambda states: cached_edges.join(
            hot_keys.replicate(states.withColumnRenamed("node", "src")), join_keys
        )
