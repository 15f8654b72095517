"""Surrogate keys and row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from tierhouse.storage.scratch import materialize

# ``monotonically_increasing_id`` puts the row index in the lower 33 bits and the partition id in the upper bits.
ROW_BITS = 33
NUM_ID_BUCKETS = 16_384


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    after: int = 0,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, ascending by ``order_by`` and then by ``ties``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset using partition row counts.
    The partitions are materialized because Spark would sample different range boundaries on recomputation.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by, *ties
    )
    materialized = materialize(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return materialized.withColumn(
        output_col, partition_offset + col(output_col).bitwiseAND((1 << ROW_BITS) - 1)
    )


def assign_surrogate_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Assign unique ids greater than ``after`` in a single pass. ``keys`` must be unique, and ids may have gaps.

    Keys are hashed into buckets, and bucket *i* uses the offsets *i*, *i + NUM_ID_BUCKETS*, ... The ids depend
    only on the set of keys, so they are deterministic across reruns and task retries.
    """
    bucket = pmod(xxhash64(*keys), lit(NUM_ID_BUCKETS))
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint") - 1
    )
    return df.withColumn(
        id_col, index_in_bucket * NUM_ID_BUCKETS + bucket + (after + 1)
    )


def get_max_id(df: DataFrame, id_col: str = "id") -> int:
    """Return the maximum id, or 0 if there is none."""
    return df.agg(F.max(id_col)).first()[0] or 0
