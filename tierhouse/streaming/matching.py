"""Stream-stream join of deliveries and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tierhouse.plans.batches import Batch
from tierhouse.storage.warehouse import Transaction, Snapshot, Warehouse
from tierhouse.streaming.sinks import AppendTable, start_stream
from tierhouse.streaming.state import chained_state, track_max_row_changes

PAIRS = AppendTable(
    "live/delivery_pairs",
    "delivery_id string, order_id string, delivery_load int, order_load int",
)

# Maximum number of salted state store keys across which one order's deliveries are distributed.
ORDER_SALTS = 1024


def join_to_orders(
    deliveries: DataFrame, records: DataFrame, orders: DataFrame
) -> DataFrame:
    """Join a stream of ``deliveries``, derived from the stream ``records``, to a stream of ``orders``.

    The join key is salted to handle skew, and each order is replicated only to the salts found in its records.
    A typical order therefore stays one row, while the deliveries of a hot key are spread across many tasks.
    """
    salt = pmod(xxhash64("delivery_id"), lit(ORDER_SALTS))
    salted_keys = records.select("order_id", salt.alias("salt")).dropDuplicates()
    return (
        deliveries.withColumn("salt", salt)
        .join(salted_keys.join(orders, "order_id"), ["order_id", "salt"])
        .drop("salt")
    )


def _min_loads_per_pair(pairs: DataFrame) -> DataFrame:
    min_loads = [F.min(name).alias(name) for name in ("delivery_load", "order_load")]
    return pairs.groupBy("delivery_id", "order_id").agg(*min_loads)


def _write_pairs(txn: Transaction, pairs: DataFrame, batch: Batch) -> None:
    PAIRS.write(txn, _min_loads_per_pair(pairs), batch)


def match_deliveries_to_orders(
    records: DataFrame,
    order_docs: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Join deliveries to orders regardless of which arrives first. Unmatched deliveries stay in state indefinitely.

    An existing match is re-emitted only if an earlier load of the delivery or another version of the order arrives.
    """
    pairs = records.select(
        "delivery_id", "order_id", col("load_no").alias("delivery_load")
    ).dropna()
    earliest = track_max_row_changes(
        pairs, ["delivery_id", "order_id"], [bitwise_not("delivery_load")]
    ).select("new.*")
    orders = order_docs.select(
        "order_id", col("load_no").alias("order_load")
    ).dropDuplicates()
    matched = join_to_orders(earliest, pairs, orders)
    with chained_state(records.sparkSession):
        return start_stream(
            matched,
            warehouse,
            "delivery_matches",
            _write_pairs,
            interval,
            mode="append",
        )


def read_matched_pairs(snapshot: Snapshot) -> DataFrame:
    """Return one row per matched delivery-order pair, with the earliest load number for each side."""
    return _min_loads_per_pair(PAIRS.read(snapshot))
