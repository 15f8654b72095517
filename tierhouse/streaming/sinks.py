"""Exactly-once delivery of micro-batches into a warehouse, and the sink tables that streams write to."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierhouse.operators.frames import create_literal_df
from tierhouse.operators.versions import latest_per_key
from tierhouse.plans.batches import Batch
from tierhouse.storage.scratch import scratch_scope
from tierhouse.storage.warehouse import Transaction, Snapshot, Warehouse

PROGRESS_KEY = "stream_progress"
BATCH_NUMBER_COLUMN = "_batch_no"

BatchJob = Callable[[Transaction, DataFrame, Batch], None]


def publish_batch(
    warehouse: Warehouse, stream_name: str, job: BatchJob, df: DataFrame, batch_id: int
) -> None:
    """Process a micro-batch and atomically commit its output and batch number, unless already committed."""
    batch = Batch(batch_id + 1, datetime.now(timezone.utc))
    with scratch_scope(warehouse.spark), warehouse.publishing() as txn:
        progress = txn.state(PROGRESS_KEY)
        if progress.get(stream_name, 0) >= batch.number:
            # Spark is replaying a committed batch after a restart. Consume the rows so the state store is updated.
            df.write.format("noop").mode("append").save()
            return
        job(txn, df, batch)
        progress[stream_name] = batch.number


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    job: BatchJob,
    interval: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Run ``job`` on every micro-batch, resuming from the warehouse's checkpoint for ``stream_name``.

    The query stops after processing all available data, or keeps polling given a trigger ``interval`` like '1 minute'.
    """
    checkpoint = f"checkpoints/{stream_name}"
    if stream_name in warehouse.snapshot().state(
        PROGRESS_KEY
    ) and not warehouse.folder.exists(checkpoint):
        raise FileNotFoundError(
            f"without {warehouse.folder / checkpoint}, new batches would be taken for old ones"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(
            lambda df, batch_id: publish_batch(
                warehouse, stream_name, job, df, batch_id
            )
        )
        .option("checkpointLocation", warehouse.folder / checkpoint)
        .trigger(**trigger)
        .start()
    )


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate limiting ``column`` to its min/max range in ``df``, which lets scans skip files."""
    return col(column).between(
        df.agg(F.min(column)).scalar(), df.agg(F.max(column)).scalar()
    )


@dataclass(frozen=True)
class AppendTable:
    """A sink table to which each micro-batch appends a partition."""

    name: str
    schema: str

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return all rows, or an empty DataFrame if no batch has been written."""
        return (
            snapshot.read(self.name)
            if snapshot.has(self.name)
            else create_literal_df(snapshot.spark, [], self.schema)
        )

    def write(self, txn: Transaction, df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch as a new partition."""
        txn.append(self.name, self._typed(df), max(txn.parts(self.name), default=0) + 1)

    def compact(self, txn: Transaction) -> None:
        """Compact the table into a single partition. Run periodically, while the stream is stopped."""
        txn.replace(self.name, self.read(txn))

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ]
        )


@dataclass(frozen=True)
class ChangeTable(AppendTable):
    """A merge-on-read sink for streaming aggregations. Batches append changed rows; reads keep the latest per key."""

    keys: Sequence[str]

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        df = super().read(snapshot)
        if len(snapshot.parts(self.name)) > 1:
            df = latest_per_key(df, self.keys, [BATCH_NUMBER_COLUMN])
        return df.drop(BATCH_NUMBER_COLUMN)

    def write(self, txn: Transaction, df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch's changed rows. ``df`` must contain at most one row per key."""
        txn.append(
            self.name,
            self._typed(df).withColumn(BATCH_NUMBER_COLUMN, lit(batch.number)),
            batch.number,
        )
