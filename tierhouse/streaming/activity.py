"""Daily activity per chat group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, create_map, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tierhouse.sources.messaging import get_group_messages
from tierhouse.storage.warehouse import Warehouse
from tierhouse.streaming.sinks import ChangeTable, start_stream

DAILY_ACTIVITY = ChangeTable(
    "live/daily_activity",
    "group_id bigint, activity_date date, messages bigint, senders bigint",
    keys=("group_id", "activity_date"),
)


def count_group_activity(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact distinct message and sender counts per group and day by deduplicating IDs before counting."""
    id_map = create_map(lit(False), "msg_id", lit(True), "msg_from")
    exploded_ids = get_group_messages(lines).select(
        "group_id",
        col("msg_time").cast("date").alias("activity_date"),
        explode(id_map).alias("is_sender", "id"),
    )
    grouped_ids = exploded_ids.dropna().dropDuplicates().groupBy(*DAILY_ACTIVITY.keys)
    counts = grouped_ids.agg(
        count_if(~col("is_sender")).alias("messages"),
        count_if("is_sender").alias("senders"),
    )
    return start_stream(
        counts, warehouse, "group_activity", DAILY_ACTIVITY.write, interval
    )
