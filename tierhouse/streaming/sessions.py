"""Streaming sessionization of group chat messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    size,
    timestamp_add,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.times import EPOCH, timestamp_lit, seconds_between
from tierhouse.operators.frames import create_literal_df, union_all
from tierhouse.operators.skew import lookup
from tierhouse.plans.batches import Batch
from tierhouse.sources.messaging import get_group_messages
from tierhouse.storage.merging import apply_changes, month_partition
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import materialize, materialize_with_metrics
from tierhouse.storage.warehouse import Transaction, Warehouse
from tierhouse.streaming.sinks import AppendTable, start_stream

SESSION_GAP_SECONDS = 30 * 60

# Both tables are partitioned by month. The second tracks the few messages that appear in multiple slots of a group.
SESSIONS = AppendTable(
    "live/chat_sessions",
    "group_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, messages bigint, sightings bigint",
)
REPEATED_MESSAGES = AppendTable(
    "live/repeated_messages", "group_id bigint, slot bigint, msg_id bigint"
)

# State key for the longest session so far, in slots. It bounds the lookback needed to find a new record's session.
LONGEST_SESSION_KEY = "longest_session"


def _time_slot(time_column: str) -> Column:
    """Return a timestamp's slot, a tumbling window one session gap long. A slot never spans two sessions."""
    return floor(
        seconds_between(timestamp_lit(EPOCH), time_column) / SESSION_GAP_SECONDS
    ).cast("bigint")


def _slot_month_partition(slot: Column) -> Column:
    return month_partition(
        timestamp_add("SECOND", slot * SESSION_GAP_SECONDS, timestamp_lit(EPOCH))
    )


def _sessionize_spans(spans: DataFrame) -> DataFrame:
    """Assign spans to sessions, adding each session's ``start``, ``end``, ``total`` count and ``changed`` flag."""
    group_window = Window.partitionBy("group_id").orderBy("session_start", "is_new")
    previous_max_end = F.max("session_end").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        seconds_between(previous_max_end, "session_start") > SESSION_GAP_SECONDS,
        lit(True),
    )
    session_window = Window.partitionBy("group_id", "start")
    aggregates = {
        "end": F.max("session_end"),
        "total": F.sum("sightings"),
        "changed": F.max("is_new"),
    }
    return (
        spans.withColumn("opens", is_session_start)
        .withColumn(
            "start", F.max(when(col("opens"), col("session_start"))).over(group_window)
        )
        .withColumns(
            {name: expr.over(session_window) for name, expr in aggregates.items()}
        )
    )


def _update_sessions(txn: Transaction, updates: DataFrame, batch: Batch) -> None:
    slot_margin = txn.state(LONGEST_SESSION_KEY).get("slots", 0) + 1
    slot = col("slot")
    updates = updates.groupBy("group_id", "slot", "msg_id").agg(
        F.min("msg_time").alias("session_start"),
        F.max("msg_time").alias("session_end"),
        count("is_sighting").alias("sightings"),
    )
    updates, metrics = materialize_with_metrics(
        updates,
        months=collect_set(
            array(
                _slot_month_partition(slot - slot_margin),
                _slot_month_partition(slot + slot_margin),
            )
        ),
    )

    def read_candidate_partitions(table: AppendTable) -> DataFrame:
        months = [
            month
            for month in txn.parts(table.name)
            if any(low <= month <= high for low, high in metrics["months"])
        ]
        return (
            txn.read(table.name, months)
            if months
            else create_literal_df(txn.spark, [], table.schema)
        )

    new_spans = updates.where(isnull("msg_id")).withColumn("is_new", lit(True))
    existing_spans = (
        read_candidate_partitions(SESSIONS)
        .join(new_spans, "group_id", "left_semi")
        .withColumn("is_new", lit(False))
    )
    spans = _sessionize_spans(union_all([new_spans, existing_spans])).where("changed")
    spans, span_metrics = materialize_with_metrics(
        spans, slots=F.max(_time_slot("end") - _time_slot("start"))
    )
    txn.state(LONGEST_SESSION_KEY)["slots"] = max(
        slot_margin - 1, span_metrics["slots"] or 0
    )

    new_duplicates = updates.select("group_id", "slot", "msg_id").dropna()
    duplicates = materialize(
        read_candidate_partitions(REPEATED_MESSAGES)
        .unionByName(new_duplicates)
        .distinct()
    )
    superseded_sessions = spans.where(
        ~col("is_new") & (col("session_start") != col("start"))
    )
    keys = ["group_id", "session_start"]
    month = month_partition("session_start")
    changes = union_all(
        [
            _count_distinct_messages(spans.where("opens"), duplicates),
            superseded_sessions.select(*keys),
        ]
    )
    run_in_parallel(
        txn.spark,
        [
            partial(
                apply_changes,
                txn,
                SESSIONS.name,
                changes,
                keys,
                month,
                removed=isnull("messages"),
            ),
            partial(
                apply_changes,
                txn,
                REPEATED_MESSAGES.name,
                new_duplicates,
                new_duplicates.columns,
                _slot_month_partition(slot),
            ),
        ],
    )


def _count_distinct_messages(sessions: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Count each session's distinct messages as the sum of its per-slot counts minus cross-slot duplicates."""
    slots = sessions.select(
        "group_id",
        "start",
        explode(sequence(_time_slot("start"), _time_slot("end"))).alias("slot"),
    )
    duplicates_by_session = lookup(
        duplicates, slots, ["group_id", "slot"], spread_by=["msg_id"]
    ).groupBy("group_id", "start")
    duplicate_counts = duplicates_by_session.agg(
        (count("*") - count_distinct("msg_id")).alias("surplus")
    )
    return sessions.join(duplicate_counts, ["group_id", "start"], "left").select(
        "group_id",
        col("start").alias("session_start"),
        col("end").alias("session_end"),
        (col("total") - zeroifnull("surplus")).alias("messages"),
        col("total").alias("sightings"),
    )


def split_sessions(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each group's sessions, starting a new one after more than 30 minutes of inactivity.

    The state store deduplicates messages within each 30-minute slot (counted in ``sightings``) and tracks those
    that appear in multiple slots. Each batch is pre-aggregated to one span per slot, so the sequential work per
    group is bounded by its time range rather than its message volume. A late record may merge two existing
    sessions. Only month partitions near the batch's event times are read, and past messages are never rescanned.
    """
    messages = get_group_messages(lines).withColumn("slot", _time_slot("msg_time"))
    deduplicated = messages.select("group_id", "slot", "msg_id").dropDuplicates()
    message_slots = messages.groupBy("group_id", "msg_id").agg(
        collect_set("slot").alias("slots")
    )
    update_streams = [
        messages.select("group_id", "slot", "msg_time"),
        deduplicated.select("group_id", "slot", lit(True).alias("is_sighting")),
        message_slots.where(size("slots") > 1).select(
            "group_id", explode("slots").alias("slot"), "msg_id"
        ),
    ]
    return start_stream(
        union_all(update_streams),
        warehouse,
        "chat_sessions",
        _update_sessions,
        interval,
    )
