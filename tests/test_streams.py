"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from contextlib import contextmanager
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_rows
from tests.landing import arrow_table, delivery, order
from tierhouse.operators.frames import create_literal_df
from tierhouse.plans.batches import Batch
from tierhouse.storage.warehouse import Warehouse
from tierhouse.streaming import queries
from tierhouse.streaming.sinks import PROGRESS_KEY, ChangeTable
from tierhouse.streaming.vault import MESSAGE_HUB


def append_landing_file(landing_dir, table, records):
    """Append records to a raw table as a new Parquet file."""
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def fail_after_writing(event, table):
    if event == "written":
        raise RuntimeError("stopped before publishing")


class FailAfterPublishWarehouse(Warehouse):
    """Warehouse that fails after its own commit, before Spark commits the batch to the checkpoint."""

    @contextmanager
    def publishing(self):
        with super().publishing() as draft:
            yield draft
        raise RuntimeError("stopped after publishing")


def make_group_message(line_no, msg_id, time, group=1):
    return {
        "line_no": line_no,
        "msg_id": msg_id,
        "msg_time": f"2024-05-01 {time}",
        "msg_group_id": group,
    }


def test_late_event_merges_sessions_and_deduplicates_shared_message(
    spark, warehouse, tmp_path
):
    append_landing_file(
        tmp_path,
        "chat_messages",
        [
            make_group_message(1, 7, "10:00:00"),
            make_group_message(2, 7, "11:00:00"),
            make_group_message(3, 8, "11:30:00.000001"),
        ],
    )
    assert queries.stream_chat_sessions(spark, str(tmp_path), warehouse).count() == 3
    append_landing_file(
        tmp_path, "chat_messages", [make_group_message(4, 9, "10:30:00")]
    )
    after_gap_time = datetime(2024, 5, 1, 11, 30, 0, 1)
    expected = [
        (1, datetime(2024, 5, 1, 10), datetime(2024, 5, 1, 11), 2),
        (1, after_gap_time, after_gap_time, 1),
    ]
    assert_same_rows(
        queries.stream_chat_sessions(spark, str(tmp_path), warehouse), expected
    )


def test_message_moved_to_another_group_keeps_original_hub_row(
    spark, warehouse, tmp_path
):
    hub_snapshots = []
    for line_no in (1, 2):
        append_landing_file(
            tmp_path,
            "chat_messages",
            [make_group_message(line_no, 7, "10:00:00", group=line_no)],
        )
        assert (
            queries.stream_vault_append(spark, str(tmp_path), warehouse).count()
            == line_no
        )
        hub_snapshots.append(MESSAGE_HUB.read(warehouse.snapshot()).collect())
    assert len(hub_snapshots[0]) == 1 and hub_snapshots[0] == hub_snapshots[1]


def test_reassigned_delivery_retracts_previous_courier_monthly_income(
    spark, warehouse, tmp_path
):
    append_landing_file(tmp_path, "order_docs", [order("o1", cost=1000)])
    for load_no, courier_id in ((1, "m1"), (2, "m2")):
        append_landing_file(
            tmp_path,
            "api_delivery",
            [
                delivery(
                    "v1", "o1", load_no, record_no=load_no, deliveryman_id=courier_id
                )
            ],
        )
        income_df = queries.stream_courier_income(spark, str(tmp_path), warehouse)
        assert_same_rows(income_df, [(courier_id, 2024, 12, 1, 1000, 50)])


def test_change_table_compaction_preserves_rows_and_later_upserts_apply(
    spark, warehouse
):
    table = ChangeTable("t", "id int, v int", keys=("id",))
    for batch_no, rows in enumerate(
        [[(1, 1), (2, 1), (3, 1)], [(1, 2)], [(2, None), (4, 1)], [(4, 2)]], start=1
    ):
        with warehouse.publishing() as draft:
            table.write(
                draft,
                create_literal_df(spark, rows, table.schema),
                Batch(batch_no, datetime(2025, 1, 1)),
            )
            if batch_no == 2:
                table.compact(draft)
    assert warehouse.snapshot().parts("t") == [0, 3, 4]
    assert_same_rows(
        table.read(warehouse.snapshot()), [(1, 2), (2, None), (3, 1), (4, 2)]
    )


class NoHistoryReadWarehouse(Warehouse):
    """Warehouse that fails any micro-batch that reads an existing table partition."""

    @contextmanager
    def publishing(self):
        with super().publishing() as draft:
            original_read = draft.read

            def guarded_read(table, parts=None):
                assert not (
                    draft.parts(table) if parts is None else parts
                ), f"{table} was read"
                return original_read(table, parts)

            draft.read = guarded_read
            yield draft


def test_streaming_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.stream_group_activity(spark, str(tmp_path))


def test_stream_with_progress_but_no_checkpoint_fails_to_start(spark, warehouse, empty):
    with warehouse.publishing() as draft:
        draft.state(PROGRESS_KEY)["group_activity"] = 3
    with pytest.raises(FileNotFoundError):
        queries.stream_group_activity(spark, empty, warehouse)
