"""Tests for watermarks, the batch ledger, quarantine and idempotent reruns in the staging layer."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.comparison import assert_same_rows, select
from tests.landing import (
    delivery,
    add_sequence_numbers,
    order,
    raw_frame,
    write_landing,
)
from tierhouse.operators.frames import create_literal_df
from tierhouse.plans import staging
from tierhouse.plans.batches import (
    Batch,
    mark_consumed,
    merge_consumed,
    pending_batches,
    read_with_flags,
)
from tierhouse.plans.replicas import capture_snapshot
from tierhouse.plans.staging_queries import capture_changes
from tierhouse.quality.constraints import rejection_summary
from tierhouse.quality.publication import audit_and_publish
from tierhouse.sources.rest import read_service

NOON = datetime(2024, 12, 5, 12)
ONE_MICROSECOND = timedelta(microseconds=1)
FULL_BATCH = Batch(1, NOON, full=True)


def publish(warehouse, job, *args):
    with warehouse.publishing() as transaction:
        job(transaction, *args)


def make_dish_log_entry(log_time, **overrides):
    payload = json.dumps({"dish_id": 1, "name": "Soup", "price": 5} | overrides)
    return {"table_name": "dish", "log_time": log_time, "payload": payload}


def test_incremental_document_load_without_changes_writes_nothing(spark, warehouse):
    # Synthetic, intentionally invalid export lines.
    lines = [
        {"load_no": 1, "collection_name": "clients", "doc": doc}
        for doc in ('{"_id":{"$oid":"c1"},"na', "{}")
    ]
    sources = {
        "order_docs": raw_frame(
            spark, "order_docs", [order("o1"), order("o2", update_time=None)]
        ),
        "doc_exports": raw_frame(
            spark, "doc_exports", add_sequence_numbers("line_no", lines)
        ),
    }
    publish(warehouse, staging.stage_documents, sources, FULL_BATCH)
    publish(warehouse, staging.stage_documents, sources, Batch(2, NOON))
    assert (warehouse.version(), warehouse.unused_folders()) == (1, [])
    quarantined_df = warehouse.read("quarantine/doc_exports").select(
        "line_no", "reason"
    )
    assert_same_rows(quarantined_df, [(1, "not complete JSON"), (2, "no object id")])


def test_invalid_response_leaves_both_rest_tables_unchanged(spark, warehouse, tmp_path):
    def stage_snapshot(name, **bodies):
        for resource, body in bodies.items():
            (tmp_path / name / resource).mkdir(parents=True)
            (tmp_path / name / resource / "page.json").write_text(body)
        publish(
            warehouse,
            staging.stage_snapshots,
            read_service(spark, str(tmp_path / name)),
            FULL_BATCH,
        )

    stage_snapshot(
        "good",
        delivery='[{"tips": 5, "delivery_id": "v1"}, {"rating": 3}]',
        deliveryman='[{"_id": "m1"}]',
    )
    for name, body in {
        "error": '{"detail": "unavailable"}',
        "cut_off": '[{"delivery_id": "v2"}, {"deli',
    }.items():
        with pytest.raises((PySparkException, Py4JJavaError)):
            stage_snapshot(name, delivery=body, deliveryman="[]")
    assert warehouse.version() == 1
    assert_same_rows(
        warehouse.read("staging/api_delivery").select("delivery_id", "tips"),
        [("v1", "5.00")],
    )
    assert_same_rows(
        warehouse.read("quarantine/api_delivery").select("rating", "reason"),
        [("3", "no delivery_id")],
    )


def test_ledger_tracks_pending_batches_and_sets_consumed_flags(spark, warehouse):
    for batch_no in (1, 2, 3):
        publish(warehouse, Batch(batch_no, NOON).write, "t", spark.range(1))
    assert pending_batches(warehouse.snapshot(), "t", latest_only=True) == [3]
    publish(warehouse, mark_consumed, "t", [3])
    snapshot = warehouse.snapshot()
    assert (
        pending_batches(snapshot, "t", latest_only=True),
        pending_batches(snapshot, "t"),
    ) == ([], [1, 2])
    assert_same_rows(
        read_with_flags(snapshot, "t").select("batch_no", "flag"),
        [(1, False), (2, False), (3, True)],
    )
    publish(warehouse, Batch(3, NOON, full=True).write, "t", spark.range(1))
    assert pending_batches(warehouse.snapshot(), "t") == [3]


def test_compacting_consumed_batches_preserves_rows_and_pending_batches(
    spark, warehouse
):
    for batch_no in (1, 2, 3, 4):
        publish(warehouse, Batch(batch_no, NOON).write, "t", spark.range(batch_no))
    publish(warehouse, mark_consumed, "t", [1, 2, 4])
    before = warehouse.snapshot()
    publish(warehouse, merge_consumed, "t", 1)
    after = warehouse.snapshot()
    assert (after.parts("t"), pending_batches(after, "t")) == ([1, 3, 4], [3])
    assert_same_rows(read_with_flags(after, "t"), read_with_flags(before, "t"))


def test_cdc_row_images_contain_new_values(harsh, awkward):
    fields = "delivery_id order_id order_date_created deliveryman_id delivery_address delivery_time rating tips".split()
    records = select(
        awkward, f"SELECT load_no, {', '.join(fields)} FROM snapshot_deliveries"
    )
    expected = {
        (load_no, values[0]): dict(zip(fields, values)) for load_no, *values in records
    }
    changes = capture_changes(harsh, awkward).collect()
    assert changes
    for change in changes:
        assert (
            json.loads(change.row_image, parse_float=Decimal)
            == expected[change.load_no, change.delivery_id]
        )


def test_capture_snapshot_is_idempotent(spark, warehouse):
    for _ in ("capture", "repeat"):
        publish(
            warehouse,
            capture_snapshot,
            "t",
            create_literal_df(spark, [(1, "x")], "id int, v string"),
            "id",
            1,
        )
    assert warehouse.version() == 1


def test_failed_audit_preserves_table_and_quarantines_invalid_rows(spark, warehouse):
    def try_publish(*rows):
        candidate_df = create_literal_df(spark, rows, "id int, size int")
        return audit_and_publish(
            warehouse, "t", candidate_df, "id", {"too large": candidate_df["size"] < 10}
        )

    assert try_publish((1, None), (2, 2)) == (2, 0, True)
    assert try_publish((1, 1), (2, 2), (2, 2), (2, 20), (None, 3)) == (5, 4, False)
    assert_same_rows(warehouse.read("t"), [(1, None), (2, 2)])
    expected_violations = [
        (2, 2, 2, "id is repeated"),
        (2, 20, 1, "id is repeated; too large"),
        (None, 3, 1, "id is null"),
    ]
    assert_same_rows(warehouse.read("quarantine/t"), expected_violations)


def test_rejection_summary_counts_all_rejected_rows(harsh, awkward):
    expected = select(
        awkward,
        """
        SELECT 'change_log', count(*) FROM change_log ANTI JOIN usable_log USING (log_id)
        UNION ALL SELECT 'doc_exports', count(*) FROM export_lines
            WHERE doc_id IS NULL AND collection_name IN ('clients', 'restaurants')
        UNION ALL SELECT 'api_delivery', count(*) + (SELECT count(*) FROM newest_deliveries WHERE NOT is_valid)
            FROM api_delivery WHERE load_no = 3 AND delivery_id IS NULL
        UNION ALL SELECT 'api_deliveryman', count(*) FROM api_deliveryman WHERE load_no = 3 AND deliveryman_id IS NULL
        UNION ALL SELECT 'chat_people', count(*) - count(id) FROM chat_people
        UNION ALL SELECT 'chat_groups', count(*) - count(id) FROM chat_groups
        UNION ALL SELECT 'chat_messages', count(*) - count(msg_id) FROM chat_messages
        """,
    )
    totals_df = (
        rejection_summary(harsh, awkward).groupBy("table_name").sum("rejected_rows")
    )
    assert_same_rows(totals_df, [row for row in expected if row[1]])


def test_rejection_summary_reports_count_and_first_row_per_reason(spark, tmp_path):
    null_id_record = delivery(None, "o1")
    records = add_sequence_numbers(
        "record_no",
        [
            delivery("v1", "o1"),
            null_id_record,
            delivery("v2", "o1", delivery_time="?"),
            null_id_record,
        ],
    )
    entries = [
        make_dish_log_entry(NOON),
        make_dish_log_entry(NOON) | {"table_name": "voucher"},
        make_dish_log_entry(NOON, dish_id=None),
    ]
    landing_dir = write_landing(
        tmp_path,
        api_delivery=records,
        change_log=add_sequence_numbers("log_id", entries),
    )
    expected = [
        ("api_delivery", "no delivery_id", 2, 2),
        ("api_delivery", "unreadable delivery time", 1, 3),
        ("change_log", "unknown table", 1, 2),
        ("change_log", "dish_id is null", 1, 3),
    ]
    assert_same_rows(rejection_summary(spark, landing_dir), expected)
