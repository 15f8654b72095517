"""Tests for full and incremental loads of the delivery star schema and the courier income mart."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tests.landing import (
    delivery,
    add_sequence_numbers,
    order,
    raw_frame,
    write_landing,
)
from tierhouse.operators.checks import ConstraintError
from tierhouse.plans import courier_income, star
from tierhouse.plans.batches import Batch, pending_batches
from tierhouse.plans.loads import delivery_full_load, reload_star, update_star
from tierhouse.plans.recovery import InjectedFailure, inject_failure_at
from tierhouse.plans.replay import simulate_runs
from tierhouse.plans.staging import stage_documents
from tierhouse.sources.deliveries import snapshot_deliveries
from tierhouse.sources.extracts import Extracts
from tierhouse.storage.warehouse import Warehouse

NOON = datetime(2024, 12, 5, 12)
STAR_TABLES = ("order_docs", "api_delivery", "api_deliveryman")


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a warehouse and its snapshots after a full load, two failed deltas, a successful delta and a rerun."""
    orders = [
        order("o1"),
        order("o2"),
        order("o1", cost=3000, load_no=2, client={"id": "c2"}),
        order("late", load_no=2),
        order("at the mark", load_no=2, update_time=datetime(2024, 12, 1)),
    ]
    deliveries = [
        delivery("changes", "o1"),
        delivery("vanishes", "o2"),
        delivery("loses its order", "o2"),
        delivery("waits", "late"),
        delivery("invalid", "o1", order_date_created="2022-12-31 23:59:59"),
        delivery(
            "changes",
            "o1",
            2,
            deliveryman_id="m2",
            order_date_created="2024-11-30 23:50:00",
        ),
        delivery("loses its order", "at the mark", 2),
        delivery("waits", "late", 2),
        delivery("january", "o2", 2, delivery_time="2025-01-01"),
    ]
    couriers = [
        {"load_no": load_no, "deliveryman_id": courier_id}
        for load_no in (1, 2)
        for courier_id in ("m1", "m2")
    ]
    landing_dir = write_landing(
        tmp_path_factory.mktemp("landing"),
        order_docs=orders,
        api_delivery=add_sequence_numbers("record_no", deliveries),
        api_deliveryman=add_sequence_numbers("record_no", couriers),
    )
    (full_time, full_sources), (delta_time, delta_sources) = simulate_runs(
        Extracts(spark, landing_dir).tables(*STAR_TABLES)
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    stages = {"warehouse": warehouse}
    reload_star(warehouse, full_sources, full_time)
    stages["full"] = warehouse.snapshot()
    for event, table in (("writing", "staging/orders"), ("written", star.FACTS)):
        with pytest.raises(InjectedFailure):
            update_star(
                Warehouse(
                    spark, warehouse.folder.path, inject_failure_at(event, table)
                ),
                delta_sources,
                delta_time,
            )
        stages[f"stopped {event}"] = warehouse.snapshot()
    for stage in ("delta", "repeated"):
        update_star(warehouse, delta_sources, delta_time)
        stages[stage] = warehouse.snapshot()
    return stages


def facts(snapshot):
    return {fact.delivery_id: fact for fact in snapshot.read(star.FACTS).collect()}


def test_full_load_returns_expected_statement_and_is_idempotent(spark, tmp_path):
    couriers = [
        {"load_no": 1, "deliveryman_id": key, "name": name}
        for key, name in (("m1", "Busy"), ("m2", "Idle"))
    ]
    deliveries = [
        delivery(
            "v1",
            "o1",
            rating=5,
            tips=Decimal(500),
            order_date_created="2024-11-30 23:50:00",
        )
    ]
    sources = {
        "order_docs": raw_frame(spark, "order_docs", [order("o1", cost=8051)]),
        "api_delivery": raw_frame(
            spark, "api_delivery", add_sequence_numbers("record_no", deliveries)
        ),
        "api_deliveryman": raw_frame(
            spark, "api_deliveryman", add_sequence_numbers("record_no", couriers)
        ),
    }
    initial_df, rerun_df = (
        delivery_full_load(spark, sources, str(tmp_path), NOON, 2024, 12)
        for _ in range(2)
    )
    expected_metrics = map(Decimal, ("8051.00", "5.00", "4025.50", "402.55", "500.00"))
    assert_same_rows(
        initial_df.drop("id"), [("m1", "Busy", 2024, 12, 1, *expected_metrics)]
    )
    assert initial_df.first().id > 0
    before, after = (
        Warehouse(spark, str(tmp_path)).snapshot(version) for version in (2, 4)
    )
    assert (before.tables(), before.catalog["state"]) == (
        after.tables(),
        after.catalog["state"],
    )
    for table in after.tables():
        assert_same_rows(after.read(table), before.read(table))


def test_deliveries_with_same_timestamp_get_one_fact_each(history):
    fact_rows = history["full"].read(star.FACTS).collect()
    assert sorted(fact.delivery_id for fact in fact_rows) == [
        "changes",
        "loses its order",
        "vanishes",
    ]
    assert {fact.date_id for fact in fact_rows} == {1}


def test_invalid_deliveries_are_quarantined_and_nulls_reported(history):
    quarantined_df = (
        history["full"].read(star.INVALID_DELIVERIES).select("delivery_id", "reason")
    )
    assert_same_rows(quarantined_df, [("invalid", "created in 2022 or earlier")])
    assert ("dim_deliveryman", "m1", "name") in history["full"].read(
        star.NULL_REPORT
    ).collect()


def test_fact_upsert_preserves_existing_ids_and_assigns_higher_new_ids(history):
    before = facts(history["full"])
    after = facts(history["delta"])
    updated_fact = after["changes"]
    assert (updated_fact.id, updated_fact.first_load) == (before["changes"].id, 1)
    assert (
        updated_fact.deliveryman_id,
        updated_fact.client_id,
        updated_fact.date_id,
    ) == ("m2", "c2", 2)
    assert after["waits"].first_load == 2
    assert (
        0
        < max(fact.id for fact in before.values())
        < min(after["waits"].id, after["january"].id)
    )
    assert len({fact.id for fact in after.values()}) == len(after) == 5


def test_stale_facts_are_retained_but_excluded_from_income(history):
    before = facts(history["full"])
    after = facts(history["delta"])
    assert all(
        after[delivery_id] == before[delivery_id]
        for delivery_id in ("vanishes", "loses its order")
    )
    statements_df = courier_income.build_statements_from_star(
        history["delta"], (2024, 12)
    )
    assert_same_rows(
        statements_df.select("deliveryman_id", "orders_total_cost"),
        [("m1", 1000), ("m2", 3000)],
    )


def test_failed_run_exposes_no_partial_writes_and_rerun_is_idempotent(history):
    assert (
        history["stopped writing"].catalog["tables"]
        == history["full"].catalog["tables"]
    )
    assert facts(history["stopped written"]) == facts(history["full"])
    assert pending_batches(history["stopped written"], "staging/orders") == [2]
    assert pending_batches(history["delta"], "staging/orders") == []
    assert history["repeated"].catalog["tables"] == history["delta"].catalog["tables"]


def test_recomputing_month_does_not_rewrite_other_partitions(history):
    warehouse = history["warehouse"]
    table = courier_income.INCOME_HISTORY
    with warehouse.publishing() as draft:
        courier_income.backfill_income(draft)
    before = warehouse.snapshot()
    with warehouse.publishing() as draft:
        courier_income.recompute_income_month(draft, 2024, 12)
    after = warehouse.snapshot()
    assert after.parts(table) == [202412, 202501]
    assert (
        after.read(table, [202501]).inputFiles()
        == before.read(table, [202501]).inputFiles()
    )
    assert (
        after.read(table, [202412]).inputFiles()
        != before.read(table, [202412]).inputFiles()
    )
    assert_same_rows(after.read(table), before.read(table))


def test_duplicate_key_aborts_commit(history):
    warehouse = history["warehouse"]
    version = warehouse.version()
    with pytest.raises(
        ConstraintError, match="dim_orders"
    ), warehouse.publishing() as draft:
        draft.append(star.ORDERS.table, draft.read(star.ORDERS.table), part=1)
        star.validate_star(draft)
    assert warehouse.version() == version


def test_catch_up_promotes_all_pending_batches_without_overwriting_newer_versions(
    spark, warehouse
):
    for batch_no, versions in enumerate(
        [[order("o1")], [order("o2", load_no=2)], [order("o1", None, 3)]], start=1
    ):
        with warehouse.publishing() as draft:
            sources = {"order_docs": raw_frame(spark, "order_docs", versions)}
            stage_documents(draft, sources, Batch(batch_no, NOON, full=batch_no == 1))
    with warehouse.publishing() as draft:
        star.promote_pending(draft, latest_only=True)
        assert (
            draft.read(star.ORDERS.table).count(),
            pending_batches(draft, "staging/orders"),
        ) == (1, [1, 2])
        star.promote_pending(draft)
        star.ORDERS.load(draft, draft.read("staging/orders", [1]))
    assert_same_rows(
        warehouse.read(star.ORDERS.table).select("order_id", "cost"),
        [("o1", None), ("o2", "1000.00")],
    )


def test_replaying_snapshot_adds_no_time_dimension_rows(spark, warehouse):
    deliveries_df = snapshot_deliveries(
        raw_frame(
            spark,
            "api_delivery",
            add_sequence_numbers("record_no", [delivery("v1", "o1")]),
        )
    )
    for _ in ("load", "replay"):
        with warehouse.publishing() as draft:
            star.append_times(draft, deliveries_df, 1)
    assert (warehouse.version(), warehouse.read(star.DIM_TIME).count()) == (1, 1)


def test_replaying_client_exports_leaves_dimension_and_quarantine_unchanged(
    spark, warehouse, awkward
):
    snapshots = []
    for _ in ("load", "replay"):
        with warehouse.publishing() as draft:
            star.load_from_exports(
                draft,
                star.CLIENTS,
                Extracts(spark, awkward).table("doc_exports"),
                Batch(1, NOON),
            )
        snapshots.append(warehouse.snapshot())
    for table in (star.CLIENTS.table, "quarantine/doc_exports"):
        assert snapshots[0].read(table).count() > 0
        assert_same_rows(snapshots[1].read(table), snapshots[0].read(table))


def test_delta_rewrites_only_changed_months_and_monthly_mart_prunes_partitions(
    spark, warehouse
):
    def list_files(snapshot, table, month):
        return snapshot.read(table, [month]).inputFiles()

    orders = [
        order(f"o{month}", update_time=datetime(2024, month, 1))
        for month in (10, 11, 12)
    ]
    deliveries = [
        delivery(f"v{month}", f"o{month}", delivery_time=f"2024-{month}-04")
        for month in (10, 11, 12)
    ]
    api_sources = {
        "api_delivery": raw_frame(
            spark, "api_delivery", add_sequence_numbers("record_no", deliveries)
        ),
        "api_deliveryman": raw_frame(
            spark, "api_deliveryman", [{"load_no": 1, "deliveryman_id": "m1"}]
        ),
    }
    reload_star(
        warehouse,
        {"order_docs": raw_frame(spark, "order_docs", orders), **api_sources},
        NOON,
    )
    after_full = warehouse.snapshot()
    insert_sources = {
        "order_docs": raw_frame(spark, "order_docs", [order("new", load_no=2)]),
        **api_sources,
    }
    update_star(warehouse, insert_sources, datetime(2024, 12, 6))
    after_insert = warehouse.snapshot()
    assert (
        after_insert.catalog["tables"][star.FACTS]
        == after_full.catalog["tables"][star.FACTS]
    )
    months = [202410, 202411, 202412]
    unchanged = [
        list_files(after_insert, star.ORDERS.table, month)
        == list_files(after_full, star.ORDERS.table, month)
        for month in months
    ]
    assert unchanged == [True, True, False]

    update_sources = {
        "order_docs": raw_frame(spark, "order_docs", [order("o11", cost=70, load_no=3)])
    }
    update_star(warehouse, update_sources, datetime(2024, 12, 7))
    after_update = warehouse.snapshot()
    assert (
        after_update.parts(star.ORDERS.table),
        after_update.read(star.ORDERS.table).count(),
    ) == ([202410, 202412], 4)
    assert [
        list_files(after_update, star.FACTS, month)
        == list_files(after_full, star.FACTS, month)
        for month in months
    ] == [True, False, True]
    november_df = courier_income.build_statements_from_star(after_update, (2024, 11))
    assert_same_rows(november_df.select("orders_total_cost"), [(70,)])
    november_files = [
        *list_files(after_update, star.FACTS, 202411),
        *list_files(after_update, star.DELIVERIES.table, 202411),
    ]
    assert set(november_df.inputFiles()) == {
        *november_files,
        *after_update.read(star.COURIERS.table).inputFiles(),
    }
