"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

from tierhouse.functions.times import in_month
from tierhouse.quality.reconciliation import delivery_order_reconciliation
from tierhouse.reports.orders import top_dishes_per_restaurant
from tierhouse.sources.extracts import Extracts


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_deduplication_applies_partial_limit_before_shuffle(spark, sample, capsys):
    extracts = Extracts(spark, sample)
    for latest_df in (
        extracts.orders(),
        extracts.deliveries(),
        extracts.messages(),
        extracts.documents("clients"),
    ):
        assert "row_number(), 1, Partial" in get_query_plan(latest_df, capsys)


def test_top_n_applies_partial_limit_before_shuffle(spark, sample, capsys):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_dishes_per_restaurant(spark, sample), capsys
    )


def test_report_scans_prune_unused_columns(spark, sample, capsys):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: .*",
            get_query_plan(delivery_order_reconciliation(spark, sample), capsys),
        )
    )
    assert "cost" in read_schemas
    assert not re.search("ordered_dish|statuses|delivery_address", read_schemas)


def test_month_filter_is_pushed_down_as_range_predicate(spark, sample, capsys):
    payments_df = (
        Extracts(spark, sample)
        .table("src_payment")
        .where(in_month("order_time", 2024, 12))
    )
    plan = get_query_plan(payments_df, capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_time.*LessThan\(order_time", plan
    )
