"""Tests that compare reports with hand-computed results."""

from __future__ import annotations

import json
from datetime import datetime

from tests.comparison import assert_same_rows
from tests.landing import to_export_timestamp, add_sequence_numbers, write_landing
from tierhouse.plans.vault_queries import mart_user_age_groups
from tierhouse.reports.orders import menu_price_history


def test_price_version_closes_on_dish_removal_and_new_version_opens_when_readded(
    spark, tmp_path
):
    days = [datetime(2024, 5, day) for day in range(1, 6)]
    menus = [{"soup": 5, "tea": 2}, {"soup": 5}, {"soup": 6, "tea": 2}, {}, {"soup": 6}]
    documents = [
        {
            "_id": {"$oid": "r1"},
            "update_time": to_export_timestamp(day),
            "menu": [
                {"_id": {"$oid": dish}, "price": price} for dish, price in menu.items()
            ],
        }
        for day, menu in zip(days, menus)
    ]
    lines = [
        {"load_no": 1, "collection_name": "restaurants", "doc": json.dumps(document)}
        for document in documents
    ]
    history_df = menu_price_history(
        spark,
        write_landing(tmp_path, doc_exports=add_sequence_numbers("line_no", lines)),
    )
    expected = [
        ("soup", 1, 5, days[0], days[2]),
        ("soup", 2, 6, days[2], days[3]),
        ("soup", 3, 6, days[4], None),
        ("tea", 1, 2, days[0], days[1]),
        ("tea", 2, 2, days[2], days[3]),
    ]
    assert_same_rows(history_df.drop("restaurant_id"), expected)


def test_age_group_mart_is_sorted_by_label(spark, sample):
    labels = [row.age_group for row in mart_user_age_groups(spark, sample).collect()]
    assert len(labels) > 3 and labels == sorted(labels)
