"""Check that approximate reports stay within their documented error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.comparison import select
from tierhouse.estimates import queries


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_senders_by_month_and_age_group(harsh, folder):
    exact = select(
        folder,
        """SELECT date_trunc('month', sent)::DATE, age_group, count(*), count(DISTINCT id)
        FROM current_messages JOIN age_groups ON id = msg_from
        WHERE report_year = 2024 AND msg_group_id IS NOT NULL AND sent IS NOT NULL GROUP BY ALL""",
    )
    actual = sorted(map(tuple, queries.approx_age_groups(harsh, folder).collect()))
    assert actual == [
        (*row, approx_count(sender_count)) for *row, sender_count in sorted(exact)
    ]


def test_daily_and_rolling_active_clients(harsh, folder):
    clients = dict(
        select(
            folder,
            """SELECT order_date::DATE, list(client.id) FROM current_orders
            WHERE order_date IS NOT NULL AND client.id IS NOT NULL GROUP BY ALL""",
        )
    )

    def count_active(end_date, days):
        return approx_count(
            len(
                {
                    client
                    for lag in range(days)
                    for client in clients.get(end_date - timedelta(lag), [])
                }
            )
        )

    actual = sorted(map(tuple, queries.approx_active_clients(harsh, folder).collect()))
    assert actual == [
        (day, len(clients[day]), count_active(day, 1), count_active(day, 30))
        for day in sorted(clients)
    ]


def test_delivery_time_quantiles(harsh, folder):
    durations = dict(
        select(
            folder,
            """SELECT date_trunc('month', delivered)::DATE, list_sort(list(epoch_us(delivered) - epoch_us(created)))
            FROM valid_deliveries WHERE delivered >= created GROUP BY ALL""",
        )
    )
    rows = queries.approx_delivery_quantiles(harsh, folder).collect()
    assert {row.month_start: row.deliveries for row in rows} == {
        month: len(vals) for month, vals in durations.items()
    }
    for row in rows:
        for name, quantile in queries.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * row.deliveries), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * row.deliveries), row.deliveries
            )
            allowed_micros = durations[row.month_start][min_rank - 1 : max_rank]
            assert allowed_micros[0] / 10**6 <= row[name] <= allowed_micros[-1] / 10**6


def test_heavy_hitters(harsh, folder):
    key_sources = {
        "group": "msg_group_id::VARCHAR FROM chat_messages",
        "sender": "msg_from::VARCHAR FROM chat_messages",
        "restaurant": "restaurant.id FROM order_docs",
        "courier": "deliveryman_id FROM api_delivery",
    }
    rows = queries.approx_heavy_hitters(harsh, folder).collect()
    for name, source in key_sources.items():
        counts = Counter(
            value
            for (value,) in select(folder, f"SELECT {source}")
            if value is not None
        )
        reported = {row.key_value: row for row in rows if row.key_name == name}
        assert {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        } <= set(reported)
        for value, row in reported.items():
            assert (
                row.total_rows == counts.total()
                and counts[value] >= 0.005 * row.total_rows
            )
            assert abs(row.estimated_rows - counts[value]) <= 0.005 * row.total_rows


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(0, 200_000, 1, 70).selectExpr(
        "'k' AS key_name",
        "CASE WHEN id < 2000 THEN 'in' WHEN id < 2999 THEN 'out' ELSE string(id) END AS key_value",
    )
    assert queries.find_heavy_hitters(values_df).collect() == [
        ("k", "in", pytest.approx(2000, abs=1000), 200_000)
    ]


def test_column_profiles(harsh, folder):
    expected = {}
    for table in ("api_delivery", "chat_messages", "src_payment"):
        for name, values in (
            pq.read_table(f"{folder}/{table}.parquet").to_pydict().items()
        ):
            max_len = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            expected[table, name] = (
                len(values),
                values.count(None),
                max_len,
                approx_count(len(set(values) - {None})),
            )
    assert {
        row[:2]: row[2:]
        for row in queries.approx_column_profile(harsh, folder).collect()
    } == expected
