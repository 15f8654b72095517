"""Models beat simple baselines on held-out rows, never look at the future, and cope with odd input."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, select
from tests.landing import delivery, add_sequence_numbers, order, write_landing
from tierhouse.models.anomalies import courier_payout_anomalies
from tierhouse.models.clients import client_segments, dish_recommendations
from tierhouse.models.deliveries import delivery_duration_model, low_rating_model
from tierhouse.models.demand import forecast_totals, order_demand_forecast

CUTOFF = date(2024, 12, 1)


def check_durations(session, folder, held_out):
    known = select(
        folder,
        """SELECT delivery_id, (epoch_us(delivered) - epoch_us(created)) / 6e7, created::DATE
        FROM valid_deliveries JOIN current_orders USING (order_id) WHERE delivered >= created""",
    )
    found = delivery_duration_model(session, folder).collect()
    assert_same_rows(
        [row[:2] for row in found], [row[:2] for row in known if row[2] >= CUTOFF]
    )
    assert all(0 <= row.predicted_minutes < math.inf for row in found)
    if held_out:
        median = np.median([minutes for _, minutes, day in known if day < CUTOFF])
        error = sum(abs(row.actual_minutes - row.predicted_minutes) for row in found)
        assert error <= 0.85 * sum(abs(row.actual_minutes - median) for row in found)


def check_low_ratings(session, folder, held_out):
    found = low_rating_model(session, folder).collect()
    recent = select(
        folder,
        f"SELECT delivery_id, rating < 8 FROM valid_deliveries WHERE delivered >= '{CUTOFF}'",
    )
    assert_same_rows([row[:2] for row in found], recent)
    assert all(0 <= row.probability <= 1 for row in found)
    if held_out:
        low, other = (
            np.array([row.probability for row in found if row.is_low is kind])
            for kind in (True, False)
        )
        area_under_curve = (np.sign(low[:, None] - other).mean() + 1) / 2
        assert area_under_curve >= 0.68


def check_segments(session, folder, held_out):
    found = client_segments(session, folder).collect()
    profiles = select(
        folder,
        """SELECT client.id, count(*), coalesce(sum(cost), 0),
            max(max(order_date::DATE)) OVER () - max(order_date::DATE)
        FROM current_orders WHERE client.id IS NOT NULL AND order_date IS NOT NULL GROUP BY client.id""",
    )
    assert_same_rows([row[:4] for row in found], profiles)
    assert {row.segment for row in found} <= set(range(5))
    assert len({row[1:] for row in found}) == len({row[1:4] for row in found})
    if held_out:
        logs = pd.DataFrame(
            np.log1p(np.array([row[1:4] for row in found], dtype=float).clip(0))
        )
        points = (logs - logs.mean()) / logs.std()
        centres = points.groupby(np.array([row.segment for row in found])).transform(
            "mean"
        )
        assert ((points - centres) ** 2).to_numpy().sum() <= 0.4 * (
            points**2
        ).to_numpy().sum()


def check_recommendations(session, folder, held_out):
    lines = select(
        folder,
        f"""SELECT DISTINCT order_id, client.id, line.id, order_date < '{CUTOFF}'
        FROM current_orders JOIN order_lines USING (order_id)
        WHERE client.id IS NOT NULL AND line.id IS NOT NULL AND order_date IS NOT NULL""",
    )
    popularity = Counter(dish for _, _, dish, is_past in lines if is_past)
    lists = defaultdict(list)
    for row in dish_recommendations(session, folder).orderBy("place").collect():
        lists[row.client_id].append(row)
    assert set(lists) == {client for _, client, _, is_past in lines if is_past}
    for rows in lists.values():
        assert [row.place for row in rows] == list(
            range(1, min(10, len(popularity)) + 1)
        )
        assert len({row.dish_id for row in rows} & set(popularity)) == len(rows)
        assert all(better.score >= worse.score for better, worse in zip(rows, rows[1:]))
    if held_out:
        bestsellers = sorted(popularity, key=lambda dish: (-popularity[dish], dish))[
            :10
        ]
        later = [
            (client, dish)
            for _, client, dish, is_past in lines
            if not is_past and client in lists
        ]
        hits = {
            client
            for client, dish in later
            if dish in {row.dish_id for row in lists[client]}
        }
        assert len(hits) >= len(
            {client for client, dish in later if dish in bestsellers}
        )


def check_forecast(session, folder, held_out):
    placed = select(
        folder, "SELECT restaurant.id, order_date::DATE FROM current_orders"
    )
    daily = Counter(row for row in placed if None not in row)
    trained_on = Counter(
        restaurant for restaurant, day in daily.elements() if day < CUTOFF
    )
    found = order_demand_forecast(session, folder).collect()
    days = [CUTOFF + timedelta(ahead) for ahead in range(14)]
    assert_same_rows(
        [row[:3] for row in found],
        [(name, day, daily[name, day]) for name in trained_on for day in days],
    )
    assert all(0 <= row.forecast_orders < math.inf for row in found)
    if held_out:

        def loss(forecast):
            return sum(
                (forecast(row) - row.actual_orders) ** 2 / trained_on[row.restaurant_id]
                for row in found
            )

        def last_week(row):
            return daily[
                row.restaurant_id,
                CUTOFF + timedelta((row.order_day - CUTOFF).days % 7 - 7),
            ]

        actual = sum(row.actual_orders for row in found)
        assert sum(row.forecast_orders for row in found) == pytest.approx(
            actual, rel=0.25
        )
        assert loss(lambda row: row.forecast_orders) <= 0.8 * loss(last_week)


def check_anomalies(session, folder, held_out):
    found = courier_payout_anomalies(session, folder).collect()
    statements = select(
        folder,
        """SELECT deliveryman_id, year, month, orders_amount, deliveryman_order_income
        FROM statements WHERE basis = 'full'""",
    )
    flagged = {
        (row.deliveryman_id, row.year, row.month, row.deliveries, row.payout)
        for row in found
    }
    assert len(flagged) == len(found) and flagged <= set(statements)
    if held_out:
        assert 0 < len(flagged) < 0.05 * len(statements)


@pytest.mark.parametrize("landing", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "model",
    [
        check_durations,
        check_low_ratings,
        check_segments,
        check_recommendations,
        check_forecast,
        check_anomalies,
    ],
)
def test_results_are_whole_and_accurate(
    model, landing, request, side_by_side, spark, harsh, sample, awkward, empty
):
    inputs = {
        "sample": (spark, sample, True),
        "awkward": (harsh, awkward, False),
        "empty": (spark, empty, False),
    }
    side_by_side(request, lambda model, landing: model(*inputs[landing]))


def make_timed_delivery(name, day, minutes=40, order_id="o1", **fields):
    start = datetime.fromisoformat(day)
    times = {
        "order_date_created": str(start),
        "delivery_time": str(start + timedelta(minutes=minutes)),
    }
    return delivery(name, order_id, **times, **fields)


PREDICTIONS = {
    delivery_duration_model: ["delivery_id", "predicted_minutes"],
    low_rating_model: ["delivery_id", "probability"],
    dish_recommendations: ["client_id", "dish_id", "score"],
    order_demand_forecast: ["restaurant_id", "order_day", "forecast_orders"],
}


@pytest.mark.parametrize("model", PREDICTIONS)
def test_what_happens_after_the_cutoff_changes_no_prediction(
    model, request, side_by_side, spark, tmp_path_factory
):
    def predictions(model, rating, minutes, later_orders):
        past = order(
            "o1", order_date=datetime(2024, 11, 5), ordered_dish=[{"id": "d1"}]
        )
        orders = [
            past,
            *[
                order(f"later{n}", ordered_dish=[{"id": "d2"}])
                for n in range(later_orders)
            ],
        ]
        minutes = 40 if model is low_rating_model else minutes
        trips = [
            make_timed_delivery("past", "2024-11-05"),
            make_timed_delivery(
                "next", "2024-12-05", minutes, rating=rating, tips=Decimal(rating)
            ),
        ]
        folder = tmp_path_factory.mktemp(model.__name__)
        write_landing(
            folder,
            order_docs=orders,
            api_delivery=add_sequence_numbers("record_no", trips),
        )
        rows = model(spark, str(folder)).select(*PREDICTIONS[model]).collect()
        assert rows and all(math.isfinite(row[-1]) for row in rows)
        return rows

    side_by_side(
        request,
        lambda model: assert_same_rows(
            predictions(model, 2, 10, 0), predictions(model, 10, 500, 5)
        ),
    )


@pytest.mark.parametrize("model", [delivery_duration_model, low_rating_model])
def test_without_training_rows_predictions_are_null(spark, tmp_path, model):
    trips = add_sequence_numbers(
        "record_no", [make_timed_delivery("next", "2024-12-05")]
    )
    folder = write_landing(tmp_path, order_docs=[order("o1")], api_delivery=trips)
    assert_same_rows(model(spark, folder).select(*PREDICTIONS[model]), [("next", None)])


def test_clients_who_are_all_alike_share_a_segment(spark, tmp_path):
    folder = write_landing(
        tmp_path, order_docs=[order(name, client={"id": name}) for name in "abc"]
    )
    assert len({row.segment for row in client_segments(spark, folder).collect()}) == 1


def test_the_forecast_continues_a_trend_and_a_weekly_rhythm():
    def orders(day):
        return (1000 + 2 * day) * (3 if day % 7 == 5 else 1)

    forecast = forecast_totals({day: orders(day) for day in range(-70, 0)}, horizon=14)
    assert forecast == pytest.approx([orders(day) for day in range(14)], rel=0.02)


def test_planted_manipulations_are_flagged_and_honest_couriers_are_not(spark, tmp_path):
    rng = random.Random(1)
    planted = {
        "ratings unusually high": {"rating": 10},
        "tips unusually high": {"tips": Decimal(5000)},
        "unusually fast": {"minutes": 5},
        "unusually many deliveries": {},
        "rating off the scale": {"rating": 11},
        "delivered before it was ordered": {"minutes": -1},
        "paid twice for one order": {"order_id": "o0"},
    }
    couriers = planted | {f"honest {number}": {} for number in range(40)}
    trips = []
    for courier, habit in couriers.items():
        for number in range(600 if "many" in courier else 25):
            usual = {
                "minutes": rng.randint(30, 60),
                "rating": rng.randint(5, 10),
                "tips": Decimal(rng.randint(0, 90)),
            }
            usual["order_id"] = f"o{len(trips)}"
            trips.append(
                make_timed_delivery(
                    f"{courier} {number}",
                    "2024-12-05",
                    deliveryman_id=courier,
                    **usual | habit,
                )
            )
    folder = write_landing(
        tmp_path,
        order_docs=[order(f"o{number}") for number in range(len(trips))],
        api_delivery=add_sequence_numbers("record_no", trips),
        api_deliveryman=add_sequence_numbers(
            "record_no", [{"load_no": 1, "deliveryman_id": name} for name in couriers]
        ),
    )
    flagged = courier_payout_anomalies(spark, folder).select(
        "deliveryman_id", "reasons"
    )
    assert_same_rows(flagged, [(reason, reason) for reason in planted])


def test_a_cheat_is_flagged_in_a_month_with_three_couriers(spark, tmp_path):
    tips = {"modest": 30, "liked": 40, "cheat": 5000}
    trips = [
        make_timed_delivery(
            f"{name}{n}",
            "2024-12-05",
            order_id=f"{name}{n}",
            deliveryman_id=name,
            tips=Decimal(tip + n),
        )
        for name, tip in tips.items()
        for n in range(20)
    ]
    folder = write_landing(
        tmp_path,
        order_docs=[order(record["order_id"]) for record in trips],
        api_delivery=add_sequence_numbers("record_no", trips),
        api_deliveryman=add_sequence_numbers(
            "record_no", [{"load_no": 1, "deliveryman_id": name} for name in tips]
        ),
    )
    flagged = courier_payout_anomalies(spark, folder).select(
        "deliveryman_id", "reasons"
    )
    assert_same_rows(flagged, [("cheat", "tips unusually high")])


def test_orders_of_any_age_take_part_in_the_forecast(spark, tmp_path):
    old = [
        order(f"o{n}", order_date=datetime(2024, 1, 7) + timedelta(days=n % 28))
        for n in range(280)
    ]
    forecast = order_demand_forecast(
        spark, write_landing(tmp_path, order_docs=old)
    ).collect()
    assert [row.forecast_orders for row in forecast] == pytest.approx([10] * 14)
    recent = dict.fromkeys(range(-70, 0), 100)
    assert forecast_totals(
        recent | dict.fromkeys(range(-350, -343), 900), 1
    ) != pytest.approx([100], abs=1)
