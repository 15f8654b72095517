"""Test column expressions against hand-computed expected values."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import DecimalType, IntegerType, StringType, TimestampNTZType

from tests.landing import INVALID_TIMESTAMPS
from tierhouse.functions import json_values, times
from tierhouse.functions.ages import age_band, age_in_years
from tierhouse.functions.hashing import hash_key, format_key_timestamp
from tierhouse.functions.pay import company_commission, courier_payout, mean_rating
from tierhouse.operators.frames import create_literal_df
from tierhouse.operators.parsing import with_parsed_json


@pytest.fixture
def assert_maps(harsh):
    """Return a helper that asserts an expression maps each input (a scalar or tuple) to its expected output."""

    def check(schema, expression, cases, prepare=lambda rows: rows):
        input_df = create_literal_df(
            harsh,
            [case if isinstance(case, tuple) else (case,) for case in cases],
            schema,
        )
        assert (
            dict(
                zip(
                    cases,
                    [row[0] for row in prepare(input_df).select(expression).collect()],
                )
            )
            == cases
        )

    return check


def parsed(rows):
    return with_parsed_json(rows, "v", "text")


def test_parse_timestamp_is_strict_and_truncates_to_microseconds(assert_maps):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-12-31 23:59:59.999999999": datetime(2024, 12, 31, 23, 59, 59, 999999),
        "2024-01-01 00:00:00.5": datetime(2024, 1, 1, 0, 0, 0, 500000),
    }
    invalid_cases = dict.fromkeys(
        [*INVALID_TIMESTAMPS, None, "0000-01-01", "2024-1-1", "2024-01-01 23:59:60"]
    )
    assert_maps(
        "text string", times.parse_timestamp("text"), valid_cases | invalid_cases
    )


def test_timestamps_in_dst_gap_are_not_shifted(assert_maps):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 120000)
    assert_maps(
        "t timestamp_ntz",
        times.time_of_day("t"),
        {timestamp: "02:30:00.120000", None: None},
    )
    assert_maps(
        "t timestamp_ntz",
        times.truncate_to_second("t"),
        {timestamp: timestamp.replace(microsecond=0)},
    )
    seconds_since_midnight = times.seconds_between(
        times.timestamp_lit(datetime(2024, 3, 10)), "t"
    )
    assert_maps(
        "t timestamp_ntz", seconds_since_midnight, {timestamp: Decimal("9000.12")}
    )


def test_as_utc_converts_aware_datetime_to_naive_utc():
    assert times.as_utc(
        datetime(2024, 1, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    ) == datetime(2024, 1, 1)


def test_in_month_uses_half_open_interval(assert_maps):
    start = datetime(2024, 12, 1)
    end = datetime(2025, 1, 1)
    epsilon = timedelta(microseconds=1)
    cases = {start - epsilon: False, start: True, end - epsilon: True, end: False}
    assert_maps("t timestamp_ntz", times.in_month("t", 2024, 12), cases)


def test_payout_tier_boundaries(assert_maps):
    cases = {
        ("7999", 799, 100): "400.00",
        ("8000", 799, 100): "400.00",
        ("9000", 799, 100): "450.00",
        ("1000", 8, 1): "50.00",
        ("1000", 7_999_999_999, 1_000_000_000): "400.00",
        ("30000", 999, 100): "1500.00",
        ("9000", 10, 1): "900.00",
        ("30000", 21, 2): "1000.00",
        ("1000", None, 0): "50.00",
        ("1000", 0, 0): "50.00",
        (None, 5, 1): None,
        ("100.10", 9, 1): "5.01",
        ("-100.10", 9, 1): "-5.01",
    }
    payout = courier_payout(
        col("turnover").cast("decimal(28,2)"), col("ratings"), col("rated")
    )
    assert_maps(
        "turnover string, ratings bigint, rated bigint", payout.cast("string"), cases
    )


def test_commission_and_mean_rating_round_half_away_from_zero(assert_maps):
    assert_maps(
        "x decimal(18,2)",
        company_commission(col("x")),
        {Decimal("0.01"): Decimal("0.01"), None: None},
    )
    means = {(65, 8): Decimal("8.13"), (10, 1): Decimal("10.00"), (None, 0): None}
    assert_maps("total bigint, n bigint", mean_rating(col("total"), col("n")), means)


def test_age_bands_use_birth_year_and_default_to_oldest_band(assert_maps):
    bands = {
        "0-17": (0, 17),
        "18-25": (18, 25),
        "26-35": (26, 35),
        "36-45": (36, 45),
        "46-60": (46, 60),
    }
    bands["61+"] = (61, -1)
    cases = {
        date(2024 - age, 12, 31): band for band, ages in bands.items() for age in ages
    }
    assert_maps(
        "born date", age_band(age_in_years("born", 2024)), cases | {None: "61+"}
    )


def test_hash_key_joins_columns_with_separator(assert_maps):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    delimited_cases = {
        (1, 11): digest("1\x1f11"),
        (11, 1): digest("11\x1f1"),
        (1, None): digest("1\x1fNone"),
    }
    assert_maps("a int, b int", hash_key("a", "b"), delimited_cases)
    assert_maps(
        "a int, b int",
        hash_key("a", "b", separator=""),
        {(1, 11): digest("111"), (11, 1): digest("111")},
    )


def test_key_timestamp_has_zero_or_six_fractional_digits(assert_maps):
    cases = {
        datetime(2024, 1, 1): "2024-01-01 00:00:00",
        datetime(2024, 1, 1, microsecond=100): "2024-01-01 00:00:00.000100",
    }
    assert_maps("t timestamp_ntz", format_key_timestamp("t"), cases)


def test_json_parsing_requires_single_well_formed_value(assert_maps):
    # Synthetic, deliberately malformed JSON.
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},2',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "",
        None,
    ]
    assert_maps(
        "text string",
        to_json("v"),
        {' {"a" : 1}\n': '{"a":1}'} | dict.fromkeys(invalid),
        parsed,
    )


@pytest.mark.parametrize(
    "data_type, fitting, misfits",
    [
        (
            IntegerType(),
            {"-0": 0, "2147483647": 2**31 - 1},
            ["2147483648", "1.0", "1e2", '"1"', "true", "[1]"],
        ),
        (
            DecimalType(10, 2),
            {
                "7": 7,
                "1.5000": Decimal("1.5"),
                "1.25e1": Decimal("12.5"),
                "99999999.99": Decimal("99999999.99"),
            },
            [
                "1.005",
                "1.000000000000000000001",
                "1e-3",
                "1e400",
                "100000000",
                '"NaN"',
                '"1.5"',
                "false",
            ],
        ),
        (
            StringType(),
            {'""': "", r'"Щ\n"': "Щ\n"},
            ["1", "true", "{}", '["a"]', "null"],
        ),
        (
            TimestampNTZType(),
            {'"2024-01-02T03:04:05"': datetime(2024, 1, 2, 3, 4, 5)},
            ['"infinity"', "1700000000"],
        ),
    ],
)
def test_try_cast_exact_returns_exact_value_or_null(
    assert_maps, data_type, fitting, misfits
):
    assert_maps(
        "text string",
        json_values.try_cast_exact(col("v"), data_type),
        fitting | dict.fromkeys(misfits),
        parsed,
    )


def test_export_timestamps_require_epoch_millis_as_string(assert_maps):
    millis = {
        '"-1"': datetime(1969, 12, 31, 23, 59, 59, 999000),
        "5": None,
        '" 5"': None,
        f'"{2**62}"': None,
    }
    cases = {
        f'{{"$date": {{"$numberLong": {literal}}}}}': timestamp
        for literal, timestamp in millis.items()
    }
    assert_maps("text string", json_values.as_export_time(col("v")), cases, parsed)


def test_row_image_preserves_nulls_and_microseconds(harsh):
    df = create_literal_df(
        harsh, [(None, datetime(2024, 3, 10, 2, 30, 0, 7))], "a int, t timestamp_ntz"
    )
    image = df.select(json_values.row_image("a", "t")).first()[0]
    assert json.loads(image) == {"a": None, "t": "2024-03-10T02:30:00.000007"}
