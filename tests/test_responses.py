"""Tests for staging raw REST responses, using a pure-Python reference implementation."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows, select
from tests.landing import add_sequence_numbers, write_landing
from tests.test_undeclared import cell_text
from tierhouse.plans.responses import FAILED_FETCHES, stage_responses
from tierhouse.plans.staging_queries import stage_api_responses
from tierhouse.sources.extracts import Extracts

DELIVERY_FIELDS = "order_id order_date_created deliveryman_id delivery_address delivery_time rating tips".split()


def text(value):
    if isinstance(value, (list, dict)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return cell_text(value)


def time(value):
    try:
        return datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,9})?)?", value)[0]
        )
    except (TypeError, ValueError):
        return None


def elements(status_code, body):
    try:
        parsed = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return parsed if status_code == 200 and isinstance(parsed, list) else None


def expected_rows(landing_dir):
    fetches = defaultdict(list)
    staged = {"delivery": [], "deliveryman": []}
    responses = select(
        landing_dir,
        "SELECT fetch_no, response_no, resource, status_code, body FROM api_responses",
    )
    for fetch_no, _, resource, status_code, body in sorted(responses):
        fetches[resource, fetch_no].append(elements(status_code, body))
    for (resource, _), pages in fetches.items():
        if resource in staged and None not in pages:
            staged[resource] = [
                record for page in pages for record in page if isinstance(record, dict)
            ]
    rows_by_key = {}
    for record in staged["delivery"]:
        fields = [
            (time if re.search("date|time", name) else text)(record.get(name))
            for name in DELIVERY_FIELDS
        ]
        rows_by_key["delivery", text(record.get("delivery_id"))] = (None, *fields)
    for record in staged["deliveryman"]:
        rows_by_key["deliveryman", text(record.get("_id"))] = (
            text(record.get("name")),
            *[None] * len(DELIVERY_FIELDS),
        )
    return [
        (*key, *values) for key, values in rows_by_key.items() if key[1] is not None
    ]


@pytest.fixture
def broken(spark, tmp_path):
    """Create a landing directory of synthetic responses, some intentionally malformed."""
    responses = [
        ("delivery", 1, 200, '[{"delivery_id": "gone"}]'),
        (
            "delivery",
            2,
            200,
            '[{"delivery_id": 7.0, "rating": "5"}, "{\\"delivery_id\\": 8}", null, {"tips": 1}]',
        ),
        (
            "delivery",
            2,
            200,
            '[{"tips": 123456789012345678901, "delivery_id": "7", "rating": [true, {"a": 1}]}]',
        ),
        ("delivery", 3, 200, "[]"),
        ("delivery", 3, 503, "[]"),
        ("deliveryman", 1, 200, '[{"_id": "m1"}] trailing'),
        ("vehicle", 1, 200, "[]"),
    ]
    columns = ("resource", "fetch_no", "status_code", "body")
    return write_landing(
        tmp_path,
        api_responses=add_sequence_numbers(
            "response_no", [dict(zip(columns, r)) for r in responses]
        ),
    )


@pytest.mark.parametrize("landing", ["sample", "broken", "empty"])
def test_stages_latest_successful_fetch_as_strings(harsh, request, landing):
    landing_dir = request.getfixturevalue(landing)
    assert_same_rows(
        stage_api_responses(harsh, landing_dir), expected_rows(landing_dir)
    )


def test_reports_failed_fetches_and_quarantines_invalid_elements(
    spark, warehouse, broken
):
    stage_responses(
        warehouse, Extracts(spark, broken).table("api_responses"), datetime(2025, 1, 10)
    )
    expected_failures = [
        ("delivery", 3, 2, "status 503"),
        ("deliveryman", 1, 1, "not a complete JSON array"),
        ("vehicle", 1, 1, "unknown resource"),
    ]
    assert_same_rows(warehouse.read(FAILED_FETCHES), expected_failures)
    quarantined_df = warehouse.read("quarantine/api_delivery").select("element")
    assert_same_rows(quarantined_df, zip(['{"delivery_id": 8}', None, '{"tips":1}']))


def test_response_numbers_support_full_64_bit_range(spark, tmp_path):
    # Synthetic responses.
    pages = {
        2**63 - 1: [("m1", "stale"), ("m1", "last")],
        2**33: [("m1", "middle"), ("m2", "middle")],
        -(2**63): [("m3", "first"), ("m2", "first"), ("m1", "first")],
    }
    fetch_metadata = {"resource": "deliveryman", "fetch_no": 1, "status_code": 200}
    responses = [
        fetch_metadata
        | {
            "response_no": response_no,
            "body": json.dumps([{"_id": key, "name": name} for key, name in records]),
        }
        for response_no, records in pages.items()
    ]
    staged_df = stage_api_responses(
        spark, write_landing(tmp_path, api_responses=responses)
    )
    assert_same_rows(
        staged_df.select("record_id", "name"),
        [("m1", "last"), ("m2", "middle"), ("m3", "first")],
    )
