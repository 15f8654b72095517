"""Tests for schemaless staging against a pure Python reference flattener."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Context, Decimal

import pytest

from tests.comparison import assert_same_rows, select
from tests.landing import add_sequence_numbers, raw_frame, write_landing
from tierhouse.operators.schemaless import child_records, parent_records
from tierhouse.plans.replay import FULL_BATCH
from tierhouse.plans.staging import stage_documents
from tierhouse.plans.staging_queries import (
    normalize_any_collection,
    stage_evolving_documents,
)
from tierhouse.plans.undeclared import stage_schemaless_collections
from tierhouse.sources.extracts import Extracts


def cell_text(value):
    match value:
        case str():
            return value
        case bool():
            return str(value).lower()
        case int() | Decimal():
            return f"{Decimal(value).normalize(Context(prec=1000)):f}"
        case {"$date": {"$numberLong": str(millis)}} if millis.lstrip("-").isdigit():
            return (
                datetime(1970, 1, 1) + timedelta(milliseconds=int(millis))
            ).isoformat(" ", "milliseconds")
        case dict() if value and "$date" not in value:
            return cell_text(next(iter(value.values())))
    return None


def expected_cells(landing_dir):
    for collection, doc_id, raw_json in select(
        landing_dir, "SELECT collection_name, doc_id, body FROM current_documents"
    ):
        for key, value in json.loads(raw_json, parse_float=Decimal).items():
            yield collection, doc_id, 0, key, (
                doc_id if isinstance(value, list) else cell_text(value)
            )
            for pos, element in enumerate(value if isinstance(value, list) else []):
                for name, cell in (
                    element if isinstance(element, dict) else {"value": element}
                ).items():
                    yield f"{collection}.{key}", doc_id, pos, name, cell_text(cell)


def export_lines(*documents):
    return add_sequence_numbers(
        "line_no",
        [
            {"load_no": 1, "collection_name": "things/1", "doc": doc}
            for doc in documents
        ],
    )


@pytest.fixture
def hostile_names(spark, tmp_path):
    document = """{
        "_id": {"$oid": "t1"}, "doc_id": 1e2, "POS": 1.5e-9, "a.b": 90.00, "A.B": true,
        "`": {"z": 1.50, "a": 2}, "": "x", "none": [], "blank": {"z": {}},
        "*": [[1], null, {}, "{\\"text\\": 1}", {"pos": {"z": {"y": "de\\"ep", "a": 0}}}]
    }"""
    return write_landing(tmp_path, doc_exports=export_lines(document))


@pytest.mark.parametrize("landing", ["sample", "awkward", "hostile_names", "empty"])
def test_staged_cells_match_reference_flattener(harsh, request, landing):
    landing_dir = request.getfixturevalue(landing)
    expected = [cell for cell in expected_cells(landing_dir) if cell[-1] is not None]
    assert_same_rows(normalize_any_collection(harsh, landing_dir), expected)


def test_child_table_is_created_for_empty_array_and_dropped_for_removed_array(
    spark, warehouse
):
    for array_field in ("old", "new"):
        lines = export_lines(json.dumps({"_id": {"$oid": "t1"}, array_field: []}))
        with warehouse.publishing() as draft:
            stage_schemaless_collections(
                draft, raw_frame(spark, "doc_exports", lines), FULL_BATCH
            )
        assert warehouse.snapshot().tables() == [
            "undeclared/things/1",
            f"undeclared/things/1.{array_field}",
        ]


def test_numeric_precision_is_preserved_in_flat_and_nested_fields(spark, tmp_path):
    cases = {
        "12345678901234567.89": "12345678901234567.89",
        "1" * 43: "1" * 43,
        "-1.234567890123456789012E+22": "-12345678901234567890120",
        "12.50e-4": "0.00125",
        "100.0": "100",
        "0.0": "0",
        "1e99999": "1e99999",
    }
    elements = ", ".join(
        f'{{"plain": {number}, "nested": {{"z": {number}, "a": "-1"}}}}'
        for number in cases
    )
    landing_dir = write_landing(
        tmp_path,
        doc_exports=export_lines(f'{{"_id": {{"$oid": "t1"}}, "n": [{elements}]}}'),
    )
    cells_df = (
        normalize_any_collection(spark, landing_dir)
        .where("target_table LIKE '%.n'")
        .select("pos", "cell")
    )
    assert_same_rows(cells_df, 2 * list(enumerate(cases.values())))


def test_loads_document_with_thirty_thousand_keys(spark, tmp_path):
    fields = {f"key {i}": str(i) for i in range(30_000)}
    landing_dir = write_landing(
        tmp_path,
        doc_exports=export_lines(json.dumps({"_id": {"$oid": "t1"}, **fields})),
    )
    cells_df = normalize_any_collection(spark, landing_dir).select(
        "column_name", "cell"
    )
    assert dict(cells_df.collect()) == fields | {"_id": "t1"}


def test_schema_evolution_matches_reference_replay(spark, sample):
    query = """SELECT collection_name, load_no, line_no, doc FROM doc_exports
        UNION ALL SELECT 'orders', load_no, line_no, doc FROM order_exports ORDER BY ALL"""
    versions_by_load, watermarks, expected = defaultdict(dict), {}, []
    for collection, load_no, _, raw_json in select(sample, query):
        try:
            document = json.loads(raw_json, parse_float=Decimal)
        except ValueError:
            continue
        match document:
            case {"_id": {"$oid": str(doc_id)}}:
                update_time = document.get("update_time")
                update_time = (
                    isinstance(update_time, dict)
                    and "$date" in update_time
                    and cell_text(update_time)
                    or ""
                )
                if (
                    update_time
                    >= versions_by_load[collection, load_no].get(doc_id, ("",))[0]
                ):
                    versions_by_load[collection, load_no][doc_id] = (
                        update_time,
                        document,
                    )
    for (collection, load_no), versions in versions_by_load.items():
        watermark = watermarks.get(collection)
        watermarks[collection] = max(
            watermark or "2010-04-22 10:07:02.000",
            *[update_time for update_time, _ in versions.values()],
        )
        expected += [
            (collection, key, doc_id, load_no, pos, name, cell_text(cell))
            for doc_id, (update_time, document) in versions.items()
            if watermark is None or update_time > watermark
            for key, value in document.items()
            for pos, element in enumerate(value if isinstance(value, list) else [])
            for name, cell in (
                element if isinstance(element, dict) else {"value": element}
            ).items()
            if cell_text(cell) is not None
        ]
    assert {"promo_codes", "refunds"} <= {row[1] for row in expected}
    assert_same_rows(stage_evolving_documents(spark, sample), expected)


@pytest.mark.parametrize("flatten", [parent_records, child_records])
def test_json_object_is_not_reparsed_per_cell(spark, hostile_names, flatten, capsys):
    exports_df = Extracts(spark, hostile_names).table("doc_exports")
    flatten(exports_df.withColumnRenamed("collection_name", "doc_id")).explain()
    (projection,) = [
        line for line in capsys.readouterr().out.splitlines() if " AS cells#" in line
    ]
    per_row_expr, _, per_cell_expr = projection.partition("lambdafunction")
    assert "from_json" in per_row_expr and "from_json" not in per_cell_expr


def test_json_like_strings_are_preserved_as_text(spark, tmp_path):
    # Synthetic test documents.
    values = [
        r'"{\"a\": \"b\"}"',
        '"[1]"',
        r'"\u007B}"',
        r'"\u005b]"',
        '{"a": "{"}',
        '{"a": ""}',
        '{"a": false}',
    ]
    values += ["-0.0", "-0.50", "-10.010", "null", '{"$date": {"$numberLong": "-1"}}']
    documents = [
        f'{{"_id": {{"$oid": "t{i}"}}, "top": {value}, "list": [{value}, {{"inner": {value}}}, [{value}]]}}'
        for i, value in enumerate(values)
    ]
    landing_dir = write_landing(tmp_path, doc_exports=export_lines(*documents))
    # Staging normalizes negative zero to "0", whereas Python's Decimal keeps the sign.
    expected = [
        (*cell_key, "0" if cell == "-0" else cell)
        for *cell_key, cell in expected_cells(landing_dir)
        if cell is not None
    ]
    assert_same_rows(normalize_any_collection(spark, landing_dir), expected)
