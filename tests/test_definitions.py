"""Check that every built-in query with a reference SQL definition returns exactly the same rows as that SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import tierhouse
from tests.comparison import assert_matches_sql
from tests.landing import write_landing
from tierhouse.definitions import get_reference_sql
from tierhouse.storage.scratch import materialize

MODULES = [
    importlib.import_module(module.name)
    for sql_dir in sorted(Path(tierhouse.__file__).parent.glob("*/sql"))
    for module in pkgutil.iter_modules(
        [str(sql_dir.parent)], f"tierhouse.{sql_dir.parent.name}."
    )
]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and get_reference_sql(function)
}

# Columns whose exact values are implementation-defined. Their properties are tested with the jobs that produce them.
FREE_COLUMNS = {
    "star_build_full": ["id", "date_id"],
    "star_build_delta": ["id", "date_id"],
    "mart_courier_income": ["id"],
    "capture_changes": ["row_image"],
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
CHECK_WRITES = "spark.tierhouse.tests.checkWrites"


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Yield a session that checks the physical plan of every table and intermediate result before writing it."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        if writer._spark.conf.get(CHECK_WRITES, None):
            assert_scalable(writer._df)
        original_parquet(writer, *args, **kwargs)

    session = spark.newSession()
    session.conf.set(CHECK_WRITES, "true")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield session


def check_query(session, folder, name):
    result_df = QUERIES[name](session, folder)
    assert_scalable(result_df)
    assert_matches_sql(
        result_df, folder, get_reference_sql(QUERIES[name]), FREE_COLUMNS.get(name, ())
    )


def test_detects_unscalable_plan_on_materialize(checked_writes):
    with pytest.raises(AssertionError):
        materialize(
            checked_writes.range(2).crossJoin(checked_writes.range(2).toDF("other"))
        )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data(
    name, request, side_by_side, checked_writes, sample
):
    side_by_side(request, lambda name: check_query(checked_writes, sample, name))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases_with_hot_keys_in_another_time_zone(
    name, request, side_by_side, harsh, awkward
):
    side_by_side(request, lambda name: check_query(harsh, awkward, name))


@pytest.fixture(scope="module")
def uneven(awkward_tables, tmp_path_factory):
    """Write the edge-case tables with each source missing a different load and only malformed exports in load 1."""
    gaps = {"order_docs": 1, "api_delivery": 3, "api_deliveryman": 2}
    tables = {
        name: [row for row in awkward_tables[name] if row["load_no"] != gap]
        for name, gap in gaps.items()
    }
    exports = [
        row | {"doc": "{"} if row["load_no"] == 1 else row
        for row in awkward_tables["doc_exports"]
    ]
    return write_landing(
        tmp_path_factory.mktemp("uneven"), **tables, doc_exports=exports
    )


@pytest.mark.parametrize(
    "name",
    ["star_delta_load", "star_build_delta", "stage_documents_delta", "batch_ledger"],
)
def test_matches_sql_when_sources_skip_loads(
    name, request, side_by_side, spark, uneven
):
    side_by_side(request, lambda name: check_query(spark, uneven, name))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_empty_tables(name, request, side_by_side, spark, empty):
    side_by_side(request, lambda name: check_query(spark, empty, name))
