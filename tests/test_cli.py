"""Tests for the CLI commands that run delivery loads, streams and queries."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tierhouse.cli import main
from tierhouse.definitions import get_reference_sql
from tierhouse.plans.star_queries import courier_income_backfill, star_full_load
from tierhouse.quality.constraints import check_ranges
from tierhouse.sources.jdbc import DATABASE_URL_SETTING, default_database


@pytest.fixture(scope="module")
def loaded(spark, small_sample, tmp_path_factory):
    """Run a full load of the delivery warehouse and return its ``--warehouse`` option."""
    option = f"--warehouse={tmp_path_factory.mktemp('warehouse')}"
    main(
        [
            "full-load",
            f"--landing={small_sample}",
            option,
            "--month=2024-12",
            "--loaded-at=2025-01-10",
        ]
    )
    return option


def test_backfill_and_month_rerun_produce_all_statements(
    spark, small_sample, loaded, tmp_path
):
    main(["backfill", loaded])
    main(["backfill", loaded, "--month=2024-11", f"--output={tmp_path / 'all'}"])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "all")),
        small_sample,
        get_reference_sql(courier_income_backfill),
    )


def test_table_command_prints_published_table(loaded, capsys):
    main(["table", "star/dim_time", loaded])
    assert "time_of_day" in capsys.readouterr().out


def test_query_command_resolves_dotted_path(spark, sample, tmp_path):
    main(
        [
            "query",
            "quality.constraints.check_ranges",
            f"--landing={sample}",
            f"--output={tmp_path / 'out'}",
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), check_ranges(spark, sample)
    )


def test_stream_command_writes_to_given_warehouse(spark, small_sample, warehouse):
    main(
        [
            "stream",
            "stream_client_upsert",
            f"--landing={small_sample}",
            f"--warehouse={warehouse.folder.path}",
        ]
    )
    assert warehouse.snapshot().tables() == ["live/client_accounts"]


def test_query_command_writes_to_database_table(spark, sample, request):
    expected_df = check_ranges(spark, sample)
    with default_database(spark) as database:
        spark.conf.set(DATABASE_URL_SETTING, database.url)
        request.addfinalizer(lambda: spark.conf.unset(DATABASE_URL_SETTING))
        main(
            [
                "query",
                "quality.constraints.check_ranges",
                f"--landing={sample}",
                "--database-table=violations",
            ]
        )
        assert_same_rows(
            database.read_table("violations", expected_df.schema, "record_no"),
            expected_df,
        )
