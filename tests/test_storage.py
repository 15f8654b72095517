"""Tests for atomic warehouse commits and scratch storage."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit

from tests.comparison import assert_same_rows
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import (
    Iterations,
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_shared_folder,
)
from tierhouse.storage.warehouse import MissingTableError, Warehouse


def test_draft_is_invisible_until_committed_atomically(spark, warehouse):
    with warehouse.publishing() as draft:
        draft.replace("a", spark.range(2))
        draft.replace("b", draft.read("a"))
        draft.state("notes")["done"] = True
        assert warehouse.snapshot().tables() == []
    snapshot = Warehouse(spark, warehouse.folder.path).snapshot()
    assert (snapshot.tables(), snapshot.state("notes")) == (["a", "b"], {"done": True})


def test_failed_task_leaves_all_tables_unchanged(spark, warehouse):
    with warehouse.publishing() as draft:
        draft.replace("a", spark.range(2))
    with pytest.raises(PySparkException), warehouse.publishing() as draft:
        draft.replace("b", spark.range(1))
        draft.replace("a", spark.range(100).where(assert_true(col("id") < 99).isNull()))
    assert_same_rows(warehouse.read("a"), [(0,), (1,)])
    with pytest.raises(MissingTableError):
        warehouse.read("b")


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, warehouse):
    with warehouse.publishing() as draft:
        draft.replace("a", spark.range(1))
    old_df = warehouse.read("a")
    with warehouse.publishing() as draft:
        draft.replace("a", draft.read("a").select((col("id") + 5).alias("id")))
    assert (old_df.first().id, warehouse.read("a").first().id) == (0, 5)
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        Path(old_df.inputFiles()[0]).parent.name
    ]
    assert warehouse.unused_folders(keep_versions=2) == []


def test_append_allows_new_columns_but_rejects_type_changes_and_existing_partitions(
    spark, warehouse
):
    with warehouse.publishing() as draft:
        draft.append("a", spark.range(1), 1)
        draft.append("a", spark.range(1, 2).withColumn("note", lit("new")), 2)
        with pytest.raises(TypeError):
            draft.append("a", spark.range(1).select(col("id").cast("string")), 3)
        with pytest.raises(ValueError):
            draft.append("a", spark.range(1), 2)
    assert_same_rows(warehouse.read("a"), [(0, None), (1, "new")])
    assert_same_rows(warehouse.snapshot().read("a", [2]), [(1, "new")])


def test_stale_draft_is_rejected_after_concurrent_commit(warehouse):
    with pytest.raises(FileExistsError), warehouse.publishing() as stale_draft:
        stale_draft.state("notes")["by"] = "slow"
        with warehouse.publishing() as concurrent_draft:
            concurrent_draft.state("notes")["by"] = "fast"
    assert warehouse.snapshot().state("notes") == {"by": "fast"}


def test_only_drafts_with_changes_create_new_version(warehouse):
    for version in range(1, 12):
        for _ in ("change", "repeat"):
            with warehouse.publishing() as draft:
                draft.state("notes")["number"] = version
                draft.state("only read")
        assert warehouse.version() == version


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_parallel_steps_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_checkpointer_deletes_previous_iteration_files(spark):
    checkpointer = Iterations(spark)
    first_df, _ = checkpointer.store(spark.range(3))
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    second_df, metrics = checkpointer.store(first_df.where("id > 0"), left=count("*"))
    assert files and not any(file.exists() for file in files)
    assert second_df.count() == metrics["left"] == 2


def test_scratch_scope_deletes_only_files_written_by_its_threads(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, [lambda: materialize(spark.range(1))])
        files = [Path(urlparse(file).path) for file in scoped_df.inputFiles()]
    assert (
        files and not any(file.exists() for file in files) and unscoped_df.count() == 1
    )
