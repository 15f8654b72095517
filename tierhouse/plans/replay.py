"""Replay a landing folder that contains multiple extracts, one load at a time."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierhouse.defaults import EXTRACT_TIMES
from tierhouse.functions.times import timestamp_lit
from tierhouse.operators.frames import union_with_label
from tierhouse.plans.batches import Batch
from tierhouse.plans.staging import SNAPSHOT_TABLES
from tierhouse.sources.extracts import Sources

# A single full load, run after the last extract.
FULL_BATCH = Batch(1, max(EXTRACT_TIMES.values()), full=True)


def get_extract_time(load_no: int) -> datetime:
    """Return an extract's timestamp, assuming daily extracts outside the known range."""
    nearest = min(max(load_no, min(EXTRACT_TIMES)), max(EXTRACT_TIMES))
    return EXTRACT_TIMES[nearest] + timedelta(days=load_no - nearest)


def loads_by_table(sources: Sources) -> dict[str, list[int]]:
    """Return the sorted load numbers of each table that has them. An empty table counts as one empty first load."""
    load_no_dfs = {
        name: df.select("load_no")
        for name, df in sources.items()
        if "load_no" in df.columns
    }
    table_loads = sorted(union_with_label(load_no_dfs, "table").distinct().collect())
    first_load = min((load_no for _, load_no in table_loads), default=1)
    return {
        name: [load_no for table, load_no in table_loads if table == name]
        or [first_load]
        for name in load_no_dfs
    }


def filter_by_load(df: DataFrame, load_no: int) -> DataFrame:
    """Return the rows with the given load number."""
    return df.where(col("load_no") == load_no)


def iter_load_batches(sources: Sources) -> Iterator[tuple[Batch, Sources]]:
    """Yield each load's batch and source rows in order, omitting tables that are not part of that load."""
    loads = loads_by_table(sources)
    for load_no in sorted(set().union(*loads.values())):
        batch_sources = {
            name: filter_by_load(sources[name], load_no)
            for name in loads
            if load_no in loads[name]
        }
        yield Batch(load_no, get_extract_time(load_no)), batch_sources


def simulate_runs(sources: Sources) -> list[tuple[datetime, Sources]]:
    """Return each load's timestamp and the source data as of that time, in load order.

    A run sees the change log so far, the documents exported since the previous run and each REST resource's
    latest snapshot. Runs start at the first load with orders, and the last run sees the entire change log.
    """
    loads = loads_by_table(sources)
    load_numbers = sorted(
        load_no
        for load_no in set().union(*loads.values())
        if load_no >= loads["order_docs"][0]
    )

    def filter_as_of_load(name: str, df: DataFrame, load_no: int) -> DataFrame:
        if name == "change_log" and load_no != load_numbers[-1]:
            return df.where(col("log_time") <= timestamp_lit(get_extract_time(load_no)))
        if name not in loads:
            return df
        if name in SNAPSHOT_TABLES or load_no == load_numbers[0]:
            return df.where(col("load_no") <= load_no)
        return filter_by_load(df, load_no)

    return [
        (
            get_extract_time(load_no),
            {
                name: filter_as_of_load(name, df, load_no)
                for name, df in sources.items()
            },
        )
        for load_no in load_numbers
    ]
