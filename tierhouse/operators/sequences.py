"""Skew-resistant window operations for ordered per-key processing, such as change histories and as-of joins.

A standard window sends all rows of a key to one task. Here, the rows of hot keys are first range-partitioned
into consecutive slices. Windows then run per slice, and one summary row per slice carries state across slice
boundaries. Without hot keys, the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tierhouse.functions.columns import differs
from tierhouse.operators.frames import union_all
from tierhouse.operators.skew import HotKeys
from tierhouse.storage.scratch import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class TwoLevelWindowFunction:
    """A window function evaluated within each slice and across slice summaries, with the results combined."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_value(value: Column) -> TwoLevelWindowFunction:
    """Build a window function for the previous row's ``value``, which must be non-null."""
    return TwoLevelWindowFunction(
        lambda window: lag(value).over(window),
        lambda sort_key: max_by(value, sort_key),
        lambda summary, window: lag(summary).over(window),
    )


def lead_value(value: Column) -> TwoLevelWindowFunction:
    """Build a window function for the next row's ``value``, which must be non-null."""
    return TwoLevelWindowFunction(
        lambda window: lead(value).over(window),
        lambda sort_key: min_by(value, sort_key),
        lambda summary, window: lead(summary).over(window),
    )


def forward_fill(value: Column) -> TwoLevelWindowFunction:
    """Build a window function for the last non-null ``value`` up to and including the current row."""
    return TwoLevelWindowFunction(
        lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_rows(window)
        ),
    )


def running_total(value: Column) -> TwoLevelWindowFunction:
    """Build a window function for the cumulative sum of a non-null ``value``, including the current row."""
    return TwoLevelWindowFunction(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_rows(window)),
        lambda slice_total, preceding_total: slice_total + zeroifnull(preceding_total),
    )


@dataclass(frozen=True)
class KeyedSequences:
    """A DataFrame treated as one ordered sequence of rows per key."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> KeyedSequences:
        """Range-partition hot keys' rows into slices, materialized so that all readers see the same boundaries."""
        hot_keys = HotKeys.find(df, keys) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(df, keys, order_by)
        partitioned = df.where(hot_keys.ways() > 1).repartitionByRange(
            sum(hot_keys.ways_by_bin.values()), *keys, *order_by
        )
        hot_slices = materialize(
            partitioned.withColumn(SLICE, spark_partition_id() + 1)
        )
        return cls(
            df.where(hot_keys.ways() == 1)
            .withColumn(SLICE, lit(0))
            .unionByName(hot_slices),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, without the internal slice column."""
        return self.sliced.drop(SLICE)

    def where(self, condition: Column) -> KeyedSequences:
        """Filter the sequences to the rows that satisfy ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: TwoLevelWindowFunction) -> KeyedSequences:
        """Add window columns, as if each were computed over a key's entire sequence."""
        has_slices = SLICE in self.sliced.columns
        partition_cols = [*self.keys, SLICE] if has_slices else list(self.keys)
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: func.within_slice(window) for name, func in columns.items()}
        )
        if has_slices:
            combined = {
                name: func.combine(col(name), col("_carried")[name])
                for name, func in columns.items()
            }
            df = (
                df.join(self._carried(columns), partition_cols, "left")
                .withColumns(combined)
                .drop("_carried")
            )
        return replace(self, sliced=df)

    def _carried(self, columns: dict[str, TwoLevelWindowFunction]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = (
            self.sliced.where(col(SLICE) > 0)
            .groupBy(*self.keys, SLICE)
            .agg(
                *[
                    func.summarize_slice(sort_key).alias(name)
                    for name, func in columns.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carried_cols = [
            func.across_slices(col(name), summary_window).alias(name)
            for name, func in columns.items()
        ]
        return summaries.select(
            *self.keys, SLICE, struct(*carried_cols).alias("_carried")
        )


def detect_state_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    state_cols: Sequence[str],
    hot_keys: HotKeys | None = None,
    counts: str | None = None,
) -> DataFrame:
    """Keep each key's first row and every row where its ``state_cols`` change.

    ``keys`` and ``order_col`` must be non-null and unique in combination. Adds ``version``, starting at 1, and
    ``superseded_at``, the next version's ``order_col`` value or null. If ``counts`` is given, only rows where
    that column is true increment the version.
    """
    state = struct(*state_cols)
    increment = col(counts).cast("int") if counts else lit(1)
    return (
        KeyedSequences.of(df, keys, [order_col], hot_keys)
        .with_columns(_before=lag_value(state))
        .where(differs(state, "_before"))
        .with_columns(
            version=running_total(increment), superseded_at=lead_value(col(order_col))
        )
        .rows.withColumn("version", col("version").cast("int"))
        .drop("_before")
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Join each row to the version of its ``key`` that was in effect at ``time_col``.

    The match is the version with the latest ``valid_from_col`` at or before ``time_col``, with ties going to the
    highest integer ``tiebreak_col``. All its other columns are added, and are null if no version matches.
    Rows and versions are merged into one timeline per key, so no row is joined to more than one version.
    """
    value_cols = [
        name
        for name in versions.columns
        if name not in (key, valid_from_col, tiebreak_col)
    ]
    changes = versions.dropna(subset=[key, valid_from_col]).select(
        key,
        col(valid_from_col).alias(time_col),
        lit(False).alias("_is_row"),
        col(tiebreak_col).alias("_tie"),
        struct(*value_cols).alias("_version"),
    )
    # Hash each row so that rows with the same key and time can be split across slices.
    probes = df.withColumns({"_is_row": lit(True), "_tie": xxhash64(*df.columns)})
    timeline = KeyedSequences.of(
        union_all([probes, changes]), [key], [time_col, "_is_row", "_tie"]
    )
    filled = timeline.with_columns(_in_force=forward_fill(col("_version"))).rows
    return filled.where("_is_row").select(*df.columns, "_in_force.*")
