"""Skewed key detection and salted joins.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. Most
joins here have a side that was just deduplicated or cached, so they salt their hot keys explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

# Keys with at most this many rows are never salted. If unset, each job uses its own default.
MIN_ROWS_SETTING = "spark.tierhouse.skew.minRows"
DEFAULT_MIN_ROWS = 10_000

NUM_HASH_BINS = 16_384
SKEW_FACTOR_THRESHOLD = 4
SALT = "_salt"


def _hash_bin(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(NUM_HASH_BINS)).cast("int")


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash bins of a key and the number of salt buckets for each."""

    keys: tuple[str, ...]
    ways_by_bin: Mapping[int, int]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        min_rows: int = DEFAULT_MIN_ROWS,
    ) -> HotKeys:
        """Detect skew from row counts per bin, shuffling and collecting at most ``NUM_HASH_BINS`` counts.

        If the input is already aggregated by key, ``weight`` names the column that holds the row counts.
        """
        min_rows = int(df.sparkSession.conf.get(MIN_ROWS_SETTING, str(min_rows)))
        counts = df.groupBy(_hash_bin(keys)).agg(
            (F.sum(weight) if weight else count("*")).alias("count")
        )
        bin_sizes = dict(
            counts.where(col("count") * SKEW_FACTOR_THRESHOLD > min_rows).collect()
        )
        threshold = max(
            min_rows, SKEW_FACTOR_THRESHOLD * sum(bin_sizes.values()) / NUM_HASH_BINS
        )
        return cls(
            tuple(keys),
            {
                bin_id: math.ceil(size / threshold)
                for bin_id, size in bin_sizes.items()
                if size > threshold
            },
        )

    def __bool__(self) -> bool:
        return bool(self.ways_by_bin)

    @property
    def join_columns(self) -> list[str]:
        """The join keys, plus the salt column if any key is skewed."""
        return [*self.keys, SALT] if self else list(self.keys)

    def ways(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if it is not skewed."""
        if not self:
            return lit(1)
        entries = ", ".join(
            f"{bin_id}, {num_salts}" for bin_id, num_salts in self.ways_by_bin.items()
        )
        return coalesce(
            try_element_at(expr(f"map({entries})"), _hash_bin(self.keys)), lit(1)
        )

    def scatter(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a salt to each row. The salt is deterministic, so a retried task assigns the same values."""
        return (
            df.withColumn(SALT, pmod(xxhash64(*spread_by), self.ways()).cast("int"))
            if self
            else df
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return (
            df.withColumn(SALT, explode(sequence(lit(0), self.ways() - 1)))
            if self
            else df
        )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with few rows per key, salting hot keys to spread them across tasks.

    ``spread_by`` names columns that vary among the rows of one key. Pass ``hot`` if it can be detected more
    cheaply than by recomputing ``df``, for example from the underlying raw table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the replicated side's unmatched rows"
        )
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(
            "keys of different types hash differently, so both sides must use the same"
        )
    hot = HotKeys.find(df, keys) if hot is None else hot
    return (
        hot.scatter(df, spread_by)
        .join(hot.replicate(lookup_df), hot.join_columns, how)
        .drop(SALT)
    )
