"""Database constraint checks as Spark jobs. Parquet enforces no constraints, so each check reports violations."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    nullif,
    stack,
    when,
    xxhash64,
)

from tierhouse.functions.times import parse_timestamp
from tierhouse.operators.frames import union_all


class ConstraintError(ValueError):
    """Raised when rows violate a constraint that must hold before they are published."""


@dataclass(frozen=True)
class ColumnBound:
    """A constraint on a target column's values, and the problem code reported when it is violated."""

    problem: str
    fits: Callable[[Column], Column]


VALID_TIMESTAMP = ColumnBound(
    "bad_time", lambda text: parse_timestamp(text).isNotNull()
)


def max_length(code_points: int) -> ColumnBound:
    """Build a maximum string length constraint. Spark's cast to ``varchar`` does not enforce length."""
    return ColumnBound("too_long", lambda text: length(text) <= code_points)


def numeric_type_bound(data_type: str, problem: str = "overflow") -> ColumnBound:
    """Build a constraint that values can be cast to the numeric ``data_type``."""
    return ColumnBound(problem, lambda value: value.try_cast(data_type).isNotNull())


def find_key_violations(keys: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Find null and duplicate primary key values. Each key is a (table name, DataFrame, column) tuple.

    Returns ``table_name, column_name, key_value, row_count``. All keys are checked in a single shuffle.
    """
    key_values = union_all(
        df.select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).cast("string").alias("key_value"),
        )
        for table, df, column in keys
    )
    key_counts = key_values.groupBy(*key_values.columns).agg(
        count("*").alias("row_count")
    )
    return key_counts.where(col("key_value").isNull() | (col("row_count") > 1))


def _key_hashes_are_unique(keys: Sequence[tuple[str, DataFrame, str]]) -> bool:
    key_hashes = union_all(
        df.select(
            xxhash64(lit(index), column).alias("upper"),
            xxhash64(lit(~index), column).alias("lower"),
            col(column).isNull().alias("is_null"),
        )
        for index, (_, df, column) in enumerate(keys)
    )
    return any(
        not key_hashes.groupBy(*hash_cols, "is_null")
        .count()
        .where("is_null OR count > 1")
        .count()
        for hash_cols in (["upper"], ["upper", "lower"])
    )


def _key_values_are_unique(keys: Sequence[tuple[str, DataFrame, str]]) -> bool:
    key_counts = union_all(
        df.groupBy(column).count().select(isnull(column).alias("is_null"), "count")
        for _, df, column in keys
    )
    return not key_counts.where("is_null OR count > 1").count()


def require_keys(
    keys: Iterable[tuple[str, DataFrame, str]], bucketed: Collection[str] = ()
) -> None:
    """Raise :class:`ConstraintError` if any primary key has a null or duplicate value.

    Keys are often long strings, so only their hashes are shuffled: 64-bit first, then 128-bit on a collision.
    Duplicate keys always have equal hashes, so the values are compared only if the hash check fails.
    Tables that are ``bucketed`` by their key need no shuffle, so their keys are compared directly.
    """
    keys = list(keys)
    bucketed_keys = [key for key in keys if key[0] in bucketed]
    other_keys = [key for key in keys if key[0] not in bucketed]
    if (not bucketed_keys or _key_values_are_unique(bucketed_keys)) and (
        not other_keys or _key_hashes_are_unique(other_keys)
    ):
        return
    violations = (
        find_key_violations(keys)
        .groupBy("table_name", "column_name")
        .agg(F.sum("row_count"))
        .collect()
    )
    if violations:
        details = ", ".join(
            f"{table}.{column} ({row_count} rows)"
            for table, column, row_count in sorted(violations)
        )
        raise ConstraintError(f"null or repeated keys in {details}")


def find_null_id_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows with a null id, adding a ``reason`` that names the id column."""
    return df.where(isnull(id_col)).withColumn("reason", lit(f"no {id_col}"))


def failed_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules a row fails, or null if none. As in SQL CHECK, a null result passes."""
    return nullif(
        concat_ws("; ", *[when(~check, name) for name, check in rules.items()]), lit("")
    )


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], rule_col: str = "rule_name"
) -> DataFrame:
    """Return each row once per rule it violates, with the rule name in ``rule_col``. A null result passes."""
    results = stack(
        lit(len(rules)),
        *[arg for rule, check in rules.items() for arg in (lit(rule), check)],
    )
    return (
        df.select("*", results.alias(rule_col, "_holds"))
        .where("NOT _holds")
        .drop("_holds")
    )


def find_null_violations(
    df: DataFrame, key: str, required_cols: Iterable[str]
) -> DataFrame:
    """Return ``row_key, column_name`` for every null in a required column."""
    violations = find_rule_violations(
        df, {name: col(name).isNotNull() for name in required_cols}, "column_name"
    )
    return violations.select(col(key).cast("string").alias("row_key"), "column_name")


def find_bound_violations(
    df: DataFrame, row_number_col: str, bounds: Mapping[str, ColumnBound]
) -> DataFrame:
    """Return ``row_no, column_name, problem`` for every non-null value that violates its column's bound."""
    rules = {
        name: col(name).isNull() | bound.fits(col(name))
        for name, bound in bounds.items()
    }
    problem = coalesce(
        *[
            when(col("column_name") == name, bound.problem)
            for name, bound in bounds.items()
        ]
    )
    return find_rule_violations(df, rules, "column_name").select(
        col(row_number_col).alias("row_no"), "column_name", problem.alias("problem")
    )


def find_orphan_keys(
    foreign_keys: DataFrame, parent_keys: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Return the distinct ``foreign_keys`` with no match in ``parent_keys``, with counts in ``orphan_rows``.

    The join uses all columns of ``parent_keys``, and foreign keys containing a null pass. Keys are aggregated
    before the join, so skew adds no cost. Orphans from a ``previous`` result, computed on other rows, are
    merged in if they are still unmatched.
    """
    weighted = foreign_keys.dropna().withColumn("orphan_rows", lit(1))
    weighted = weighted if previous is None else weighted.unionByName(previous)
    key_counts = weighted.groupBy(*foreign_keys.columns).agg(
        F.sum("orphan_rows").alias("orphan_rows")
    )
    return key_counts.join(parent_keys, parent_keys.columns, "left_anti").select(
        *key_counts.columns
    )
