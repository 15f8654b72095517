"""Assign sequence numbers to source file records in arrival order, without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    shiftleft,
    struct,
    when,
)

from tierhouse.operators.frames import create_literal_df
from tierhouse.operators.numbering import ROW_BITS

FILE_POSITION_COLUMN = "_place"

# Sequence number layout, from high bits to low: file rank, block index, row position within the task.
POSITION_BITS = 30
# Spark must not split files into blocks smaller than this many bytes.
MIN_BLOCK_SIZE = 1 << 16


def natural_sort(paths: Sequence[str]) -> list[str]:
    """Sort paths, comparing digits numerically. Raise ``ValueError`` if two differ only in leading zeros."""

    def sort_key(path: str) -> list[str | int]:
        return [
            int(part) if index % 2 else part
            for index, part in enumerate(re.split("([0-9]+)", path))
        ]

    sorted_paths = sorted(paths, key=sort_key)
    for previous, current in pairwise(sorted_paths):
        if sort_key(previous) == sort_key(current):
            raise ValueError(f"cannot tell whether {previous} or {current} came first")
    return sorted_paths


def file_position() -> Column:
    """Return a struct of each record's file path, block offset and row position. Select it before any shuffle."""
    position = monotonically_increasing_id() % (1 << ROW_BITS)
    return struct(
        "_metadata.file_path", "_metadata.file_block_start", position.alias("position")
    ).alias(FILE_POSITION_COLUMN)


def with_file_rank(df: DataFrame, paths: Sequence[str], output_col: str) -> DataFrame:
    """Add the zero-based rank of each row's source file among ``paths``. Requires the :func:`file_position` column."""

    def normalize_path(path_col: str) -> Column:
        return regexp_replace(path_col, ":/+", ":/")

    file_ranks = create_literal_df(
        df.sparkSession,
        enumerate(natural_sort(paths)),
        f"{output_col} bigint, _path string",
    )
    ranked_df = df.join(
        file_ranks,
        normalize_path(f"{FILE_POSITION_COLUMN}.file_path") == normalize_path("_path"),
        "left",
    ).drop("_path")
    return ranked_df.withColumn(
        output_col,
        coalesce(output_col, raise_error("a file was read that was not listed")),
    )


def number_by_file_position(
    df: DataFrame, paths: Sequence[str], output_col: str
) -> DataFrame:
    """Replace :func:`file_position` with a one-based sequence number, with gaps, ordered by file and then position."""
    max_blocks = 1 << 63 - POSITION_BITS - len(paths).bit_length()
    block_index = expr(f"{FILE_POSITION_COLUMN}.file_block_start div {MIN_BLOCK_SIZE}")
    position = col(f"{FILE_POSITION_COLUMN}.position") + 1
    sequence_no = (
        shiftleft(col(output_col) * max_blocks + block_index, POSITION_BITS) + position
    )
    in_bounds = (block_index < max_blocks) & (position < 1 << POSITION_BITS)
    checked_sequence_no = when(in_bounds, sequence_no).otherwise(
        raise_error("a file is too large to number its records")
    )
    return (
        with_file_rank(df, paths, output_col)
        .withColumn(output_col, checked_sequence_no)
        .drop(FILE_POSITION_COLUMN)
    )
