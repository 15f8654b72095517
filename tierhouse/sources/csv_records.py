"""Split large CSV files into records in parallel, even when quoted fields contain line breaks.

A line starts a record if an even number of quotes precedes it. A multiline record therefore runs from one line
with an ``odd`` number of quotes to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tierhouse.sources.file_order import FILE_POSITION_COLUMN, file_position
from tierhouse.storage.scratch import materialize

# RFC 4180, excluding the noncharacter U+FFFF, which ``from_csv`` treats as a line terminator.
FIELD_PATTERN = r"""(?:"(?:[^"\uFFFF]++|"")*+"|[^",\r\n\uFFFF]*+)"""
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"

# Identifies a block (input split): a byte range of a file whose lines one task reads in order.
BLOCK_COLUMNS = ["file_path", "file_block_start", "file_block_length"]


def split_records(spark: SparkSession, paths: Sequence[str], fields: int) -> DataFrame:
    """Return the raw text of each ``record`` with its :func:`file_position`, skipping headers and empty lines.

    A complete line (``whole``), which has all ``fields``, stays in the task that reads it, unless any such line in
    its block is actually inside a quoted field. Only the remaining lines are shuffled to be merged.

    Quotes must enclose entire fields, and lines must end in LF or CRLF. Any other file yields at least one null
    record, in which case all of its records must be discarded.
    """
    raw_df = spark.read.text(list(paths), lineSep="\n")
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    is_complete = col("value").rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{fields - 1}}}+\r?\z"
    )
    lines = raw_df.select(
        "value",
        file_position(),
        *[f"_metadata.{name}" for name in BLOCK_COLUMNS],
        is_complete.alias("whole"),
    )
    lines = lines.withColumns(
        {
            "position": col(f"{FILE_POSITION_COLUMN}.position"),
            "odd": quote_count % 2 == 1,
        }
    )
    lines = lines.join(
        broadcast(materialize(_summarize_blocks(lines))), BLOCK_COLUMNS, "left"
    )

    # A block also has no summary if Spark splits the files differently in a later scan, as it may when executors are
    # added or removed. Both scans below therefore emit a null record for a file whose first block has no summary.
    has_summary = col("first_line").isNotNull()
    is_first_block = col("file_block_start") == 0
    value = when(is_first_block & (col("position") == col("first_line")), "").when(
        has_summary, col("value")
    )
    lines = lines.where(has_summary | is_first_block).withColumns(
        {"value": value, "odd": has_summary & col("odd")}
    )
    is_single_line = col("whole") & ~col("quotes_whole_lines")
    single_line_df = lines.where(is_single_line | ~has_summary).select(
        rtrim("value", lit("\r")).alias("record"), FILE_POSITION_COLUMN
    )
    records = single_line_df.unionByName(
        _merge_multiline_records(lines.where(~is_single_line | ~has_summary))
    )
    return records.where(~col("record").eqNullSafe(""))


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block, with its ``first_line`` position and a ``quotes_whole_lines`` flag.

    The flag marks blocks with a complete line inside a quoted field. Lines up to ``head_end`` continue a record that
    began in the earlier block at ``head_block``. A file is excluded if a block ends after a stray or unclosed quote,
    so that the rest of the file is not shuffled to a single task.
    """
    opens_quote = col("odd") & concat("value", lit('"')).rlike(RECORD_PATTERN)
    partial_line = when(~col("whole"), col("position")).alias("partial_line")
    line_groups = lines.groupBy(
        *BLOCK_COLUMNS, partial_line, "odd", opens_quote.alias("opens")
    )
    line_groups = line_groups.agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )

    # An alternating sum of the complete-line counts before each odd line gives the count between pairs of odd lines.
    block_window = Window.partitionBy(*BLOCK_COLUMNS)
    running_window = block_window.orderBy("partial_line")
    num_complete = (
        col("partial_line")
        - F.min("first").over(block_window)
        + 1
        - count("partial_line").over(running_window)
    )
    line_groups = line_groups.withColumn(
        "passed",
        when(count_if("odd").over(running_window) % 2 == 0, num_complete).otherwise(
            -num_complete
        ),
    )
    odd_line_pos = when(col("odd"), col("partial_line"))
    blocks = line_groups.groupBy(*BLOCK_COLUMNS).agg(
        F.min("first").alias("first_line"),
        F.max("last").alias("last_line"),
        (F.max("last") - F.min("first") + 1 - count("partial_line")).alias(
            "whole_lines"
        ),
        F.sum(when(col("odd"), col("passed")).otherwise(0)).alias("between"),
        count(odd_line_pos).alias("odd_lines"),
        F.min(odd_line_pos).alias("first_odd"),
        max_by("opens", odd_line_pos).alias("last_opens"),
    )

    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("file_block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_in_quotes = zeroifnull(F.sum("odd_lines").over(preceding_window)) % 2 == 1
    flipped_parity_count = col("between") + col("odd_lines") % 2 * col("whole_lines")
    blocks = blocks.withColumns(
        {
            "quotes_whole_lines": flipped_parity_count
            != when(starts_in_quotes, col("whole_lines")).otherwise(0),
            "head_end": when(starts_in_quotes, coalesce("first_odd", "last_line")),
            "head_block": F.max(
                when(col("odd_lines") > 0, col("file_block_start"))
            ).over(preceding_window),
            "stray": (starts_in_quotes != (col("odd_lines") % 2 == 1))
            & ~col("last_opens"),
        }
    )
    is_valid_file = (count_if("stray").over(file_window) == 0) & (
        F.sum("odd_lines").over(file_window) % 2 == 0
    )
    blocks = blocks.withColumn("sound", is_valid_file).where("sound")
    return blocks.select(
        *BLOCK_COLUMNS, "first_line", "quotes_whole_lines", "head_end", "head_block"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records, partitioned by the block where each record starts. Malformed records become null."""
    start_block = when(col("position") <= col("head_end"), col("head_block")).otherwise(
        col("file_block_start")
    )
    order_by = ["file_block_start", "position"]
    running_window = (
        Window.partitionBy("file_path", "home")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines = lines.withColumn("home", start_block)
    lines = lines.withColumn(
        "starts", (count_if("odd").over(running_window) % 2 == 1) == col("odd")
    )
    records = lines.withColumn(
        "number", count_if("starts").over(running_window)
    ).groupBy("file_path", "home", "number")
    records = records.agg(
        sort_array(collect_list(struct(*order_by, "value"))).alias("lines")
    )
    text = regexp_replace(
        array_join("lines.value", "\n", null_replacement='"'), r"\r\z", ""
    )
    position = struct(
        "file_path", *[col("lines")[0][name].alias(name) for name in order_by]
    )
    return records.select(
        when(text.rlike(RECORD_PATTERN), text).alias("record"),
        position.alias(FILE_POSITION_COLUMN),
    )
