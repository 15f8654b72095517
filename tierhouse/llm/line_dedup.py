"""Boilerplate removal by line-level deduplication within each host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from tierhouse.llm.corpus import prepare_documents, salted_join
from tierhouse.llm.texts import WHITESPACE
from tierhouse.operators.skew import lookup
from tierhouse.storage.scratch import materialize


def remove_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.05,
    min_pages: int = 2,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Drop lines that occur in more than ``max_ratio`` of a host's distinct texts, and in at least ``min_pages``.

    The default ``min_pages`` only requires a line to repeat, so the ratio is the threshold for hosts of any size.

    Identical pages of a host count as one text in both the line counts and the host total, so the body of a
    duplicated page is not mistaken for boilerplate. If ``groups`` provides ``doc_id, component_id`` for every page,
    each component counts as one text instead. Pages that would become blank are left unchanged.

    Takes ``doc_id, host, text`` and returns them for every page, plus ``n_lines`` and ``n_removed``. Every line is
    counted once per text and compared after trimming whitespace. Blank lines and lines at exactly ``max_ratio`` are
    kept. Pages with a null host have no lines removed. A null text is treated as empty and still counts towards its
    host's total. See :mod:`tierhouse.llm` for how null and duplicate ids are handled.
    """
    pages = prepare_documents(pages, "host")
    hashes = transform(split("text", "\n"), _line_hash).alias("hashes")
    hashed_pages = pages.dropna(subset="host").select(
        "doc_id", "host", hashes, xxhash64("text").alias("identity")
    )
    if groups is not None:
        hashed_pages = hashed_pages.drop("identity").join(
            groups.selectExpr("doc_id", "component_id AS identity"), "doc_id"
        )
    hashed_pages = materialize(hashed_pages)
    lines = hashed_pages.withColumn("filled", array_size(array_compact("hashes")))
    lines = (
        lines.select("*", posexplode("hashes").alias("number", "line"))
        .drop("hashes")
        .dropna(subset="line")
    )

    keys = ["host", "line"]
    line_counts = lines.groupBy(*keys).agg(count_distinct("identity").alias("count"))
    repeated_lines = materialize(line_counts.where(col("count") >= min_pages))
    host_totals = hashed_pages.groupBy("host").agg(
        count_distinct("identity").alias("texts")
    )
    line_stats = lookup(repeated_lines, host_totals, ["host"], spread_by=["line"])
    boilerplate = materialize(
        line_stats.where(col("count") / col("texts") > max_ratio).select(*keys)
    )

    dropped_lines = salted_join(
        lines, boilerplate, keys, spread_by="doc_id", how="left_semi"
    )
    dropped_lines = dropped_lines.groupBy("doc_id", "filled").agg(
        collect_list("number").alias("dropped")
    )
    dropped_lines = dropped_lines.where(size("dropped") < col("filled")).drop("filled")

    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    annotated_pages = pages.join(dropped_lines, "doc_id", "left")
    # Wrap the split in a generator so it is evaluated once, regardless of how the optimizer pushes down later filters.
    return annotated_pages.withColumn(
        "lines", explode(array(split("text", "\n")))
    ).select(
        "doc_id",
        "host",
        coalesce(cleaned_text, "text").alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_removed"),
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    return nullif(xxhash64(btrim(line, lit(WHITESPACE.decode()))), xxhash64(lit("")))
