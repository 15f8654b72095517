"""Lossless reading and writing of CSV files with a header, resolving columns by name."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    from_csv,
    isnull,
    lit,
    regexp_count,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tierhouse.operators.frames import require_columns, union_all
from tierhouse.sources.csv_records import split_records
from tierhouse.sources.file_order import (
    FILE_POSITION_COLUMN,
    number_by_file_position,
    file_position,
)
from tierhouse.storage.files import Folder
from tierhouse.storage.parallel import run_in_parallel
from tierhouse.storage.scratch import materialize_with_metrics
from tierhouse.storage.warehouse import TABLE_COMPRESSION

# RFC 4180: quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Holds the raw text of a record with too many or too few fields.
CORRUPT_RECORD_COLUMN = "broken_record"
STRICT_READ_OPTIONS = {
    "enforceSchema": False,
    "columnPruning": False,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# Holds the path of a large file that could not be split into records and must be re-read unsplit.
UNSPLIT_COLUMN = "_uncut"


class MalformedCsvError(ValueError):
    """Raised when a CSV file has ambiguous record or field boundaries."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder. Nulls become empty fields and empty strings are quoted."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    number_as: str | None = None,
    *,
    keep_broken: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Parse CSV files once and return ``columns`` materialized as strings. Column order may vary between files.

    A missing column or an unclosed quote fails the read. So does a record with the wrong number of fields, unless
    ``keep_broken`` is set, which puts its raw text in ``broken_record`` and nulls its data columns. If given,
    ``number_as`` names a column that numbers the records in file order. Large files are split across tasks, which
    takes two extra scans if fields may contain ``line_breaks``.
    """
    files = spark.read.text(path).inputFiles()
    if not files:
        raise FileNotFoundError(f"{path} holds no file")
    by_header = _group_paths_by_header(spark, files)
    large_files = _find_large_files(spark, files) if line_breaks else set()
    metric_exprs = {
        "broken": count(CORRUPT_RECORD_COLUMN),
        "suspect": count_if("_swallows"),
        "uncut": collect_set(UNSPLIT_COLUMN),
    }
    while True:
        df = union_all(
            _read_fields(spark, *group, columns, large_files, line_breaks)
            for group in by_header.items()
        )
        df = (
            number_by_file_position(df, files, number_as)
            if number_as
            else df.drop(FILE_POSITION_COLUMN)
        )
        df, metrics = materialize_with_metrics(df, TABLE_COMPRESSION, **metric_exprs)
        if not metrics["uncut"]:
            break
        for file in metrics["uncut"]:
            large_files.remove(_normalize_path(unquote(file)))

    if metrics["suspect"]:
        _require_closed_quotes(spark, path)
    if metrics["broken"] and not keep_broken:
        raise MalformedCsvError(
            f"{metrics['broken']} records in {path} have a wrong number of fields"
        )
    df = df.drop("_swallows", UNSPLIT_COLUMN)
    return df if keep_broken else df.drop(CORRUPT_RECORD_COLUMN)


def _read_fields(
    spark: SparkSession,
    header: str,
    paths: Sequence[str],
    columns: Sequence[str],
    large_files: set[str],
    line_breaks: bool,
) -> DataFrame:
    """Read files that share a header, returning each record's ``columns``, file position and error indicators."""
    names = next(csv.reader([header.lstrip(BYTE_ORDER_MARK)]))
    require_columns(names, columns, paths[0])
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, CORRUPT_RECORD_COLUMN)]
    )
    # An unclosed quote merges the following records into a corrupt record or into the last field.
    is_suspect = coalesce(CORRUPT_RECORD_COLUMN, f"`{names[-1]}`").rlike(
        rf"[\r\n](?:[^\r\n,]*+,){{{len(names) - 1}}}"
    )
    fields = [
        when(isnull(CORRUPT_RECORD_COLUMN), col(name)).alias(name) for name in columns
    ]
    dfs = _parse_records(spark, paths, schema, large_files, line_breaks)
    return union_all(
        df.select(
            *fields,
            CORRUPT_RECORD_COLUMN,
            is_suspect.alias("_swallows"),
            UNSPLIT_COLUMN,
            FILE_POSITION_COLUMN,
        )
        for df in dfs
    )


def _parse_records(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    large_files: set[str],
    line_breaks: bool,
) -> list[DataFrame]:
    """Parse records with their file positions, splitting ``large_files`` and using Spark's CSV reader for the rest."""
    # By default, quoted empty strings are also read as null. A null sentinel that matches no field prevents this.
    options = {**CSV_OPTIONS, **STRICT_READ_OPTIONS, "nullValue": uuid4().hex}
    dfs = []
    if split_paths := [path for path in paths if _normalize_path(path) in large_files]:
        fields = from_csv("record", schema.toDDL(), options).alias("fields")
        failed_path = when(
            isnull("record"), col(f"{FILE_POSITION_COLUMN}.file_path")
        ).alias(UNSPLIT_COLUMN)
        records = split_records(spark, split_paths, fields=len(schema) - 1)
        dfs.append(
            records.select(fields, failed_path, FILE_POSITION_COLUMN).select(
                "fields.*", UNSPLIT_COLUMN, FILE_POSITION_COLUMN
            )
        )
    if unsplit_paths := [
        path for path in paths if _normalize_path(path) not in large_files
    ]:
        reader = spark.read.options(**options, multiLine=line_breaks).schema(schema)
        dfs.append(
            reader.csv(unsplit_paths).select(
                "*", lit(None).cast("string").alias(UNSPLIT_COLUMN), file_position()
            )
        )
    return dfs


def _find_large_files(spark: SparkSession, files: Sequence[str]) -> set[str]:
    """Return the uncompressed files that exceed ``spark.sql.files.maxPartitionBytes``."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    paths = [unquote(file) for file in files]
    sizes = run_in_parallel(
        spark, [Folder(spark, path).splittable_bytes for path in paths]
    )
    return {
        _normalize_path(path)
        for path, size in zip(paths, sizes)
        if size > max_partition_bytes
    }


def _normalize_path(path: str) -> str:
    return re.sub(":/+", ":/", path)


def _group_paths_by_header(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, list[str]]:
    """Group files by header, since Spark applies one header to all files. Only each file's first line is read."""
    paths = [unquote(file) for file in files]
    groups = defaultdict(list)
    for path, header in zip(
        paths,
        run_in_parallel(spark, [Folder(spark, path).first_line for path in paths]),
    ):
        groups[header].append(path)
    return groups


def _require_closed_quotes(spark: SparkSession, path: str) -> None:
    quote_count = F.sum(regexp_count("value", lit('"'))).alias("quotes")
    unclosed = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(quote_count)
        .where("quotes % 2 = 1")
        .first()
    )
    if unclosed:
        raise MalformedCsvError(
            f"{unclosed.file_path} has a quote that is never closed"
        )
