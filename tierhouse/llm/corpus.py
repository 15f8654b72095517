"""Helpers for reading a corpus and running NumPy code over its texts in size-bounded batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.llm.arrays import slice_by_weight
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.storage.scratch import materialize, materialize_with_metrics

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Bytes of text that a task processes per batch. Temporary arrays use tens of times as much memory.
BATCH_BYTES = 1 << 20
# Arrow batch size for JVM-to-Python transfer, unless set in the session. Both sides hold several copies of a batch.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_SIZE = "12m"

# Each row represents a whole document or conversation turn, so the row threshold for salting a key is low.
MIN_HOT_ROWS = 250

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Output columns by name, each a NumPy array, an Arrow array or a list.
Columns = Mapping[str, Any]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each non-null ``doc_id``, breaking ties by the greatest row JSON.

    The duplicate check reads only the ids, so texts are not shuffled when the ids are already unique.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if not docs.groupBy("doc_id").count().where(col("count") > 1).count():
        return docs
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        rows.groupBy("doc_id")
        .agg(max_by("row", struct("text", to_json("row"))).alias("row"))
        .select("row.*")
    )


def prepare_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, deduplicating by id and treating null text as empty."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_columns)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys by the ``spread_by`` column."""
    hot_keys = HotKeys.find(df, keys, min_rows=MIN_HOT_ROWS)
    return lookup(df, lookup_df, keys, spread_by=[spread_by], how=how, hot=hot_keys)


def find_exact_duplicates(docs: DataFrame) -> tuple[DataFrame, int]:
    """Find documents whose text is identical to that of a document with a smaller id.

    Returns the duplicates as ``doc_id, is_copy``, and the total size of all input texts in bytes.
    """
    digest = unhex(sha2("text", 256))
    size = octet_length("text")
    digests = docs.select("doc_id", digest.alias("digest"), size.alias("size"))
    digests, metrics = materialize_with_metrics(digests, size=F.sum("size"))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("members")
    )
    members = salted_join(
        digests, groups.where(col("members") > 1), ["digest"], spread_by="doc_id"
    )
    duplicates = members.where(col("doc_id") > col("first")).select(
        "doc_id", lit(True).alias("is_copy")
    )
    return materialize(duplicates), metrics["size"] or 0


def split_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``batch_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), batch_bytes
        ):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least ``min_rows`` rows. The last may be smaller, but is never empty."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_rows = 0
            yield combined
    if buffered_rows:
        yield pa.concat_batches(buffer)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the column mappings it yields to the types of ``schema``."""
    if df.sparkSession.conf.get(TRANSFER_SETTING, None) is None:
        df.sparkSession.conf.set(TRANSFER_SETTING, TRANSFER_SIZE)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        # The Python worker is reused, and its next task may need this memory for NumPy.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of ``df``, whose ``text`` column must be non-null."""
    return map_batches(
        df, lambda batches: map(func, split_text_batches(batches, batch_bytes)), schema
    )
