"""Detection of fingerprints that occur in more than one document.

A corpus has about as many fingerprints as words, so they are shuffled as packed arrays, one row per batch and hash
partition. Each batch is first checked for duplicates on the map side, and only a fingerprint's occurrences in its
first document are partitioned by hash. The rest are known duplicates (``settled``) and are partitioned by document,
so a passage shared by most documents causes no more skew than a partial aggregate would. A retried task must receive
its documents in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierhouse.llm.arrays import to_list_array, mix64, reduce_by_run, run_start_mask
from tierhouse.llm.corpus import (
    Columns,
    coalesce_batches,
    map_batches,
    split_text_batches,
)
from tierhouse.llm.texts import TextBatch

# Number of items a task holds in memory at a time, on either side of a shuffle.
FINGERPRINTS_PER_TASK = 600_000
RESULTS_PER_TASK = 3_000_000

# Serialized column types. All 64 bits of ``hash`` determine the partition, but only the lower 32 are shuffled.
PACKED_DTYPES = {
    "doc_id": np.int64,
    "hash": np.int32,
    "check": np.uint64,
    "start": np.int32,
    "settled": np.bool_,
}

Fingerprinter = Callable[[pa.RecordBatch], Columns]


def find_shared_hashes(
    docs: DataFrame, fingerprint_fn: Fingerprinter, estimated_count: float
) -> DataFrame:
    """Return ``doc_id, shared`` for documents that share a fingerprint with another; see :func:`is_shared`.

    ``fingerprint_fn`` maps a batch of ``docs`` to ``doc_id`` and an unsigned 64-bit ``hash``, producing about
    ``estimated_count`` fingerprints in total. This is an approximate filter with no false negatives and a false
    positive rate of about 1 in 7,000 unique hashes.
    """
    return _find_repeats(
        docs, fingerprint_fn, estimated_count, ["hash"], "hash", spare_first=False
    ).toDF("doc_id", "shared")


def is_shared(hashes: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the hashes that appear in the batch's ``shared`` column."""
    return pc.is_in(hashes.astype(np.int32), batch["shared"].flatten()).to_numpy(
        zero_copy_only=False
    )


def find_repeated_fingerprints(
    docs: DataFrame, fingerprint_fn: Fingerprinter, estimated_count: float
) -> DataFrame:
    """Return ``doc_id, starts`` for the fingerprints that also occur in a document with a smaller id.

    ``fingerprint_fn`` must also return a ``start`` and a second, independent hash ``check``; 96 bits are compared.
    """
    return _find_repeats(
        docs,
        fingerprint_fn,
        estimated_count,
        ["hash", "check"],
        "start",
        spare_first=True,
    ).toDF("doc_id", "starts")


def _classify_occurrences(
    found: Columns, keys: list[str], spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: duplicate occurrences, and occurrences in the first document with their fingerprint."""
    doc_ids = found["doc_id"]
    order = (
        np.lexsort([found[key] for key in keys])
        if len(keys) > 1
        else np.argsort(found[keys[0]])
    )
    is_run_start = run_start_mask(*(found[key][order] for key in keys))
    min_ids = reduce_by_run(np.minimum, doc_ids, order, is_run_start)
    return (
        min_ids
        < (
            doc_ids
            if spare_first
            else reduce_by_run(np.maximum, doc_ids, order, is_run_start)
        ),
        doc_ids == min_ids,
    )


def _pack_by_partition(
    found: Columns, columns: list[str], route: np.ndarray, num_partitions: int
) -> Columns:
    """Hash-partition the occurrences by ``route`` and pack the given columns into one row per partition."""
    # Rehash even if the key is already a hash, because fingerprints selected by minimum value are far from uniform.
    partition_ids = (mix64(route) >> 32) * num_partitions >> 32
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
    )
    offsets = np.append(
        np.flatnonzero(run_start_mask(partition_ids[order])), len(order)
    )
    packed = {"task": partition_ids[order[offsets[:-1]]]}
    for name in columns:
        values = found[name].astype(PACKED_DTYPES[name])[order]
        packed[name] = TextBatch(
            values.view(np.uint8), offsets * values.itemsize
        ).to_arrow()
    return packed


def _unpack_occurrences(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Columns:
    """Deserialize all of a partition's packed occurrences into one array per column."""
    batches = list(batches)
    buffers = {
        name: b"".join(TextBatch.of(batch[name]).data for batch in batches)
        for name in columns
    }
    return {
        name: np.frombuffer(data, PACKED_DTYPES[name]) for name, data in buffers.items()
    }


def _pack_and_shuffle(
    df: DataFrame,
    pack_fn: Callable[..., Iterator[Columns]],
    columns: list[str],
    num_partitions: int,
) -> DataFrame:
    schema = ", ".join(["task int", *(f"`{name}` binary" for name in columns)])
    return map_batches(df, pack_fn, schema).repartitionById(num_partitions, "task")


def _find_repeats(
    docs: DataFrame,
    fingerprint_fn: Fingerprinter,
    estimated_count: float,
    keys: list[str],
    value_col: str,
    spare_first: bool,
) -> DataFrame:
    """Shuffle occurrences by fingerprint to find duplicates, then group their ``value_col`` values by document."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_hash_partitions, num_result_partitions = (
        max(parallelism, math.ceil(estimated_count / per_task))
        for per_task in (FINGERPRINTS_PER_TASK, RESULTS_PER_TASK)
    )
    shuffle_cols = [
        name
        for name in PACKED_DTYPES
        if name in {"doc_id", "settled", value_col, *keys}
    ]
    result_cols = ["doc_id", value_col]

    def partition_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fingerprint_batches = (
            pa.record_batch(dict(fingerprint_fn(batch)))
            for batch in split_text_batches(batches)
        )
        for batch in coalesce_batches(fingerprint_batches, FINGERPRINTS_PER_TASK):
            occurrences = {name: batch[name].to_numpy() for name in batch.schema.names}
            occurrences["settled"], is_first = _classify_occurrences(
                occurrences, keys, spare_first
            )
            yield _pack_by_partition(
                occurrences,
                shuffle_cols,
                np.where(
                    is_first, occurrences["hash"], occurrences["doc_id"].view(np.uint64)
                ),
                num_hash_partitions,
            )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        occurrences = _unpack_occurrences(batches, shuffle_cols)
        is_duplicate = (
            occurrences["settled"]
            | _classify_occurrences(occurrences, keys, spare_first)[0]
        )
        duplicates = {name: occurrences[name][is_duplicate] for name in result_cols}
        yield _pack_by_partition(
            duplicates, result_cols, duplicates["doc_id"], num_result_partitions
        )

    def group_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        duplicates = _unpack_occurrences(batches, result_cols)
        doc_ids, counts = np.unique(duplicates["doc_id"], return_counts=True)
        yield {
            "doc_id": doc_ids,
            "found": to_list_array(
                duplicates[value_col][np.argsort(duplicates["doc_id"])], counts
            ),
        }

    packed_results = _pack_and_shuffle(
        _pack_and_shuffle(
            docs, partition_fingerprints, shuffle_cols, num_hash_partitions
        ),
        find_duplicates,
        result_cols,
        num_result_partitions,
    )
    return map_batches(
        packed_results, group_by_document, "doc_id bigint, found array<int>"
    )
