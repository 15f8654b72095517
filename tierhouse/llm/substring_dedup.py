"""Word-level substring deduplication by iteratively doubling the window length.

A window can only be a duplicate if the shorter windows inside it are too. Short windows are therefore compared first;
those found in at least two documents are doubled in length and compared again, until no candidates remain or the
target length is reached: 13, 25 and 50 words by default.

The shorter levels need only one position per full window, its *anchor* (minimizer): the start, within the first half,
of the shortest-level window with the minimum hash. Identical windows have identical anchors, and adjacent windows
usually share one, so the only level that scans the whole corpus shuffles about one fingerprint per 13 words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierhouse.llm.arrays import (
    merge_spans,
    mix64,
    run_start_mask,
    rolling_hashes,
    rolling_argmin,
)
from tierhouse.llm.corpus import (
    Columns,
    find_exact_duplicates,
    prepare_documents,
    map_texts,
)
from tierhouse.llm.repeats import (
    is_shared,
    find_repeated_fingerprints,
    find_shared_hashes,
)
from tierhouse.llm.texts import CASE_SENSITIVE_TABLE, TextBatch, WordBatch

# Only used to choose the number of tasks.
BYTES_PER_WORD = 6


def remove_repeated_words(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and repeats within a single document are kept. Returns ``doc_id, text, n_words, n_removed`` for every
    document, preserving the whitespace around the remaining words. Nothing is removed from texts shorter than a
    window, including null or empty ones, and long texts are never truncated. See :mod:`tierhouse.llm` for how null
    and duplicate ids are handled.
    """
    if window < 1 or doublings < 1:
        raise ValueError("window and doublings must be positive")
    lengths = [math.ceil(window / 2**exponent) for exponent in range(doublings, -1, -1)]
    docs = prepare_documents(docs)
    exact_duplicates, size_bytes = find_exact_duplicates(docs)
    estimated_words = size_bytes / BYTES_PER_WORD
    estimated_anchors = 2 * estimated_words / (window - lengths[-2] + 2)

    # Build all levels into one query plan so they reuse a single shuffle of the texts. Each level reads only the
    # documents that still have candidates, and AQE prunes the later levels once none remain. Sort-merge joins keep
    # the documents sorted, so a retried task produces the same batches.
    candidates = docs.join(exact_duplicates, "doc_id", "left_anti")
    for level in range(doublings):
        shared_hashes = find_shared_hashes(
            candidates,
            partial(_hash_anchor_windows, lengths=lengths, level=level),
            estimated_anchors,
        )
        candidates = docs.join(shared_hashes.hint("merge"), "doc_id")
    duplicate_windows = find_repeated_fingerprints(
        candidates, partial(_hash_full_windows, lengths=lengths), estimated_words
    )

    flagged_docs = docs.join(duplicate_windows, "doc_id", "left").join(
        exact_duplicates, "doc_id", "left"
    )
    schema = "doc_id bigint, text binary, n_words bigint, n_removed bigint"
    return map_texts(
        flagged_docs, partial(_remove_duplicate_windows, window=window), schema
    ).withColumn("text", col("text").cast("string"))


def _find_candidate_windows(
    batch: pa.RecordBatch,
    words: WordBatch,
    hashes: np.ndarray,
    lengths: Sequence[int],
    level: int,
) -> Columns:
    """Return the ``row``, ``start`` and ``anchor`` of the full windows whose anchor matched at the previous level."""
    rows, starts = words.windows(lengths[-1])
    anchors = rolling_argmin(
        rolling_hashes(hashes, lengths[0]), lengths[-1] - lengths[-2] + 1
    )[starts]
    is_candidate = (
        is_shared(rolling_hashes(hashes, lengths[level - 1])[anchors], batch)
        if level
        else slice(None)
    )
    return {
        "row": rows[is_candidate],
        "start": starts[is_candidate],
        "anchor": anchors[is_candidate],
    }


def _hash_anchor_windows(
    batch: pa.RecordBatch, lengths: Sequence[int], level: int
) -> Columns:
    words = WordBatch.of(batch["text"], CASE_SENSITIVE_TABLE)
    hashes = words.hashes()
    candidates = _find_candidate_windows(batch, words, hashes, lengths, level)
    is_new_anchor = run_start_mask(candidates["anchor"])
    return {
        "doc_id": batch["doc_id"].to_numpy()[candidates["row"][is_new_anchor]],
        "hash": rolling_hashes(hashes, lengths[level])[
            candidates["anchor"][is_new_anchor]
        ],
    }


def _hash_full_windows(batch: pa.RecordBatch, lengths: Sequence[int]) -> Columns:
    words = WordBatch.of(batch["text"], CASE_SENSITIVE_TABLE)
    hashes = words.hashes()
    candidates = _find_candidate_windows(
        batch, words, hashes, lengths, len(lengths) - 1
    )
    return {
        "doc_id": batch["doc_id"].to_numpy()[candidates["row"]],
        "start": candidates["start"] - words.bounds[candidates["row"]],
        "hash": rolling_hashes(hashes, lengths[-1])[candidates["start"]],
        "check": rolling_hashes(mix64(~hashes), lengths[-1])[candidates["start"]],
    }


def _remove_duplicate_windows(batch: pa.RecordBatch, window: int) -> Columns:
    """Remove the windows at ``starts``, and all words of exact duplicates that have at least ``window`` words."""
    words = WordBatch.of(batch["text"], CASE_SENSITIVE_TABLE)
    rows = batch["starts"].value_parent_indices().to_numpy()
    start_words = batch["starts"].flatten().to_numpy() + words.bounds[rows]
    duplicate_rows = np.flatnonzero(
        batch["is_copy"].is_valid().to_numpy(zero_copy_only=False)
        & (words.counts >= window)
    )
    start_bytes, end_bytes = merge_spans(
        words.starts[np.concatenate([start_words, words.bounds[duplicate_rows]])],
        words.ends[
            np.concatenate([start_words + window, words.bounds[duplicate_rows + 1]]) - 1
        ],
    )
    start_words = np.searchsorted(words.starts, start_bytes)
    end_words = np.searchsorted(words.starts, end_bytes)
    rows = np.searchsorted(words.bounds, start_words, "right") - 1
    return {
        "doc_id": batch["doc_id"],
        # Word offsets include the space appended to each preceding text, so subtract the row index.
        "text": TextBatch.of(batch["text"])
        .without(start_bytes - rows, end_bytes - rows)
        .to_arrow(),
        "n_words": words.counts,
        "n_removed": np.bincount(rows, end_words - start_words, len(batch)).astype(
            np.int64
        ),
    }
