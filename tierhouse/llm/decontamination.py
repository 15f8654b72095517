"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The n-gram with the minimum hash in each sliding window of words is selected as a fingerprint, so two texts that
share a window also share its fingerprint. Documents and benchmark items are joined on fingerprints, and each
candidate match is extended word by word in both directions to verify that it covers a full window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from tierhouse.llm.arrays import (
    to_list_array,
    mix64,
    concat_ranges,
    run_start_mask,
    rolling_hashes,
    rolling_argmin,
)
from tierhouse.llm.corpus import Columns, prepare_documents, map_texts, salted_join
from tierhouse.llm.texts import ALPHANUMERIC_TABLE, WordBatch
from tierhouse.storage.scratch import materialize, materialize_with_metrics

# Size of the bitmap that filters out most fingerprints before the join (8 MB regardless of benchmark size).
FILTER_BITS = 1 << 26

# A fingerprint applies to windows of ``span`` words. ``after`` holds the words starting at ``position`` and
# ``before`` holds the preceding words in reverse order, both limited to what such a window can cover.
FINGERPRINTS_TYPE = "array<struct<hash: bigint, span: int, position: int, before: array<binary>, after: array<binary>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, sorted ``hit_words`` positions and sorted matching ``item_ids``.

    Text is split on ASCII punctuation, control characters and spaces, and A-Z is lowercased. A word is a hit if it is
    part of a run matching ``window`` consecutive words of a ``benchmark`` item (``item_id, text``), or all of a
    shorter item. Results are exact for texts of any length; ``ngram_size`` only affects performance.

    Null and empty texts have no words and never match. Items with a null id produce hits but are not listed, and
    duplicate items are listed once. See :mod:`tierhouse.llm` for how null and duplicate document ids are handled.
    """
    if window < 1 or ngram_size < 1:
        raise ValueError("window and gram must be positive")
    items, metrics = materialize_with_metrics(
        _fingerprint_benchmark_items(benchmark, window, ngram_size),
        spans=collect_set("span"),
    )
    spans = sorted(metrics["spans"]) or [window]
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_bitmap_filter(items))

    def may_match(hashes: np.ndarray, *_: object) -> np.ndarray:
        bits = hashes % FILTER_BITS
        return (bitmap.value[(bits >> 6).view(np.int64)] >> (bits & 63) & 1).astype(
            bool
        )

    def fingerprint_documents(batch: pa.RecordBatch) -> Columns:
        words = WordBatch.of(batch["text"], ALPHANUMERIC_TABLE)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "prints": _winnow(words, spans, ngram_size, may_match),
        }

    schema = f"doc_id bigint, n_words bigint, prints {FINGERPRINTS_TYPE}"
    doc_fingerprints = materialize(
        map_texts(prepare_documents(docs), fingerprint_documents, schema)
    )
    item_fingerprints = items.select(
        "hash", "span", "item_id", struct("before", "after").alias("item")
    )
    candidates = salted_join(
        doc_fingerprints.select("doc_id", inline("prints")),
        item_fingerprints,
        ["hash", "span"],
        spread_by="doc_id",
    )

    start = col("position") - _common_prefix_length("before", "item.before")
    end = col("position") + _common_prefix_length("after", "item.after")
    hits = candidates.withColumns({"start": start, "end": end}).where(
        col("end") - col("start") >= col("span")
    )
    positions = array_distinct(flatten(collect_set(sequence("start", col("end") - 1))))
    hits_by_doc = hits.groupBy("doc_id").agg(
        positions.alias("hit_words"), collect_set("item_id").alias("item_ids")
    )
    sorted_arrays = [
        sort_array(coalesce(name, array())).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return doc_fingerprints.join(hits_by_doc, "doc_id", "left").select(
        "doc_id", "n_words", *sorted_arrays
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _winnow(
    words: WordBatch,
    spans: Sequence[int],
    ngram_size: int,
    predicate: Callable[..., np.ndarray],
) -> pa.ListArray:
    """Return each text's fingerprints that satisfy ``predicate(hashes, rows, span)``."""
    word_hashes, fingerprints = words.hashes(), []
    for span in spans:
        size = min(ngram_size, span)
        ngram_hashes = rolling_hashes(word_hashes, size)
        rows, starts = words.windows(span)
        min_indices = rolling_argmin(ngram_hashes, span - size + 1)[starts]
        run_starts = np.flatnonzero(run_start_mask(min_indices))
        rows = rows[run_starts]
        min_indices = min_indices[run_starts]
        hashes = mix64(ngram_hashes[min_indices])
        mask = predicate(hashes, rows, span)
        fingerprints.append(
            [
                rows[mask],
                min_indices[mask],
                hashes[mask].view(np.int64),
                np.full(mask.sum(), span),
            ]
        )

    fingerprints = np.concatenate(fingerprints, axis=1)
    rows, min_indices, hashes, span = fingerprints[:, np.argsort(fingerprints[0])]
    positions = min_indices - words.bounds[rows]
    strings = words.to_arrow()
    n_before = np.minimum(np.maximum(span - ngram_size, 0), positions)
    n_after = np.minimum(span, words.bounds[rows + 1] - min_indices)
    fields = {
        "hash": hashes,
        "span": span,
        "position": positions,
        "before": to_list_array(
            strings.take(-concat_ranges(1 - min_indices, n_before)), n_before
        ),
        "after": to_list_array(
            strings.take(concat_ranges(min_indices, n_after)), n_after
        ),
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.bincount(rows, minlength=len(words.counts)),
    )


def _fingerprint_benchmark_items(
    benchmark: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    def fingerprint_items(batch: pa.RecordBatch) -> Columns:
        words = WordBatch.of(batch["text"], ALPHANUMERIC_TABLE)
        item_spans = np.clip(words.counts, 1, window)
        fingerprints = _winnow(
            words,
            np.unique(item_spans).tolist(),
            ngram_size,
            lambda _, rows, span: item_spans[rows] == span,
        )
        return {"item_id": batch["item_id"], "prints": fingerprints}

    items = benchmark.select("item_id", col("text").cast("string")).where(
        col("text").isNotNull()
    )
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, prints {FINGERPRINTS_TYPE}"
    return (
        map_texts(items, fingerprint_items, schema)
        .select("item_id", inline("prints"))
        .drop("position")
        .distinct()
    )


def _build_bitmap_filter(items: DataFrame) -> np.ndarray:
    bits = items.select(pmod("hash", lit(FILTER_BITS)).cast("int").alias("bit"))
    blocks = bits.groupBy(shiftright("bit", 6)).agg(
        bit_or(expr("shiftleft(1L, bit % 64)"))
    )
    block_indices, values = blocks.toArrow().columns
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[block_indices.to_numpy()] = values.to_numpy()
    return bitmap.view(np.uint64)
