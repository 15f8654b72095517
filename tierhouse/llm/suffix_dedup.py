"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

A suffix array of the whole corpus would be many times its size, and nearly all of it would index text that never
repeats. Suffixes are therefore first partitioned by their *seed*, a minimizer: the shorter substring with the lowest
hash within their first ``length`` bytes. Suffixes with a common ``length``-byte prefix have the same seed. Adjacent
suffixes usually do too, so they are shuffled together as one text *segment*. Segments whose seed occurs in no other
document cannot be duplicates and are filtered out. The rest are partitioned by seed and suffix-sorted block by block.

The sorting method is that of Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, struct, when

from tierhouse.llm.arrays import (
    SPLITMIX_GAMMA,
    to_list_array,
    slice_by_weight,
    lengths_to_offsets,
    merge_spans,
    mix64,
    reduce_by_run,
    parent_indices,
    concat_ranges,
    run_start_mask,
    rolling_argmin,
)
from tierhouse.llm.corpus import (
    Columns,
    find_exact_duplicates,
    coalesce_batches,
    prepare_documents,
    map_batches,
    map_texts,
    split_text_batches,
)
from tierhouse.llm.repeats import is_shared, find_shared_hashes
from tierhouse.llm.texts import TextBatch, sliding_uint64
from tierhouse.storage.scratch import materialize

# The initial buckets group suffixes by their first QGRAM_SIZE bytes.
QGRAM_SIZE = 5
# Bits per field when two bucket pointers and a position are packed into one integer sort key.
POINTER_BITS = 21
SUFFIXES_PER_STEP = 1 << 15

SEGMENTS_PER_BATCH = 100_000
# A seed with more distinct segments than this in one batch is salted across all tasks.
HOT_SEED_THRESHOLD = 16

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every ``length``-byte UTF-8 substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never span documents; repeats within one document are kept.
    Returns one row per document with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and
    ``end`` byte offsets) and ``kept``, which is binary because a span may split a character. Texts shorter than
    ``length``, including null or empty ones, have nothing removed, and long texts are never truncated. Null and
    duplicate ids are handled as described in :mod:`tierhouse.llm`. The result is exact: hashes only determine where
    substrings are compared.
    """
    if not 8 <= length <= 1000:
        raise ValueError("length must be between 8 and 1000 bytes")
    docs = prepare_documents(docs)
    exact_duplicates, corpus_size = find_exact_duplicates(docs)
    unique_docs = docs.join(exact_duplicates, "doc_id", "left_anti")
    estimated_seeds = 2 * corpus_size / (length - _seed_length(length) + 2)
    shared_seeds = _materialize_and_free_shuffles(
        find_shared_hashes(
            unique_docs, partial(_extract_seeds, length=length), estimated_seeds
        )
    )

    # The remaining steps form a single plan so that the joins reuse one shuffle of the texts. A task's output routing
    # depends on its batches, so its input is sorted to keep task retries deterministic.
    segments = map_batches(
        docs.join(shared_seeds.hint("merge"), "doc_id"),
        partial(_route_segments, length=length),
        "route int, is_split boolean, doc_id bigint, starts array<int>, size int, text binary",
    )
    matches = map_texts(
        segments.repartition("route").sortWithinPartitions("route", "doc_id", "starts"),
        partial(_compare_suffixes, length=length),
        "doc_id bigint, starts array<int>, offset int, size int, open_string binary",
    )
    annotated_docs = docs.join(
        _group_repeats_by_document(matches), "doc_id", "left"
    ).join(exact_duplicates, "doc_id", "left")
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return map_texts(
        annotated_docs, partial(_remove_duplicate_spans, length=length), schema
    )


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bucket pointer in a suffix array sorted to at least ``depth`` bytes.

    Suffixes are first bucketed by their leading q-gram. A bucket with a common prefix of ``offset`` bytes is then
    sorted by the pointers of the suffixes ``offset`` positions later, and its sub-buckets are refined recursively.
    Pointers are updated in place, so each sort benefits from all earlier refinement. A q-gram that runs past the
    end is zero-padded, so a total order requires a depth of one q-gram more than the longest repeat.
    """
    size, mask = len(data), (1 << POINTER_BITS) - 1
    if size + QGRAM_SIZE > mask:
        raise ValueError(f"a block must be smaller than {mask - QGRAM_SIZE} bytes")
    # Sentinels past the end get the smallest pointers, descending, so a suffix sorts before those it is a prefix of.
    pointers = np.concatenate([np.full(size, QGRAM_SIZE), np.arange(QGRAM_SIZE)[::-1]])

    def refine_buckets(suffixes: np.ndarray, keys: np.ndarray, offset: int) -> None:
        """Sort whole buckets by keys that distinguish the first ``offset`` bytes of their suffixes."""
        sorted_keys = np.sort(keys << POINTER_BITS | suffixes)
        suffixes = sorted_keys & mask
        bucket_starts = np.flatnonzero(run_start_mask(sorted_keys >> POINTER_BITS))
        sizes = np.diff(bucket_starts, append=len(sorted_keys))
        parent_pointers = pointers[suffixes[bucket_starts]]
        parent_starts = np.maximum.accumulate(
            np.where(run_start_mask(parent_pointers), bucket_starts, 0)
        )
        pointers[suffixes] = np.repeat(
            parent_pointers + bucket_starts - parent_starts, sizes
        )
        if offset >= depth:
            return
        unsorted = suffixes[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        bounds = lengths_to_offsets(sizes)
        for buckets in slice_by_weight(sizes, SUFFIXES_PER_STEP):
            group = unsorted[bounds[buckets.start] : bounds[buckets.stop]]
            refine_buckets(
                group,
                pointers[group] << POINTER_BITS | pointers[group + offset],
                offset + QGRAM_SIZE,
            )

    refine_buckets(
        np.arange(size),
        (sliding_uint64(data).copy().byteswap() >> 8 * (8 - QGRAM_SIZE)).view(np.int64),
        QGRAM_SIZE,
    )
    return pointers[:size] - QGRAM_SIZE


def _materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a small result and have Spark eagerly clean up its large upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _seed_length(length: int) -> int:
    return 8 * max(1, length // 16)


def _find_segments(texts: TextBatch, length: int) -> Columns:
    """Return the ``row``, ``start``, ``size`` and ``seed`` of each maximal span whose substrings share one seed."""
    hashes = chunk_hashes = sliding_uint64(texts.data) * SPLITMIX_GAMMA
    for shift in range(8, _seed_length(length), 8):
        hashes = hashes[:-8] * SPLITMIX_GAMMA + chunk_hashes[shift:]
    seed_positions = rolling_argmin(hashes, length - _seed_length(length) + 1)
    is_segment_start = run_start_mask(seed_positions)
    is_segment_start[texts.bounds[texts.bounds < len(seed_positions)]] = True
    starts = np.flatnonzero(is_segment_start)
    rows = texts.rows_at(starts)
    sizes = np.minimum(
        np.diff(starts, append=len(seed_positions)) + length - 1,
        texts.bounds[rows + 1] - starts,
    )
    has_min_length = sizes >= length
    return {
        "row": rows[has_min_length],
        "start": starts[has_min_length],
        "size": sizes[has_min_length],
        "seed": mix64(hashes[seed_positions[starts[has_min_length]]]),
    }


def _extract_seeds(batch: pa.RecordBatch, length: int) -> Columns:
    segments = _find_segments(TextBatch.of(batch["text"]), length)
    is_run_start = run_start_mask(segments["row"], segments["seed"])
    return {
        "doc_id": batch["doc_id"].to_numpy()[segments["row"][is_run_start]],
        "hash": segments["seed"][is_run_start],
    }


def _extract_shared_segments(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts = TextBatch.of(batch["text"])
    segments = _find_segments(texts, length)
    has_shared_seed = is_shared(segments["seed"], batch)
    rows = segments["row"][has_shared_seed]
    starts = segments["start"][has_shared_seed]
    sizes = segments["size"][has_shared_seed]
    # In periodic text every byte starts a segment, so expand the positions in chunks to bound memory use.
    chunks = [
        texts.data[concat_ranges(starts[chunk_slice], sizes[chunk_slice])]
        for chunk_slice in slice_by_weight(sizes, len(texts.data))
    ]
    return pa.record_batch(
        {
            "seed": segments["seed"][has_shared_seed],
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "start": starts - texts.bounds[rows],
            "text": TextBatch(
                np.frombuffer(b"".join(chunks), np.uint8), lengths_to_offsets(sizes)
            ).to_arrow(),
        }
    )


def _route_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Assign each shared segment a ``route`` partition key.

    To limit skew, identical segments in a batch are sent for comparison only from the document with the smallest id.
    """
    for batch in coalesce_batches(
        (
            _extract_shared_segments(batch, length)
            for batch in split_text_batches(batches)
        ),
        SEGMENTS_PER_BATCH,
    ):
        batch = batch.append_column("code", batch["text"].dictionary_encode().indices)
        codes = batch["code"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        sort_order = np.argsort(codes, kind="stable")
        is_first_doc = doc_ids == reduce_by_run(
            np.minimum, doc_ids, sort_order, run_start_mask(codes[sort_order])
        )
        yield _route_by_seed(batch.take(sort_order[is_first_doc[sort_order]]))
        yield _route_by_document(batch.filter(~is_first_doc))


def _route_by_seed(segments: pa.RecordBatch) -> Columns:
    """Return one row per run of identical segments, routed by seed.

    Segments of a hot seed are salted. One stays unsalted to signal to the seed's own task that the seed was split.
    """
    run_starts = np.flatnonzero(run_start_mask(segments["code"].to_numpy()))
    seeds, doc_ids, starts = (
        segments[name].to_numpy()[run_starts] for name in ("seed", "doc_id", "start")
    )
    _, first_indices, seed_indices, seed_counts = np.unique(
        seeds, return_index=True, return_inverse=True, return_counts=True
    )
    is_split = seed_counts[seed_indices] > HOT_SEED_THRESHOLD
    routes = np.where(is_split, mix64(mix64(doc_ids) + starts.astype(np.uint64)), seeds)
    routes[first_indices] = seeds[first_indices]
    texts = segments["text"].take(run_starts)
    return {
        "route": routes.astype(np.int32),
        "is_split": is_split,
        "doc_id": doc_ids,
        "starts": to_list_array(
            segments["start"], np.diff(run_starts, append=len(segments))
        ),
        "size": pc.binary_length(texts),
        "text": texts,
    }


def _route_by_document(segments: pa.RecordBatch) -> Columns:
    """Route known duplicate segments by document, merging overlaps and dropping their text."""
    doc_ids, doc_indices = np.unique(segments["doc_id"].to_numpy(), return_inverse=True)
    packed_starts = doc_indices << 32 | segments["start"].to_numpy()
    starts, ends = merge_spans(
        packed_starts, packed_starts + pc.binary_length(segments["text"]).to_numpy()
    )
    return {
        "route": mix64(doc_ids[starts >> 32]).astype(np.int32),
        "is_split": np.zeros(len(starts), bool),
        "doc_id": doc_ids[starts >> 32],
        "starts": to_list_array(starts.astype(np.int32), np.ones_like(starts)),
        "size": ends - starts,
        "text": pa.repeat(b"", len(starts)),
    }


def _compare_suffixes(block: pa.RecordBatch, length: int) -> Columns:
    """Find a block's substrings that also occur in an earlier document by comparing adjacent suffix array entries.

    Each match covers ``size`` bytes at ``offset`` within a segment. If a seed may span other blocks, the first local
    occurrences of its substrings are also returned as unresolved candidates, with their bytes in ``open_string``.
    """
    texts = TextBatch.of(block["text"])
    doc_ids = block["doc_id"].to_numpy()
    routes = block["route"].to_numpy()
    counts = np.maximum(np.diff(texts.bounds) - length + 1, 0)
    rows = parent_indices(counts)
    positions = concat_ranges(texts.bounds[:-1], counts)
    substrings = np.ndarray(
        len(texts.data), f"S{length}", np.pad(texts.data, (0, length)), strides=(1,)
    )
    suffix_array = np.argsort(compute_bucket_pointers(texts.data, length)[positions])
    min_doc_ids = reduce_by_run(
        np.minimum,
        doc_ids[rows],
        suffix_array,
        run_start_mask(substrings[positions[suffix_array]]),
    )
    is_repeat = min_doc_ids < doc_ids[rows]

    split_routes = np.append(
        routes[block["is_split"].to_numpy(zero_copy_only=False)], routes[[0, -1]]
    )
    is_unresolved = ~is_repeat & np.isin(routes, split_routes)[rows]
    run_starts, run_ends = merge_spans(positions[is_repeat], positions[is_repeat] + 1)
    resolved_rows = np.flatnonzero(counts == 0)
    unresolved_positions = positions[is_unresolved]

    output_rows = np.concatenate(
        [resolved_rows, texts.rows_at(run_starts), rows[is_unresolved]]
    )
    unresolved_sizes = np.full(len(unresolved_positions), length)
    unresolved_strings = TextBatch(
        substrings[unresolved_positions].view(np.uint8),
        lengths_to_offsets(unresolved_sizes),
    ).to_arrow()
    return {
        "doc_id": doc_ids[output_rows],
        "starts": block["starts"].take(output_rows),
        "offset": np.concatenate(
            [texts.bounds[resolved_rows], run_starts, unresolved_positions]
        )
        - texts.bounds[output_rows],
        "size": np.concatenate(
            [
                block["size"].to_numpy()[resolved_rows],
                run_ends - run_starts + length - 1,
                unresolved_sizes,
            ]
        ),
        "open_string": pa.concat_arrays(
            [
                pa.nulls(len(output_rows) - len(unresolved_positions), pa.binary()),
                unresolved_strings,
            ]
        ),
    }


def _group_repeats_by_document(matches: DataFrame) -> DataFrame:
    """Resolve candidates across blocks and collect each document's repeated spans.

    Each block contributes candidates from only one document per ``open_string``.
    """
    is_resolved = col("open_string").isNull()
    min_doc_id = F.min("doc_id").over(
        Window.partitionBy("open_string", when(is_resolved, col("doc_id")))
    )
    repeats = matches.withColumn("earliest", min_doc_id).where(
        is_resolved | (col("earliest") < col("doc_id"))
    )
    span = struct((col("start") + col("offset")).alias("start"), "size")
    return (
        repeats.withColumn("start", explode("starts"))
        .groupBy("doc_id")
        .agg(collect_list(span).alias("repeats"))
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, length: int) -> Columns:
    """Remove the ``repeats`` spans, and the entire text of exact duplicates with at least ``length`` bytes."""
    texts = TextBatch.of(batch["text"])
    repeats = batch["repeats"].flatten()
    sizes = np.diff(texts.bounds)
    duplicate_rows = np.flatnonzero(
        batch["is_copy"].is_valid().to_numpy(zero_copy_only=False) & (sizes >= length)
    )
    rows = np.concatenate(
        [batch["repeats"].value_parent_indices().to_numpy(), duplicate_rows]
    )
    # Leave a gap after each text so that spans from adjacent texts are not merged.
    padded_offsets = texts.bounds + np.arange(len(texts.bounds))
    starts = padded_offsets[rows] + np.concatenate(
        [repeats.field("start").to_numpy(), np.zeros_like(duplicate_rows)]
    )
    starts, ends = merge_spans(
        starts,
        starts
        + np.concatenate([repeats.field("size").to_numpy(), sizes[duplicate_rows]]),
    )
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": sizes,
        "spans": to_list_array(spans, np.bincount(rows, minlength=len(batch))),
        "kept": texts.without(starts - rows, ends - rows).to_arrow(),
    }
