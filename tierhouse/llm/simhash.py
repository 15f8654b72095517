"""Near-duplicate grouping with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments, each of which indexes one hash table. Two fingerprints within a small Hamming
distance are within an even smaller distance in at least one segment, so it is enough to probe a small Hamming ball
around each segment and verify the full distance of the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from tierhouse.llm.arrays import (
    slice_by_weight,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tierhouse.llm.corpus import (
    Columns,
    prepare_documents,
    map_batches,
    map_texts,
    salted_join,
)
from tierhouse.llm.texts import LOWER_CASE_TABLE, WordBatch
from tierhouse.networks.components import connected_components
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.storage.scratch import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

# The fingerprints in each hash table slot are split into blocks of at most 2 ** BLOCK_BITS.
BLOCK_BITS = 9
PAIRS_PER_STEP = 1 << 18


def fingerprint_documents(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    Shingles are ``shingle`` consecutive words of the full text, joined by spaces and ASCII-lowercased; duplicates
    are counted. A text with fewer words is a single shingle, and a null text or one with no words has fingerprint 0.
    Tied bits are 0. See :mod:`tierhouse.llm` for how null and duplicate ids are handled.
    """
    return map_texts(
        prepare_documents(docs),
        partial(_compute_simhashes, shingle=shingle),
        "doc_id bigint, fingerprint bigint",
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, segments: int = 3
) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable via edges of Hamming distance at most ``max_distance``.

    The result is exact for any number of ``segments``; fewer segments mean more probes and fewer candidates to verify.
    Fingerprints are deduplicated before the search, and the full list of pairs is never materialized.
    """
    if not 2 <= segments <= FINGERPRINT_BITS or max_distance < 0:
        raise ValueError(
            "there must be 2 to 64 segments, and the distance cannot be negative"
        )
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    # A retried task may emit different edges for the same components, so materialize them before the shuffle.
    edges = materialize(_build_similarity_edges(distinct, max_distance, segments))
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(components.join(distinct, "fingerprint"))
    labels = members.groupBy("component").agg(F.min("first").alias("smallest"))
    labeled = salted_join(
        members, labels, ["component"], spread_by="fingerprint"
    ).select("fingerprint", "smallest")
    assignments = distinct.join(labeled, "fingerprint", "left")
    assignments = assignments.select(
        "fingerprint", coalesce("smallest", "first").alias("component_id")
    )
    return salted_join(
        fingerprints, assignments, ["fingerprint"], spread_by="doc_id"
    ).select(*fingerprints.columns, "component_id")


def group_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every document. All texts with no words share one group."""
    return group_fingerprints(fingerprint_documents(docs, shingle), max_distance)


def _compute_simhashes(batch: pa.RecordBatch, shingle: int) -> Columns:
    words = WordBatch.of(batch["text"], LOWER_CASE_TABLE).single_spaced()
    shingle_counts = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    rows = parent_indices(shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    last_words = np.minimum(first_words + shingle, words.bounds[rows + 1]) - 1
    spans = map(
        slice, words.starts[first_words].tolist(), words.ends[last_words].tolist()
    )
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(first_words)
    )

    # Deriving bit counts from per-document byte histograms is much cheaper than counting bit by bit.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    histograms = (
        np.bincount(256 * rows + byte, minlength=256 * len(batch))
        for byte in hashes[:, None].view(np.uint8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    simhashes = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {"doc_id": batch["doc_id"], "fingerprint": simhashes.view("<i8").ravel()}


def _build_index_and_probes(
    fingerprints: DataFrame, max_distance: int, segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index entries and the probes for each fingerprint, both as ``slot, fingerprint``.

    The sum of ``radius + 1`` over all tables exceeds ``max_distance``, so a near-duplicate pair is within the radius
    in at least one segment. Only the fingerprint with the larger segment probes for the other, which halves the probes.
    """
    index_slots, probe_specs = [], []
    for table_id in range(min(segments, max_distance + 1)):
        low, high = (
            FINGERPRINT_BITS * table_id // segments,
            FINGERPRINT_BITS * (table_id + 1) // segments,
        )
        radius = (max_distance - table_id) // segments
        slot = shiftrightunsigned("fingerprint", low).bitwiseAND(
            (1 << high - low) - 1
        ) + (table_id << 32)
        hamming_ball = (
            bits
            for distance in range(radius + 1)
            for bits in combinations(range(high - low), distance)
        )
        flip_masks = ", ".join(
            f"{sum(1 << bit for bit in bits)}L" for bits in hamming_ball
        )
        index_slots.append(slot)
        probe_specs.append(
            struct(slot.alias("own"), expr(f"array({flip_masks})").alias("flips"))
        )
    probes = fingerprints.select("fingerprint", inline(array(*probe_specs))).withColumn(
        "flip", explode("flips")
    )
    probes = probes.withColumn("slot", col("own").bitwiseXOR(col("flip"))).where(
        col("slot") <= col("own")
    )
    return fingerprints.select(
        explode(array(*index_slots)).alias("slot"), "fingerprint"
    ), probes.select("slot", "fingerprint")


def _group_into_blocks(df: DataFrame, output_col: str) -> DataFrame:
    """Group each slot's fingerprints into sorted blocks of bounded size, with each block's bitwise AND and OR."""
    sorted_df = df.repartitionByRange("slot", "fingerprint").sortWithinPartitions(
        "slot", "fingerprint"
    )
    with_block_ids = sorted_df.withColumn(
        "block", shiftright(monotonically_increasing_id(), BLOCK_BITS)
    )
    members, and_mask, or_mask = (
        agg_fn("fingerprint") for agg_fn in (collect_list, bit_and, bit_or)
    )
    block = struct(
        members.alias("members"), and_mask.alias("in_all"), or_mask.alias("in_any")
    )
    return with_block_ids.groupBy("slot", "block").agg(block.alias(output_col))


def _build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as the graph of all near-duplicate pairs."""
    entries, probes = _build_index_and_probes(fingerprints, max_distance, segments)
    index_blocks = _group_into_blocks(entries, "entry").drop("block")
    hot_keys = HotKeys.find(entries, ["slot"])
    # Force a sort-merge join. Spark estimates both sides at the size of the stored fingerprints and would collect one
    # on the driver to broadcast it, but with many slots per fingerprint they are over 100 times larger.
    block_pairs = lookup(
        _group_into_blocks(probes, "probe"),
        index_blocks.hint("merge"),
        ["slot"],
        spread_by=["block"],
        hot=hot_keys,
    )
    # Bits set in every member of one block and no member of the other give a lower bound on every pair's distance.
    lower_bound = expr(
        "bit_count(probe.in_all & ~entry.in_any | entry.in_all & ~probe.in_any)"
    )
    candidates = (
        block_pairs.where(lower_bound <= max_distance)
        .select("probe.members", "entry.members")
        .toDF("probes", "entries")
    )
    return map_batches(
        candidates,
        partial(_verify_candidates, max_distance=max_distance),
        "src bigint, dst bigint",
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Check full Hamming distances between candidate blocks and emit at most one edge per fingerprint and batch."""
    for batch in batches:
        probes = batch["probes"].flatten().to_numpy()
        entries = batch["entries"].flatten().to_numpy()
        rows = batch["probes"].value_parent_indices().to_numpy()
        sizes = batch["entries"].value_lengths().to_numpy()
        fingerprints, nodes = np.unique(
            np.concatenate([probes, entries]), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        offsets = lengths_to_offsets(sizes)
        for chunk in slice_by_weight(sizes[rows], PAIRS_PER_STEP):
            probe_idx = chunk.start + parent_indices(sizes[rows[chunk]])
            entry_idx = concat_ranges(offsets[rows[chunk]], sizes[rows[chunk]])
            is_match = (
                np.bitwise_count(
                    (probes[probe_idx] ^ entries[entry_idx]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_roots(
                roots,
                nodes[probe_idx[is_match]],
                nodes[len(probes) + entry_idx[is_match]],
            )
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield {"src": fingerprints[non_roots], "dst": fingerprints[roots[non_roots]]}


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each node pair. Paths are fully compressed on both input and output."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
