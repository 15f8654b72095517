"""Sequence packing for tokenized documents, formulated as a cutting-stock problem.

Each document is split into full-length sequences and a shorter remainder, its *tail*. Spark counts the tails by
length, a small linear program finds patterns of lengths that fill a sequence, and the tails are ranked by length
and assigned to slots in those patterns.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    stack,
    struct,
    substring,
)
from tokenizers import Tokenizer

from tierhouse.llm.arrays import lengths_to_offsets
from tierhouse.llm.corpus import Columns, prepare_documents, map_texts
from tierhouse.llm.cutting_stock import bucket_lengths, plan_patterns
from tierhouse.llm.texts import CASE_SENSITIVE_TABLE, TextBatch, WordBatch
from tierhouse.operators.numbering import add_row_numbers
from tierhouse.storage.scratch import materialize

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"
TOKEN_ID_BYTES = 4

# Larger batches contain more repeated words, so they need fewer lookups.
ENCODING_BATCH_BYTES = 4 << 20
# Size limit of the word-to-ids cache in each worker process (about a million words).
MAX_CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 100
SEPARATOR_WORD = b" \x01 "
WHITESPACE_PROBE = " It's  a\ttest,\n\n1 2\r\n- é .".encode()


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode full texts with a ``tokenizers`` file into ``doc_id, ids``, adding no special token except ``end_id``.

    A null or empty text yields only ``end_id``. See :mod:`tierhouse.llm` for how null and duplicate ids are handled.
    """
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"])
        ids = state["encoder"].encode_texts(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": pc.binary_join_element_wise(ids, end_bytes, b""),
        }

    return map_texts(
        prepare_documents(docs),
        encode_batch,
        "doc_id bigint, ids binary",
        ENCODING_BATCH_BYTES,
    )


class _CachingEncoder:
    """Encodes texts as token ids, caching the result per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        self._separator = self._encode(SEPARATOR_WORD)
        self._by_word = b"".join(
            map(self._encode, WHITESPACE_PROBE.split())
        ) == self._encode(WHITESPACE_PROBE)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a binary column."""
        if not self._by_word:
            return pa.array(
                map(self._encode, texts.cast(pa.binary()).to_pylist()), pa.binary()
            )
        words = WordBatch.of(texts, CASE_SENSITIVE_TABLE)
        encoded = words.to_arrow().dictionary_encode()
        token_ids = TextBatch.of(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return TextBatch(token_ids.data, token_ids.bounds[words.bounds]).to_arrow()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. Cache misses are encoded and cached unless the cache is full."""
        indices = pc.index_in(self._remembered["word"], words)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._remembered["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._encode_words(batch)], pa.binary()
        )
        if self._remembered.nbytes < MAX_CACHE_BYTES:
            self._remembered = pa.concat_tables(
                [self._remembered, pa.table({"word": new_words, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _encode_words(self, column: pa.Array) -> list[bytes]:
        """Encode separator-joined words in one call, falling back to one call per word if boundaries are ambiguous."""
        words = column.to_numpy(zero_copy_only=False)
        ids = (
            self._encode(SEPARATOR_WORD.join(words)).split(self._separator)
            if self._separator
            else []
        )
        if len(ids) != len(words) or any(len(part) % TOKEN_ID_BYTES for part in ids):
            return list(map(self._encode, words))
        return ids

    def _encode(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()


def pack(
    tokenized: DataFrame,
    capacity: int = 2048,
    n_buckets: int = 256,
    min_fill: float = 0.95,
) -> DataFrame:
    """Pack the output of :func:`tokenize` into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` (unique, with gaps) and its ``offset`` in the sequence (contiguous from 0). Every token is in
    exactly one piece, regardless of document length. Empty input yields no rows. Length ties are broken by ``doc_id``.

    The linear program uses ``n_buckets`` length buckets. A tail is split further only if no pattern containing it
    reaches ``min_fill``, e.g. when most tails are just over half the capacity. Such patterns are concatenated.
    """
    doc_tokens = (octet_length("ids") / TOKEN_ID_BYTES).cast("bigint")
    starts = sequence(
        lit(0).cast("bigint"), doc_tokens - 1, lit(capacity).cast("bigint")
    )
    length = least(col("doc_tokens") - col("start"), lit(capacity))
    pieces = tokenized.select(
        "doc_id", "ids", doc_tokens.alias("doc_tokens"), explode(starts).alias("start")
    ).select(
        "doc_id",
        "start",
        length.alias("length"),
        _slice_token_ids(col("start"), length).alias("ids"),
        "doc_tokens",
        monotonically_increasing_id().alias("serial"),
    )
    pieces = materialize(pieces, compression="zstd")

    tails = pieces.where(col("length") < capacity).drop("serial")
    positions, n_tail_sequences = _assign_tail_positions(
        tails.select("doc_id", "length"), capacity, n_buckets, min_fill
    )
    full_pieces = pieces.where(col("length") == capacity)
    full_pieces = full_pieces.withColumns(
        {
            "sequence_id": col("serial") + n_tail_sequences,
            "offset": lit(0).cast("bigint"),
        }
    )
    return _fill_sequences(tails, positions, capacity).unionByName(
        full_pieces.drop("serial")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, lengths`` with each sequence's unpadded token ids and ordered piece lengths."""
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(parts["ids"], lit(b""), lambda acc, part: concat(acc, part))
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"), parts["length"].alias("lengths")
    )


def _slice_token_ids(start: Column, length: Column) -> Column:
    return substring(
        "ids",
        (start * TOKEN_ID_BYTES + 1).cast("int"),
        (length * TOKEN_ID_BYTES).cast("int"),
    )


def _assign_tail_positions(
    tails: DataFrame, capacity: int, n_buckets: int, min_fill: float
) -> tuple[DataFrame, int]:
    """Return each tail's global ``position`` across consecutive sequences, and the number of sequences."""
    ranked = add_row_numbers(tails, ["length", "doc_id"], "rank", after=-1)
    lengths, counts = (
        np.array(sorted(ranked.groupBy("length").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    widths, demand = bucket_lengths(lengths, counts, n_buckets)

    # A slot is a (pattern, width) pair. It covers a range of ranks, ``per_copy`` for each copy of the pattern.
    slots = []
    next_rank = lengths_to_offsets(demand)
    length_bounds = lengths_to_offsets(counts)
    base_offset = 0
    for pattern, copies in sorted(
        plan_patterns(widths, demand, capacity), key=lambda entry: -(entry[0] @ widths)
    ):
        offsets = base_offset + lengths_to_offsets(pattern * widths)
        stride = (
            capacity
            if pattern @ widths >= min_fill * capacity
            else int(pattern @ widths)
        )
        for index in np.flatnonzero(pattern):
            first_rank = next_rank[index]
            last_rank = next_rank[index] + copies * pattern[index] - 1
            min_length, max_length = lengths[
                np.searchsorted(length_bounds, [first_rank, last_rank], "right") - 1
            ]
            slots.append(
                (
                    first_rank,
                    last_rank,
                    min_length,
                    max_length,
                    offsets[index],
                    stride,
                    widths[index],
                    pattern[index],
                )
            )
            next_rank[index] = last_rank + 1
        base_offset += copies * stride

    columns = [
        "first",
        "last",
        "shortest",
        "longest",
        "origin",
        "stride",
        "width",
        "per_copy",
    ]
    slots_df = tails.sparkSession.createDataFrame(
        pa.table(list(np.array(slots, np.int64).reshape(-1, 8).T), columns)
    )
    # Safe to broadcast: with only a few patterns per bucket, the size is bounded by ``n_buckets`` and ``capacity``.
    slots_by_length = broadcast(
        slots_df.withColumn("length", explode(sequence("shortest", "longest")))
    )
    assigned = ranked.join(slots_by_length, "length").where(
        col("rank").between(col("first"), col("last"))
    )
    position = expr(
        "origin + (rank - first) div per_copy * stride + (rank - first) % per_copy * width"
    )
    return assigned.select("doc_id", "length", position.alias("position")), -(
        -base_offset // capacity
    )


def _fill_sequences(tails: DataFrame, positions: DataFrame, capacity: int) -> DataFrame:
    """Split tails at sequence boundaries and compute contiguous offsets before joining in the token ids."""
    sequence_id = expr(f"position div {capacity}")
    first_length = least("length", capacity - col("position") % capacity)
    splits = [
        (sequence_id, lit(0).cast("bigint"), first_length),
        (sequence_id + 1, first_length, col("length") - first_length),
    ]
    parts = positions.select(
        "doc_id", "position", stack(lit(2), *splits[0], *splits[1])
    )
    parts = parts.toDF("doc_id", "position", "sequence_id", "skipped", "length").where(
        col("length") > 0
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("position")
    )
    parts = parts.withColumn("offset", cumulative_length - col("length"))
    return parts.join(tails.drop("length"), "doc_id").select(
        "doc_id",
        (col("start") + col("skipped")).alias("start"),
        "length",
        _slice_token_ids(col("skipped"), col("length")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
