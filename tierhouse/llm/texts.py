"""Batches of texts represented as flat arrays of bytes and words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierhouse.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

SPACE = 0x20
WHITESPACE = b" \t\n\v\f\r"


def make_translation_table(separators: bytes, lower_case: bool = False) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


CASE_SENSITIVE_TABLE = make_translation_table(WHITESPACE)
LOWER_CASE_TABLE = make_translation_table(WHITESPACE, lower_case=True)
ALPHANUMERIC_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)
LETTERS_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha()), lower_case=True
)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


class TextBatch(NamedTuple):
    """Texts concatenated into one buffer: text *i* is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, before: bytes = b"", after: bytes = b"") -> TextBatch:
        """Build a batch from a non-null string or binary column, wrapping each value in ``before`` and ``after``."""
        column = column.cast(pa.binary())
        if before or after:
            column = pc.binary_join_element_wise(before, column, after, b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(
            offsets, np.int32, len(column) + 1, 4 * column.offset
        ).astype(np.int64)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def translated(self, table: bytes) -> TextBatch:
        """Return the texts with every byte mapped through a table from :func:`make_translation_table`."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.bounds
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Return the texts with spans removed. Spans must be sorted, disjoint, non-empty and each within one text."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        return TextBatch(
            self.data[keep_mask],
            self.bounds
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


class WordBatch(NamedTuple):
    """Tokenized texts: word *j* is ``data[starts[j]:ends[j]]``, and text *i* has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, table: bytes) -> WordBatch:
        """Tokenize with a table from :func:`make_translation_table`. Each text in ``data`` gets one trailing space."""
        data, bounds = TextBatch.of(column, after=b" ").translated(table)
        starts, ends = (
            np.flatnonzero(np.diff(data != SPACE, prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``length``-word n-gram within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return parent_indices(counts), concat_ranges(self.bounds[:-1], counts)

    def single_spaced(self) -> WordBatch:
        """Return the words with whitespace normalized to exactly one space after each."""
        keep_mask = self.data != SPACE
        keep_mask[self.ends] = True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        return WordBatch(
            self.data[keep_mask], offsets[:-1], offsets[1:] - 1, self.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        byte_windows = sliding_uint64(self.data)

        def load_chunks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return byte_windows[starts] << (8 * np.maximum(8 - sizes, 0)).astype(
                np.uint64
            )

        hashes = mix64(load_chunks(self.starts, lengths)) + lengths.astype(np.uint64)
        extra_chunk_counts = (lengths - 1) // 8
        word_indices = parent_indices(extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        np.add.at(
            hashes,
            word_indices,
            mix64(
                load_chunks(
                    self.starts[word_indices] + offsets, lengths[word_indices] - offsets
                )
                ^ mix64(offsets)
            ),
        )
        return mix64(hashes)

    def to_arrow(self) -> pa.Array:
        """Return all words as a single Arrow binary array."""
        return TextBatch(
            self.data[self.data != SPACE], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()
