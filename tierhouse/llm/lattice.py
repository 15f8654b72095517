"""Lattice of all segmentations of words into the pieces of a subword vocabulary."""

from __future__ import annotations

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tierhouse.llm.arrays import parent_indices, run_start_mask
from tierhouse.llm.texts import TextBatch

WORD_BOUNDARY_MARKER = "\u2581"
# Flattens the head of the Zipf distribution used to convert ranks to probabilities.
ZIPF_SHIFT = 10
# Prior probability of the end-of-text piece, before fitting to a corpus: about one in a thousand.
END_PROBABILITY = 1e-3


class Vocabulary(NamedTuple):
    """Distinct byte strings and their natural log probabilities. The last piece is empty and marks end of text."""

    pieces: list[bytes]
    scores: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Vocabulary:
        """Normalize positive weights. Missing single bytes get the minimum weight so any text can be segmented."""
        min_weight = min(weights.values())
        weights = {bytes([code]): min_weight for code in range(256)} | weights
        probabilities = np.array(list(weights.values())) / sum(weights.values())
        return cls(
            [*weights, b""],
            np.log(np.append(probabilities * (1 - END_PROBABILITY), END_PROBABILITY)),
        )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load pieces and scores from a SentencePiece file, replacing the word boundary marker with a space.

        A unigram model's scores are log probabilities. Other models store integer ranks, which are converted to
        probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(piece_ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        weights = (
            1 / (ranks + ZIPF_SHIFT)
            if (scores == scores.round()).all()
            else np.exp(scores)
        )
        pieces = [
            piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for piece in model.id_to_piece(piece_ids)
        ]
        return cls.of(dict(zip(pieces, weights)))

    def trie(self) -> pd.Series:
        """Build the trie: entry *n* is node *n + 1*, indexed by ``256 * parent + byte``, and holds a piece id or -1."""
        nodes = {b"": 0}
        transitions = []
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        for piece in self.pieces:
            for size in range(1, len(piece) + 1):
                if piece[:size] not in nodes:
                    transitions.append(256 * nodes[piece[: size - 1]] + piece[size - 1])
                    nodes[piece[:size]] = len(transitions)
        return pd.Series(
            [piece_to_id.get(prefix, -1) for prefix in nodes if prefix], transitions
        )


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, words: pa.Array, trie: pd.Series) -> None:
        data, bounds = TextBatch.of(words, before=b" ")
        word_indices = parent_indices(np.diff(bounds))
        edges = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for size in count(1):
            transitions = trie.index.get_indexer(256 * nodes + data[starts + size - 1])
            pieces = np.where(transitions >= 0, trie.to_numpy()[transitions], -1)
            matches = np.flatnonzero(pieces >= 0)
            edges.append(
                np.stack([starts[matches], starts[matches] + size, pieces[matches]])
            )
            active = np.flatnonzero(
                (transitions >= 0) & (starts + size < bounds[word_indices[starts] + 1])
            )
            starts = starts[active]
            nodes = transitions[active] + 1
            if not len(starts):
                break
        starts, ends, self.pieces = np.concatenate(edges, axis=1)
        self.words = word_indices[starts]
        self._sources, self._targets = starts + self.words, ends + self.words
        self._firsts = bounds[:-1] + np.arange(len(words))
        self._lasts = bounds[1:] + np.arange(len(words))

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's marginal log probability over all segmentations, one column per column of ``scores``."""
        return self._forward(scores)[self._lasts]

    def edge_posteriors(self, scores: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word, using the forward-backward algorithm."""
        forward = self._forward(scores)
        backward = self._sweep(
            self._targets,
            self._sources,
            self._lasts[self.words] - self._sources,
            scores,
        )
        path_scores = (
            forward[self._sources] + scores[self.pieces] + backward[self._targets]
        )
        return np.exp(path_scores - forward[self._lasts][self.words])

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._sources,
            self._targets,
            self._targets - self._firsts[self.words],
            scores,
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Compute ``total[node] = logsumexp(total[source] + score)``, vectorized over the nodes at each depth."""
        totals = np.zeros((self._lasts[-1] + 1, *scores.shape[1:]))
        order = np.argsort(depths * len(totals) + targets)
        sources = sources[order]
        targets = targets[order]
        weights = scores[self.pieces[order]]
        edge_offsets = np.append(np.flatnonzero(run_start_mask(targets)), len(order))
        depth_offsets = np.append(
            np.flatnonzero(run_start_mask(depths[order[edge_offsets[:-1]]])),
            len(edge_offsets) - 1,
        )
        for start, stop in pairwise(depth_offsets.tolist()):
            offsets = edge_offsets[start:stop]
            edges = slice(edge_offsets[start], edge_offsets[stop])
            totals[targets[offsets]] = np.logaddexp.reduceat(
                totals[sources[edges]] + weights[edges], offsets - edges.start
            )
        return totals
