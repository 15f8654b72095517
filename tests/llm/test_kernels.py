"""Tests that check the executor-side kernels against reference implementations, without Spark."""

from __future__ import annotations

import math
import random
import subprocess
import sys
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tierhouse.llm import suffix_dedup
from tierhouse.llm.cutting_stock import (
    bucket_lengths,
    plan_patterns,
    price_patterns,
    solve_relaxation,
)
from tierhouse.llm.lattice import Lattice, Vocabulary
from tierhouse.llm.texts import CASE_SENSITIVE_TABLE, WordBatch

property_test_settings = settings(
    max_examples=100, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(st.lists(st.text(" \nab\0é", max_size=30), min_size=2))
def test_word_batch_splitting_and_hashing_match_python_bytes(texts):
    batch = WordBatch.of(pa.array(texts)[1:], CASE_SENSITIVE_TABLE)
    words_per_text = [text.encode().split() for text in texts[1:]]
    expected = [word for words in words_per_text for word in words]
    assert (
        batch.counts.tolist() == list(map(len, words_per_text))
        and batch.to_arrow().to_pylist() == expected
    )
    assert (
        len(set(zip(expected, batch.hashes())))
        == len(set(expected))
        == len(set(batch.hashes()))
    )


@property_test_settings
@given(st.text("ab\0", max_size=12), st.integers(1, 9), st.text("ab\0é", max_size=20))
def test_fully_refined_bucket_pointers_equal_inverse_suffix_array(
    pattern, repeats, tail
):
    text = (pattern * repeats + tail).encode()
    pointers = suffix_dedup.compute_bucket_pointers(
        np.frombuffer(text, np.uint8), depth=len(text) + suffix_dedup.QGRAM_SIZE
    )
    assert pointers[
        sorted(range(len(text)), key=lambda start: text[start:])
    ].tolist() == list(range(len(text)))


def test_suffixes_are_sorted_to_requested_depth_when_buckets_share_updates(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_STEP", 8)
    text = b"".join(random.Random(1).choices([b"ab" * 9, b"abc" * 7, b"b"], k=150))
    suffix_order = np.argsort(
        suffix_dedup.compute_bucket_pointers(np.frombuffer(text, np.uint8), depth=50)
    )
    prefixes = [
        text[start : start + 50] for start in suffix_order if start + 50 <= len(text)
    ]
    assert prefixes == sorted(prefixes)


def test_knapsack_finds_optimal_pattern_for_each_width():
    widths = np.array([3, 5, 7, 11])
    prices = np.array([0.13, -0.2, 0.33, 0.5])
    feasible_patterns = [
        np.array(pattern)
        for pattern in product(range(8), repeat=4)
        if np.dot(pattern, widths) <= 23
    ]
    for index, pattern in enumerate(price_patterns(widths, prices, 23)):
        assert pattern[index] and pattern @ widths <= 23
        assert pattern @ prices == pytest.approx(
            max(other @ prices for other in feasible_patterns if other[index])
        )


def test_column_generation_is_optimal_on_first_fit_decreasing_worst_case():
    widths = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    assert solve_relaxation(widths, demand, 100)[1].sum() == pytest.approx(900)
    assert sum(count for _, count in plan_patterns(widths, demand, 100)) == 900


@property_test_settings
@given(
    st.dictionaries(st.integers(1, 63), st.integers(1, 10**9), min_size=1, max_size=20)
)
def test_rounded_patterns_fit_capacity_and_meet_demand_exactly(histogram):
    widths, demand = bucket_lengths(*np.array(sorted(histogram.items())).T, classes=12)
    plan = plan_patterns(widths, demand, 64)
    assert demand.sum() == sum(histogram.values()) and all(
        pattern @ widths <= 64 for pattern, _ in plan
    )
    assert sum(pattern * count for pattern, count in plan).tolist() == demand.tolist()


def test_full_size_planning_completes_after_fork():
    script = """if True:
        import os, numpy
        from tierhouse.llm.cutting_stock import plan_patterns
        os.fork() or os._exit(0)
        plan_patterns(numpy.arange(4, 2048, 8), numpy.full(256, 50), 2048)"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=120,
    )


VOCABULARY = Vocabulary.of(
    {
        b" ": 2,
        b"a": 5,
        b"b": 3,
        b" a": 4,
        b"ab": 6,
        b"aba": 1,
        b"aa": 2,
        "é".encode(): 0.5,
    }
)


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if piece and text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def test_lattice_probabilities_and_expected_piece_counts_match_brute_force():
    words = [b"a", b"abaaba", "béa?".encode(), b"aaaaaaa"]
    lattice = Lattice(pa.array(words), VOCABULARY.trie())
    totals = []
    counts = np.zeros(len(VOCABULARY.pieces))
    for word in words:
        paths = [
            (path, math.exp(VOCABULARY.scores[path].sum()))
            for path in enumerate_segmentations(b" " + word)
        ]
        totals.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(counts, path, probability / totals[-1])
    assert lattice.log_probabilities(VOCABULARY.scores) == pytest.approx(np.log(totals))
    assert np.bincount(
        lattice.pieces, lattice.edge_posteriors(VOCABULARY.scores), len(counts)
    ) == pytest.approx(counts)


def test_long_word_probability_does_not_underflow():
    piece_scores = dict(zip(VOCABULARY.pieces, VOCABULARY.scores))
    lattice = Lattice(pa.array([b"b" * 20_000]), VOCABULARY.trie())
    assert lattice.log_probabilities(VOCABULARY.scores) == pytest.approx(
        [piece_scores[b" "] + 20_000 * piece_scores[b"b"]]
    )
