"""Corpus fixtures shared by the operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpora import build_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def corpora(spark, harsh, small_sample, tmp_path_factory):
    """Map each corpus name to its session and directory. The edge-case corpus uses a low hot-key threshold."""
    return {
        "sample": (spark, small_sample),
        "odd": (
            harsh,
            write_corpus(
                tmp_path_factory.mktemp("odd_corpus"), **build_edge_case_tables()
            ),
        ),
        "empty": (spark, write_corpus(tmp_path_factory.mktemp("empty_corpus"))),
    }
