"""Every corpus query against a brute-force version, on a sample, on odd rows and on empty tables."""

from __future__ import annotations

import math
import re
import struct
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.comparison import assert_same_rows
from tests.llm.corpora import read_documents, read_rows, read_texts, split_words
from tierhouse.llm import queries, repeats, suffix_dedup
from tierhouse.llm.corpus import TRANSFER_SETTING, resolve_tokenizer_path


def windows(units, length):
    return [units[start : start + length] for start in range(len(units) - length + 1)]


def find_duplicate_positions(sequences, length):
    """For each sequence in turn, the positions inside a window that an earlier sequence has."""
    seen = set()
    for units in sequences:
        own = windows(units, length)
        yield {
            start + step
            for start, window in enumerate(own)
            if window in seen
            for step in range(length)
        }
        seen.update(own)


def packed_pieces(result, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    ids = {
        key: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for key, text in read_texts(folder).items()
    }
    pieces = result.collect()
    taken = Counter()
    filled = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        own = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert (piece.start, piece.doc_tokens) == (
            taken[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.length > 0 and piece.ids_crc32 == crc32(
            struct.pack(f"<{piece.length}I", *own)
        )
        taken[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    assert taken == {key: len(own) for key, own in ids.items()}
    assert (
        max(filled.values(), default=0) <= 2048
        and len(filled) <= 1.01 * filled.total() / 2048 + 1
    )


def document_likelihoods(result, folder):
    tokens = {
        key: [*split_words(text, lower=True), None]
        for key, text in read_texts(folder).items()
    }
    held_out = {key: crc32(str(key).encode()) % 7 == 2 for key in tokens}
    counts = Counter(
        token for key, own in tokens.items() if not held_out[key] for token in own
    )
    rows, total = result.collect(), counts.total()
    assert sorted(row.doc_id for row in rows) == list(tokens)
    for row in rows:
        own = tokens[row.doc_id]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(own),
            sum(token in counts for token in own),
            total,
        )
        base = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own
        )
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert -math.inf < row.score < 0 and -math.inf < row.vocabulary_score < 0
    gains = [row.score - row.vocabulary_score for row in rows if row.held_out]
    assert not gains or np.median(gains) > 0


def repeated_bytes(result, folder):
    texts = {key: text.encode() for key, text in read_texts(folder).items()}
    expected = []
    for (key, text), removed in zip(
        texts.items(), find_duplicate_positions(texts.values(), 50)
    ):
        kept = bytes(byte for place, byte in enumerate(text) if place not in removed)
        spans = sum(place - 1 not in removed for place in removed)
        expected.append((key, len(text), len(removed), spans, sha256(kept).hexdigest()))
    assert_same_rows(result, expected)


def repeated_words(result, folder):
    texts = {key: tuple(split_words(text)) for key, text in read_texts(folder).items()}
    expected = []
    for (key, words), removed in zip(
        texts.items(), find_duplicate_positions(texts.values(), 50)
    ):
        kept = " ".join(
            word for place, word in enumerate(words) if place not in removed
        )
        expected.append(
            (key, len(words), len(removed), sha256(kept.encode()).hexdigest())
        )
    assert_same_rows(result, expected)


def corpus_languages(result, folder):
    rows = result.collect()
    docs = read_documents(folder)
    assert len(rows) == len(read_rows(folder, "documents")) + len(
        read_rows(folder, "pages")
    )
    assert all(0 < row.confidence <= 1 and row.kept is not None for row in rows)
    labelled = [
        (row, docs[row.doc_id])
        for row in rows
        if row.doc_id is not None and docs[row.doc_id]["lang"]
    ]
    assert not any(row.kept for row, doc in labelled if not doc["text"].strip())
    assert sum(
        row.kept and row.language == doc["lang"] for row, doc in labelled
    ) >= 0.85 * len(labelled)


def quality_verdicts(result, folder):
    expected = []
    for row in read_rows(folder, "documents"):
        text = row["text"] or ""
        words = tuple(split_words(text))
        lines = [line for line in text.split("\n") if split_words(line)]
        counts = Counter(own := windows(words, 8))
        covered = len(
            {
                start + step
                for start, window in enumerate(own)
                if counts[window] > 1
                for step in range(8)
            }
        )
        symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
            words
        ) < 20 or 100 * covered > 30 * len(words)
        base = (
            len(words),
            sum(map(len, words)),
            symbols,
            len(lines) - len(set(lines)),
            covered,
            failed,
        )
        expected.append((row["doc_id"], *base))
    rows = result.collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert not any(row.kept is None or row.kept and row.base_failed for row in rows)


def benchmark_overlap(result, folder):
    def split(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    items, expected = defaultdict(set), []
    for item in read_rows(folder, "benchmark"):
        if words := split(item["text"]):
            for window in windows(words, min(10, len(words))):
                items[window].add(item["item_id"])
    for key, text in read_texts(folder).items():
        words, hit, found = split(text), set(), set()
        for length in set(map(len, items)):
            for start, window in enumerate(windows(words, length)):
                if window in items:
                    hit.update(range(start, start + length))
                    found |= items[window] - {None}
        digest = sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((key, len(words), len(hit), len(found), digest, bool(hit)))
    assert_same_rows(result, expected)


def near_duplicate_groups(result, folder):
    prints = {}
    for key, text in read_texts(folder).items():
        words = split_words(text, lower=True)
        shingles = windows(words, min(4, len(words))) if words else []
        hashes = np.array(
            [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
            np.uint64,
        )
        prints[key] = sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    groups = {}
    for first in prints:
        reached = [] if first in groups else [first]
        for key in reached:
            near = [
                other
                for other in prints.keys() - groups.keys()
                if (prints[other] ^ prints[key]).bit_count() <= 4
            ]
            groups |= dict.fromkeys(near, first)
            reached += near
    assert_same_rows(
        result, [(key, f"{prints[key]:016x}", groups[key]) for key in prints]
    )


def texts_without_boilerplate(result, folder):
    docs, expected = read_documents(folder), []
    texts = {(doc["source"], doc["text"]) for doc in docs.values()}
    pages = Counter(source for source, _ in texts)
    counts = Counter()
    for source, text in texts:
        counts.update({(source, line.strip()) for line in text.encode().split(b"\n")})
    common = {
        key
        for key, count in counts.items()
        if all(key) and count >= 2 and count / pages[key[0]] > 0.05
    }
    for key, doc in docs.items():
        lines = doc["text"].split("\n")
        kept = [
            line
            for line in lines
            if (doc["source"], line.encode().strip()) not in common
        ]
        kept = kept if any(line.encode().strip() for line in kept) else lines
        expected.append(
            (
                key,
                doc["source"],
                "\n".join(kept),
                len(lines),
                len(lines) - len(kept),
                None,
            )
        )
    rows = result.collect()
    assert_same_rows([row for row in rows if row.page_id is None], expected)
    cleaned = [row for row in rows if row.page_id is not None]
    assert sorted(row.page_id for row in cleaned) == sorted(
        {page["page_id"] for page in read_rows(folder, "pages")}
    )
    assert not any("Menu" in row.text for row in cleaned)


CHECKS = [
    packed_pieces,
    document_likelihoods,
    repeated_bytes,
    repeated_words,
    corpus_languages,
    quality_verdicts,
    benchmark_overlap,
    near_duplicate_groups,
    texts_without_boilerplate,
]


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
@pytest.mark.parametrize("check", CHECKS)
def test_queries_match_brute_force(check, corpus, request, side_by_side, corpora):
    def run(check, corpus):
        session, folder = corpora[corpus]
        check(getattr(queries, check.__name__)(session, folder), folder)

    side_by_side(request, run)


@pytest.mark.parametrize("check", [repeated_bytes, repeated_words])
def test_repeats_are_found_across_many_batches_and_tasks(
    check, spark, sample, monkeypatch
):
    monkeypatch.setattr(repeats, "FINGERPRINTS_PER_TASK", 10_000)
    monkeypatch.setattr(suffix_dedup, "SEGMENTS_PER_BATCH", 100)
    session = spark.newSession()
    session.conf.set(TRANSFER_SETTING, "100k")
    check(getattr(queries, check.__name__)(session, sample), sample)
