"""Document scoring by marginal probability under a unigram subword model.

The probability of a text is the sum over all its segmentations into vocabulary pieces. Pieces never cross word
boundaries, so the sum factorizes over words and the forward algorithm runs once per distinct word in the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log10,
    octet_length,
)

from tierhouse.llm.arrays import parent_indices
from tierhouse.llm.corpus import (
    Columns,
    prepare_documents,
    map_batches,
    map_texts,
    split_text_batches,
)
from tierhouse.llm.lattice import Lattice, Vocabulary
from tierhouse.llm.texts import LOWER_CASE_TABLE, WordBatch
from tierhouse.storage.scratch import materialize, materialize_with_metrics

# Larger batches contain more repeated words, so each task emits fewer partial counts.
WORD_COUNT_BATCH_BYTES = 6 << 20
LATTICE_BATCH_BYTES = 1 << 16

# Limits on the number and length of frequent words that are broadcast with their scores (at most 17 MB).
MAX_FREQUENT_WORDS = 250_000
MAX_FREQUENT_WORD_BYTES = 32

# Per-word metrics that are summed for each document.
METRIC_COLUMNS = ("known", "log_count", "score", "vocabulary_score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    prior_strength: float = 10_000.0,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score the full text of every document, training only on those where ``held_out`` is not true.

    Texts are split on ASCII whitespace with A-Z lowercased, and an end-of-text token is appended; a null or empty
    text has only that token. See :mod:`tierhouse.llm` for how null and duplicate ids are handled. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and three
    log10 probabilities, which are finite for texts and words of any length:

    * ``base_score``, a baseline from word frequencies with add-one smoothing;
    * ``vocabulary_score``, the marginal probability under the vocabulary's original scores;
    * ``score``, the marginal probability after updating those scores, as a prior of ``prior_strength`` pseudocounts,
      with the expected piece counts in the training documents. The set of pieces never changes.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    docs = prepare_documents(
        docs.select("doc_id", "text", is_held_out.alias("held_out")), "held_out"
    )
    n_train_docs = docs.where(~col("held_out")).count()
    partial_counts = map_texts(
        docs, _count_words, "text binary, count bigint", WORD_COUNT_BATCH_BYTES
    )
    words, metrics = materialize_with_metrics(
        partial_counts.groupBy("text").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        distinct=count_if(col("count") > 0),
    )
    train_tokens = (metrics["tokens"] or 0) + n_train_docs
    distinct_tokens = metrics["distinct"] + bool(n_train_docs)

    trie = docs.sparkSession.sparkContext.broadcast(vocabulary.trie())
    weights = prior_strength * np.exp(vocabulary.scores) + _compute_expected_counts(
        words, trie, vocabulary.scores
    )
    weights[-1] += n_train_docs
    scores = np.column_stack([np.log(weights / weights.sum()), vocabulary.scores])
    end_score, end_vocabulary_score = (scores[-1] / math.log(10)).tolist()

    n_tokens = col("n_words") + 1
    log_total = math.log10(train_tokens + distinct_tokens + 1)
    return _sum_by_document(
        docs, materialize(_score_words(words, trie, scores)), frequent_words
    ).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("known").cast("bigint") + min(n_train_docs, 1)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("log_count") + math.log10(n_train_docs + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
        (col("score") + end_score).alias("score"),
        (col("vocabulary_score") + end_vocabulary_score).alias("vocabulary_score"),
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    """Return each distinct word in the batch with its count in the training documents."""
    words = WordBatch.of(batch["text"], LOWER_CASE_TABLE)
    encoded = words.to_arrow().dictionary_encode()
    train_mask = np.repeat(
        ~batch["held_out"].to_numpy(zero_copy_only=False), words.counts
    )
    counts = np.bincount(
        encoded.indices.to_numpy()[train_mask], minlength=len(encoded.dictionary)
    )
    return {"text": encoded.dictionary, "count": counts}


def _compute_expected_counts(
    words: DataFrame, trie: Broadcast, scores: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece over all segmentations of the training words."""

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(scores))
        for batch in split_text_batches(batches, LATTICE_BATCH_BYTES):
            lattice = Lattice(batch["text"], trie.value)
            edge_counts = (
                lattice.edge_posteriors(scores)
                * batch["count"].to_numpy()[lattice.words]
            )
            counts += np.bincount(lattice.pieces, edge_counts, len(scores))
        yield {"piece": np.flatnonzero(counts), "count": counts[counts != 0]}

    partial_counts = map_batches(
        words.where(col("count") > 0), compute_partial_counts, "piece int, count double"
    )
    counts = np.zeros(len(scores))
    for piece, total in partial_counts.groupBy("piece").sum("count").collect():
        counts[piece] = total
    return counts


def _score_words(words: DataFrame, trie: Broadcast, scores: np.ndarray) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        fitted_scores, prior_scores = Lattice(
            batch["text"], trie.value
        ).log_probabilities(scores).T / math.log(10)
        return {
            "text": batch["text"],
            "count": batch["count"],
            "score": fitted_scores,
            "vocabulary_score": prior_scores,
        }

    scored = map_texts(
        words,
        score_batch,
        "text binary, count bigint, score double, vocabulary_score double",
        LATTICE_BATCH_BYTES,
    )
    return scored.withColumns(
        {
            "known": (col("count") > 0).cast("double"),
            "log_count": log10(col("count") + 1),
        }
    )


def _select_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short words, using a histogram to avoid a global sort."""
    bucket = floor(col("log_count") * 20)
    short_words = words.where(octet_length("text") <= MAX_FREQUENT_WORD_BYTES)
    histogram = dict(short_words.groupBy(bucket).count().collect())
    buckets = sorted(histogram, reverse=True)
    top_buckets = [
        bucket_id
        for bucket_id, total in zip(buckets, accumulate(map(histogram.get, buckets)))
        if total <= limit
    ]
    return short_words.where(bucket >= min(top_buckets, default=math.inf))


def _sum_by_document(
    docs: DataFrame, words: DataFrame, frequent_words: int
) -> DataFrame:
    """Sum word metrics per document. Frequent words use a broadcast lookup to keep hot keys out of the join."""
    table = (
        _select_frequent_words(words, frequent_words)
        .select("text", *METRIC_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(table)

    def preaggregate_batch(batch: pa.RecordBatch) -> Columns:
        """Emit one row per document with its frequent-word sums, then one row per remaining word."""
        words = WordBatch.of(batch["text"], LOWER_CASE_TABLE)
        texts = words.to_arrow()
        rows = parent_indices(words.counts)
        lookup_indices = (
            pc.index_in(texts, broadcast_table.value["text"]).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(lookup_indices >= 0)
        unmatched = np.flatnonzero(lookup_indices < 0)
        sums = {"held_out": batch["held_out"], "n_words": pa.array(words.counts)}
        for name in METRIC_COLUMNS:
            values = broadcast_table.value[name].to_numpy()[lookup_indices[matched]]
            sums[name] = pa.array(
                np.bincount(rows[matched], values, len(batch)), pa.float64()
            )
        # Words never contain spaces, so these join keys match nothing and distribute evenly across partitions.
        placeholder_keys = pc.binary_join_element_wise(
            batch["doc_id"].cast(pa.string()), "", " "
        ).cast(pa.binary())
        return {
            "doc_id": pa.concat_arrays(
                [batch["doc_id"], batch["doc_id"].take(rows[unmatched])]
            ),
            "text": pa.concat_arrays([placeholder_keys, texts.take(unmatched)]),
            **{
                name: pa.concat_arrays([value, pa.nulls(len(unmatched), value.type)])
                for name, value in sums.items()
            },
        }

    schema = "doc_id bigint, text binary, held_out boolean, n_words bigint"
    partials = map_texts(
        docs,
        preaggregate_batch,
        schema + "".join(f", {name} double" for name in METRIC_COLUMNS),
        WORD_COUNT_BATCH_BYTES // 2,
    )
    sums = [
        F.sum(coalesce(partials[name], words[name])).alias(name)
        for name in METRIC_COLUMNS
    ]
    grouped = partials.join(words, "text", "left").groupBy("doc_id")
    return grouped.agg(
        F.max("held_out").alias("held_out"), F.sum("n_words").alias("n_words"), *sums
    )
