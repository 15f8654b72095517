"""Bayesian language identification from page text, markup and hostname.

The posterior of a language is proportional to the product of

* the likelihood of the text, based on byte trigrams;
* the likelihood of the language declared in the markup;
* a host prior. It starts from the corpus-wide language distribution, is weighted by the domain suffix, and is
  then smoothed towards the other pages with the same suffix, domain and host, in that order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    count_if,
    exp,
    get,
    lit,
    log,
    lower,
    nullif,
    pmod,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tierhouse.llm.arrays import to_list_array
from tierhouse.llm.corpus import (
    Columns,
    map_batches,
    map_texts,
    salted_join,
    split_text_batches,
)
from tierhouse.llm.texts import LETTERS_TABLE, SPACE, TextBatch
from tierhouse.operators.parsing import evaluate_once
from tierhouse.operators.skew import HotKeys, lookup
from tierhouse.storage.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"

TRIGRAM_BITS = 16
NUM_TRIGRAM_BUCKETS = 1 << TRIGRAM_BITS
TRIGRAM_MULTIPLIER = np.uint32(2654435761)
# Limits the broadcast model to 64 MB.
MAX_LANGUAGES = 256
# Fraction of each language's text that is assumed to be foreign.
FOREIGN_SHARE = 0.01

# Country suffixes with one dominant language, and the factor by which they increase its odds.
SUFFIX_LANGUAGES = {
    "de": ("at", "de"),
    "en": ("au", "edu", "gov", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
SUFFIX_ODDS = 20.0

HOST_LEVELS = ("suffix", "domain", "host")


class TextModel(NamedTuple):
    """Log-likelihood ratios, relative to random text, for each language and hashed trigram."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def train_text_model(labelled: DataFrame, rows_per_language: int = 5_000) -> TextModel:
    """Train a trigram model on ``text``, sampling about ``rows_per_language`` rows per ``lang`` by text hash.

    Rows with a missing label or text add no trigrams. If no labelled rows remain, the model has no languages.
    """
    rows = labelled.select(lower("lang").alias("lang"), "text").where(
        ~col("lang").isin("", UNDETERMINED)
    )
    row_counts = dict(
        rows.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different labels")
    languages = tuple(row_counts)
    counts = np.zeros((len(row_counts), NUM_TRIGRAM_BUCKETS))
    if languages:
        label = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
        is_sampled = (
            pmod(xxhash64("text"), get(lit(list(row_counts.values())), label))
            < rows_per_language
        )
        sample = rows.where(col("text").isNotNull() & is_sampled).select(
            label.alias("label"), "text"
        )
        partial_counts = map_batches(
            sample, _count_trigrams, "cell bigint, count bigint"
        )
        cells, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
        counts.flat[cells.to_numpy()] = totals.to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages,
        np.log(
            (1 - FOREIGN_SHARE) * frequencies * NUM_TRIGRAM_BUCKETS + FOREIGN_SHARE
        ).astype(np.float32),
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.5,
    declared_odds: float = 20.0,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return ``keys``, ``language``, ``confidence``, ``text_language`` and ``accepted`` for each row.

    Uses ``text`` and the optional ``host`` and ``declared`` (language code) columns; nulls contribute no evidence.
    The odds of the declared language are multiplied by ``declared_odds``, and each level of the host prior weights
    its parent level as ``smoothing`` pages. Each page votes on the priors with its ``text_language``, the prediction
    from the full text alone. A page's vote is excluded from its own prior.

    Text that resembles no known language is labelled ``und``. Ties resolve to ``und``, then to the first code. A row
    is accepted if it contains letters and a known language reaches ``min_confidence``, so null and empty texts are
    rejected. Keys are passed through unchanged; rows with null or duplicate keys are preserved.
    """
    codes = [UNDETERMINED, *model.languages]
    rows, corpus_votes = materialize_with_metrics(
        _score_texts(pages, model, keys),
        **{
            f"votes_{index}": count_if(col("vote") == index)
            for index in range(len(codes))
        },
    )
    rows = salted_join(
        rows,
        _count_votes_by_host(rows, len(codes)),
        ["host"],
        spread_by="key",
        how="left",
    )

    def odds_multiplier(language: Column, code: str, odds: float) -> Column:
        return when(language == code, odds).otherwise(1.0)

    suffix_cases = [
        when(col("suffix").isin(*suffixes), code)
        for code, suffixes in SUFFIX_LANGUAGES.items()
    ]
    rows = rows.withColumn("suffix_language", coalesce(*suffix_cases))
    weights = [
        (corpus_votes[f"votes_{index}"] + 1)
        * odds_multiplier(col("suffix_language"), code, SUFFIX_ODDS)
        for index, code in enumerate(codes)
    ]
    rows = rows.withColumn("prior", array(*weights))
    for level in HOST_LEVELS:
        votes = coalesce(f"{level}_votes", array_repeat(lit(0), len(codes)))
        own_vote = when(col("host").isNotNull(), col("vote"))
        other_votes = transform(
            votes, lambda count, index: count - own_vote.eqNullSafe(index).cast("int")
        )
        smoothed = zip_with(
            other_votes,
            _normalize_weights(col("prior")),
            lambda count, prior: count + smoothing * prior,
        )
        rows = rows.withColumn("prior", smoothed)

    declared = when(~col("declared").isin(codes), UNDETERMINED).otherwise(
        col("declared")
    )
    log_posterior = [
        col("likelihoods")[index]
        + log(col("prior")[index] * odds_multiplier(declared, code, declared_odds))
        for index, code in enumerate(codes)
    ]
    rows = evaluate_once(rows, "fused", array(*log_posterior)).withColumn(
        "top", array_max("fused")
    )
    language = get(lit(codes), _argmax(col("fused")))
    confidence = 1 / aggregate(
        "fused", lit(0.0), lambda total, value: total + exp(value - col("top"))
    )
    return rows.select(
        "key.*",
        language.alias("language"),
        confidence.alias("confidence"),
        coalesce(get(lit(codes), "vote"), lit(UNDETERMINED)).alias("text_language"),
        (
            col("vote").isNotNull()
            & (language != UNDETERMINED)
            & (confidence >= min_confidence)
        ).alias("accepted"),
    )


def _argmax(scores: Column) -> Column:
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _normalize_weights(weights: Column) -> Column:
    return aggregate(
        weights,
        lit(0.0),
        lambda total, weight: total + weight,
        lambda total: transform(weights, lambda weight: weight / total),
    )


def _hash_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centered on each letter byte, and the trigram count per text."""
    data, bounds = TextBatch.of(column, before=b" ", after=b" ").translated(
        LETTERS_TABLE
    )
    is_letter = data != SPACE
    data_u32 = data.astype(np.uint32)
    codes = (data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:])[is_letter[1:-1]]
    hashes = codes * TRIGRAM_MULTIPLIER >> 32 - TRIGRAM_BITS
    return hashes.astype(np.int64), np.add.reduceat(
        is_letter, bounds[:-1], dtype=np.int32
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_text_batches(batches):
        trigrams, sizes = _hash_trigrams(batch["text"])
        labels = np.repeat(batch["label"].to_numpy(), sizes)
        cells, counts = np.unique(
            labels * NUM_TRIGRAM_BUCKETS + trigrams, return_counts=True
        )
        yield {"cell": cells, "count": counts}


def _score_texts(pages: DataFrame, model: TextModel, keys: Sequence[str]) -> DataFrame:
    """Replace each text with its log ``likelihoods`` (``und`` first) and ``vote`` (the argmax; null if no letters)."""
    log_ratios = pages.sparkSession.sparkContext.broadcast(model.log_ratios)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        trigrams, sizes = _hash_trigrams(batch["text"])
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        likelihoods = np.zeros((len(batch), len(log_ratios.value) + 1))
        for index, table in enumerate(log_ratios.value, 1):
            # Each byte appears in three trigrams, so divide by 3 to count it once.
            likelihoods[sizes > 0, index] = (
                np.add.reduceat(table[trigrams], offsets) / 3
            )
        likelihood_lists = to_list_array(
            likelihoods.ravel(), np.full(len(batch), likelihoods.shape[1])
        )
        return {
            **{name: batch[name] for name in ("key", "host", "declared")},
            "likelihoods": likelihood_lists,
            "letters": sizes,
        }

    def normalize_optional(name: str) -> Column:
        return nullif(lower(name) if name in pages.columns else lit(""), lit("")).alias(
            name
        )

    text = coalesce(col("text").cast("string"), lit(""))
    rows = pages.select(
        struct(*keys).alias("key"),
        normalize_optional("host"),
        normalize_optional("declared"),
        text.alias("text"),
    )
    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, host string, declared string, likelihoods array<double>, letters int"
    return map_texts(rows, score_batch, schema).withColumn(
        "vote", when(col("letters") > 0, _argmax(col("likelihoods")))
    )


def _count_votes_by_host(rows: DataFrame, n_languages: int) -> DataFrame:
    """Return each ``host`` with its ``suffix`` and per-language vote counts at host, domain and suffix level."""
    votes = array(*[count_if(col("vote") == index) for index in range(n_languages)])
    hosts = (
        rows.where(col("host").isNotNull())
        .groupBy("host")
        .agg(votes.alias("host_votes"))
    )
    parents = {
        "domain": substring_index("host", ".", -2),
        "suffix": substring_index("host", ".", -1),
    }
    joined = hosts = materialize(hosts.withColumns(parents))
    totals = array(*[F.sum(col("host_votes")[index]) for index in range(n_languages)])
    for level in parents:
        level_votes = hosts.groupBy(level).agg(totals.alias(f"{level}_votes"))
        joined = lookup(
            joined,
            level_votes,
            [level],
            spread_by=["host"],
            hot=HotKeys.find(hosts, [level]),
        )
    return joined
