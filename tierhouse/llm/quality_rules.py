"""Document quality filtering with a rule cascade, using only built-in Spark functions.

The cascade short-circuits at the first rule that rejects a document, so rule order affects the cost but never which
documents are kept. The order is chosen by profiling each rule's run time and rejection rate on a sample.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    java_method,
    least,
    lit,
    lower,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tierhouse.llm.corpus import WHITESPACE_CHARS

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Blocklist of common English insults.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

# Maps rule names to predicates on the columns of :func:`compute_text_metrics`. A true predicate rejects the document.
Rules = Mapping[str, Column]


class RuleProfile(NamedTuple):
    """A rule's run time per document and its rejection rate among the sampled documents that reach it."""

    name: str
    nanoseconds: float
    rejected_share: float


def base_rules() -> Rules:
    """Return the two rules that apply to any corpus: minimum word count and maximum phrase repetition."""
    return {
        "too_short": col("n_words") < 20,
        "repeated_phrases": 100 * col("n_repeat_words") > 30 * col("n_words"),
    }


def standard_rules() -> Rules:
    """Return the base rules plus heuristics that reject tables, spam, all-caps text and abusive language."""
    n_words = col("n_words")

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    return {
        **base_rules(),
        "many_symbols": col("n_symbols") > 0.25 * n_words,
        "odd_word_length": ~col("word_chars").between(2 * n_words, 15 * n_words),
        "repeated_lines": col("n_dup_lines") > 0.5 * col("n_lines"),
        "few_distinct_words": size(array_distinct("words")) < sqrt(n_words),
        "mostly_numbers": count_matches("[0-9]+") > 0.5 * n_words,
        "shouting": count_matches("[A-Z]{2,}") > 0.5 * n_words,
        "abusive": size(F.filter("words", _is_insult))
        >= greatest(lit(2.0), 0.01 * n_words),
    }


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``words`` (split on ASCII whitespace) and the metrics shared by the rules.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (those
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by an 8-gram that occurs more than once).
    """
    text = coalesce(col("text").cast("string"), lit(""))
    words = array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _let(col("words"), _count_repeated_words),
    }
    tokenized = docs.select(
        "doc_id", text.alias("text"), words.alias("words"), lines.alias("lines")
    )
    return tokenized.withColumns(
        {name: metric.cast("bigint") for name, metric in metrics.items()}
    ).drop("lines")


def order_rules(
    docs: DataFrame, rules: Rules, sample_rows: int = 2_000
) -> list[RuleProfile]:
    """Profile the rules on about ``sample_rows`` documents and rank them with :func:`order_by_rejections_per_cost`."""
    sample = compute_text_metrics(
        docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    )
    # Array elements are evaluated in order, so each rule runs between two timestamps.
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")
    steps = [
        step
        for rule in rules.values()
        for step in (when(rule, 1).otherwise(0).cast("bigint"), nano_time)
    ]
    trace = col("trace")
    failure_flags = array(*[trace[2 * i + 1] for i in range(len(rules))])
    durations = array(
        *[F.sum(trace[2 * i + 2] - trace[2 * i]) for i in range(len(rules))]
    )
    stats = (
        sample.select(array(nano_time, *steps).alias("trace"))
        .groupBy(failure_flags)
        .agg(F.count("*"), durations)
        .collect()
    )

    outcomes = {
        frozenset(name for name, failed in zip(rules, flags) if failed): count
        for flags, count, _ in stats
    }
    sample_size = max(sum(outcomes.values()), 1)
    costs = {
        name: sum(elapsed_ns[i] for _, _, elapsed_ns in stats) / sample_size
        for i, name in enumerate(rules)
    }
    return order_by_rejections_per_cost(costs, outcomes)


def order_by_rejections_per_cost(
    costs: Mapping[str, float], outcomes: Mapping[frozenset[str], int]
) -> list[RuleProfile]:
    """Greedily order rules by remaining documents rejected per unit cost, breaking ties by lower cost.

    ``outcomes`` maps each set of failed rules to its document count, so overlapping rules are not double-counted.
    """
    profiles = []
    remaining = {name: max(cost, 1.0) for name, cost in costs.items()}
    while remaining:
        rejections = {
            name: sum(count for failed, count in outcomes.items() if name in failed)
            for name in remaining
        }
        best = max(
            remaining,
            key=lambda name: (rejections[name] / remaining[name], -remaining[name]),
        )
        profiles.append(
            RuleProfile(
                best,
                remaining.pop(best),
                rejections[best] / max(sum(outcomes.values()), 1),
            )
        )
        outcomes = {
            failed: count for failed, count in outcomes.items() if best not in failed
        }
    return profiles


def apply_cascade(
    docs: DataFrame, rules: Rules | None = None, order: Sequence[str] | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, the metrics from :func:`compute_text_metrics`, ``rejected_by`` and ``kept``.

    If ``order`` is omitted, it is chosen by profiling, so ``rejected_by`` may vary between runs for rows that fail
    several rules; ``kept`` is deterministic. Each row is evaluated independently on its full text, so null and
    duplicate ids pass through. Null text has no words and is too short. A rule that evaluates to null does not reject.
    """
    rules = standard_rules() if rules is None else rules
    order = (
        [profile.name for profile in order_rules(docs, rules)]
        if order is None
        else order
    )
    if sorted(order) != sorted(rules):
        raise ValueError("the order must name every rule once")
    first_failure = coalesce(
        *[when(rules[name], name) for name in order], lit(None).cast("string")
    )
    evaluated = (
        compute_text_metrics(docs)
        .withColumn("rejected_by", first_failure)
        .drop("text", "words")
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def _is_insult(word: Column) -> Column:
    return lower(rtrim(word, lit(".,!?"))).isin(*INSULTS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), body)[0]


def _build_ngrams(words: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Build all n-grams of ``REPEAT_WINDOW`` words by repeatedly combining pairs of half-length n-grams."""

    def double_length(halves: Column, length: int) -> Column:
        return _let(
            halves,
            lambda left: zip_with(left, F.slice(left, length + 1, size(left)), combine),
        )

    ngrams, length = words, 1
    while length < REPEAT_WINDOW:
        ngrams, length = double_length(ngrams, length), 2 * length
    return F.slice(ngrams, 1, size(words) - REPEAT_WINDOW + 1)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. A hash check rules out most texts; the rest are checked by sorting n-grams."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    hashes = _build_ngrams(words, lambda left, right: xxhash64(left, right))
    ngrams = _build_ngrams(words, lambda left, right: concat_ws(" ", left, right))
    indexed_ngrams = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("window"), start.alias("start"))
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            _let(
                _let(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
