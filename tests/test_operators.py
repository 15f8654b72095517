"""Tests for the generic operators, using brute-force reference implementations and skewed keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby, permutations
from statistics import fmean, median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, when
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows
from tierhouse.operators import checks
from tierhouse.operators.baskets import association_rules
from tierhouse.operators.frames import (
    MissingColumnError,
    cast_to_strings,
    conform_to_schema,
    create_literal_df,
)
from tierhouse.operators.medians import summarize_integer_column
from tierhouse.operators.nesting import normalize
from tierhouse.operators.numbering import assign_surrogate_ids, add_row_numbers
from tierhouse.operators.sequences import (
    SLICE,
    KeyedSequences,
    as_of_join,
    detect_state_changes,
)
from tierhouse.operators.skew import NUM_HASH_BINS, HotKeys, lookup
from tierhouse.operators.versions import latest_per_key


def generate_skewed_keys(rng, count):
    """Return random keys where about half are 0 and some are null."""
    return [
        rng.choice([0, 0, 0, 0, None, *rng.sample(range(1, 30), 3)])
        for _ in range(count)
    ]


def test_latest_per_key_ranks_nulls_lowest_and_returns_entire_row(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        ("b", None, 1, "z"),
    ]
    latest_df = latest_per_key(
        create_literal_df(spark, rows, "k string, t int, n int, v string"),
        ["k"],
        ["t", "n"],
    )
    assert_same_rows(latest_df, [("a", 1, 2, None), ("b", None, 1, "z")])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(harsh, how):
    df = create_literal_df(
        harsh, enumerate(generate_skewed_keys(random.Random(1), 400)), "id int, k int"
    )
    lookup_df = create_literal_df(
        harsh,
        [(0, "x"), (0, "y"), (None, "n"), (3, "z"), (99, "unused")],
        "k int, v string",
    )
    assert_same_rows(
        lookup(df, lookup_df, ["k"], spread_by=["id"], how=how),
        df.join(lookup_df, "k", how),
    )


def test_lookup_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError):
        lookup(df, df, ["id"], spread_by=["id"], how="full")
    with pytest.raises(TypeError):
        lookup(df, df.select(col("id").cast("int")), ["id"], spread_by=["id"])


def test_hot_keys_are_salted_and_other_keys_are_not_replicated(harsh):
    df = harsh.range(3000).withColumn(
        "k", when(col("id") < 1000, -1).otherwise(col("id"))
    )
    hot_keys = HotKeys.find(df, ["k"])
    max_group_size = (
        hot_keys.scatter(df, ["id"])
        .groupBy(*hot_keys.join_columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 50
    assert hot_keys.replicate(df.select("k").distinct()).count() < 2200


def test_large_uniform_input_has_no_hot_keys(harsh):
    assert not HotKeys.find(harsh.range(17 * NUM_HASH_BINS), ["id"])


def test_hot_key_sequence_is_split_into_small_slices(harsh):
    sliced_df = KeyedSequences.of(
        harsh.range(200).withColumn("k", lit(0)), ["k"], ["id"]
    ).sliced
    assert sliced_df.groupBy("k", SLICE).count().agg(F.max("count")).first()[0] <= 40


def test_row_numbers_are_consecutive_in_code_point_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = ["", "Z", "a", "é", "￮", "😀", *[f"n{number}" for number in range(300)]]
    unsorted_df = create_literal_df(
        session, zip(random.Random(2).sample(names, len(names))), "name string"
    )
    expected = [
        (name, row_number) for row_number, name in enumerate(sorted(names), start=41)
    ]
    assert_same_rows(
        add_row_numbers(unsorted_df, ["name"], "ordinal", after=40), expected
    )


def test_surrogate_ids_are_unique_above_offset_and_independent_of_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        dict(
            assign_surrogate_ids(
                spark.range(0, 40_000, 1, n), ["id"], "new", after=7
            ).collect()
        )
        for n in (1, 5)
    )
    assert single_partition_ids == multi_partition_ids
    assert (
        len(set(single_partition_ids.values())) == 40_000
        and min(single_partition_ids.values()) > 7
    )


def test_detect_state_changes_matches_sequential_scan(harsh):
    rng = random.Random(3)
    rows = [
        (key, time, rng.choice(["a"] * 12 + ["b", None]))
        for time, key in enumerate(generate_skewed_keys(rng, 500))
    ]
    rows = sorted(row for row in rows if row[0] is not None)
    expected = []
    for _, history in groupby(rows, lambda row: row[0]):
        starts = [next(run) for _, run in groupby(history, lambda row: row[2])]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (*start, version, end)
            for version, (start, end) in enumerate(zip(starts, ends), start=1)
        ]
    assert_same_rows(
        detect_state_changes(
            create_literal_df(harsh, rows, "k int, t int, s string"), ["k"], "t", ["s"]
        ),
        expected,
    )


def test_as_of_join_matches_brute_force_lookup(harsh):
    rng = random.Random(4)

    def generate_time():
        return rng.choice([None, 50, 50, 50, rng.randrange(100), rng.randrange(100)])

    left_rows = [
        (row_id, key, generate_time())
        for row_id, key in enumerate(generate_skewed_keys(rng, 400))
    ]
    versions = [
        (key, generate_time(), tiebreaker, rng.choice([None, tiebreaker]))
        for tiebreaker, key in enumerate(generate_skewed_keys(rng, 30))
    ]

    def get_value_as_of(key, as_of):
        candidates = [
            v
            for v in versions
            if None not in (key, as_of, v[1]) and v[0] == key and v[1] <= as_of
        ]
        return max(candidates)[3] if candidates else None

    joined_df = as_of_join(
        create_literal_df(harsh, left_rows, "id int, k int, at int"),
        create_literal_df(harsh, versions, "k int, since int, tie int, v int"),
        *("k", "at", "since", "tie"),
    )
    assert_same_rows(
        joined_df, [(*row, get_value_as_of(*row[1:])) for row in left_rows]
    )


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = defaultdict(list, {100: [7], 101: [4095, 4096], 102: [-(2**62), 2**62, 0]})
    for key in generate_skewed_keys(rng, 600):
        groups[key].append(
            rng.choice([0, 1, rng.randrange(-9000, 9000), rng.randrange(10**9)])
        )
    df = create_literal_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "k int, v bigint",
    )
    expected = [
        (key, len(values), fmean(values), median_low(values), max(values))
        for key, values in groups.items()
    ]
    assert_same_rows(summarize_integer_column(df, ["k"], "v"), expected)


@pytest.mark.parametrize("min_count", [1, 3])
def test_association_rules_are_exact_across_basket_sizes(harsh, min_count):
    rng = random.Random(6)
    raw_baskets = [
        rng.choices([*range(25), None], k=rng.choice([0, 1, 2, 3, 4, 9, 14, 40]))
        for _ in range(40)
    ]
    raw_baskets += [None, *[list(range(20, 33))] * 2, *[list(range(30, 40))] * 3]
    baskets = [
        items
        for items in (set(raw_basket or []) - {None} for raw_basket in raw_baskets)
        if items
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = [
        (
            antecedent,
            consequent,
            count,
            count / support[antecedent],
            count / support[antecedent] * len(baskets) / support[consequent],
        )
        for (antecedent, consequent), count in pair_counts.items()
        if count >= min_count
    ]
    df = create_literal_df(harsh, zip(raw_baskets), "items array<int>")
    assert_same_rows(association_rules(df, "items", min_count, tile=4), expected)


def test_oversized_baskets_are_counted_without_generating_all_pairs(spark):
    sizes_df = create_literal_df(spark, [(200_000,), (150_000,), (2,)], "size int")
    rules_df = association_rules(
        sizes_df.select(sequence(lit(1), "size").alias("items")), "items", min_count=3
    )
    assert_same_rows(rules_df, [(1, 2, 3, 1.0, 1.0), (2, 1, 3, 1.0, 1.0)])


def test_normalize_splits_documents_into_parent_and_child_tables(spark):
    documents_df = create_literal_df(
        spark,
        [(7, {"id": "r", "note": "x"}, [{"n": 1}, None], ["t"]), (8, None, [], None)],
        "doc_id int, shop struct<id:string, note:string>, lines array<struct<n:int>>, tags array<string>",
    )
    tables = normalize(documents_df, "docs", ["doc_id"])
    assert_same_rows(tables["docs"], [(7, "r", "7", "7"), (8, None, "8", None)])
    assert_same_rows(tables["docs.lines"], [(7, 0, 1), (7, 1, None)])
    assert_same_rows(tables["docs.tags"], [(7, 0, "t")])


def test_cast_to_strings_preserves_nulls_timestamps_and_decimal_scale(spark):
    row = (Decimal("-0.5"), None, datetime(2024, 1, 1), [1, None], 3)
    df = create_literal_df(
        spark, [row], "a decimal(10,2), b int, c timestamp_ntz, d array<int>, e int"
    )
    assert_same_rows(
        cast_to_strings(df, keep=["e"]),
        [("-0.50", None, datetime(2024, 1, 1), "[1,null]", 3)],
    )


def test_conform_to_schema_matches_by_name_and_raises_on_missing_column(spark):
    df = create_literal_df(
        spark,
        [("x", "2024-05-06", "12"), ("y", "2024-5-6", "1.5")],
        "extra string, b string, a string",
    )
    assert_same_rows(
        conform_to_schema(df, StructType.fromDDL("a int, b date")),
        [(12, date(2024, 5, 6)), (None, None)],
    )
    with pytest.raises(MissingColumnError, match="lacks c"):
        conform_to_schema(df, StructType.fromDDL("a int, c int"))


@pytest.mark.parametrize("values", [["a", "a"], ["a", None]])
def test_require_keys_rejects_duplicate_or_null_keys(spark, values):
    valid_df, invalid_df = (
        create_literal_df(spark, zip(keys), "k string")
        for keys in (["a", "A", "a "], values)
    )
    checks.require_keys([("one", valid_df, "k"), ("other", valid_df, "k")])
    with pytest.raises(checks.ConstraintError, match=r"in broken\.k"):
        checks.require_keys([("clean", valid_df, "k"), ("broken", invalid_df, "k")])
