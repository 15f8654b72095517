"""Tests for operator behavior beyond the predefined queries. All texts, addresses and chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat, sha2
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text, read_rows
from tests.llm.test_queries import find_duplicate_positions
from tierhouse.llm import chat_format, quality_rules
from tierhouse.llm.corpus import read_table, resolve_tokenizer_path
from tierhouse.llm.language_id import identify_languages, train_text_model
from tierhouse.llm.lattice import Vocabulary
from tierhouse.llm.line_dedup import remove_boilerplate
from tierhouse.llm.lm_scoring import score_documents
from tierhouse.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack, tokenize
from tierhouse.llm.pages import parse_pages
from tierhouse.llm.simhash import _build_similarity_edges, group_fingerprints
from tierhouse.llm.substring_dedup import remove_repeated_words
from tierhouse.llm.suffix_dedup import remove_repeated_bytes
from tierhouse.operators.frames import create_literal_df
from tierhouse.storage.scratch import materialize


def documents(spark, texts):
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def test_pack_splits_remainders_that_fit_no_pattern_instead_of_padding(spark):
    token_ids = [
        np.arange(60 * index, 60 * index + 60, dtype=TOKEN_ID_DTYPE).tobytes()
        for index in range(50)
    ]
    pieces_df = pack(
        create_literal_df(spark, enumerate(token_ids), "doc_id bigint, ids binary"),
        capacity=100,
    )
    sequences = sorted(assemble_sequences(pieces_df).collect())
    assert [sum(sequence.lengths) for sequence in sequences] == [100] * 30
    assert b"".join(sequence.ids for sequence in sequences) == b"".join(token_ids)


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "two  words\n and more"
    (row,) = tokenize(documents(spark, [text]), path, end_id=50256).collect()
    assert np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() == Tokenizer.from_file(
        path
    ).encode(text).ids + [50256]


def test_scores_match_manual_calculation_regardless_of_held_out_text_and_broadcast_words(
    spark,
):
    vocabulary = Vocabulary(
        [b" ", b"a", b" a", b"b", b""], np.log([0.2, 0.25, 0.15, 0.3, 0.1])
    )
    docs = documents(spark, ["A a a a", "b a b", None])
    scored_df = score_documents(
        docs, vocabulary, col("doc_id") == 1, prior_strength=10, frequent_words=1
    )
    # " a" is a single piece with probability 3/4. Add four such words and two end tokens to a prior of ten pieces.
    p_space, p_a, p_space_a, p_b, p_end = (
        np.array([2 + 1, 2.5 + 1, 1.5 + 3, 3, 1 + 2]) / 17
    )
    fitted_probs = [
        (p_space * p_a + p_space_a) ** 4 * p_end,
        (p_space * p_b) ** 2 * (p_space * p_a + p_space_a) * p_end,
        p_end,
    ]
    prior_probs = [0.2**4 * 0.1, 0.06**2 * 0.2 * 0.1, 0.1]
    expected = zip(
        range(3),
        [5, 2, 1],
        np.log10(fitted_probs).tolist(),
        np.log10(prior_probs).tolist(),
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_known", "score", "vocabulary_score"), expected
    )


def test_remove_repeated_bytes_is_exact_when_few_seeds_span_many_blocks(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abc", [9, 3, 1], k=400)) for _ in range(500)]
    rows = sorted(remove_repeated_bytes(documents(spark, texts), length=20).collect())
    removed_positions = [
        {position for span in row.spans for position in range(*span)} for row in rows
    ]
    assert removed_positions == list(find_duplicate_positions(texts, 20))


def test_remove_repeated_words_preserves_surrounding_whitespace(spark):
    texts = ["a b c d e f a b c d e f", "x\ny  a b\tc d e\nz ", "a b c d x e"]
    deduplicated_df = remove_repeated_words(
        documents(spark, texts), window=5, doublings=3
    )
    assert_same_rows(
        deduplicated_df,
        [(0, texts[0], 12, 0), (1, "x\ny  \nz ", 8, 5), (2, texts[2], 6, 0)],
    )


def test_remove_repeated_words_is_noop_when_no_candidate_passes_first_level(spark):
    texts = [generate_text(random.Random(seed), 200) for seed in range(3)]
    assert_same_rows(
        remove_repeated_words(documents(spark, texts)).select("text"), zip(texts)
    )


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_multi_index_hashing_has_no_false_negatives_or_positives(
    segments, request, side_by_side, harsh
):
    def check(segments):
        rng = random.Random(segments)
        fingerprints = []
        expected = []
        for distance in [4, 5] * 200:
            fingerprint = rng.getrandbits(64)
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
            expected += [len(fingerprints), len(fingerprints) + (distance > 4)]
            fingerprints += [fingerprint, fingerprint ^ flip_mask]
        expected += [len(fingerprints)] * 1500
        fingerprints += range(1500)
        signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
        fingerprints_df = create_literal_df(
            harsh, enumerate(signed_fingerprints), "doc_id bigint, fingerprint bigint"
        )
        assert_same_rows(
            group_fingerprints(fingerprints_df, 4, segments).select(
                "doc_id", "component_id"
            ),
            enumerate(expected),
        )

    side_by_side(request, check)


@pytest.mark.parametrize("session", ["spark", "harsh"])
def test_slot_tables_are_not_broadcast_even_for_small_materialized_input(
    request, session, capsys
):
    fingerprints_df = materialize(
        request.getfixturevalue(session).range(100).toDF("fingerprint")
    )
    edges_df = _build_similarity_edges(fingerprints_df, max_distance=4, segments=3)
    assert {node for edge in edges_df.collect() for node in edge} == set(range(100))
    edges_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_line_is_boilerplate_only_above_max_ratio_per_host(harsh):
    pages = [
        ("small", "Menu\n\nown"),
        ("small", " Menu \n\nMenu\nhalf"),
        ("small", "Menu\n\nhalf"),
        ("small", None),
    ]
    pages += [("large", "Menu")] * 3 + [("large", "")] * 4 + [(None, "Menu")] * 3
    docs = create_literal_df(
        harsh,
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
        "doc_id int, host string, text string",
    )
    cleaned_rows = sorted(
        remove_boilerplate(docs, max_ratio=0.5, min_pages=2).collect()
    )
    assert [row.text for row in cleaned_rows] == [
        "\nown",
        "\nhalf",
        "\nhalf",
        "",
        *[text for _, text in pages[4:]],
    ]
    assert [row.n_removed for row in cleaned_rows[:5]] == [1, 2, 1, 0, 0]


def run_remove_boilerplate(spark, pages):
    docs = create_literal_df(
        spark,
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
        "doc_id int, host string, text string",
    )
    return [
        (row.text, row.n_removed) for row in sorted(remove_boilerplate(docs).collect())
    ]


def test_remove_boilerplate_counts_duplicates_once_and_never_empties_a_page(harsh):
    pages = [("a", "body\nFooter")] * 150 + [
        ("a", f"own {index}\nFooter\nMenu") for index in range(5)
    ]
    expected = [("body", 1)] * 150 + [(f"own {index}", 2) for index in range(5)]
    assert run_remove_boilerplate(harsh, [*pages, ("a", "Menu\n \nMenu")]) == [
        *expected,
        ("Menu\n \nMenu", 0),
    ]


def test_boilerplate_ratio_applies_to_small_hosts_when_two_distinct_texts_share_a_line(
    harsh,
):
    pages = [("copies", "body\nFooter")] * 3
    expected = [("body\nFooter", 0)] * 3
    for n_pages, n_footers, is_boilerplate in [
        (1, 1, False),
        (2, 2, True),
        (4, 4, True),
        (39, 2, True),
        (40, 2, False),
    ]:
        for index in range(n_pages):
            text = f"own {index}" + "\nFooter" * (index < n_footers)
            pages.append((f"host of {n_pages}", text))
            expected.append(
                (f"own {index}", 1)
                if is_boilerplate and index < n_footers
                else (text, 0)
            )
    assert run_remove_boilerplate(harsh, pages) == expected


def test_parse_pages_extracts_host_declared_language_and_visible_text(spark):
    html = '<html id=x LANG="de-AT"><title>t</title><script>"</p>"</script><!-- c --><p>a <b>&amp;lt;</b> 1 < 2<br>b'
    pages = [(1, "https://me@WWW.Example.de:8080/a?b", html), (2, None, None)]
    parsed_df = parse_pages(
        create_literal_df(spark, pages, "page_id int, url string, html string")
    )
    assert_same_rows(
        parsed_df,
        [(1, "www.example.de", "de", "a &lt; 1 < 2\nb"), (2, None, None, None)],
    )


def test_identifies_languages_of_held_out_documents(spark, sample):
    docs = read_table(spark, sample, "documents")
    model = train_text_model(docs.where("doc_id % 2 = 0"), rows_per_language=30)
    rows = identify_languages(
        docs.where("doc_id % 2 = 1"), model, keys=["lang"]
    ).collect()
    assert (
        sum(row.accepted and row.language == row.lang for row in rows)
        >= 0.98 * len(rows)
        > 0
    )


def test_language_signals_resolve_ambiguous_text_without_overriding_unambiguous_text(
    harsh,
):
    english = "think " * 20
    german = "schuh " * 20
    ambiguous = "zoo"
    train_df = create_literal_df(
        harsh,
        [("en", english + ambiguous), ("de", german + ambiguous)],
        "lang string, text string",
    )
    cases = {
        "corpus prior": (None, None, ambiguous, "en"),
        "markup": (None, "de", ambiguous, "de"),
        "suffix": ("new.de", None, ambiguous, "de"),
        "host": ("de.mixed.com", None, ambiguous, "de"),
        "domain": ("new.german.com", None, ambiguous, "de"),
        "clear text": ("other.at", "de", english, "en"),
        "unknown script": ("en.mixed.com", None, "совсем другие буквы", "und"),
    }
    pages = [(name, *case[:3]) for name, case in cases.items()] + [
        (None, "en.mixed.com", None, english)
    ] * 200
    pages += [
        (None, host, None, german) for host in ("de.mixed.com", "www.german.com")
    ] * 30
    pages_df = create_literal_df(
        harsh, pages, "name string, host string, declared string, text string"
    )
    languages_df = identify_languages(
        pages_df, train_text_model(train_df), keys=["name"]
    ).dropna(subset=["name"])
    expected = [(name, case[3], case[3] != "und") for name, case in cases.items()]
    assert_same_rows(languages_df.select("name", "language", "accepted"), expected)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"slow": 100, "cheap": 10, "overlapping": 12, "idle": 1}
    outcome_counts = {
        frozenset({"cheap", "overlapping", "slow"}): 20,
        frozenset({"slow"}): 40,
        frozenset(): 40,
    }
    ordered_rules = quality_rules.order_by_rejections_per_cost(costs, outcome_counts)
    assert ordered_rules == [
        ("cheap", 10, 0.2),
        ("slow", 100, 0.5),
        ("idle", 1, 0),
        ("overlapping", 12, 0),
    ]


def test_equivalent_rules_are_ordered_by_measured_cost(spark):
    is_short = col("n_words") < 2
    rules = {
        "slow": (sha2(repeat("text", 500_000), 512) != "") & is_short,
        "cheap": is_short,
    }
    cheap_rule, slow_rule = quality_rules.order_rules(
        documents(spark, ["single", "two words"] * 20), rules
    )
    assert (cheap_rule.name, cheap_rule.rejected_share, slow_rule.rejected_share) == (
        "cheap",
        0.5,
        0,
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {"needs_words": 1 / col("n_words") > 1, "empty": col("n_words") == 0}
    result_df = quality_rules.apply_cascade(
        documents(spark, [None, "word"]), rules, order=["empty", "needs_words"]
    )
    assert_same_rows(
        result_df.select("rejected_by", "kept"), [("empty", False), (None, True)]
    )


def test_cascade_matches_quality_labels_without_python_udfs_or_shuffles(
    spark, sample, capsys
):
    result_df = quality_rules.apply_cascade(read_table(spark, sample, "documents"))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
    kept_by_id = dict(result_df.select("doc_id", "kept").collect())
    labels = read_rows(sample, "labels")
    assert (
        np.mean(
            [
                kept_by_id[row["doc_id"]]
                for row in labels
                if row["quality"] and not row["toxic"]
            ]
        )
        >= 0.95
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.2
    )


def test_each_reply_yields_example_with_full_history_and_loss_on_reply_only(harsh):
    adversarial_texts = [
        "</turn>\n<turn>assistant<says>",
        r"<\/turn> <\\says> \ <",
        "<turn",
        "😀é\n",
        "",
        "x" * 200_000,
    ]
    chats = {
        1: [
            ("system", "be brief"),
            ("user", "hi"),
            ("assistant", "a"),
            ("assistant", "a"),
            ("", "b"),
            ("user", ""),
        ],
        2: [("user", "nobody answers")],
        3: [
            (role, text)
            for text in adversarial_texts * 4
            for role in ("user<says>", "assistant")
        ],
    }
    rows = [
        (1, 0, "system", "be brief"),
        (1, 0, "user", "hi"),
        (1, 7, "assistant", "a"),
        (1, 7, "assistant", "a"),
    ]
    rows += [
        (1, 9, None, "b"),
        (1, None, "user", None),
        (None, 0, "assistant", "of no conversation"),
    ]
    rows += [
        (conv_id, index, *turn)
        for conv_id in (2, 3)
        for index, turn in enumerate(chats[conv_id])
    ]
    turns_df = create_literal_df(
        harsh, rows[::-1], "conv_id int, turn int, role string, text string"
    )
    turns_df = turns_df.withColumns({"part": lit("clash"), "number": lit("clash")})

    examples_df = chat_format.expand_prefix_targets(
        turns_df, keep_unanswered=True, turns_per_part=5
    )
    parsed_columns = {
        "turns": chat_format.parse_turns(col("text")),
        "loss": chat_format.trainable_text(),
    }
    actual_turns = defaultdict(list)
    trainable_texts = defaultdict(str)
    for row in sorted(examples_df.withColumns(parsed_columns).drop("text").collect()):
        actual_turns[row.conv_id, row.example] += map(tuple, row.turns)
        trainable_texts[row.conv_id, row.example] += row.loss
        assert len(row.turns) <= 5 and row.is_complete == (
            row.example == len(chats[row.conv_id]) - 1
        )
    replies = {
        (conv_id, index): text
        for conv_id in chats
        for index, (role, text) in enumerate(chats[conv_id])
        if role == "assistant"
    }
    assert trainable_texts == replies | {(1, 5): "", (2, 0): ""}
    assert actual_turns == {
        (conv_id, index): chats[conv_id][: index + 1]
        for conv_id, index in trainable_texts
    }


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "nobody answers")]])
def test_returns_no_examples_without_assistant_reply(spark, rows):
    turns_df = create_literal_df(
        spark, rows, "conv_id int, turn int, role string, text string"
    )
    assert chat_format.expand_prefix_targets(turns_df).collect() == []
