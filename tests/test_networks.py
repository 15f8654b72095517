"""Test graph jobs against pure Python reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.comparison import assert_same_rows, select
from tierhouse.networks import queries
from tierhouse.networks.components import connected_components, label_by_min_node
from tierhouse.networks.reach import find_nearest_origins
from tierhouse.operators.frames import create_literal_df
from tierhouse.storage.scratch import Iterations


def reference_bfs(edges, origins):
    """Return ``(node, hops, origin)`` for each reachable node using multi-source breadth-first search."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    visited = frontier = {origin: (0, origin) for origin in origins}
    while frontier:
        candidates = [
            (dst, (hops + 1, origin))
            for src, (hops, origin) in frontier.items()
            for dst in adjacency[src]
        ]
        frontier = {
            dst: label
            for dst, label in sorted(candidates, reverse=True)
            if dst not in visited
        }
        visited.update(frontier)
    return [(node, *label) for node, label in visited.items()]


def reference_components(edges):
    """Find connected components by merging sets and return ``(node, min_node, component_size)`` for each node."""
    components = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (components.setdefault(src, {src}), components.setdefault(dst, {dst})),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def contacts(folder):
    return Counter(
        select(
            folder,
            "SELECT msg_from, msg_to FROM current_messages WHERE msg_from <> msg_to",
        )
    )


def chat_components(folder):
    return reference_components(contacts(folder))


def chat_influence_rank(folder):
    weights, out_weights = contacts(folder), Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    nodes = {node for edge in weights for node in edge}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        contributions, dangling_mass = Counter(), sum(
            scores[node] for node in nodes if not out_weights[node]
        )
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return scores.items()


def chat_communities(folder):
    weights = contacts(folder)
    labels = {node: node for edge in weights for node in edge}
    for _ in range(10):
        votes = {node: Counter({label: 1}) for node, label in labels.items()}
        for (src, dst), weight in weights.items():
            votes[src][labels[dst]] += weight
            votes[dst][labels[src]] += weight
        labels = {
            node: max(sorted(counts), key=counts.get) for node, counts in votes.items()
        }
    sizes = Counter(labels.values())
    return [(node, label, sizes[label]) for node, label in labels.items()]


def owner_reach(folder):
    owners = select(
        folder,
        "SELECT owner_id FROM busiest_groups JOIN listed_groups ON id = msg_group_id",
    )
    return reference_bfs(
        contacts(folder), {owner for (owner,) in owners if owner is not None}
    )


def client_identity_clusters(folder):
    edges, client_by_key = [], {}
    clients = select(
        folder,
        "SELECT doc_id, strings FROM current_documents WHERE collection_name = 'clients'",
    )
    for client, fields in clients:
        phone = re.sub("[^0-9]", "", fields.get("phone", ""))
        email = fields.get("email", "").strip(" ").encode().lower()
        edges += [
            (client, client),
            *[
                (client, client_by_key.setdefault(key, client))
                for key in (phone, email)
                if key
            ],
        ]
    return reference_components(edges)


@pytest.mark.parametrize("landing", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "plain",
    [
        chat_influence_rank,
        chat_communities,
        chat_components,
        owner_reach,
        client_identity_clusters,
    ],
)
def test_queries_match_python_reference(
    plain, landing, request, side_by_side, spark, harsh, sample, awkward, empty
):
    def check(plain, landing):
        session, folder = {
            "sample": (spark, sample),
            "awkward": (harsh, awkward),
            "empty": (spark, empty),
        }[landing]
        assert_same_rows(
            getattr(queries, plain.__name__)(session, folder), plain(folder)
        )

    side_by_side(request, check)


def test_connected_components_on_path_and_star_graphs_across_chunks(spark):
    ids = random.Random(1).sample(range(-(2**62), 2**62 - 1), 3000)
    edges = [*zip(ids[:2000], ids[1:2000]), *[(ids[-1], leaf) for leaf in ids[2000:-1]]]
    result_df = connected_components(
        create_literal_df(spark, edges, "src bigint, dst bigint"), edges_per_chunk=700
    )
    assert_same_rows(label_by_min_node(result_df), reference_components(edges))


def test_finds_shortest_distances_on_long_path_with_shortcuts(spark):
    edges = [(node, node + 1) for node in range(3000)] + [
        (node + 1, node) for node in range(1000, 3000)
    ]
    edges += [
        (40, 2900),
        (2950, 700),
        (5000, 5001),
        (5001, 5002),
        (5002, 5000),
        (-1, 1),
        (7, 7),
    ]
    origins_df = create_literal_df(spark, [(0,), (-1,), (9999,)], "node bigint")
    result_df = find_nearest_origins(
        create_literal_df(spark, edges, "src bigint, dst bigint"), origins_df
    )
    assert_same_rows(result_df, reference_bfs(edges, [0, -1, 9999]))


def test_long_path_traversal_is_distributed_and_takes_logarithmic_iterations(
    spark, monkeypatch
):
    session = spark.newSession()
    original_store = Iterations.store
    file_counts = []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def store_and_count_files(self, df, **aggregates):
        checkpoint_df, metrics = original_store(self, df, **aggregates)
        file_counts.append(len(checkpoint_df.inputFiles()))
        return checkpoint_df, metrics

    monkeypatch.setattr(Iterations, "store", store_and_count_files)
    ids = random.Random(2).sample(range(10**12), 50_000)
    edges_df = create_literal_df(
        session,
        [*zip(ids, ids[1:]), *zip(ids[1:], ids[:25_000])],
        "src bigint, dst bigint",
    )
    result_df = find_nearest_origins(
        edges_df, create_literal_df(session, [ids[:1]], "node bigint")
    )
    assert_same_rows(result_df, [(node, hops, ids[0]) for hops, node in enumerate(ids)])
    result_dirs = {path.rpartition("/")[0] for path in result_df.inputFiles()}
    assert len(file_counts) + len(result_dirs) <= 21 and min(file_counts) > 1
