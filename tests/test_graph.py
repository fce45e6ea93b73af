"""Tests for graph algorithms on difficult inputs: long chains, hubs and ties."""

from random import Random

import pytest
from kindred.graph.components import component_labels
from kindred.graph.dense_core import dense_core
from kindred.graph.influence import page_rank
from kindred.graph.second_hop import second_hop
from tests import brute_force
from tests.support import assert_same_rows, rank_top_k

SCHEMA = "user_1 bigint, user_2 bigint, sim double"


def make_graph_with_hubs():
    rng = Random(5)
    pairs = {
        (src, dst)
        for src in range(60)
        for dst in rng.sample(range(64), 40 if src < 3 else 2)
    }
    pairs |= {(src, src % 3) for src in range(60)}
    return [
        (src, dst, rng.choice([0.25, 0.5, 1.0]))
        for src, dst in sorted(pairs)
        if src != dst
    ]


def test_each_long_chain_forms_one_connected_component(spark):
    edges = spark.range(6_000).selectExpr("id AS low", "id + 2 AS high")
    labels = component_labels(edges, links_per_task=500).rows
    component_sizes = (
        labels.selectExpr("label", "node % 2 AS chain")
        .groupBy("label", "chain")
        .count()
    )
    assert_same_rows(component_sizes.drop("label"), [(0, 3_001), (1, 3_001)])


def make_planted_partition_graph(n_users, n_communities, inter_community_prob):
    rng, edges = Random(1), set()
    for user in range(n_users):
        for _ in range(5):
            offset = (
                rng.randrange(1, n_communities)
                if rng.random() < inter_community_prob
                else 0
            )
            edges.add(
                (
                    user,
                    rng.randrange(
                        (user + offset) % n_communities, n_users, n_communities
                    ),
                    1.0,
                )
            )
    return sorted(edge for edge in edges if edge[0] != edge[1])


FAINT = make_planted_partition_graph(3_000, 30, 0.34)
SMALL = make_planted_partition_graph(60, 3, 0.05)


def test_page_rank_handles_dangling_nodes_and_split_hubs(table):
    edges = make_graph_with_hubs()
    ranks = page_rank(table(edges, SCHEMA), edges_per_bundle=7)
    assert_same_rows(ranks, brute_force.page_ranks(edges), error=0.001)


def test_k_core_pruning_cascades_until_convergence(table):
    core = [(user, item) for user in (0, -1) for item in (0, -1)]
    tail = [(n + 1, n + step) for n in range(500) for step in (0, 1)]
    ratings = table(core + tail, "user_id bigint, item_id bigint")
    assert_same_rows(dense_core(ratings, min_items=2, min_users=2), core)


def test_second_hop_counts_all_paths_through_hubs(table):
    edges, path_scores = make_graph_with_hubs(), {}
    direct_pairs = {edge[:2] for edge in edges}
    for src, via, first_sim in edges:
        for _, dst, second_sim in (edge for edge in edges if edge[0] == via):
            if src != dst and (src, dst) not in direct_pairs:
                path_scores.setdefault((src, dst), []).append(first_sim * second_sim)
    expected = rank_top_k(
        [(*pair, len(scores), max(scores)) for pair, scores in path_scores.items()], 2
    )
    actual = second_hop(table(edges, SCHEMA), k=2, long_list=3)
    assert_same_rows(
        actual.select("user_1", "user_2", "n_paths", "sim", "rank"), expected
    )
