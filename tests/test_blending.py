"""Tests for rescaling and merging scores."""

from kindred.operators.blending import (
    EDGE_KEY,
    blend_scores,
    merge_saved_edges,
    rescale,
)
from kindred.streaming.neighbours import NeighbourLists
from tests.support import assert_same_rows

SCHEMA = "user_1 bigint, user_2 bigint, sim double"


def test_rescale_maps_constant_values_to_lower_bound(table):
    scaled = rescale(table([(1, 2, 0.7), (2, 1, 0.7)], SCHEMA), "sim")
    assert_same_rows(scaled, [(1, 2, 0.7, 3.0), (2, 1, 0.7, 3.0)])


def test_single_source_pairs_are_not_penalized(table):
    sources = {
        "a": table([(1, 2, 0.5), (1, 3, 0.8), (1, 4, 1.0)], SCHEMA),
        "b": table([(1, 2, 20.0), (2, 1, 10.0)], SCHEMA),
    }
    assert_same_rows(
        blend_scores(sources, EDGE_KEY, "sim").select(*EDGE_KEY, "sim", "origin"),
        [(1, 2, 4.0, "both"), (1, 3, 4.2, "a"), (1, 4, 5.0, "a"), (2, 1, 3.0, "b")],
    )


def test_saved_similarities_are_summed_per_source_then_averaged(table):
    sources = [
        table([(1, 2, 0.5), (1, 2, 0.5), (3, 3, 0.2)], SCHEMA),
        table([(1, 2, 0.0)], SCHEMA),
    ]
    assert_same_rows(merge_saved_edges(sources), [(1, 2, 0.5, 2), (3, 3, 0.2, 1)])


def test_neighbour_refresh_applies_changes_idempotently(spark, table, tmp_path):
    old_edges = [(1, 2, 0.6), (1, 3, 0.7), (2, 1, 0.6)]
    new_edges = [(1, 2, 0.6), (1, 3, 0.9), (3, 1, 0.9)]
    NeighbourLists(spark, str(tmp_path)).refresh(lambda: table(old_edges, SCHEMA), "a")
    for search in (lambda: table(new_edges, SCHEMA), lambda: 1 / 0):
        neighbour_lists = NeighbourLists(spark, str(tmp_path))
        assert_same_rows(neighbour_lists.refresh(search, "b"), new_edges)
    assert_same_rows(
        neighbour_lists.changes.read_batch(1),
        [
            (1, 3, "update", 0.7, 0.9),
            (2, 1, "delete", 0.6, None),
            (3, 1, "insert", None, 0.9),
        ],
    )
