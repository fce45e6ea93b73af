"""Tests for user-based recommendations on skewed data, where hub neighbours have many ratings."""

from collections import defaultdict
from random import Random

import pytest

from kindred.operators.ranking import prune_list_candidates
from kindred.operators.skew import FanOut
from kindred.storage.tables import MergedTable
from kindred.streaming.neighbours import NeighbourCandidates
from tests.support import assert_same_rows

EDGES_SCHEMA = "user_1 bigint, user_2 bigint, sim double"


@pytest.fixture(scope="module")
def shop(table):
    """Return similarity edges, summed ratings and the expected weighted votes per (user, item)."""
    rng, hubs = Random(6), (0, 1)
    rating_totals = {
        (user, item): rng.choice([-1.0, 0.0, 1.0, 1.0, 2.0, 3.0])
        for user in range(80)
        for item in rng.sample(range(60), 50 if user in hubs else rng.randint(0, 7))
    }
    user_pairs = {
        (a, b)
        for a in range(80)
        for b in (*rng.sample(range(80), a % 3), *hubs[: a % 4])
    }
    edges = [(a, b, rng.choice([0.25, 1.0])) for a, b in sorted(user_pairs) if a != b]
    votes = defaultdict(list)
    for user, neighbour, sim in edges:
        for (rater, item), rating in rating_totals.items():
            if rater == neighbour and rating > 0 and (user, item) not in rating_totals:
                votes[user, item].append(sim * rating)

    rows = [(*pair, rating) for pair, rating in rating_totals.items()]
    return (
        table(edges, EDGES_SCHEMA),
        table(rows, "user_id bigint, item_id bigint, rating double"),
        votes,
    )


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the row count of each many-to-many join performed during a test."""
    join, row_counts = FanOut.join, []
    monkeypatch.setattr(
        FanOut, "join", lambda self: row_counts.append(self.n_rows) or join(self)
    )
    return row_counts


def test_pruning_keeps_candidates_that_could_tie_after_weighting(table):
    rows = [(1, 9, 2.0), (1, 8, 2.0), (1, 7, 2.0), (1, 3, 2.0 - 1e-7), (1, 1, 1.0)]
    candidates_df = table(rows, "owner bigint, other bigint, value double")
    assert_same_rows(
        prune_list_candidates(candidates_df, 2, least_weight=1.0), rows[1:3]
    )
    assert_same_rows(
        prune_list_candidates(candidates_df, 2, least_weight=0.001), rows[1:4]
    )


def test_hub_ratings_do_not_fan_out_in_incremental_updates(
    spark, table, tmp_path, joined_rows
):
    edges = [
        (user, neighbour, 0.5) for user in range(1, 501) for neighbour in (0, -user)
    ]
    hub_events = [(item, 0, item, 2.0) for item in range(400)]
    other_events = [(1_000 + user, -user, user, 1.0) for user in range(1, 501)] + [
        (2_000, 7, 7, 0.0)
    ]
    schema = "event_id bigint, user_id bigint, item_id bigint, rating double"
    batches = {
        0: table(hub_events[::2] + other_events, schema),
        1: table(hub_events[1::2], schema),
    }
    result_df = NeighbourCandidates(
        spark, str(tmp_path), table(edges, EDGES_SCHEMA)
    ).backfill(batches)
    assert_same_rows(
        result_df, [(user, user, 1.5, 2) for user in range(1, 400) if user != 7]
    )
    assert sum(joined_rows) < 2_000


def test_large_batch_scans_stored_votes_once(spark, table, tmp_path, monkeypatch):
    edges = [
        (user, neighbour, 0.5)
        for user in range(1, 9)
        for neighbour in (0, -user, -user - 10)
    ]
    candidates = NeighbourCandidates(spark, str(tmp_path), table(edges, EDGES_SCHEMA))
    monkeypatch.setattr("kindred.storage.scratch.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("kindred.operators.skew.ROWS_PER_CELL", 3)
    monkeypatch.setattr(
        candidates.votes, "_matching", lambda *_: pytest.fail("another shuffle")
    )
    # The hub first votes in batch 1 for user 1 and in batch 0 for user 2. User 3 gets votes from two
    # non-hub neighbours, and user 4 gets two from the same neighbour. User 5 later rates the item
    # themselves, and the hub rates user 6's item negatively.
    batch_0 = [
        (-1, 1, 2.0),
        (0, 2, 2.0),
        (-3, 3, 2.0),
        (-4, 4, 2.0),
        (-5, 5, 2.0),
        (0, 5, 2.0),
    ]
    batch_1 = [
        (0, 1, 4.0),
        (-2, 2, 1.0),
        (-13, 3, 6.0),
        (-4, 4, 2.0),
        (5, 5, 0.0),
        (0, 2, 1.0),
    ]
    batch_1 += [(0, 6, -1.0), (-6, 6, 2.0)]
    events = [(event_id, *event) for event_id, event in enumerate(batch_0 + batch_1)]
    schema = "event_id bigint, user_id bigint, item_id bigint, rating double"
    result_df = candidates.backfill(
        {0: table(events[:6], schema), 1: table(events[6:], schema)}
    )
    assert_same_rows(result_df, [(1, 1, 3.0, 2), (2, 2, 2.0, 2), (3, 3, 4.0, 2)])


def test_uses_key_lookup_only_for_relatively_small_batches(
    spark, table, tmp_path, monkeypatch
):
    matching = MergedTable._matching
    looked_up_tables = set()
    monkeypatch.setattr(
        MergedTable,
        "_matching",
        lambda self, *args: looked_up_tables.add(self) or matching(self, *args),
    )
    edges = [(user, neighbour, 0.5) for user in range(1, 9) for neighbour in (0, -user)]
    candidates = NeighbourCandidates(spark, str(tmp_path), table(edges, EDGES_SCHEMA))
    schema = "event_id bigint, user_id bigint, item_id bigint, rating double"
    invalid_events = [
        (50, None, 1, 1.0),
        (51, 1, None, 1.0),
        (52, 1, 1, None),
        (53, 2, 2, float("nan")),
    ]
    batch_0 = [(user, -user, user, 2.0) for user in range(1, 9)]
    batch_1 = [(10 + item, 0, item, 4.0) for item in range(1, 9)] + [
        (20, -1, 1, 2.0),
        batch_0[1],
    ]

    assert_same_rows(
        candidates.backfill({0: table(batch_0 * 2 + invalid_events, schema)}), []
    )
    assert not looked_up_tables
    expected = [(1, 1, 4.0, 2)] + [(user, user, 3.0, 2) for user in range(2, 9)]
    assert_same_rows(candidates.backfill({1: table(batch_1, schema)}), expected)
    assert candidates.routes not in looked_up_tables
    assert_same_rows(
        candidates.backfill({2: table([(30, 8, 8, 0.0)], schema)}), expected[:-1]
    )
    assert {candidates.routes, candidates.gains, candidates.votes} <= looked_up_tables
