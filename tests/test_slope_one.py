"""Check Slope One against a worked example and a brute-force reference implementation."""

from functools import partial
from random import Random

import pytest

from kindred.operators import slope_one
from tests import brute_force
from tests.support import assert_same_rows, rank_top_k

SCHEMA = "user_id bigint, item_id bigint, rating double"
# Items 1 and 2 have a mean difference of zero, and item 9 is never co-rated with another item.
EXAMPLE_RATINGS = [
    (1, 1, 4),
    (1, 2, 4),
    (2, 1, 3),
    (2, 2, 3),
    (2, 3, 5),
    (3, 2, 2),
    (3, 3, 3),
    (4, 1, 5),
    (5, 9, 1),
]


def test_deviations_are_antisymmetric(table):
    model = slope_one.train(table(EXAMPLE_RATINGS, SCHEMA))
    expected = [(1, 3, 1, -2.0), (3, 1, 1, 2.0), (2, 3, 2, -1.5), (3, 2, 2, 1.5)]
    assert_same_rows(slope_one.deviations(slope_one.to_directed_model(model)), expected)


@pytest.mark.parametrize(
    ("drop_zero", "scores"),
    [
        (True, [(1, 3, 17 / 3), (3, 1, 1.0), (4, 3, 7.0)]),
        (False, [(1, 3, 17 / 3), (3, 1, 5 / 3), (4, 2, 5.0), (4, 3, 7.0)]),
    ],
)
def test_dropping_zero_deviation_pairs_changes_scores(table, drop_zero, scores):
    ratings = table(EXAMPLE_RATINGS, SCHEMA)
    recs_df = slope_one.recommend(ratings, slope_one.train(ratings, drop_zero))
    assert_same_rows(recs_df, rank_top_k(scores, 10))


def test_scores_match_brute_force_with_user_skew_and_many_tiles(table, monkeypatch):
    small_tile_pair_totals = partial(slope_one.pair_totals, tile_size=50, large_group=6)
    monkeypatch.setattr(slope_one, "pair_totals", small_tile_pair_totals)
    monkeypatch.setattr("kindred.operators.cooccurrence.PAIRS_PER_TASK", 60)
    monkeypatch.setattr("kindred.operators.tiles.MAX_TILES_IN_SCAN", 4)
    monkeypatch.setattr(
        slope_one, "best_products", partial(slope_one.best_products, tile_size=130)
    )
    rng = Random(1)
    rows = [
        (user, item, rng.randint(-2, 10) / 2)
        for user in range(40)
        for item in rng.sample(range(-2, 23), 22 if user == 0 else rng.randint(1, 6))
    ]
    ratings = table(rows, SCHEMA)
    scores = brute_force.slope_one_scores(rows, drop_zero=True)
    model = slope_one.train(ratings)
    assert_same_rows(slope_one.recommend(ratings, model, k=3), rank_top_k(scores, 3))
    item_scores = [(item, user, score) for user, item, score in scores]
    assert_same_rows(
        slope_one.rank_item_audiences(ratings, model, k=3), rank_top_k(item_scores, 3)
    )


def test_chunked_scoring_matches_brute_force(table, monkeypatch):
    monkeypatch.setattr("kindred.operators.tiles.PIECE_SIZE", 20)
    rng = Random(2)
    rows = [
        (u, i, rng.randint(-2, 10) / 2)
        for u in range(40)
        for i in rng.sample(range(15), 4)
    ]
    ratings = table(rows, SCHEMA)
    scores = brute_force.slope_one_scores(rows, drop_zero=True)
    model = slope_one.train(ratings)
    assert_same_rows(slope_one.recommend(ratings, model, k=3), rank_top_k(scores, 3))
    item_scores = [(item, user, score) for user, item, score in scores]
    assert_same_rows(
        slope_one.rank_item_audiences(ratings, model, k=3), rank_top_k(item_scores, 3)
    )


def test_predictions_include_supporting_evidence(table):
    ratings = table(EXAMPLE_RATINGS, SCHEMA)
    requests = table([(1, 3), (2, 3), (1, 9), (8, 1)], "user_id bigint, item_id bigint")
    assert_same_rows(
        slope_one.predict(requests, ratings, slope_one.train(ratings)),
        [
            (1, 3, 17 / 3, 3, 2),
            (2, 3, 14 / 3, 3, 2),
            (1, 9, None, 0, None),
            (8, 1, None, 0, None),
        ],
    )
