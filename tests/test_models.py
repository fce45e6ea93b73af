"""Tests for model invariants, including shard independence and point-in-time correctness."""

from datetime import timedelta
from random import Random

import numpy as np

from kindred.functions.times import utc_midnight
from kindred.kernels.factors import Objective
from kindred.models import factors
from kindred.models.embeddings import context_pairs, learn_embeddings
from kindred.models.factors import fit_factors
from kindred.models.ranker import build_impression_features
from kindred.models.rating_model import RatingModel
from kindred.plans.common import read_events
from kindred.sources.tables import SCHEMAS
from tests.support import assert_same_rows, to_tuples


def test_factors_are_independent_of_shard_count(table, monkeypatch):
    rng = Random(7)
    objective = Objective(rank=3, penalty=0.1, implicit=True)
    rows = [
        (user, item, 1.0 + item)
        for user in range(30)
        for item in rng.sample(range(9), 4)
    ]
    ratings = table(rows, "user_id bigint, item_id bigint, rating double")
    unsharded = fit_factors(ratings, objective, sweeps=2)
    monkeypatch.setattr(factors, "EQUATIONS_PER_BLOCK", 4)
    sharded = fit_factors(ratings, objective, sweeps=2, ratings_per_shard=25)
    assert_same_rows(sharded.items, unsharded.items, error=1e-6)

    # With item factors fixed, a user's factors solve weighted least squares over all items.
    item_factors = np.array([vector for _, vector in sorted(to_tuples(sharded.items))])
    weights = np.zeros(9)
    for _, item, rating in rows[:4]:
        weights[item] = rating
    gram = item_factors.T * (
        1 + weights
    ) @ item_factors + 4 * objective.penalty * np.eye(3)
    expected = np.linalg.solve(gram, item_factors.T @ ((1 + weights) * (weights > 0)))
    assert np.allclose(dict(to_tuples(sharded.users))[0], expected)


def test_impression_features_use_only_previously_arrived_ratings(table):
    shown_at = utc_midnight(2025, 3, 1) + timedelta(hours=12)
    day = timedelta(days=1)
    events = [
        (1, 5, 7, 3.0, shown_at - 30 * day, shown_at - 30 * day),
        (2, 5, 8, 3.0, shown_at - day, shown_at - day),
        (3, 5, 7, 3.0, shown_at - day, shown_at),
        (4, 6, 7, 3.0, shown_at + day, shown_at + day),
    ]
    features_df = build_impression_features(
        table([(1, 5, 7, None, 1, shown_at)] * 2, SCHEMAS["impressions"]),
        table(events, SCHEMAS["rating_events"]),
    )
    counts = features_df.select(
        "pair_n", "pair_recent", "user_n", "user_recent", "item_n"
    )
    assert_same_rows(counts, [(1, 0, 2, 1, 1)])


def test_embeddings_are_independent_of_shard_count(spark, datasets):
    events = read_events(spark, datasets["sf0.001"])
    unsharded, sharded = (
        learn_embeddings(events, 8, 2, 2, size) for size in (10**6, 250)
    )
    assert_same_rows(sharded, unsharded, error=1e-4)


def test_long_history_yields_all_context_pairs(spark):
    history_df = spark.range(500).selectExpr(
        "1 AS user_id", "id AS item_id", "id AS since"
    )
    expected = [
        (a, b, 1) for a in range(500) for b in range(500) if 0 < abs(a - b) <= 3
    ]
    assert_same_rows(context_pairs(history_df, window=3), expected)


def test_rating_model_learns_rare_ratings_and_is_robust_to_outliers(table):
    rows = [
        (user, item, 1.0 if item else 5.0) for user in range(30) for item in range(60)
    ]
    rows[1] = (0, 1, 1e6)
    model = RatingModel.fit(
        table(rows, "user_id bigint, item_id bigint, rating double"), sweeps=2
    )
    pairs = table([(7, 0), (7, 1)], "user_id bigint, item_id bigint")
    assert_same_rows(
        model.predict(pairs).select("item_id", "predicted"), [(0, 5), (1, 1)], 0.2
    )
