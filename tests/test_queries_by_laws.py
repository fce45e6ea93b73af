"""Check approximate, iterative and ML queries against brute-force results and holdout ratings."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from kindred.plans import features, models, ratings
from kindred.plans.catalog import discover_queries
from kindred.plans.common import (
    EDGES_CTE,
    EVENTS_CTE,
    LATEST_RATINGS_CTE,
    DISTANCES_CTE,
    RATING_LINES_CTE,
    ITEM_SETS_CTE,
    IMPRESSIONS_CTE,
    SIMILAR_USERS_CTE,
    TOTALS_CTE,
    VECTORS_CTE,
)
from tests import brute_force
from tests.sql_cases import REFERENCE_SQL
from tests.support import parametrize_query, assert_same_rows, rank_top_k

RATING_SIMILARITY_FROM_LINES_SQL = f"""
WITH {RATING_LINES_CTE},
totals AS (SELECT user_id, item_id, sum(rating) AS rating FROM good GROUP BY ALL), {ITEM_SETS_CTE}, {SIMILAR_USERS_CTE}
SELECT user_1, user_2, sim FROM alike"""
FEATURE_SIMILARITY_FROM_LINES_SQL = f"WITH {features.LINE_VECTORS_CTE}, {DISTANCES_CTE} SELECT user_1, user_2, sim FROM near"
ALL_EDGES_SQL = f"WITH {EDGES_CTE} FROM edges"
ALL_TOTALS_SQL = f"WITH {TOTALS_CTE} FROM totals"
ALL_LATEST_SQL = f"WITH {EVENTS_CTE}, {LATEST_RATINGS_CTE} FROM latest"
HOLDOUT_POSITIVES_SQL = (
    "SELECT user_id, item_id FROM holdout_ratings WHERE isfinite(rating) AND rating > 0"
)

QUERIES_WITHOUT_REFERENCE_SQL = {
    name: q for name, q in discover_queries().items() if q not in REFERENCE_SQL
}


def load_standardized_vectors(outcome):
    users, vectors = zip(
        *outcome.sql(f"WITH {VECTORS_CTE} FROM vectors ORDER BY 1"), strict=True
    )
    return list(users), brute_force.standardize(vectors)


def assert_min_recall(actual, qualifying_edges, min_recall):
    """Assert that all edges qualify, have exact similarities and meet the minimum recall@10."""
    similarities = {(a, b): sim for a, b, sim in qualifying_edges}
    assert_same_rows(actual, [(a, b, similarities[a, b]) for a, b, _ in actual])
    expected = {edge[:2] for edge in rank_top_k(qualifying_edges, 10)}
    assert len(expected) > 100
    assert len(expected & {edge[:2] for edge in actual}) >= min_recall * len(expected)


def assert_ten_unrated_items_per_user(outcome):
    """Assert that each user gets ten ranked, unrated items, or all candidates if there are fewer.

    Only users and items with at least one positive rating total are eligible.
    """
    totals = outcome.sql(ALL_TOTALS_SQL)
    users, items = (
        {row[col_idx] for row in totals if row[2] > 0} for col_idx in (0, 1)
    )
    candidates = set(product(users, items)) - {row[:2] for row in totals}
    assert {row[:2] for row in outcome.rows} <= candidates
    lengths = {
        user: min(n, 10) for user, n in Counter(user for user, _ in candidates).items()
    }
    assert Counter(row[0] for row in outcome.rows) == lengths
    assert_same_rows(outcome.rows, rank_top_k([row[:3] for row in outcome.rows], 10))


def count_model_and_popularity_hits(outcome):
    totals = outcome.sql(ALL_TOTALS_SQL)
    positives = set(outcome.sql(HOLDOUT_POSITIVES_SQL))
    rated = {row[:2] for row in totals}
    rater_counts = Counter(item for _, item, _ in totals)
    users, items = (
        {row[col_idx] for row in totals if row[2] > 0} for col_idx in (0, 1)
    )
    ranked = sorted(items, key=lambda item: (-rater_counts[item], item))
    unrated = [
        [(user, item) for item in ranked if (user, item) not in rated] for user in users
    ]
    popular = {pair for user_pairs in unrated for pair in user_pairs[:10]}
    return len({row[:2] for row in outcome.rows} & positives), len(popular & positives)


@pytest.mark.parametrize(
    "outcome",
    [(q, "empty") for q in QUERIES_WITHOUT_REFERENCE_SQL.values()],
    ids=list(QUERIES_WITHOUT_REFERENCE_SQL),
    indirect=True,
)
def test_empty_input_returns_no_rows(outcome):
    assert outcome.rows == []


@parametrize_query(ratings.approx_item_raters, "sf0.01", "odd")
def test_approx_rater_counts_are_within_tolerance(outcome):
    days = "count(DISTINCT timezone('UTC', arrived_at)::DATE)"
    sql = f"WITH {EVENTS_CTE} SELECT item_id, {days}, count(DISTINCT user_id) FROM used GROUP BY 1"
    for actual, expected in zip(
        sorted(outcome.rows), sorted(outcome.sql(sql)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert abs(actual[2] - expected[2]) <= 0.05 * expected[2] + 1


@parametrize_query(features.approx_feature_quantiles, "sf0.01", "odd")
def test_quantile_rank_error_is_within_half_a_percent(outcome):
    values = np.array(
        [row[1] for row in outcome.sql(f"WITH {VECTORS_CTE} FROM vectors")]
    )
    assert len(outcome.rows) == 20 * 5
    for feature_idx, pct, quantile in outcome.rows:
        column = values[:, feature_idx - 1]
        assert quantile in column
        assert 100 * np.mean(column < quantile) <= pct + 0.5
        assert 100 * np.mean(column <= quantile) >= pct - 0.5


@parametrize_query(models.factor_recommendations, "sf0.01", "odd")
def test_factor_recommendations_are_complete(outcome):
    assert_ten_unrated_items_per_user(outcome)


@parametrize_query(models.factor_recommendations, "sf0.01")
def test_factor_recommendations_beat_popularity_baseline(outcome):
    hits, popularity_hits = count_model_and_popularity_hits(outcome)
    assert hits > popularity_hits


@parametrize_query(models.factor_rating_predictions, "sf0.01", "odd")
def test_every_holdout_pair_gets_a_prediction(outcome):
    users, items, train_ratings = zip(*outcome.sql(ALL_LATEST_SQL), strict=True)
    users, items = set(users), set(items)
    holdout = outcome.sql(
        "SELECT user_id, item_id, avg(rating) FROM holdout_ratings "
        "WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) GROUP BY ALL"
    )
    expected = [
        (user, item, mean, user in users and item in items)
        for user, item, mean in holdout
    ]
    assert_same_rows([row[:4] for row in outcome.rows], expected)
    assert all(math.isfinite(row[4]) for row in outcome.rows)
    assert np.allclose(
        [row[4] for row in outcome.rows if not row[3]], np.mean(train_ratings)
    )


@parametrize_query(models.factor_rating_predictions, "sf0.01")
def test_predicted_ratings_beat_global_mean_baseline(outcome):
    mean = np.mean([rating for _, _, rating in outcome.sql(ALL_LATEST_SQL)])
    actual, predicted = np.array([(row[2], row[4]) for row in outcome.rows if row[3]]).T
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - mean).mean()


@parametrize_query(models.rating_bias_model, "sf0.01", "odd")
def test_biases_match_ridge_regression_solution(outcome):
    train_rows = outcome.sql(ALL_LATEST_SQL)
    mean = np.mean([rating for _, _, rating in train_rows])
    counts = Counter(
        key for user, item, _ in train_rows for key in (("user", user), ("item", item))
    )
    key_index = {key: n for n, key in enumerate(counts)}
    gram = 10 * np.eye(len(key_index))
    residual_sums = np.zeros(len(key_index))
    for user, item, rating in train_rows:
        indices = [key_index["user", user], key_index["item", item]]
        gram[np.ix_(indices, indices)] += 1
        residual_sums[indices] += rating - mean
    baselines = (mean + np.linalg.solve(gram, residual_sums)).tolist()
    expected = [(*key, counts[key], baselines[key_index[key]]) for key in counts]
    assert_same_rows(outcome.rows, expected, error=1e-4)


@parametrize_query(models.user_segments, "sf0.01", "odd")
def test_segments_are_compact(outcome):
    users, points = load_standardized_vectors(outcome)
    actual_users, labels, distances = map(
        np.array, zip(*sorted(outcome.rows), strict=True)
    )
    ids = np.unique(labels)
    assert actual_users.tolist() == users
    assert [actual_users[labels == label].min() for label in ids] == list(ids) and len(
        ids
    ) == 12
    centroids = [points[labels == label].mean(axis=0) for label in ids]
    dist_matrix = np.array(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
    )
    assert np.allclose(
        distances, dist_matrix[np.searchsorted(ids, labels), np.arange(len(users))]
    )
    assert np.mean(distances <= dist_matrix.min(axis=0) + 1e-9) >= 0.95
    assert (distances**2).sum() <= 0.75 * (points**2).sum()


@parametrize_query(models.segment_recommendations, "odd")
def test_recommends_most_popular_unrated_items_in_segment(outcome, spark):
    user_segments = dict(
        row[:2] for row in models.user_segments(spark, outcome.data_dir).collect()
    )
    rated = {row[:2] for row in outcome.sql(ALL_TOTALS_SQL)}
    n_raters = Counter(
        (user_segments[user], item) for user, item in rated if user in user_segments
    )
    top_items = rank_top_k([(*key, n) for key, n in n_raters.items()], 100)
    candidates = [
        (user, item, segment, n)
        for user in user_segments
        for segment, item, n, _ in top_items
        if segment == user_segments[user] and (user, item) not in rated
    ]
    assert_same_rows(outcome.rows, rank_top_k(candidates, 10))


@parametrize_query(models.feature_principal_components, "sf0.01", "odd")
def test_principal_components_match_numpy_svd(outcome):
    users, points = load_standardized_vectors(outcome)
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    expected = []
    for n, component in enumerate(components[:5]):
        scores = points @ component * np.sign(component[np.argmax(np.abs(component))])
        var_ratio = singular_values[n] ** 2 / (singular_values**2).sum()
        expected += [
            (user, n + 1, s, var_ratio) for user, s in zip(users, scores, strict=True)
        ]
    assert_same_rows(outcome.rows, expected, error=1e-6)


@parametrize_query(models.impression_ranker, "sf0.01", "odd")
def test_every_holdout_impression_gets_a_probability(outcome):
    holdout_sql = f"WITH {IMPRESSIONS_CTE} SELECT impression_id, hit FROM shown WHERE shown_at >= '2025-03-01'"
    assert_same_rows([row[:2] for row in outcome.rows], outcome.sql(holdout_sql))
    assert all(0 <= probability <= 1 for _, _, probability in outcome.rows)


@parametrize_query(models.impression_ranker, "sf0.01")
def test_ranker_meets_minimum_auc(outcome):
    assert brute_force.area_under_curve(row[1:] for row in outcome.rows) >= 0.68


@parametrize_query(models.item_embeddings, "sf0.01")
def test_embeddings_cluster_by_item_class(outcome):
    catalog = dict(
        outcome.sql("SELECT item_id, class_id FROM item_catalog WHERE class_id >= 0")
    )
    eligible_rows = [row for row in outcome.rows if row[1] >= 5 and row[0] in catalog]
    classes = np.array([catalog[item] for item, _, _ in eligible_rows])
    vectors = np.array([embedding for _, _, embedding in eligible_rows])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    nearest = (vectors @ vectors.T - 2 * np.eye(len(eligible_rows))).argmax(axis=1)
    random_baseline = np.mean(classes[:, None] == classes)
    assert np.mean(classes[nearest] == classes) > 3 * random_baseline


@parametrize_query(models.embedding_recommendations, "odd")
def test_embedding_recommendations_are_complete(outcome):
    assert_ten_unrated_items_per_user(outcome)


@parametrize_query(models.embedding_recommendations, "sf0.01")
def test_embedding_recommendations_beat_popularity_baseline(outcome):
    hits, popularity_hits = count_model_and_popularity_hits(outcome)
    assert hits > popularity_hits
