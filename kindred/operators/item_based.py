"""Item-based candidate generation using item similarity and random walks on the user-item graph.

``totals`` is always ``user_id, item_id, rating`` with one summed rating per pair. A positive sum
counts as a like. Items that a user has already rated are never recommended, regardless of the sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.numeric import is_nonzero, jaccard
from kindred.kernels.pair_totals import count
from kindred.operators.cooccurrence import symmetrize_pairs, pair_totals
from kindred.operators.products import Matrix, best_products
from kindred.operators.ranking import LIST_LENGTH, top_k
from kindred.operators.ratings import (
    HOT_ITEM_COUNT,
    USER_ITEM_KEY,
    filter_positive_ratings,
    exclude_hot_items,
)
from kindred.session import run_concurrently
from kindred.storage.scratch import broadcast_if_small, materialize, stage, stage_all


def find_similar_items(
    totals: DataFrame, k: int = LIST_LENGTH, min_shared: int = 2
) -> DataFrame:
    """Find each item's top k neighbors by the Jaccard similarity of the users who like them.

    Returns ``item_i, item_j, n_shared, sim, rank``.
    """
    likes = materialize(filter_positive_ratings(totals).select(*USER_ITEM_KEY))
    like_counts, cooccurrences = run_concurrently(
        totals.sparkSession,
        lambda: broadcast_if_small(stage(likes.groupBy("item_id").count())),
        lambda: pair_totals(likes, *USER_ITEM_KEY, {"n_shared": count}),
    )
    similarity = jaccard(F.col("n_shared"), F.col("size_i"), F.col("size_j"))
    pairs = (
        cooccurrences.toDF("item_i", "item_j", "n_shared")
        .filter(F.col("n_shared") >= min_shared)
        .join(like_counts.toDF("item_i", "size_i"), "item_i")
        .join(like_counts.toDF("item_j", "size_j"), "item_j")
        .select(
            "item_i", "item_j", F.col("n_shared").cast("long"), similarity.alias("sim")
        )
    )
    directed_pairs = symmetrize_pairs(pairs, "item_i", "item_j")
    return top_k(directed_pairs, ["item_i"], [F.desc("sim"), "item_j"], k)


def recommend_from_similar_items(totals: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Recommend the neighbors of each user's liked items, scored by rating-weighted similarity.

    Returns ``user_id, item_id, score, rank``.
    """
    staged = stage(totals)
    neighbors = stage(find_similar_items(staged.rows).select("item_i", "item_j", "sim"))
    weights = staged.rows.select(
        *USER_ITEM_KEY, F.when(F.col("rating") > 0, F.col("rating"))
    )
    scores = best_products(
        Matrix(weights, staged.n_rows), Matrix(neighbors.rows, neighbors.n_rows), k
    )
    return scores.toDF(*USER_ITEM_KEY, "score", "rank")


def recommend_from_random_walks(
    totals: DataFrame, k: int = LIST_LENGTH, hot_n: int = HOT_ITEM_COUNT
) -> DataFrame:
    """Return ``user_id, item_id, score, rank``, scored by user-item-user-item walk probability.

    Hot items and zero-sum ratings are excluded. The last two steps don't depend on the starting
    user, so they are aggregated once into an item-to-item transition matrix. This avoids
    generating user pairs.
    """
    ratings = exclude_hot_items(totals, hot_n)
    is_edge = is_nonzero("rating")
    user_degrees, item_degrees = map(
        broadcast_if_small,
        stage_all(
            *[ratings.filter(is_edge).groupBy(key).count() for key in USER_ITEM_KEY]
        ),
    )
    probability = F.when(is_edge, 1 / F.col("count")).alias("chance")
    first_step = stage(
        ratings.join(user_degrees, "user_id").select(*USER_ITEM_KEY, probability)
    )
    terms = {"flow": lambda i, j: i["chance"]}
    pair_weights = stage(
        pair_totals(first_step.rows.dropna(), *USER_ITEM_KEY, terms, ["chance"])
    )
    transitions = (
        symmetrize_pairs(pair_weights.rows, "low", "high")
        .join(item_degrees.toDF("low", "n_users"), "low")
        .select("low", "high", F.col("flow") / F.col("n_users"))
    )
    start_matrix = Matrix(first_step.rows, first_step.n_rows)
    return best_products(
        start_matrix, Matrix(transitions, 2 * pair_weights.n_rows), k
    ).toDF(*USER_ITEM_KEY, "score", "rank")
