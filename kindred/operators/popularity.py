"""Fallback recommendations: the most popular items a user hasn't rated, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.ranking import LIST_LENGTH, top_k
from kindred.operators.ratings import (
    HOT_ITEM_COUNT,
    USER_ITEM_KEY,
    find_hot_items,
    filter_positive_ratings,
)
from kindred.operators.windows import OrderedGroups
from kindred.storage.scratch import StagedTable, broadcast_if_small, materialize, stage


def recommend_popular(
    users: DataFrame,
    rated_pairs: DataFrame,
    k: int = LIST_LENGTH,
    hot_n: int = HOT_ITEM_COUNT,
) -> DataFrame:
    """Return ``user_id, item_id, n_raters, rank``: the most popular items each user hasn't rated.

    ``users`` may contain duplicate IDs; ``rated_pairs`` has one row per user-item pair.
    """
    rated_pairs = materialize(rated_pairs)
    return _top_k_unrated(
        users, rated_pairs, stage(find_hot_items(rated_pairs, hot_n)), k
    )


def recommend_popular_by_group(
    user_groups: DataFrame,
    group_col: str,
    rated_pairs: DataFrame,
    k: int = LIST_LENGTH,
    hot_n: int = HOT_ITEM_COUNT,
) -> DataFrame:
    """Like ``recommend_popular``, but with a separate popularity ranking for each user group.

    ``user_groups`` has one row per ``user_id`` and includes ``group_col``, which the output retains.
    """
    user_groups = stage(user_groups.select("user_id", group_col))
    rated_pairs = materialize(
        rated_pairs.select(*USER_ITEM_KEY).join(
            broadcast_if_small(user_groups), "user_id"
        )
    )
    rater_counts = rated_pairs.groupBy(group_col, "item_id").agg(
        F.count("*").alias("n_raters")
    )
    ranking = stage(
        top_k(rater_counts, [group_col], [F.desc("n_raters"), "item_id"], hot_n)
    )
    return _top_k_unrated(user_groups.rows, rated_pairs, ranking, k, [group_col])


def recommend_popularity_baseline(totals: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Like ``recommend_popular``, but over all users and items with at least one positive rating."""
    items = (
        totals.groupBy("item_id")
        .agg(F.count("*").alias("n_raters"), F.max("rating").alias("best"))
        .filter(F.col("best") > 0)
        .withColumn("fewer", -F.col("n_raters"))
    )
    ranked = (
        OrderedGroups.of(items, [], ["fewer", "item_id"])
        .total_before("ahead", F.lit(1))
        .rows
    )
    ranking = stage(
        ranked.select("item_id", "n_raters", (F.col("ahead") + 1).alias("rank"))
    )
    return _top_k_unrated(filter_positive_ratings(totals), totals, ranking, k)


def _top_k_unrated(
    users: DataFrame,
    rated_pairs: DataFrame,
    ranking: StagedTable,
    k: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top k items in ``ranking`` that each user hasn't rated.

    If a user rated n ranked items, the result lies within the first n + k positions, so users are
    never joined to the full ranking. ``group_cols`` determines which ranking applies to a user.
    """
    ranked_items = broadcast_if_small(ranking).withColumnRenamed("rank", "place")
    user_key = ["user_id", *group_cols]
    rated_positions = rated_pairs.join(ranked_items, [*group_cols, "item_id"]).select(
        *user_key, "place"
    )
    unrated_positions = F.array_except(
        F.sequence(F.lit(1), F.count("place") + k), F.collect_list("place")
    )
    return (
        rated_positions.union(users.select(*user_key, F.lit(None)).distinct())
        .groupBy(user_key)
        .agg(
            F.slice(unrated_positions, 1, k).alias("free"),
            F.bool_or(F.isnull("place")).alias("is_served"),
        )
        .filter("is_served")
        .select(*user_key, F.posexplode("free").alias("before", "place"))
        .join(ranked_items, [*group_cols, "place"])
        .select(
            *USER_ITEM_KEY, *group_cols, "n_raters", (F.col("before") + 1).alias("rank")
        )
    )
