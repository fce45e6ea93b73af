"""User interaction sequences and next-item transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.ranking import LIST_LENGTH, top_k
from kindred.operators.ratings import USER_ITEM_KEY, is_valid_rating
from kindred.operators.windows import OrderedGroups
from kindred.storage.scratch import materialize


def get_first_likes(events: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, since``: the time of the first positive rating, in microseconds."""
    likes = events.filter(
        is_valid_rating() & (F.col("rating") > 0) & F.col("rated_at").isNotNull()
    )
    return likes.groupBy(*USER_ITEM_KEY).agg(
        F.min(F.unix_micros("rated_at")).alias("since")
    )


def build_user_histories(first_likes: DataFrame) -> OrderedGroups:
    """Order each user's first likes by timestamp, breaking ties by item ID."""
    return OrderedGroups.of(first_likes, ["user_id"], ["since", "item_id"])


def rank_next_items(
    events: DataFrame, k: int = LIST_LENGTH, min_users: int = 2
) -> DataFrame:
    """Return ``item_id, next_item, n_users, share, rank``: each item's most frequent next likes.

    ``share`` is the fraction of all transitions from ``item_id`` that go to ``next_item``.
    """
    transitions = (
        build_user_histories(get_first_likes(events))
        .previous("earlier", F.col("item_id"))
        .rows
    )
    transition_counts = materialize(
        transitions.dropna(subset="earlier")
        .groupBy(F.col("earlier").alias("item_id"), F.col("item_id").alias("next_item"))
        .agg(F.count("*").alias("n_users"))
    )
    outgoing_counts = transition_counts.groupBy("item_id").agg(
        F.sum("n_users").alias("n_onward")
    )
    frequent = transition_counts.filter(F.col("n_users") >= min_users)
    ranked = top_k(frequent, ["item_id"], [F.desc("n_users"), "next_item"], k).join(
        outgoing_counts, "item_id"
    )
    share = (F.col("n_users") / F.col("n_onward")).alias("share")
    return ranked.select("item_id", "next_item", "n_users", share, "rank")
