"""Item embeddings learned from the order in which users interact with items.

Items within a few positions of each other are counted as co-occurring, and the co-occurrence
matrix is factorised in shards like any ratings matrix. No machine ever holds the whole model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.vectors import dot, mean_vector
from kindred.kernels.factors import Objective
from kindred.models.factors import RATINGS_PER_SHARD, Factors, fit_factors
from kindred.operators.cooccurrence import symmetrize_pairs
from kindred.operators.ranking import LIST_LENGTH
from kindred.operators.ratings import USER_ITEM_KEY, filter_positive_ratings
from kindred.operators.sequences import get_first_likes, build_user_histories
from kindred.operators.skew import lookup_join, salted_join
from kindred.storage.scratch import materialize, stage

# Extra confidence weight, relative to an unobserved pair, for two items that always co-occur.
CONFIDENCE = 100.0
PENALTY = 1.0


def learn_embeddings(
    events: DataFrame,
    dim: int = 32,
    window: int = 5,
    sweeps: int = 5,
    pairs_per_shard: int = RATINGS_PER_SHARD,
) -> DataFrame:
    """Return ``item_id, n_users, embedding`` for each item with a timestamped positive rating.

    Each user's history is ordered by their first such rating of each item. Embeddings are
    L2-normalised, so their dot product is the cosine similarity. Items that appear in similar
    contexts get similar embeddings.
    """
    first_likes = materialize(get_first_likes(events))
    items = stage(first_likes.groupBy("item_id").agg(F.count("*").alias("n_users")))
    # Add self-pairs so that items with no co-occurrences still get an embedding.
    pairs = context_pairs(first_likes, window).union(
        items.rows.select("item_id", "item_id", "n_users")
    )
    for join_key in ("item_id", "context"):
        pairs = lookup_join(pairs, items.renamed(join_key, f"n_{join_key}"), join_key)
    similarity = F.col("count") / F.sqrt("n_item_id") / F.sqrt("n_context")
    weighted = pairs.select("item_id", "context", CONFIDENCE * similarity)

    objective = Objective(dim, PENALTY, implicit=True)
    model = fit_factors(
        weighted.toDF(*USER_ITEM_KEY, "rating"), objective, sweeps, pairs_per_shard
    )
    vectors = model.users.withColumn("length", F.sqrt(dot("factors", "factors", dim)))
    unit_vector = F.transform("factors", lambda value: value / F.col("length"))
    return items.rows.join(
        vectors.select("user_id", unit_vector).toDF("item_id", "embedding"), "item_id"
    )


def context_pairs(first_likes: DataFrame, window: int) -> DataFrame:
    """Count the user histories in which two items are at most ``window`` positions apart.

    Returns ``item_id, context, count``.
    """
    indexed = build_user_histories(first_likes).total_before("place", F.lit(1)).rows
    indexed = materialize(indexed.select("user_id", "place", "item_id"))
    next_positions = F.explode(
        F.sequence(F.col("place") + 1, F.col("place") + window)
    ).alias("place")
    contexts = indexed.select(
        "user_id", next_positions, F.col("item_id").alias("context")
    )
    pairs = indexed.join(contexts, ["user_id", "place"]).select("item_id", "context")
    return (
        symmetrize_pairs(pairs, "item_id", "context")
        .groupBy("item_id", "context")
        .count()
    )


def recommend_from_embeddings(
    embeddings: DataFrame, totals: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return ``user_id, item_id, score, rank`` for the unrated items closest to each user's likes.

    The score is the mean cosine similarity to the liked items, weighted by the log of the item's
    user count, because embeddings of items with few users are unreliable.
    """
    totals = materialize(totals)
    items = stage(embeddings, width=F.max(F.size("embedding")))
    centroid = mean_vector("embedding", items.figures["width"] or 1).alias("factors")
    users = (
        salted_join(filter_positive_ratings(totals), items.rows, "item_id")
        .groupBy("user_id")
        .agg(centroid)
    )
    weighted_embedding = F.transform(
        "embedding", lambda value: value * F.log1p("n_users")
    ).alias("factors")
    return Factors(users, items.rows.select("item_id", weighted_embedding)).recommend(
        totals, k
    )
