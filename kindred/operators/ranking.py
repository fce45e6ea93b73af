"""Top-k selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.numeric import ROUNDING_SCALE, rank_key

# Default length of neighbor lists and recommendation lists.
LIST_LENGTH = 10


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top k rows per key, with a 1-based ``rank``.

    Spark limits each map task to k rows per key before the shuffle, so hot keys don't cause skew
    (for k up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_distinct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Like ``top_k``, but for input with duplicates. Filters by rank before deduplicating."""
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .dropDuplicates([*keys, "rank"])
    )


def top_k_items(scores: DataFrame, k: int) -> DataFrame:
    """Return each user's top k items by ``score`` (to nine decimals), breaking ties by lower ID."""
    return top_k(scores, ["user_id"], [rank_key("score").desc(), "item_id"], k)


def top_k_by_similarity(edges: DataFrame, k: int) -> DataFrame:
    """Return the top k neighbors of each ``user_1`` by ``sim``, breaking ties by lower ID."""
    return top_k(edges, ["user_1"], [F.desc("sim"), "user_2"], k)


def top_k_by_distance(edges: DataFrame, k: int) -> DataFrame:
    """Return the k nearest neighbors of each ``user_1``.

    Orders by ``distance`` (to nine decimals), breaking ties by lower ID.
    """
    return top_k(edges, ["user_1"], [rank_key("distance"), "user_2"], k)


def prune_list_candidates(
    candidates: DataFrame, k: int, least_weight: float
) -> DataFrame:
    """Keep the candidates that could rank in their key's top k once values are weighted.

    The input columns are a group key, an ID and a value, in that order. With a weight of at least
    ``least_weight``, slightly lower values may tie with the top values at nine decimals, in which
    case the lower ID ranks first.
    """
    key_col, id_col, value_col = candidates.columns
    top_candidates = top_k(candidates, [key_col], [F.desc(value_col)], k)
    thresholds = top_candidates.groupBy(key_col).agg(F.min(value_col).alias("floor"))
    could_tie = (F.col("floor") - F.col(value_col)) * least_weight <= 2 / ROUNDING_SCALE
    eligible = candidates.join(thresholds, key_col).filter(could_tie)
    return top_k(eligible, [key_col, value_col], [id_col], k).select(candidates.columns)
