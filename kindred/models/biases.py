"""User and item rating biases estimated by ridge regression."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.fixed_point import solve_fixed_point
from kindred.operators.ratings import USER_ITEM_KEY
from kindred.operators.skew import lookup_join
from kindred.storage.scratch import broadcast_if_small, stage

# L2 regularisation strength, equivalent to adding this many neutral ratings per user and item.
BIAS_PENALTY = 10.0
# Convergence tolerance for the biases, relative to the mean absolute rating.
TOLERANCE = 1e-6


def fit_biases(ratings: DataFrame, penalty: float = BIAS_PENALTY) -> DataFrame:
    """Fit user and item biases and return ``kind, entity_id, n_ratings, baseline``.

    The baseline is the global mean rating plus the bias. With item biases fixed, the optimal user
    biases are regularised mean residuals, and vice versa. Each iteration performs both updates, so
    only the item biases are carried between iterations.
    """
    staged = stage(ratings, mean=F.avg("rating"), size=F.avg(F.abs("rating")))
    global_mean = staged.figures["mean"] or 0.0
    centred = staged.rows.select(
        *USER_ITEM_KEY, (F.col("rating") - global_mean).alias("rating")
    )
    by_item = centred.groupBy("item_id")
    items = stage(by_item.agg(F.count("*").alias("n"), F.sum("rating").alias("total")))
    denominator = F.col("n") + penalty

    def compute_user_biases(item_biases: DataFrame) -> DataFrame:
        lookup = replace(
            items, rows=item_biases.select(F.col("id").alias("item_id"), "value")
        )
        counts = items.rows.select("item_id", "n")
        by_user = lookup_join(centred, lookup, "item_id", counts=counts).groupBy(
            "user_id"
        )
        residual_sum = F.sum(F.col("rating") - F.col("value"))
        return by_user.agg(
            F.count("*").alias("n"),
            (residual_sum / (F.count("*") + penalty)).alias("value"),
        )

    def compute_item_offsets(item_biases: DataFrame) -> DataFrame:
        offsets = centred.join(
            compute_user_biases(item_biases).drop("n"), "user_id"
        ).groupBy("item_id")
        offsets = offsets.agg(F.sum("value").alias("pull")).join(
            broadcast_if_small(items), "item_id"
        )
        return offsets.select("item_id", -F.col("pull") / denominator)

    # If no item bias changes by more than e, each bias error is at most e * max_user_ratings / penalty.
    max_user_ratings = (
        centred.groupBy("user_id").count().agg(F.max("count")).first()[0] or 1
    )
    tolerance = TOLERANCE * (staged.figures["size"] or 0.0) * penalty / max_user_ratings
    initial = items.rows.select(
        F.col("item_id").alias("id"), (F.col("total") / denominator).alias("base")
    )
    item_biases = solve_fixed_point(initial, compute_item_offsets, tolerance)

    def format_baselines(kind: str, biases: DataFrame) -> DataFrame:
        return biases.select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("entity_id"),
            F.col("n").alias("n_ratings"),
            (global_mean + F.col("value")).alias("baseline"),
        )

    item_stats = items.rows.join(item_biases.toDF("item_id", "value"), "item_id")
    return format_baselines("user", compute_user_biases(item_biases)).union(
        format_baselines("item", item_stats)
    )
