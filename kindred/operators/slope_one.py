"""Weighted Slope One (Lemire and Maclachlan, 2005).

The model holds the rating difference between two items across users who rated both. It is stored as
``item_i, item_j, freq, sum_diff`` with ``item_i < item_j``: counts and sums can be updated
incrementally, and negating ``sum_diff`` gives the reverse direction. All functions expect one
rating per user and item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.numeric import is_nonzero, composite_sort_key
from kindred.kernels.pair_totals import count
from kindred.operators.cooccurrence import symmetrize_pairs, pair_totals
from kindred.operators.products import Matrix, best_products
from kindred.operators.ranking import LIST_LENGTH, top_k
from kindred.operators.ratings import USER_ITEM_KEY
from kindred.operators.skew import fan_out_join
from kindred.storage.scratch import materialize, stage

ITEM_PAIR_KEY = ["item_i", "item_j"]
MODEL_SCHEMA = "item_i bigint, item_j bigint, freq bigint, sum_diff double"


def train(ratings: DataFrame, drop_zero: bool = True) -> DataFrame:
    """Train a Slope One model on ``user_id, item_id, rating`` rows.

    ``drop_zero`` drops pairs whose mean difference is zero. That makes the model smaller but
    changes scores, because those pairs no longer contribute; standard Slope One keeps them.
    """
    terms = {"freq": count, "sum_diff": lambda i, j: i["rating"] - j["rating"]}
    model = _as_model(pair_totals(ratings, "user_id", "item_id", terms, ["rating"]))
    return model.filter(has_deviation()) if drop_zero else model


def compute_model_deltas(ratings: DataFrame) -> DataFrame:
    """Compute the deltas to add to a model when some users' ratings change.

    ``ratings`` holds all current ratings of those users, with a null ``old_rating`` for new ones.
    Only pairs that involve a new or changed rating are generated.
    """
    entries = ratings.select(
        *USER_ITEM_KEY,
        "rating",
        F.col("old_rating").isNotNull().alias("known"),
        F.coalesce("old_rating", F.lit(0.0)).alias("old"),
    )
    terms = {
        "freq": lambda i, j: ~(i["known"] & j["known"]),
        "sum_diff": lambda i, j: (
            i["rating"]
            - j["rating"]
            - (i["known"] & j["known"]) * (i["old"] - j["old"])
        ),
    }
    is_changed = ~F.col("known") | (F.col("rating") != F.col("old"))
    value_cols = ["rating", "known", "old"]
    return _as_model(
        pair_totals(entries, "user_id", "item_id", terms, value_cols, fresh=is_changed)
    )


def has_deviation() -> Column:
    """Check whether an item pair's mean rating difference is nonzero."""
    return is_nonzero(F.try_divide("sum_diff", "freq"))


def to_directed_model(model: DataFrame) -> DataFrame:
    """Expand the model to one row per direction of each item pair."""
    return symmetrize_pairs(model, *ITEM_PAIR_KEY, negated=["sum_diff"])


def deviations(model: DataFrame) -> DataFrame:
    """Return ``item_i, item_j, freq, dev``, where ``dev`` is the mean rating difference."""
    return model.select(
        *ITEM_PAIR_KEY, "freq", (F.col("sum_diff") / F.col("freq")).alias("dev")
    )


def model_from_deviations(table: DataFrame) -> DataFrame:
    """Rebuild the model from a stored table of deviations."""
    upper_triangle = table.filter(F.col("item_i") < F.col("item_j"))
    return upper_triangle.select(
        *ITEM_PAIR_KEY, "freq", (F.col("dev") * F.col("freq")).alias("sum_diff")
    )


def recommend(
    ratings: DataFrame,
    model: DataFrame,
    k: int = LIST_LENGTH,
    min_freq: int = 1,
    partners: int | None = None,
) -> DataFrame:
    """Return each user's top k unrated items as ``user_id, item_id, score, rank``.

    A score is the mean of ``dev + rating`` over the user's items, weighted by ``freq``. To prune
    the model, ``min_freq`` drops less frequent pairs, and ``partners`` limits each rated item to
    that many of its most frequently co-rated items.
    """
    if min_freq > 1:
        model = model.filter(F.col("freq") >= min_freq)
    ranked = best_products(_rating_matrix(ratings), _model_matrix(model, partners), k)
    return ranked.toDF(*USER_ITEM_KEY, "score", "rank")


def rank_item_audiences(
    ratings: DataFrame, model: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each item's top k users who haven't rated it as ``item_id, user_id, score, rank``."""
    ranked = best_products(
        _rating_matrix(ratings), _model_matrix(model), k, per_target=True
    )
    return ranked.toDF(*USER_ITEM_KEY, "score", "rank").select(
        "item_id", "user_id", "score", "rank"
    )


def get_prediction_contributions(
    requests: DataFrame, ratings: DataFrame, model: DataFrame
) -> DataFrame:
    """Return one row per requested ``user_id, item_id`` and matching ``rated_item`` in the model.

    Each row has the pair's model columns and its contribution ``vote = (dev + rating) * freq``.
    """
    rated = materialize(ratings).select(
        "user_id", F.col("item_id").alias("rated_item"), "rating"
    )
    item_cols = ["item_id", "rated_item"]
    sign = F.when(F.col("item_id") < F.col("rated_item"), 1.0).otherwise(-1.0)
    return (
        fan_out_join(materialize(requests), rated, "user_id")
        .withColumns({"item_i": F.least(*item_cols), "item_j": F.greatest(*item_cols)})
        .join(materialize(model), ITEM_PAIR_KEY)
        .withColumn("vote", sign * F.col("sum_diff") + F.col("rating") * F.col("freq"))
    )


def predict(requests: DataFrame, ratings: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, score, support, because_item`` for each requested pair.

    ``support`` is the number of co-ratings used for the score and ``because_item`` is the rated
    item that contributes the most co-ratings. The score is null if there are none.
    """
    requests = materialize(requests)
    freq_desc_key = composite_sort_key(-F.col("freq"), F.col("rated_item"))
    scores = (
        get_prediction_contributions(requests, ratings, model)
        .groupBy(*USER_ITEM_KEY)
        .agg(
            (F.sum("vote") / F.sum("freq")).alias("score"),
            F.sum("freq").alias("support"),
            F.min_by("rated_item", freq_desc_key).alias("because_item"),
        )
    )
    return requests.join(scores, USER_ITEM_KEY, "left").fillna({"support": 0})


def _as_model(totals: DataFrame) -> DataFrame:
    typed = totals.withColumn("freq", F.col("freq").cast("long"))
    return typed.toDF(*ITEM_PAIR_KEY, "freq", "sum_diff")


def _rating_matrix(ratings: DataFrame) -> Matrix:
    staged = stage(ratings)
    return Matrix(staged.rows.select(*USER_ITEM_KEY, "rating"), staged.n_rows)


def _model_matrix(model: DataFrame, partners: int | None = None) -> Matrix:
    columns = ["item_j", "item_i", "freq", "sum_diff"]
    if partners is None:
        staged = stage(model)
        return Matrix(to_directed_model(staged.rows).select(columns), 2 * staged.n_rows)
    pruned = stage(
        top_k(
            to_directed_model(model), ["item_j"], [F.desc("freq"), "item_i"], partners
        )
    )
    return Matrix(pruned.rows.select(columns), pruned.n_rows)
