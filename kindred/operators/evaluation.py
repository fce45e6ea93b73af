"""Offline evaluation of predictions and recommendations against holdout ratings."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.numeric import jaccard
from kindred.operators import slope_one
from kindred.operators.popularity import recommend_popularity_baseline
from kindred.operators.ranking import LIST_LENGTH
from kindred.operators.ratings import USER_ITEM_KEY, is_valid_rating
from kindred.sources.tables import small_table
from kindred.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_all,
    stage,
)


def average_holdout_ratings(holdout: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, actual``: the mean valid holdout rating per user-item pair."""
    return (
        holdout.filter(is_valid_rating())
        .groupBy(*USER_ITEM_KEY)
        .agg(F.avg("rating").alias("actual"))
    )


def get_holdout_positives(holdout: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, item_id`` pairs with a positive holdout rating."""
    return (
        holdout.filter(is_valid_rating() & (F.col("rating") > 0))
        .select(*USER_ITEM_KEY)
        .distinct()
    )


def evaluate_slope_one(ratings: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return ``method, n_pairs, n_scored, mae, rmse`` for holdout pairs absent from ``ratings``.

    Compares Slope One, with and without zero-deviation item pairs, to a user-mean baseline.
    """
    ratings = materialize(ratings)
    unseen_pairs = average_holdout_ratings(holdout).join(ratings, USER_ITEM_KEY, "anti")
    pairs, model = materialize_all(
        unseen_pairs, slope_one.train(ratings, drop_zero=False)
    )
    drop_zero_cols = {
        name: F.when(slope_one.has_deviation(), F.col(name))
        for name in ("vote", "freq")
    }
    scores = (
        slope_one.get_prediction_contributions(pairs, ratings, model)
        .groupBy(*USER_ITEM_KEY)
        .agg(
            (F.sum("vote") / F.sum("freq")).alias("keep_zero"),
            (F.sum(drop_zero_cols["vote"]) / F.sum(drop_zero_cols["freq"])).alias(
                "drop_zero"
            ),
        )
    )
    user_means = ratings.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    metric_structs = [
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("n_pairs"),
            F.count(method).alias("n_scored"),
            F.avg(F.abs(F.col(method) - F.col("actual"))).alias("mae"),
            F.sqrt(F.avg(F.pow(F.col(method) - F.col("actual"), 2))).alias("rmse"),
        )
        for method in ("keep_zero", "drop_zero", "user_mean")
    ]
    predictions = pairs.join(scores, USER_ITEM_KEY, "left").join(
        user_means, "user_id", "left"
    )
    return predictions.agg(F.array(*metric_structs).alias("reports")).select(
        F.inline("reports")
    )


def find_hits_by_method(
    recs_by_method: Mapping[str, DataFrame], targets: DataFrame
) -> DataFrame:
    """Return ``method, user_id, rank`` for each recommended item in the user's target set.

    Ranked recommendations are already partitioned by user, so using only the user as the join key
    shuffles just the targets. Each user's target set is bounded by the catalog size.
    """
    by_user = targets.groupBy(F.col("user_id").alias("target_user"))
    target_sets = by_user.agg(F.collect_set("item_id").alias("target_items"))
    is_target = F.array_contains("target_items", F.col("item_id"))
    is_hit = (F.col("user_id") == F.col("target_user")) & is_target
    # Repartition the few hits so each method gets its own tasks; otherwise one task may rank them all.
    hits = {
        name: df.join(target_sets, is_hit, "semi").repartition(*USER_ITEM_KEY)
        for name, df in recs_by_method.items()
    }
    return _union_lists(hits).drop("item_id")


def compute_list_overlap(recs_by_method: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``user_id, n_<method>, n_both, overlap``: the Jaccard overlap of two methods' lists."""
    membership = _union_lists(recs_by_method).groupBy(*USER_ITEM_KEY)
    membership = membership.agg(
        *[F.bool_or(F.col("method") == name).alias(name) for name in recs_by_method]
    )
    first, second = recs_by_method
    n_first = F.count_if(first)
    n_second = F.count_if(second)
    n_both = F.count_if(F.col(first) & F.col(second))
    return membership.groupBy("user_id").agg(
        n_first.alias(f"n_{first}"),
        n_second.alias(f"n_{second}"),
        n_both.alias("n_both"),
        jaccard(n_both, n_first, n_second).alias("overlap"),
    )


def compare_hits_to_popularity(
    recs: DataFrame, totals: DataFrame, holdout: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row, ``model_hits, popularity_hits``, counting hits on holdout positives.

    The popularity baseline covers only users and items with at least one positive rating.
    """
    recs_by_method = {
        "model": recs,
        "popularity": recommend_popularity_baseline(totals, k),
    }
    hit_counts = [
        F.count_if(F.col("method") == name).alias(f"{name}_hits")
        for name in recs_by_method
    ]
    return find_hits_by_method(recs_by_method, get_holdout_positives(holdout)).agg(
        *hit_counts
    )


def compute_ranking_metrics(
    recs_by_method: Mapping[str, DataFrame], targets: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall, hit rate and nDCG at k for each method.

    Metrics are averaged over all users with a target; users without recommendations score zero.
    """
    targets = materialize(targets)
    users = stage(targets.groupBy("user_id").agg(F.count("*").alias("n_targets")))
    ideal_dcgs = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least("n_targets", F.lit(k)).cast("int")
    )
    metrics = {
        f"precision_at_{k}": F.col("n_hits") / k,
        f"recall_at_{k}": F.col("n_hits") / F.col("n_targets"),
        "hit_rate": F.lit(1.0),
        f"ndcg_at_{k}": F.col("gain") / ideal_dcg,
    }
    totals = (
        find_hits_by_method(recs_by_method, targets)
        .filter(F.col("rank") <= k)
        .groupBy("method", "user_id")
        .agg(
            F.count("*").alias("n_hits"),
            F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain"),
        )
        .join(users.rows, "user_id")
        .groupBy("method")
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
    )
    methods_df = small_table(
        targets.sparkSession, [(name,) for name in recs_by_method], "method string"
    )
    n_users = F.lit(users.n_rows).cast("long")
    means = [
        F.try_divide(F.coalesce(name, F.lit(0.0)), n_users).alias(name)
        for name in metrics
    ]
    return methods_df.join(totals, "method", "left").select(
        "method", n_users.alias("n_users"), *means
    )


def compute_reach_and_recall(
    recs: DataFrame, methods: Sequence[str], targets: DataFrame
) -> DataFrame:
    """Compute ``method, n_served, n_hits, recall`` from ``method, user_id, item_id`` rows.

    Recall is averaged over all users with a target, including those without recommendations.
    It is null if no user has a target.
    """
    targets = materialize(targets)
    users = stage(targets.groupBy("user_id").agg(F.count("*").alias("n_targets")))
    weighted_targets = targets.join(users.rows, "user_id").withColumn(
        "share", 1 / F.col("n_targets")
    )
    totals = (
        recs.join(weighted_targets, USER_ITEM_KEY, "left")
        .groupBy("method")
        .agg(
            F.count_distinct("user_id").alias("n_served"),
            F.count("share").alias("n_hits"),
            F.sum("share").alias("found"),
        )
    )
    methods_df = small_table(
        recs.sparkSession, [(name,) for name in methods], "method string"
    )
    report = methods_df.join(totals, "method", "left").fillna(0)
    return report.withColumn("recall", F.try_divide("found", F.lit(users.n_rows))).drop(
        "found"
    )


def compute_catalog_coverage(
    recs: DataFrame, hot_items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute item coverage, user reach and hot-item share of recommendations per product class."""
    item_classes = catalog.select("item_id", "class_id").dropna()
    hot_flags = stage(hot_items.select("item_id", F.lit(True).alias("is_hot")))
    items = item_classes.join(broadcast_if_small(hot_flags), "item_id", "left")
    class_stats = (
        recs.select(*USER_ITEM_KEY)
        .join(items, "item_id")
        .groupBy("class_id")
        .agg(
            F.count_distinct("item_id").alias("n_reached"),
            F.count("*").alias("n_slots"),
            F.count_distinct("user_id").alias("n_users"),
            F.count("is_hot").alias("n_hot"),
        )
    )
    class_sizes = item_classes.groupBy("class_id").agg(F.count("*").alias("n_items"))
    return (
        class_sizes.join(class_stats, "class_id", "left")
        .fillna(0)
        .select(
            "class_id",
            "n_items",
            "n_reached",
            (F.col("n_reached") / F.col("n_items")).alias("coverage"),
            "n_slots",
            "n_users",
            F.try_divide("n_hot", "n_slots").alias("hot_share"),
        )
    )


def _union_lists(recs_by_method: Mapping[str, DataFrame]) -> DataFrame:
    """Union all methods' recommendations into ``method, user_id, item_id, rank``."""
    tagged_dfs = [
        df.select(F.lit(name).alias("method"), *USER_ITEM_KEY, "rank")
        for name, df in recs_by_method.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)
