"""K-core filtering: the largest rating submatrix where every user and item meets a minimum count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.kernels.graphs import follow_removals
from kindred.operators.ratings import USER_ITEM_KEY
from kindred.session import task_count
from kindred.storage.scratch import StagedTable, broadcast_if_small, stage

# Removals propagate through the fringe: nodes whose degree is at most the minimum plus this margin.
FRINGE_MARGIN = 10
FRINGE_PAIRS_PER_TASK = 2_000_000
MIN_FRINGE_PAIRS_PER_TASK = 100_000


def dense_core(ratings: DataFrame, min_items: int = 5, min_users: int = 5) -> DataFrame:
    """Prune users and items with too few ratings until convergence. Expects one row per pair.

    Removals can cascade arbitrarily far. To avoid a full scan for each step of a cascade, tasks
    propagate removals locally through the fringe; the next degree count catches any they miss.
    """
    core = stage(ratings)
    min_degree = F.when(F.col("is_user"), min_items).otherwise(min_users)
    while True:
        fringe = stage(
            core.rows.selectExpr(
                "stack(2, true, user_id, false, item_id) AS (is_user, id)"
            )
            .groupBy("is_user", "id")
            .agg((F.count("*") - min_degree).alias("spare"))
            .filter(F.col("spare") <= FRINGE_MARGIN),
            n_short=F.count_if(F.col("spare") < 0),
            n_items=F.count_if(~F.col("is_user")),
        )
        if not fringe.figures["n_short"]:
            return core.rows
        max_pairs = fringe.figures["n_items"] * (min_users + FRINGE_MARGIN)
        users, items = _split_users_and_items(
            stage(_find_nodes_to_prune(core.rows, fringe, max_pairs))
        )
        remaining_ratings = core.rows.join(users, "user_id", "anti").join(
            items, "item_id", "anti"
        )
        previous = core
        core = stage(remaining_ratings.select(ratings.columns))
        previous.drop()


def _find_nodes_to_prune(
    ratings: DataFrame, fringe: StagedTable, max_pairs: int
) -> DataFrame:
    users, items = _split_users_and_items(fringe)
    n_tasks = task_count(
        ratings.sparkSession,
        max_pairs,
        FRINGE_PAIRS_PER_TASK,
        MIN_FRINGE_PAIRS_PER_TASK,
    )
    return (
        ratings.select(*USER_ITEM_KEY)
        .join(items.withColumnRenamed("spare", "item_spare"), "item_id")
        .join(users.withColumnRenamed("spare", "user_spare"), "user_id")
        .repartition(n_tasks, "user_id")
        .mapInArrow(follow_removals, "is_user boolean, id bigint")
        .union(fringe.rows.filter(F.col("spare") < 0).drop("spare"))
    )


def _split_users_and_items(nodes: StagedTable) -> tuple[DataFrame, DataFrame]:
    """Split a node table into user and item DataFrames, keyed by ``user_id`` and ``item_id``."""
    df = broadcast_if_small(nodes)
    return (
        df.filter(F.col("is_user")).drop("is_user").withColumnRenamed("id", "user_id"),
        df.filter(~F.col("is_user")).drop("is_user").withColumnRenamed("id", "item_id"),
    )
