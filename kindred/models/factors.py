"""Matrix factorisation by alternating least squares (ALS).

Spark ML's ALS only supports 32-bit ids and collects all ratings of an item in one task, which
fails on the most popular items of a large shop. Here the ratings stay sharded by user. Each shard
fits its users and emits fixed-size partial normal equations per item, which are summed and solved
for the item factors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.hashing import explode_salts, hash_salt
from kindred.kernels import factors as kernel
from kindred.kernels.factors import Objective
from kindred.operators.products import CELL_SCHEMA
from kindred.operators.ranking import LIST_LENGTH, top_k
from kindred.operators.ratings import USER_ITEM_KEY, filter_positive_ratings
from kindred.operators.tiles import TileGrid, map_tiles
from kindred.session import task_count
from kindred.storage.outputs import Output
from kindred.storage.scratch import materialize, stage, stage_all

PREFERENCE_OBJECTIVE = Objective(rank=16, penalty=3.0, implicit=True)
# Extra confidence weight of a rated pair over an unrated one, per unit of log(1 + rating).
CONFIDENCE = 15.0
# A shard emits rank^2 values per item, so it needs this many times rank^2 ratings to be worthwhile.
MIN_SHARD_SIZE = 200
# Each task holds a whole shard in memory, along with the factors of the shard's users.
RATINGS_PER_SHARD = 1_000_000
EQUATIONS_PER_BLOCK = 25_000
# An item's factors or normal equations. Sums shared by all items have a null id.
VALUES_SCHEMA = "item_id bigint, values array<double>"


@dataclass(frozen=True)
class Factors:
    """Tables ``user_id, factors`` and ``item_id, factors``; a pair's score is the dot product."""

    users: DataFrame
    items: DataFrame

    def save(self, folder: str, **notes: float) -> Factors:
        """Publish both tables and return the stored copy."""
        spark = self.users.sparkSession
        Output(spark, folder).publish_tables(
            {"users": self.users, "items": self.items}, **notes
        )
        return Factors.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Factors:
        """Load the latest saved factors from ``folder``."""
        return cls(*Output(spark, folder).read_tables("users", "items"))

    def recommend(self, rated: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Return ``user_id, item_id, score, rank`` for each user's top k items not in ``rated``."""
        users, items, rated = stage_all(self.users, self.items, rated)
        rank = items.rows.agg(F.max(F.size("factors"))).first()[0] or 1
        sizes = users.n_rows * rank + rated.n_rows, items.n_rows * rank
        grid = TileGrid.fit(self.users.sparkSession, *sizes)
        excluded = rated.rows.select(*USER_ITEM_KEY).toDF("rater", "rated_item")
        left = grid.shards(
            users.rows.select("user_id", "factors"), "user_id"
        ).unionByName(
            grid.crossings(excluded, *excluded.columns), allowMissingColumns=True
        )
        right = grid.blocks(items.rows.select("item_id", "factors"), "item_id")
        cells = grid.apply(left, right, partial(kernel.best_items, k=k), CELL_SCHEMA)
        return top_k(
            cells.toDF(*USER_ITEM_KEY, "score"),
            ["user_id"],
            [F.desc("score"), "item_id"],
            k,
        )


def fit_preferences(totals: DataFrame, sweeps: int = 5) -> Factors:
    """Fit implicit-feedback factors to the positive rating totals."""
    weighted = filter_positive_ratings(totals).withColumn(
        "rating", CONFIDENCE * F.log1p("rating")
    )
    return fit_factors(weighted, PREFERENCE_OBJECTIVE, sweeps)


def fit_factors(
    ratings: DataFrame,
    goal: Objective,
    sweeps: int,
    ratings_per_shard: int = RATINGS_PER_SHARD,
) -> Factors:
    """Fit factors to ``user_id, item_id, rating``, which must have one row per user-item pair."""
    spark = ratings.sparkSession
    staged = stage(ratings.select(*USER_ITEM_KEY, "rating"))
    n_shards = task_count(
        spark, staged.n_rows, ratings_per_shard, MIN_SHARD_SIZE * goal.rank**2
    )
    shard = hash_salt(n_shards, "user_id").alias("tile")
    item_shards = stage(staged.rows.select("item_id", shard).distinct())
    n_blocks = task_count(spark, item_shards.n_rows, EQUATIONS_PER_BLOCK)
    # Reused by every iteration. Partitions lost with an executor are rebuilt from the staged table.
    shards = TileGrid(n_shards, 1).shards(staged.rows, "user_id").persist()

    def map_shards(
        items: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard and the factors of the items rated in it."""
        shared_sums = items.filter(F.isnull("item_id")).withColumn(
            "tile", explode_salts(n_shards)
        )
        replicated_items = items.join(item_shards.rows, "item_id").unionByName(
            shared_sums
        )
        return map_tiles(
            shards, replicated_items, n_shards, partial(func, goal=goal), schema
        )

    try:
        items = stage(
            _init_item_factors(item_shards.rows.select("item_id").distinct(), goal.rank)
        )
        for _ in range(sweeps):
            equations = map_shards(items.rows, kernel.item_equations, VALUES_SCHEMA)
            previous, items = items, stage(_solve_items(equations, goal, n_blocks))
            previous.drop()
        users = map_shards(
            items.rows, kernel.fit_users, "user_id bigint, factors array<double>"
        )
        item_factors = items.rows.dropna(subset="item_id").toDF("item_id", "factors")
        return Factors(materialize(users), item_factors)
    finally:
        shards.unpersist()


def _solve_items(equations: DataFrame, goal: Objective, n_blocks: int) -> DataFrame:
    """Sum and solve the normal equations per item block, replicating shared sums to every block."""
    all_blocks = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    item_block = F.array(hash_salt(n_blocks, "item_id"))
    block = F.explode(F.when(F.isnull("item_id"), all_blocks).otherwise(item_block))
    blocks = equations.withColumn("block", block).repartitionById(n_blocks, "block")
    return blocks.groupBy("block").applyInArrow(
        lambda partial_sums: kernel.fit_items(partial_sums, goal), VALUES_SCHEMA
    )


def _init_item_factors(items: DataFrame, rank: int) -> DataFrame:
    """Return small initial factors hashed from each item id, plus a zeroed row of shared sums."""
    initial_values = F.expr(
        f"transform(sequence(1, {rank}), n -> xxhash64(n, item_id) / pow(2, 64))"
    )
    shared_sums = items.limit(1).select(
        F.lit(None), F.array_repeat(F.lit(0.0), rank * (rank + 1))
    )
    return items.withColumn("values", initial_values).union(shared_sums)
