"""Co-occurrence totals for pairs of members of a group, such as items rated by the same user.

A self-join would emit and shuffle one row per pair and group. Instead, the totals are computed as
a tiled sparse matrix product: each task takes a shard of the groups and a block of the lower
member ids, and emits one partial total per distinct pair. A group is never split across shards;
one too large for a shard would have trillions of pairs, which no table could hold anyway.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.kernels.pair_totals import Term, total_pairs
from kindred.operators.tiles import TILE_SIZE, TileGrid, count_chunks
from kindred.session import task_count
from kindred.storage.scratch import broadcast_if_small, stage

# Groups above this size are tiled separately, with the block count scaled to their pair count.
LARGE_GROUP_THRESHOLD = 1_000
PAIRS_PER_TASK = 50_000_000
MIN_PAIRS_PER_TASK = 20_000


def pair_totals(
    entries: DataFrame,
    group: str,
    member: str,
    terms: Mapping[str, Term],
    values: Sequence[str] = (),
    fresh: Column | None = None,
    tile_size: int = TILE_SIZE,
    large_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return one row per pair of members ``low < high`` that share a group, with a total per term.

    ``entries`` has one row per group and member, both integers. The terms may read the columns
    named in ``values``. If ``fresh`` is given, a group contributes to a pair only when that
    condition holds for at least one of the two entries.
    """
    staged = stage(entries)
    memberships = staged.rows.select(
        F.col(group).alias("group_id"),
        F.col(member).cast("long").alias("member"),
        (F.lit(True) if fresh is None else fresh).alias("fresh"),
        *values,
    )
    group_sizes = memberships.groupBy("group_id").count()
    pair_count = F.sum(F.pow("count", 2) / 2)
    n_pairs, max_group_size = group_sizes.agg(pair_count, F.max("count")).first()

    def compute_partial_totals(df: DataFrame, n_rows: int, n_pairs: float) -> DataFrame:
        n_shards = max(1, math.ceil(n_rows / tile_size))
        n_tasks = task_count(
            df.sparkSession, n_pairs, PAIRS_PER_TASK, MIN_PAIRS_PER_TASK
        )
        grid = TileGrid(
            n_shards, math.ceil(n_tasks / n_shards), count_chunks(n_rows / n_shards)
        )
        tiles = grid.shards(df, "group_id").repartitionById(grid.n_tiles, "tile")
        tiles = tiles.sortWithinPartitions("piece")
        kernel = partial(total_pairs, terms=dict(terms), n_blocks=grid.n_blocks)
        total_fields = [f"{name} double" for name in terms]
        return tiles.mapInArrow(
            kernel, ", ".join(["low bigint", "high bigint", *total_fields])
        )

    if staged.n_rows <= tile_size:
        # With a single shard, each pair is in exactly one tile, so its partial total is final.
        return compute_partial_totals(memberships, staged.n_rows, n_pairs or 0)
    if max_group_size <= large_group:
        partial_totals = compute_partial_totals(memberships, staged.n_rows, n_pairs)
    else:
        skewed_groups = group_sizes.filter(F.col("count") > large_group)
        skewed_groups = stage(skewed_groups, members=F.sum("count"), pairs=pair_count)
        n_skewed_rows = skewed_groups.figures["members"]
        n_skewed_pairs = skewed_groups.figures["pairs"]
        skewed_df = memberships.join(
            broadcast_if_small(skewed_groups), "group_id", "semi"
        )
        regular_df = memberships.join(
            broadcast_if_small(skewed_groups), "group_id", "anti"
        )
        partial_totals = compute_partial_totals(
            skewed_df, n_skewed_rows, n_skewed_pairs
        ).union(
            compute_partial_totals(
                regular_df, staged.n_rows - n_skewed_rows, n_pairs - n_skewed_pairs
            )
        )
    # Pairs are already distinct per task, so shuffle first to skip a useless map-side aggregation.
    pairs = partial_totals.repartition("low", "high").groupBy("low", "high")
    return pairs.agg(*[F.sum(name).alias(name) for name in terms])


def symmetrize_pairs(
    pairs: DataFrame, left_col: str, right_col: str, negated: Sequence[str] = ()
) -> DataFrame:
    """Emit each pair in both directions in one pass; ``negated`` columns flip sign when swapped."""
    swapped_cols = {
        left_col: F.col(right_col),
        right_col: F.col(left_col),
        **{n: -F.col(n) for n in negated},
    }
    swapped_row = F.struct(
        *[swapped_cols.get(name, F.col(name)).alias(name) for name in pairs.columns]
    )
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), swapped_row)))
