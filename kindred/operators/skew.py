"""Joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.hashing import explode_salts, hash_salt
from kindred.session import task_count
from kindred.storage.scratch import StagedTable, broadcast_if_small, is_small, stage

# A key is considered hot, and is salted, when it would produce more joined rows than this.
ROWS_PER_CELL = 250_000
JOINED_ROWS_PER_TASK = 5_000_000

# A join strategy: ``lookup_join`` or ``shuffle_join``.
Join = Callable[[DataFrame, StagedTable, str, str], DataFrame]


def lookup_join(
    rows: DataFrame,
    lookup: StagedTable,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join to a narrow table with one row per key: broadcast if small, otherwise salted."""
    if is_small(lookup):
        return rows.join(F.broadcast(lookup.rows), key, how)
    return salted_join(rows, lookup.rows, key, how, counts)


def shuffle_join(
    rows: DataFrame,
    lookup: StagedTable,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, but never broadcast the lookup table.

    Spark collects each broadcast table on the driver, so even small ones accumulate in a loop.
    """
    salted_df, replicated_df, join_keys = salted(rows, lookup.rows, key, counts)
    return salted_df.join(replicated_df.hint("shuffle_hash"), join_keys, how).drop(
        "_slice"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a table with one row per key, spreading hot keys across salt buckets.

    ``counts`` holds each key and its row count, or an upper bound. If omitted, the counts are
    computed with an extra scan of ``rows``.
    """
    salted_df, replicated_df, join_keys = salted(rows, lookup, key, counts)
    return salted_df.join(replicated_df, join_keys, how).drop("_slice")


def salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    counts: DataFrame | None,
    by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a salted join and the join keys. Rows equal on ``by`` share a salt."""
    counts = (rows.groupBy(key).count() if counts is None else counts).toDF(
        key, "n_rows"
    )
    hot_keys_df = counts.filter(F.col("n_rows") > ROWS_PER_CELL)
    if hot_keys_df.isEmpty():
        return rows, lookup, [key]
    salts_per_hot_key = F.ceil(F.col("n_rows") / ROWS_PER_CELL).alias("_slices")
    hot_keys_df = broadcast_if_small(stage(hot_keys_df.select(key, salts_per_hot_key)))
    n_salts = F.coalesce("_slices", F.lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").select(
        *rows.columns, hash_salt(n_salts, *(by or rows.columns)).alias("_slice")
    )
    replicated_df = lookup.join(hot_keys_df, key, "left").select(
        *lookup.columns, explode_salts(n_salts).alias("_slice")
    )
    return salted_df, replicated_df, [key, "_slice"]


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, balancing partitions by output size; see ``FanOut``."""
    return FanOut.measure(left, right, key).join()


@dataclass(frozen=True)
class FanOut:
    """A many-to-many join planned from per-key output row counts.

    Adaptive query execution sizes tasks by their input, a poor estimate for a join that multiplies
    rows. Here hot keys are salted on both sides, and each pair of left and right salt buckets (a
    cell) is joined separately. Both inputs are scanned twice, so they should be cheap to read.
    """

    left: DataFrame
    right: DataFrame
    key: str
    n_rows: float
    # Hot keys and their salt counts (``left_slices``, ``right_slices``), or None if no key is hot.
    hot: StagedTable | None

    @classmethod
    def measure(
        cls,
        left: DataFrame,
        right: DataFrame,
        key: str,
        rows_per_cell: int = ROWS_PER_CELL,
    ) -> FanOut:
        """Count rows per key on both sides to estimate the output size and detect hot keys."""
        key_counts_df = (
            left.select(key, F.lit(True).alias("is_left"))
            .union(right.select(key, F.lit(False)))
            .groupBy(key)
            .agg(
                F.greatest(F.count_if("is_left"), F.lit(1.0)).alias("n_left"),
                F.greatest(F.count_if(~F.col("is_left")), F.lit(1.0)).alias("n_right"),
            )
        )
        output_rows = F.col("n_left") * F.col("n_right")
        total_rows, max_key_rows = key_counts_df.agg(
            F.sum(output_rows), F.max(output_rows)
        ).first()
        if not max_key_rows or max_key_rows <= rows_per_cell:
            return cls(left, right, key, total_rows or 0, None)
        hot_keys_df = key_counts_df.filter(output_rows > rows_per_cell).select(
            key,
            _slices("n_left", "n_right", rows_per_cell).alias("left_slices"),
            _slices("n_right", "n_left", rows_per_cell).alias("right_slices"),
        )
        return cls(left, right, key, total_rows, stage(hot_keys_df))

    def dealt(self) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides with their hot keys salted, and the join keys."""
        if self.hot is None:
            return self.left, self.right, [self.key]
        left = self._deal(self.left, "left", "right")
        right = self._deal(self.right, "right", "left")
        return left, right, [self.key, "left_slice", "right_slice"]

    def join(self) -> DataFrame:
        """Join both sides, choosing the partition count from the estimated output size."""
        left, right, keys = self.dealt()
        n_tasks = task_count(left.sparkSession, self.n_rows, JOINED_ROWS_PER_TASK)
        joined_df = left.repartition(n_tasks, *keys).join(
            right.repartition(n_tasks, *keys), keys
        )
        return joined_df.drop(*keys[1:])

    def _deal(self, rows: DataFrame, side: str, other: str) -> DataFrame:
        """Assign each row a salt for its own side and replicate it for every salt of the other."""
        return rows.join(broadcast_if_small(self.hot), self.key, "left").select(
            *rows.columns,
            hash_salt(F.coalesce(f"{side}_slices", F.lit(1)), *rows.columns).alias(
                f"{side}_slice"
            ),
            explode_salts(F.coalesce(f"{other}_slices", F.lit(1))).alias(
                f"{other}_slice"
            ),
        )


def _slices(count_col: str, other_count_col: str, rows_per_cell: int) -> Column:
    bucket_size = F.greatest(
        F.lit(math.sqrt(rows_per_cell)), rows_per_cell / F.col(other_count_col)
    )
    return F.ceil(F.col(count_col) / bucket_size)
