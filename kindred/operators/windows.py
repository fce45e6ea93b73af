"""Running totals and lag/lead-style lookups over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kindred.session import task_count
from kindred.storage.scratch import materialize, stage

ROWS_PER_TASK = 2_000_000

_last_non_null = partial(F.last, ignorenulls=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions for skewed groups that may be too large for one task.

    A regular window sorts each group in a single task. If a group exceeds the average row count
    per task, the rows are range-partitioned instead. The window then runs within each partition,
    and values from preceding partitions are carried over using per-partition aggregates.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        rows_per_task: int = ROWS_PER_TASK,
    ) -> OrderedGroups:
        """Group ``df`` by ``key_cols``, ordered by ``order_cols`` ascending with nulls first.

        ``order_cols`` must uniquely identify a row within its group.
        """
        staged = stage(df)
        n_tasks = task_count(df.sparkSession, staged.n_rows, rows_per_task)
        if key_cols:
            sizes = staged.rows.groupBy(*key_cols).count()
            if (
                n_tasks == 1
                or sizes.filter(F.col("count") > staged.n_rows / n_tasks).isEmpty()
            ):
                return cls(staged.rows, key_cols, order_cols, False)
        partitioned = staged.rows.repartitionByRange(n_tasks, *key_cols, *order_cols)
        partitioned = materialize(
            partitioned.withColumn("_piece", F.spark_partition_id())
        )
        return cls(partitioned, key_cols, order_cols, True)

    @property
    def rows(self) -> DataFrame:
        """The input rows with all added columns."""
        return self._rows.drop("_piece")

    def total_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` over the group's preceding rows (0 for the first row)."""
        return self._add(name, value, F.asc, F.sum, F.sum(value), _null_safe_sum)

    def total_after(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` over the group's following rows (0 for the last row)."""
        return self._add(name, value, F.desc, F.sum, F.sum(value), _null_safe_sum)

    def previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null ``value`` among the group's preceding rows."""
        partition_agg = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self._order))
        )
        return self._add(name, value, F.asc, _last_non_null, partition_agg, F.coalesce)

    def following(self, name: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null ``value`` among the group's following rows."""
        partition_agg = F.min_by(
            value, F.when(value.isNotNull(), F.struct(*self._order))
        )
        return self._add(name, value, F.desc, _last_non_null, partition_agg, F.coalesce)

    def _add(
        self,
        name: str,
        value: Column,
        direction: Callable[[str], Column],
        agg_fn: Callable[[Column], Column],
        partition_agg: Column,
        merge_fn: Callable[..., Column],
    ) -> OrderedGroups:
        def build_window(
            key_cols: Sequence[str], order_cols: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*key_cols).orderBy(*map(direction, order_cols))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        if not self._is_split:
            result_col = merge_fn(
                agg_fn(value).over(build_window(self._keys, self._order))
            )
            return replace(self, _rows=self._rows.withColumn(name, result_col))
        partition_cols = ["_piece", *self._keys]
        # At most one group crosses each partition boundary, so this is small enough to broadcast.
        carryover = (
            self._rows.groupBy(*partition_cols)
            .agg(partition_agg.alias("_summary"))
            .withColumn(
                "_carried",
                agg_fn(F.col("_summary")).over(build_window(self._keys, ["_piece"])),
            )
            .filter(F.col("_carried").isNotNull())
            .drop("_summary")
        )
        result_df = (
            self._rows.withColumn(
                name, agg_fn(value).over(build_window(partition_cols, self._order))
            )
            .join(F.broadcast(carryover), partition_cols, "left")
            .select(
                *self._rows.columns,
                merge_fn(F.col(name), F.col("_carried")).alias(name),
            )
        )
        return replace(self, _rows=result_df)


def _null_safe_sum(*totals: Column) -> Column:
    return sum((F.coalesce(total, F.lit(0)) for total in totals), F.lit(0))
