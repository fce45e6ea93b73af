"""Skew-resistant running totals per group, ordered by the 64-bit sort key ``lot``.

The sort key is uniformly distributed, like a hash, so its leading bits split each group into range
buckets (lanes) of roughly equal size. A window function runs within each lane, and the lane's
starting offset is computed from per-lane totals, so a hot key is spread across many tasks.

The number of lanes scales with the session's shuffle partitions and doesn't affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES_PER_PARTITION = 2


def with_lanes(df: DataFrame) -> DataFrame:
    """Add ``lane``, an order-preserving bucket id taken from the leading bits of ``lot``."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bits = (n_partitions * LANES_PER_PARTITION).bit_length()
    return df.withColumn("lane", F.shiftright("lot", 64 - n_bits))


def lane_totals(df: DataFrame, group_col: str, amount: Column) -> DataFrame:
    """Return each lane's sum and starting offset as ``<group_col>, lane, lane_total, lane_start``."""
    totals = df.groupBy(group_col, "lane").agg(F.sum(amount).alias("lane_total"))
    return totals.withColumn(
        "lane_start", _exclusive_running_sum(F.col("lane_total"), [group_col], ["lane"])
    )


def with_offsets(
    df: DataFrame, totals: DataFrame, group_col: str, amount: Column, *tiebreakers: str
) -> DataFrame:
    """Join ``totals`` and add ``offset``, the sum of ``amount`` over the group's preceding rows."""
    local_offsets = df.withColumn(
        "offset",
        _exclusive_running_sum(amount, [group_col, "lane"], ["lot", *tiebreakers]),
    )
    # A sort-merge join reuses the partitioning and sort order produced by the window.
    joined = local_offsets.join(totals.hint("merge"), [group_col, "lane"])
    return joined.withColumn("offset", F.col("lane_start") + F.col("offset"))


def _exclusive_running_sum(
    amount: Column, partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(window) - amount
