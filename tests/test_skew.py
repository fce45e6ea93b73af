"""Check that skew-aware operators match the native operators and balance load across tasks."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from kindred.operators.skew import FanOut
from kindred.operators.tiles import TileGrid
from kindred.operators.windows import OrderedGroups
from tests.support import assert_same_rows


def make_skewed_df(spark, n_rows, id_col):
    """Return a DataFrame in which about a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 200)
    return spark.range(n_rows).select(key.alias("key"), F.col("id").alias(id_col))


def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("kindred.operators.skew.JOINED_ROWS_PER_TASK", 4_000)
    left = make_skewed_df(spark, 600, "a")
    right = make_skewed_df(spark, 450, "b")
    joined = FanOut.measure(left, right, "key", rows_per_cell=100).join()
    assert_same_rows(joined, left.join(right, "key"))
    partition_sizes = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_split_windows_match_native_window_functions(spark):
    value = F.when(F.col("time") % 97 < 5, F.col("time"))
    df = make_skewed_df(spark, 900, "time").withColumn("value", value)
    actual = (
        OrderedGroups.of(df, ["key"], ["time"], rows_per_task=60)
        .total_before("earlier", F.col("value"))
        .total_after("later", F.lit(1))
        .previous("before", F.col("value"))
        .following("after", F.col("value"))
    )
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected = df.select(
        "*",
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.count("*").over(following_window),
        F.last("value", ignorenulls=True).over(preceding_window),
        F.first("value", ignorenulls=True).over(following_window),
    )
    assert_same_rows(actual.rows, expected)


def test_tile_size_is_bounded_for_large_tables(spark):
    grid = TileGrid.fit(spark, 10**12, 10**9, tile_size=10**6)
    assert (grid.n_shards, grid.n_blocks) == (10**6, 10**3)
