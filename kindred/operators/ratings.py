"""Build the rating matrix from events: deduplication, hot-item filtering and train/test splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.numeric import is_finite, is_nonzero
from kindred.operators.windows import OrderedGroups
from kindred.storage.scratch import materialize

USER_ITEM_KEY = ["user_id", "item_id"]

# Number of most-rated ("hot") items considered too common to distinguish users.
HOT_ITEM_COUNT = 100


def is_valid_rating() -> Column:
    """Return true if both IDs are present and the rating is finite, otherwise false (never null)."""
    return F.isnotnull("user_id") & F.isnotnull("item_id") & is_finite("rating")


def get_rejected_ratings(events: DataFrame) -> DataFrame:
    """Return the events that fail validation, with a ``reason`` column."""
    reason = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("item_id").isNull(), "no_item")
        .otherwise("bad_rating")
    )
    return events.filter(~is_valid_rating()).withColumn("reason", reason)


def clean_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop invalid and duplicate events. Shuffling by event avoids skew from hot users or items."""
    columns = ["event_id", *USER_ITEM_KEY, "rating", *extra_cols]
    return events.filter(is_valid_rating()).select(columns).distinct()


def sum_ratings(ratings: DataFrame) -> DataFrame:
    """Sum ``rating`` per user-item pair, with the input row count in ``n_lines``."""
    by_pair = ratings.groupBy(*USER_ITEM_KEY)
    return by_pair.agg(F.sum("rating").alias("rating"), F.count("*").alias("n_lines"))


def sum_event_ratings(events: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, rating``, summed over each pair's valid, deduplicated events."""
    return sum_ratings(clean_events(events)).drop("n_lines")


def filter_positive_ratings(totals: DataFrame) -> DataFrame:
    """Keep the user-item pairs whose summed rating is positive."""
    return totals.filter(F.col("rating") > 0)


def get_latest_ratings(ratings: DataFrame, order_col: str = "event_id") -> DataFrame:
    """Return ``user_id, item_id, rating`` with each pair's latest valid rating by ``order_col``."""
    valid_ratings = ratings.filter(is_valid_rating())
    return valid_ratings.groupBy(*USER_ITEM_KEY).agg(
        F.max_by("rating", order_col).alias("rating")
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each pair's latest valid event, with the count of earlier events in ``n_replaced``."""
    by_pair = clean_events(events).groupBy(*USER_ITEM_KEY)
    return by_pair.agg(
        F.max_by("rating", "event_id").alias("rating"),
        F.max("event_id").alias("event_id"),
        (F.count("*") - 1).alias("n_replaced"),
    )


def get_rated_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, item_id`` pairs among the valid events."""
    return events.filter(is_valid_rating()).select(*USER_ITEM_KEY).distinct()


def cluster_by_user(ratings: DataFrame) -> DataFrame:
    """Repartition and sort ratings by user, for a table that many downstream steps read.

    Co-locating a user's rows lets per-user counts finish map-side and improves shuffle compression.
    The input has one row per user-item pair, so rows per user are bounded by the catalog size.
    """
    return ratings.repartition("user_id").sortWithinPartitions(
        "user_id", "rating", "item_id"
    )


def find_hot_items(rated_pairs: DataFrame, hot_n: int = HOT_ITEM_COUNT) -> DataFrame:
    """Return ``item_id, n_raters, rank`` for the most-rated items, breaking ties by lower ID.

    ``rated_pairs`` has one row per user-item pair. The result has at most ``hot_n`` rows.
    """
    order_by = [F.desc("n_raters"), "item_id"]
    rater_counts = rated_pairs.groupBy("item_id").agg(F.count("*").alias("n_raters"))
    hot_items = rater_counts.orderBy(*order_by).limit(hot_n)
    return hot_items.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def exclude_hot_items(totals: DataFrame, hot_n: int = HOT_ITEM_COUNT) -> DataFrame:
    """Remove the ``hot_n`` most-rated items from ``totals``, which has one row per user-item pair."""
    totals = materialize(totals)
    hot_items = totals.sparkSession.createDataFrame(
        find_hot_items(totals, hot_n).select("item_id").toArrow()
    )
    return totals.join(F.broadcast(hot_items), "item_id", "anti").select(totals.columns)


def build_item_sets(totals: DataFrame, hot_n: int = HOT_ITEM_COUNT) -> DataFrame:
    """Return the summed ratings used for user similarity, excluding hot items and zero ratings."""
    return (
        exclude_hot_items(totals, hot_n)
        .filter(is_nonzero("rating"))
        .select(*USER_ITEM_KEY, "rating")
    )


def build_sparse_vectors(totals: DataFrame, hot_n: int = HOT_ITEM_COUNT) -> DataFrame:
    """Return each user's item set as a sparse vector: ``user_id, vector_size, item_ids, ratings``.

    The vector size covers every rated item, including hot items. Each row stores one entry per
    item in the user's set, so its length is bounded by the catalog size.
    """
    totals = materialize(totals)
    max_item_id = totals.agg(F.max("item_id")).first()[0]
    entries = F.sort_array(F.collect_list(F.struct("item_id", "rating")))
    return (
        build_item_sets(totals, hot_n)
        .groupBy("user_id")
        .agg(entries.alias("entries"))
        .select(
            "user_id",
            F.try_add(F.lit(max_item_id).cast("long"), F.lit(1)).alias("vector_size"),
            F.col("entries.item_id").alias("item_ids"),
            F.col("entries.rating").alias("ratings"),
        )
    )


def split_by_time(events: DataFrame, test_denominator: int = 5) -> DataFrame:
    """Return summed ratings with a chronological 'train' or 'test' label in ``split``.

    The latest ``1 / test_denominator`` of each user's pairs form the test set. Pairs are ordered by
    their earliest event, and pairs without a timestamp are treated as oldest.
    """
    pairs = (
        clean_events(events, "rated_at")
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.sum("rating").alias("rating"),
            F.min(F.unix_micros("rated_at")).alias("since"),
        )
    )
    ordered_pairs = (
        OrderedGroups.of(pairs, ["user_id"], ["since", "item_id"])
        .total_before("n_older", F.lit(1))
        .total_after("n_newer", F.lit(1))
    )
    n_pairs = F.col("n_older") + F.col("n_newer") + 1
    is_test = (F.col("n_newer") + 1) * test_denominator <= n_pairs
    split = F.when(is_test, "test").otherwise("train")
    return ordered_pairs.rows.select(*USER_ITEM_KEY, "rating", split.alias("split"))
