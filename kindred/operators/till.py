"""Implicit ratings, feature blocks and repeat-purchase recommendations from point-of-sale lines.

Duplicate line items are counted once. Pass ``unique=True`` if the input has no duplicates, as
reported by ``stage_deduplicated_lines``, to skip the deduplication shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.times import utc_date, utc_hour
from kindred.operators.ranking import LIST_LENGTH, top_k_items
from kindred.operators.ratings import USER_ITEM_KEY
from kindred.operators.skew import lookup_join
from kindred.operators.windows import OrderedGroups
from kindred.session import run_concurrently
from kindred.sources.blocks import ACTIVE_BLOCKS
from kindred.storage.scratch import StagedTable, broadcast_if_small, materialize, stage

# Inclusive lower bounds of the second, third and fourth basket value bands.
VALUE_BANDS = (50, 100, 200)
HOURS_PER_SLOT = 6
# Half-life of a purchase's weight in the repeat-purchase score.
HALF_LIFE_DAYS = 30

# Columns of each feature block, grouped by the function that computes them.
STATISTIC_BLOCKS = {
    "u_each_item_count_sta": ("count_min", "count_mean", "count_max"),
    "u_item_price_sta": ("price_min", "price_mean", "price_max"),
    "u_basket_size_sta": ("size_min", "size_mean", "size_max"),
}
RANK_BLOCKS = {
    "u_total_sessions_rank_percent": ("sessions_rank",),
    "u_total_money_rank_percent": ("money_rank",),
}
SHARE_BLOCKS = {
    "u_basket_money_slot_percent": ("money_1", "money_2", "money_3", "money_4"),
    "u_order_days_ratio": ("order_days_ratio",),
    "u_time_hour_slot_ratio": ("hour_1", "hour_2", "hour_3", "hour_4"),
}
# These aren't part of the default vector; jobs opt in through their ``blocks`` parameter.
CALENDAR_BLOCKS = {
    "u_time_dow_ratio": ("day_shares",),
    "u_time_workday_ratio": ("workday_share", "weekend_share"),
}
CLASS_BLOCKS = {
    "u_distinct_classes": ("n_classes",),
    "u_class_ratio": ("class_shares",),
}


def stage_deduplicated_lines(lines: DataFrame) -> tuple[DataFrame, bool]:
    """Deduplicate lines with a non-null user, item and quantity, and stage them for reuse.

    Rows are sorted by user and basket, so most aggregation happens map-side before the shuffle. A
    large user or basket spans several partitions. The returned flag is the ``unique`` argument for
    downstream steps. It is false if a basket has conflicting rows with the same line id, in which
    case each step deduplicates on the columns it reads.
    """
    key_cols = ["user_id", "basket_id", "line_id"]
    value_cols = ["item_id", "quantity", "unit_price"]
    window = Window.partitionBy(*key_cols).orderBy(*value_cols, "bought_at")
    deduplicated = (
        lines.select(*key_cols, *value_cols, "bought_at")
        .dropna(subset=[*USER_ITEM_KEY, "quantity"])
        .repartitionByRange(*key_cols)
        .withColumns(
            {"variant": F.rank().over(window), "place": F.row_number().over(window)}
        )
        .filter(F.col("place") == F.col("variant"))
    )
    staged = stage(
        deduplicated.drop("place"), n_variants=F.count_if(F.col("variant") > 1)
    )
    return staged.rows.drop("variant"), not staged.figures["n_variants"]


def implicit_ratings(lines: DataFrame, unique: bool = False) -> DataFrame:
    """Return ``user_id, item_id, rating, n_baskets`` for positive ratings.

    The rating is the quantity purchased, net of returns.
    """
    valid_lines = lines.select(
        "line_id", "basket_id", *USER_ITEM_KEY, "quantity"
    ).dropna()
    deduplicated = valid_lines if unique else valid_lines.distinct()
    purchase_basket_id = F.when(F.col("quantity") > 0, F.col("basket_id"))
    return (
        deduplicated.groupBy(*USER_ITEM_KEY)
        .agg(
            F.sum("quantity").cast("double").alias("rating"),
            F.count_distinct(purchase_basket_id).alias("n_baskets"),
        )
        .filter(F.col("rating") > 0)
    )


def recommend_repeat_purchases(
    lines: DataFrame, k: int = LIST_LENGTH, half_life: int = HALF_LIFE_DAYS
) -> DataFrame:
    """Return each user's top ``k`` repeat purchases as ``user_id, item_id, n_days, score, rank``.

    An item must have been purchased on at least two days. The score sums one exponentially decayed
    weight per purchase day: 1 on the latest day in the data, halving every ``half_life`` days.
    """
    day = F.unix_date(utc_date("bought_at")).alias("day")
    days = lines.filter(_is_purchase()).select(*USER_ITEM_KEY, day).distinct()
    days = stage(days, last=F.max("day"))
    weight = F.pow(2.0, (F.col("day") - days.figures["last"]) / half_life)
    items = days.rows.groupBy(*USER_ITEM_KEY).agg(
        F.count("*").alias("n_days"), F.sum(weight).alias("score")
    )
    return top_k_items(items.filter(F.col("n_days") > 1), k)


def profile_vectors(lines: DataFrame, unique: bool = False) -> DataFrame:
    """Return ``user_id, features`` for each purchasing user: active blocks in order, unscaled."""
    builders = (statistic_blocks, rank_blocks, share_blocks)
    statistics, ranks, shares = run_concurrently(
        lines.sparkSession, *[partial(build, lines, unique) for build in builders]
    )
    block_cols = STATISTIC_BLOCKS | RANK_BLOCKS | SHARE_BLOCKS
    features = F.array(
        *[name for block in ACTIVE_BLOCKS for name in block_cols[block.name]]
    )
    users = statistics.join(ranks, "user_id").join(shares, "user_id")
    return users.select("user_id", features.alias("features"))


def statistic_blocks(lines: DataFrame, unique: bool = False) -> DataFrame:
    """Compute each user's min, mean and max quantity per item, unit price and basket size."""
    purchases = _filter_purchases(lines, "item_id", unique=unique)
    items = purchases.groupBy(*USER_ITEM_KEY).agg(F.sum("quantity").alias("count"))
    baskets = purchases.groupBy("user_id", "basket_id").agg(
        F.count("*").alias("size"),
        F.min("unit_price").alias("cheapest"),
        F.max("unit_price").alias("dearest"),
        F.sum("unit_price").alias("prices"),
    )
    basket_stats = baskets.groupBy("user_id").agg(
        F.min("cheapest").alias("price_min"),
        (F.sum("prices").cast("double") / F.sum("size")).alias("price_mean"),
        F.max("dearest").alias("price_max"),
        *_summary_aggregates("size"),
    )
    users = (
        items.groupBy("user_id")
        .agg(*_summary_aggregates("count"))
        .join(basket_stats, "user_id")
    )
    stat_cols = [
        F.col(name).cast("double")
        for block in STATISTIC_BLOCKS.values()
        for name in block
    ]
    return materialize(users.select("user_id", *stat_cols))


def rank_blocks(lines: DataFrame, unique: bool = False) -> DataFrame:
    """Compute each user's session count and total spend, with exact percent ranks across users."""
    users = stage(
        _filter_purchases(lines, unique=unique)
        .groupBy("user_id")
        .agg(
            F.count_distinct("basket_id").alias("n_sessions"),
            _total_value().cast("decimal(30,2)").alias("total_money"),
        )
    )
    session_ranks, spend_ranks = run_concurrently(
        lines.sparkSession,
        partial(_percent_ranks, users, "n_sessions", "sessions_rank"),
        partial(_percent_ranks, users, "total_money", "money_rank"),
    )
    ranked = users.rows.join(session_ranks, "n_sessions").join(
        spend_ranks, "total_money"
    )
    return ranked.select(*users.rows.columns, "sessions_rank", "money_rank")


def share_blocks(lines: DataFrame, unique: bool = False) -> DataFrame:
    """Compute each user's basket shares by value band and time of day, and purchase-day ratio."""
    baskets = _aggregate_baskets(lines, unique).withColumn(
        "day", F.unix_date(utc_date("time"))
    )
    value_band = sum(
        (F.col("value") >= lower_bound).cast("int") for lower_bound in VALUE_BANDS
    )
    hour_slot = F.floor(utc_hour("time") / HOURS_PER_SLOT)
    shares = [
        _fraction_where(bucket == n).alias(f"{prefix}_{n + 1}")
        for prefix, bucket in (("money", value_band), ("hour", hour_slot))
        for n in range(4)
    ]
    users = baskets.groupBy("user_id").agg(
        *shares,
        F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )
    users = stage(users, span=F.max("last") - F.min("first") + 1)
    ratio = F.col("n_days") / users.figures["span"]
    share_cols = [name for block in SHARE_BLOCKS.values() for name in block]
    return users.rows.withColumn("order_days_ratio", ratio).select(
        "user_id", *share_cols
    )


def build_calendar_blocks(lines: DataFrame) -> DataFrame:
    """Compute each user's basket shares by UTC weekday (Monday first) and workday vs. weekend."""
    weekday = F.col("weekday")
    return (
        _aggregate_baskets(lines)
        .withColumn("weekday", F.weekday(utc_date("time")))
        .groupBy("user_id")
        .agg(
            F.array(*[_fraction_where(weekday == n) for n in range(7)]).alias(
                "day_shares"
            ),
            _fraction_where(weekday < 5).alias("workday_share"),
            _fraction_where(weekday >= 5).alias("weekend_share"),
        )
    )


def build_class_blocks(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each user's distinct product class count and share of purchase lines per class.

    ``class_shares`` has one element per catalog class, in ascending class id order.
    """
    item_classes = catalog.select("item_id", "class_id").dropna()
    classes = stage(item_classes.select("class_id").distinct())
    class_indices = (
        OrderedGroups.of(classes.rows, [], ["class_id"])
        .total_before("place", F.lit(1))
        .rows
    )
    shares = F.transform(
        F.array_repeat(F.lit(0), classes.n_rows),
        lambda zero, idx: F.coalesce(F.col("counts")[idx], zero) / F.col("n_lines"),
    )
    class_lookup = stage(
        item_classes.join(class_indices, "class_id").select("item_id", "place")
    )
    return (
        lookup_join(_filter_purchases(lines, "item_id"), class_lookup, "item_id")
        .groupBy("user_id", "place")
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_classes"),
            F.sum("count").alias("n_lines"),
            F.map_from_entries(F.collect_list(F.struct("place", "count"))).alias(
                "counts"
            ),
        )
        .select("user_id", "n_classes", shares.alias("class_shares"))
    )


def _is_purchase() -> Column:
    """Match lines with a positive quantity and a non-null user, item and unit price."""
    has_required_fields = (
        F.isnotnull("user_id") & F.isnotnull("item_id") & F.isnotnull("unit_price")
    )
    return has_required_fields & (F.col("quantity") > 0)


def _filter_purchases(
    lines: DataFrame, *extra_cols: str, unique: bool = False
) -> DataFrame:
    """Return the deduplicated purchase lines."""
    columns = ["line_id", "basket_id", "user_id", "quantity", "unit_price", *extra_cols]
    purchases = lines.filter(_is_purchase()).select(columns)
    return purchases if unique else purchases.distinct()


def _aggregate_baskets(lines: DataFrame, unique: bool = False) -> DataFrame:
    """Return ``user_id, basket_id, value, time``, using each basket's earliest purchase time."""
    baskets = _filter_purchases(lines, "bought_at", unique=unique).groupBy(
        "user_id", "basket_id"
    )
    return baskets.agg(_total_value().alias("value"), F.min("bought_at").alias("time"))


def _total_value() -> Column:
    return F.sum(F.col("quantity") * F.col("unit_price"))


def _summary_aggregates(col_name: str) -> list[Column]:
    agg_fns = {"min": F.min, "mean": F.avg, "max": F.max}
    return [
        agg_fn(col_name).alias(f"{col_name}_{suffix}")
        for suffix, agg_fn in agg_fns.items()
    ]


def _fraction_where(condition: Column) -> Column:
    return F.avg(condition.cast("double"))


def _percent_ranks(users: StagedTable, value: str, rank: str) -> DataFrame:
    """Return each distinct value's percent rank: the fraction of other users with a lower value."""
    value_counts = OrderedGroups.of(users.rows.groupBy(value).count(), [], [value])
    cumulative_counts = value_counts.total_before("below", F.col("count")).rows
    percent_rank = F.col("below") / max(users.n_rows - 1, 1)
    return broadcast_if_small(
        stage(cumulative_counts.select(value, percent_rank.alias(rank)))
    )
