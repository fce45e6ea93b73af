"""Input data profiling, for tuning similarity search parameters before a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.hashing import N_TABLES
from kindred.functions.times import utc_date
from kindred.operators.features import (
    UPDATE_ORDER,
    index_features,
    filter_valid_updates,
)
from kindred.operators.nearest import nearest_users
from kindred.operators.ratings import find_hot_items, is_valid_rating
from kindred.operators.signatures import (
    signature_matches,
    find_similar_sets_with_hashes,
    with_bucket_tags,
)
from kindred.sources.blocks import ACTIVE_BLOCKS, FeatureBlock
from kindred.sources.tables import small_table
from kindred.storage.scratch import broadcast_if_small, materialize, stage

# A rater sketch has 2 ** 13 registers: at most 8 KB, with a standard error of about 1.2%.
SKETCH_PRECISION = 13
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def audit_feature_blocks(
    parsed_df: DataFrame, blocks: Sequence[FeatureBlock]
) -> DataFrame:
    """Count total and malformed lines, and distinct, duplicated and missing users, per block."""
    line_counts = materialize(parsed_df.groupBy("block_name", "user_id").count())
    n_all_users = line_counts.agg(F.count_distinct("user_id")).first()[0]
    has_user_id = F.col("user_id").isNotNull()
    block_stats = line_counts.groupBy("block_name").agg(
        F.sum("count").alias("n_lines"),
        F.sum(F.when(~has_user_id, F.col("count"))).alias("n_malformed"),
        F.count("user_id").alias("n_users"),
        F.count_if(has_user_id & (F.col("count") > 1)).alias("n_repeated"),
    )
    blocks_df = small_table(
        parsed_df.sparkSession, [(b.name,) for b in blocks], "block_name string"
    )
    audit = blocks_df.join(block_stats, "block_name", "left").fillna(0)
    return audit.withColumn("n_missing", n_all_users - F.col("n_users"))


def sweep_hot_item_cutoffs(
    rated_pairs: DataFrame, cutoffs: Sequence[int] = (0, 10, 100, 1000)
) -> DataFrame:
    """Report the remaining matrix size and pairwise comparison cost for each hot-item cutoff."""
    rated_pairs = materialize(rated_pairs)
    hot_items = stage(
        find_hot_items(rated_pairs, max(cutoffs)).select("item_id", "rank")
    )
    remaining_counts = [
        F.count_if(F.col("rank").isNull() | (F.col("rank") > n)) for n in cutoffs
    ]
    degrees = (
        rated_pairs.join(broadcast_if_small(hot_items), "item_id", "left")
        .selectExpr("rank", "stack(2, true, user_id, false, item_id) AS (is_user, id)")
        .groupBy("is_user", "id")
        .agg(
            F.map_from_arrays(F.lit(list(cutoffs)), F.array(*remaining_counts)).alias(
                "sizes"
            )
        )
        .select("is_user", F.explode("sizes").alias("hot_n", "n"))
    )
    n, is_user = F.col("n"), F.col("is_user")
    cutoff_stats = degrees.groupBy("hot_n").agg(
        F.sum(F.when(is_user, n)).alias("n_ratings"),
        F.count_if(is_user & (n > 0)).alias("n_users"),
        F.count_if(~is_user & (n > 0)).alias("n_items"),
        F.sum(F.when(~is_user, n * (n - 1))).alias("user_pair_work"),
        F.sum(F.when(is_user, n * (n - 1))).alias("item_pair_work"),
    )
    cutoffs_df = small_table(
        rated_pairs.sparkSession, [(n,) for n in cutoffs], "hot_n int"
    )
    return cutoffs_df.join(cutoff_stats, "hot_n", "left").fillna(0)


def compute_bucket_load(buckets_by_family: Mapping[str, DataFrame]) -> DataFrame:
    """Compute bucket sizes and candidate pair counts per hash table.

    Each hash family's DataFrame has two columns: the table number and the bucket.
    """
    tagged_dfs = [
        df.toDF("table_no", "bucket").select(F.lit(name).alias("family"), "*")
        for name, df in buckets_by_family.items()
    ]
    size = F.col("size")
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("family", F.col("table_no").cast("long").alias("table_no"), "bucket")
        .agg(F.count("bucket").alias("size"))
        .filter(size > 0)
        .groupBy("family", "table_no")
        .agg(
            F.sum(size).alias("n_users"),
            F.count("*").alias("n_buckets"),
            F.count_if(size == 1).alias("n_alone"),
            F.max(size).alias("max_size"),
            F.sum(F.shiftright(size * (size - 1), 1)).alias("n_pairs"),
        )
    )


def compute_minhash_recall(item_sets: DataFrame, n_tables: int = N_TABLES) -> DataFrame:
    """Compute the recall of similar user pairs when using the first n MinHash tables.

    Returns ``n_tables, n_true, n_found, recall``. Each pair of sets is weighted by the number of
    user pairs it represents, which avoids materializing those pairs.
    """
    similar_sets, hashes = find_similar_sets_with_hashes(item_sets, n_tables=n_tables)
    hashes_with_counts = hashes.join(
        similar_sets.repeated.toDF("user_id", "n_users"), "user_id", "left"
    )
    tags = hashes_with_counts.select(
        "user_id", F.struct("hashes", F.coalesce("n_users", F.lit(1)).alias("n"))
    )
    n_1, n_2 = F.col("tag_1.n"), F.col("tag_2.n")
    n_same_set_pairs = F.shiftright(n_1 * (n_1 - 1), 1)
    metric_cols = {
        "n_pairs": F.when(F.col("set_1") == F.col("set_2"), n_same_set_pairs).otherwise(
            n_1 * n_2
        ),
        "agrees": signature_matches(F.col("tag_1.hashes"), F.col("tag_2.hashes")),
    }
    pairs = similar_sets.described(tags, lambda df: df.withColumns(metric_cols)).pairs
    return _compute_recall_by_table_count(pairs, F.col("n_pairs"), n_tables)


def compute_projection_recall(vectors: DataFrame, axes: DataFrame) -> DataFrame:
    """Compute the recall of exact nearest neighbors when using the first n projection axes.

    Returns ``n_tables, n_true, n_found, recall``.
    """
    vectors = materialize(vectors)
    buckets = materialize(with_bucket_tags(vectors, axes).select("user_id", "tags"))
    edges = nearest_users(vectors)
    for side in (1, 2):
        edges = edges.join(buckets.toDF(f"user_{side}", f"tags_{side}"), f"user_{side}")
    edges = edges.withColumn(
        "agrees", signature_matches(F.col("tags_1"), F.col("tags_2"))
    )
    return _compute_recall_by_table_count(edges, F.lit(1), axes.count())


def _compute_recall_by_table_count(
    pairs: DataFrame, weight: Column, max_tables: int
) -> DataFrame:
    """Compute cumulative recall for 1 to ``max_tables`` hash tables.

    Pairs are aggregated by first matching table (0 if none), so the driver collects few rows.
    """
    first_match = F.array_position("agrees", True)
    pair_counts = dict(pairs.groupBy(first_match).agg(F.sum(weight)).collect())
    cumulative_counts = accumulate(
        pair_counts.get(table_no, 0) for table_no in range(1, max_tables + 1)
    )
    rows = [
        (n, sum(pair_counts.values()), n_found)
        for n, n_found in enumerate(cumulative_counts, start=1)
    ]
    report = small_table(
        pairs.sparkSession, rows, "n_tables int, n_true bigint, n_found bigint"
    )
    return report.withColumn("recall", F.try_divide("n_found", "n_true"))


def compute_feature_drift(
    updates: DataFrame, blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS
) -> DataFrame:
    """Measure feature drift between each user's earliest and latest version of a block.

    Returns ``feature_idx, n_users, n_changed, first_mean, last_mean, shift``. ``shift`` is the
    change in the mean divided by the population standard deviation of the earliest values, or
    null if those values are constant.
    """
    sort_key = F.struct(*UPDATE_ORDER)
    block_offsets = list(accumulate((block.width for block in blocks), initial=1))
    feature_idx = F.element_at(F.lit(block_offsets), F.col("block_no")) + F.col("place")
    first = F.col("value.first")
    last = F.col("value.last")
    stddev = F.when(F.min(first) < F.max(first), F.stddev_pop(first))
    return (
        filter_valid_updates(updates, blocks)
        .groupBy("user_id", "block_no")
        .agg(
            F.min_by("vals", sort_key).alias("first"),
            F.max_by("vals", sort_key).alias("last"),
        )
        .select(
            "block_no",
            F.posexplode(F.arrays_zip("first", "last")).alias("place", "value"),
        )
        .groupBy(feature_idx.alias("feature_idx"))
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(first != last).alias("n_changed"),
            F.avg(first).alias("first_mean"),
            F.avg(last).alias("last_mean"),
            F.try_divide(F.avg(last - first), stddev).alias("shift"),
        )
    )


def compute_feature_quantiles(
    vectors: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles using one mergeable summary per task and feature.

    Returns ``feature_idx, pct, quantile_value``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("feature_value", probabilities, QUANTILE_ACCURACY)
    return (
        index_features(vectors)
        .groupBy("feature_idx")
        .agg(F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"))
        .select("feature_idx", F.explode("quantiles").alias("pct", "quantile_value"))
    )


def build_daily_rater_sketches(events: DataFrame) -> DataFrame:
    """Return ``item_id, arrived_on, raters``: a HyperLogLog sketch of raters per item and day."""
    dated_events = events.filter(is_valid_rating()).withColumn(
        "arrived_on", utc_date("arrived_at")
    )
    sketch = F.hll_sketch_agg("user_id", SKETCH_PRECISION)
    return dated_events.groupBy("item_id", "arrived_on").agg(sketch.alias("raters"))


def estimate_raters(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct raters, returning ``item_id, n_days, est_raters``."""
    return sketches.groupBy("item_id").agg(
        F.count("*").alias("n_days"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("est_raters"),
    )
