"""Jobs that turn point-of-sale basket lines into recall job text inputs or recommendations."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.exports import export_blocks, export_lists, export_ratings
from kindred.operators import till
from kindred.operators.blending import EDGE_KEY, blend_scores
from kindred.operators.nearest import MAX_DISTANCE, nearest_users
from kindred.operators.ranking import LIST_LENGTH
from kindred.operators.ratings import HOT_ITEM_COUNT, build_item_sets
from kindred.operators.set_similarity import JACCARD_THRESHOLD, find_similar_sets
from kindred.operators.user_based import from_neighbours
from kindred.session import run_concurrently
from kindred.sources.tables import TableSource, resolve_table
from kindred.storage.outputs import Output, content_checksum


def till_recall(
    spark: SparkSession,
    basket_lines: TableSource,
    output: str,
    k: int = LIST_LENGTH,
    hot_n: int = HOT_ITEM_COUNT,
    threshold: float = JACCARD_THRESHOLD,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Write user-based recommendations as ``user_id|item_id|score`` using only basket lines.

    Net quantities serve as ratings. Exact neighbours by shared items and by shopping profile are
    merged. A user who has only items or only a profile is matched on that source alone.

    Text output goes to ``output/current``. The ``ratings``, ``vectors`` and ``neighbours`` tables
    are stored under ``_stages``; a rerun skips stages completed with the same input and settings.
    """
    lines = resolve_table(spark, basket_lines, "basket_lines")
    source_checksum = content_checksum(lines)

    def load_or_build_stage(
        name: str, build: Callable[[], DataFrame], **settings: float
    ) -> DataFrame:
        stage_output = Output(spark, f"{output}/_stages/{name}")
        return stage_output.publish_once(build, source=source_checksum, **settings)

    # Deduplicate lazily: once for both tables, or not at all if both are already built.
    get_deduplicated = cache(lambda: till.stage_deduplicated_lines(lines))
    ratings = load_or_build_stage(
        "ratings", lambda: till.implicit_ratings(*get_deduplicated()).drop("n_baskets")
    )
    vectors = load_or_build_stage(
        "vectors", lambda: till.profile_vectors(*get_deduplicated())
    )
    settings = {
        "k": k,
        "hot_n": hot_n,
        "threshold": threshold,
        "max_distance": max_distance,
    }
    neighbours = load_or_build_stage(
        "neighbours", lambda: _neighbours(ratings, vectors, **settings), **settings
    )
    recommendations = from_neighbours(neighbours, ratings, k, by_user=True)
    return export_lists(recommendations.drop("n_supporters"), output)


def derive_ratings(
    spark: SparkSession, basket_lines: TableSource, output: str
) -> DataFrame:
    """Write the net quantities from a Parquet table of basket lines as a ratings directory."""
    lines = resolve_table(spark, basket_lines, "basket_lines")
    return export_ratings(till.implicit_ratings(lines), output)


def derive_features(
    spark: SparkSession, basket_lines: TableSource, output: str
) -> DataFrame:
    """Write the eight feature directories from a Parquet table of basket lines."""
    lines = resolve_table(spark, basket_lines, "basket_lines")
    statistics, ranks, shares = run_concurrently(
        spark,
        lambda: export_blocks(
            till.statistic_blocks(lines), output, till.STATISTIC_BLOCKS
        ),
        lambda: export_blocks(till.rank_blocks(lines), output, till.RANK_BLOCKS),
        lambda: export_blocks(till.share_blocks(lines), output, till.SHARE_BLOCKS),
    )
    return statistics.join(ranks, "user_id").join(shares, "user_id")


def _neighbours(
    ratings: DataFrame,
    vectors: DataFrame,
    k: int,
    hot_n: int,
    threshold: float,
    max_distance: float,
) -> DataFrame:
    rating_edges, feature_edges = run_concurrently(
        ratings.sparkSession,
        lambda: find_similar_sets(
            build_item_sets(ratings, hot_n), threshold
        ).neighbours(k),
        lambda: nearest_users(vectors, k, max_distance),
    )
    merged = blend_scores(
        {"rating": rating_edges, "feature": feature_edges}, EDGE_KEY, "sim"
    )
    return merged.select(*EDGE_KEY, "sim", "origin")
