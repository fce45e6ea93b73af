"""Jobs that find each user's most similar users. All outputs are ``user_1|user_2|sim`` text.

Every reported similarity is exact. ``search`` only controls which pairs may be missed:

* 'fast' misses a few of the least similar neighbours; profile search checks for 90% recall,
* 'exact' misses none,
* 'lsh' keeps only the pairs that Spark ML's MinHashLSH and BucketedRandomProjectionLSH would join
  with their default seeds, for results that must match Spark ML.

``n_tables`` is the number of hash tables. It defaults to five for 'lsh' and is derived from the
threshold for the item sets in 'fast'. ``bucket_length`` is the width of a profile bucket in 'lsh'.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.hashing import N_TABLES
from kindred.jobs.exports import export_edges
from kindred.jobs.loading import load_edges, load_summed_ratings, load_user_vectors
from kindred.operators.blending import (
    RESCALE_RANGE,
    EDGE_KEY,
    blend_scores,
    merge_saved_edges,
)
from kindred.operators.nearest import MAX_DISTANCE, RECALL, nearest_users
from kindred.operators.ranking import LIST_LENGTH
from kindred.operators.ratings import HOT_ITEM_COUNT, build_item_sets
from kindred.operators.set_similarity import JACCARD_THRESHOLD, find_similar_sets
from kindred.operators.signatures import (
    BUCKET_LENGTH,
    generate_projection_axes,
    find_sets_sharing_minhash,
    with_bucket_tags,
)
from kindred.session import run_concurrently
from kindred.sources.blocks import ACTIVE_BLOCKS, FeatureBlock, vector_width
from kindred.sources.text import LineSource

Search = Literal["fast", "exact", "lsh"]


def user_similarity(
    spark: SparkSession,
    ratings: LineSource,
    features: LineSource,
    output: str,
    k: int = LIST_LENGTH,
    hot_n: int = HOT_ITEM_COUNT,
    threshold: float = JACCARD_THRESHOLD,
    max_distance: float = MAX_DISTANCE,
    search: Search = "fast",
    blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS,
    n_tables: int | None = None,
    bucket_length: float = BUCKET_LENGTH,
    low: float = RESCALE_RANGE[0],
    high: float = RESCALE_RANGE[1],
) -> DataFrame:
    """Find neighbours by shared items and by shopping profile, and merge the two lists.

    Each source keeps k neighbours per user and is rescaled to the range ``low`` to ``high``. A pair
    gets the mean of its one or two rescaled values. Top-k is not applied again after the merge.
    """
    _validate_search_options(search, n_tables)

    def build_rating_edges() -> DataFrame:
        summed_ratings = load_summed_ratings(spark, ratings, output)
        return _find_rating_neighbours(
            summed_ratings, k, hot_n, threshold, search, n_tables
        )

    def build_feature_edges() -> DataFrame:
        vectors = load_user_vectors(spark, features, output, blocks)
        return _find_feature_neighbours(
            vectors, blocks, k, max_distance, search, n_tables, bucket_length
        )

    rating_edges, feature_edges = run_concurrently(
        spark, build_rating_edges, build_feature_edges
    )
    merged = blend_scores(
        {"rating": rating_edges, "feature": feature_edges}, EDGE_KEY, "sim", (low, high)
    )
    raw_sim_cols = [
        F.col(f"{source}_raw").alias(f"{source}_sim")
        for source in ("rating", "feature")
    ]
    return export_edges(merged.select(*EDGE_KEY, *raw_sim_cols, "sim"), output)


def rating_similarity(
    spark: SparkSession,
    ratings: LineSource,
    output: str,
    k: int = LIST_LENGTH,
    hot_n: int = HOT_ITEM_COUNT,
    threshold: float = JACCARD_THRESHOLD,
    search: Search = "fast",
    n_tables: int | None = None,
) -> DataFrame:
    """Find each user's most similar users by the Jaccard similarity of their less common items."""
    _validate_search_options(search, n_tables)
    summed_ratings = load_summed_ratings(spark, ratings, output)
    return export_edges(
        _find_rating_neighbours(summed_ratings, k, hot_n, threshold, search, n_tables),
        output,
    )


def feature_similarity(
    spark: SparkSession,
    features: LineSource,
    output: str,
    k: int = LIST_LENGTH,
    max_distance: float = MAX_DISTANCE,
    search: Search = "fast",
    blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS,
    n_tables: int | None = None,
    bucket_length: float = BUCKET_LENGTH,
) -> DataFrame:
    """Find each user's nearest users by the Euclidean distance of their shopping profiles."""
    _validate_search_options(search, n_tables)
    vectors = load_user_vectors(spark, features, output, blocks)
    edges = _find_feature_neighbours(
        vectors, blocks, k, max_distance, search, n_tables, bucket_length
    )
    return export_edges(edges, output)


def merge_similarities(
    spark: SparkSession, by_ratings: LineSource, by_features: LineSource, output: str
) -> DataFrame:
    """Merge two saved similarity directories without rescaling or top-k truncation."""
    sources = run_concurrently(
        spark,
        lambda: load_edges(spark, by_ratings, output, "by_ratings"),
        lambda: load_edges(spark, by_features, output, "by_features"),
    )
    return export_edges(merge_saved_edges(sources), output)


def _validate_search_options(search: Search, n_tables: int | None) -> None:
    if search not in get_args(Search):
        raise ValueError(f"search must be one of {get_args(Search)}, not {search!r}")
    if n_tables is not None and n_tables < 1:
        raise ValueError("n_tables must be at least 1")


def _find_rating_neighbours(
    summed_ratings: DataFrame,
    k: int,
    hot_n: int,
    threshold: float,
    search: Search,
    n_tables: int | None,
) -> DataFrame:
    item_sets = build_item_sets(summed_ratings, hot_n)
    if search == "lsh":
        matches = find_sets_sharing_minhash(item_sets, threshold, n_tables or N_TABLES)
    else:
        method = "minhash" if search == "fast" else "exact"
        matches = find_similar_sets(item_sets, threshold, method, n_tables=n_tables)
    return matches.neighbours(k).select(*EDGE_KEY, "sim", "rank")


def _find_feature_neighbours(
    vectors: DataFrame,
    blocks: Sequence[FeatureBlock],
    k: int,
    max_distance: float,
    search: Search,
    n_tables: int | None,
    bucket_length: float,
) -> DataFrame:
    if search == "lsh":
        axes = generate_projection_axes(
            vectors.sparkSession, vector_width(blocks), n_tables or N_TABLES
        )
        vectors = with_bucket_tags(vectors, axes, bucket_length)
    recall = RECALL if search == "fast" else 1.0
    return nearest_users(vectors, k, max_distance, recall=recall).select(
        *EDGE_KEY, "sim", "rank"
    )
