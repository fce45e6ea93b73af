"""Edge cleaning and per-user metrics for the stored neighbour graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.numeric import is_finite, jaccard
from kindred.operators.blending import EDGE_KEY, blend_scores
from kindred.operators.ranking import LIST_LENGTH, top_k_by_similarity

# Similarity sources used to find neighbours.
SOURCES = ("rating", "feature")


def is_valid_edge() -> Column:
    """Check that an edge connects two different users and has a finite similarity."""
    return (F.col("user_1") != F.col("user_2")) & is_finite("sim")


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return ``user_1, user_2, sim`` with the maximum similarity for each directed pair."""
    return edges.groupBy(*EDGE_KEY).agg(F.max("sim").alias("sim"))


def clean_edges(raw_edges: DataFrame) -> DataFrame:
    """Return valid directed edges with positive similarity, deduplicated across sources."""
    return deduplicate_edges(raw_edges.filter(is_valid_edge() & (F.col("sim") > 0)))


def source_edges(raw_edges: DataFrame, source: str) -> DataFrame:
    """Return the valid, deduplicated directed edges from one source."""
    return deduplicate_edges(
        raw_edges.filter(is_valid_edge() & (F.col("sim_source") == source))
    )


def merge_sources(raw_edges: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Merge each source's top k per user into ``user_1, user_2, rating_score, feature_score, sim``.

    Scores use a common scale and are null where a source lacks the pair. ``sim`` is their mean.
    """
    top_edges = {
        source: top_k_by_similarity(source_edges(raw_edges, source), k)
        for source in SOURCES
    }
    score_cols = [
        F.col(f"{source}_scaled").alias(f"{source}_score") for source in SOURCES
    ]
    return blend_scores(top_edges, EDGE_KEY, "sim").select(
        *EDGE_KEY, *score_cols, "sim"
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return one ``low, high, up, down`` row per pair, with each direction's similarity or null."""
    is_ascending = F.col("user_1") < F.col("user_2")
    return edges.groupBy(
        F.least(*EDGE_KEY).alias("low"), F.greatest(*EDGE_KEY).alias("high")
    ).agg(
        F.max(F.when(is_ascending, F.col("sim"))).alias("up"),
        F.max(F.when(~is_ascending, F.col("sim"))).alias("down"),
    )


def distinct_users(edges: DataFrame) -> DataFrame:
    """Return distinct endpoints as ``user_id``. The endpoints must be the first two columns."""
    return edges.select(
        F.explode(F.array(*edges.columns[:2])).alias("user_id")
    ).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Compute per-user degree metrics: ``user_id, n_out, n_in, n_mutual, mean_in_sim``."""
    endpoints = to_undirected(edges).selectExpr(
        "stack(2, low, up, down, high, down, up) AS (user_id, sim_out, sim_in)"
    )
    return endpoints.groupBy("user_id").agg(
        F.count("sim_out").alias("n_out"),
        F.count("sim_in").alias("n_in"),
        F.count_if(F.col("sim_out").isNotNull() & F.col("sim_in").isNotNull()).alias(
            "n_mutual"
        ),
        F.avg("sim_in").alias("mean_in_sim"),
    )


def source_agreement(raw_edges: DataFrame) -> DataFrame:
    """Compute the Jaccard overlap of each user's rating-based and feature-based neighbours.

    Returns ``user_id, n_rating, n_feature, n_both, overlap``.
    """
    source_flags = (
        raw_edges.filter(
            is_valid_edge() & (F.col("sim") > 0) & F.col("sim_source").isin(*SOURCES)
        )
        .groupBy(*EDGE_KEY)
        .agg(
            *[
                F.bool_or(F.col("sim_source") == source).alias(source)
                for source in SOURCES
            ]
        )
    )
    counts = source_flags.groupBy(F.col("user_1").alias("user_id")).agg(
        *[F.count_if(source).alias(f"n_{source}") for source in SOURCES],
        F.count_if(F.col("rating") & F.col("feature")).alias("n_both"),
    )
    overlap = jaccard(F.col("n_both"), F.col("n_rating"), F.col("n_feature"))
    return counts.withColumn("overlap", overlap)
