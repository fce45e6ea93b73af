"""Tune the merge weight of rating versus feature neighbours on holdout ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.graph.edges import merge_sources
from kindred.jobs.exports import export_edges
from kindred.operators.blending import EDGE_KEY, weighted_mean
from kindred.operators.evaluation import get_holdout_positives, compute_reach_and_recall
from kindred.operators.ranking import LIST_LENGTH
from kindred.operators.ratings import USER_ITEM_KEY, sum_event_ratings
from kindred.operators.user_based import from_each_similarity
from kindred.sources.tables import TableSource, resolve_table
from kindred.storage.outputs import Output
from kindred.storage.scratch import materialize_all, stage

RATING_PERCENTS = (0, 25, 50, 75, 100)


def tune_merge_weight(
    spark: SparkSession,
    edges: TableSource,
    events: TableSource,
    holdout: TableSource,
    output: str,
    k: int = LIST_LENGTH,
    percents: Sequence[int] = RATING_PERCENTS,
) -> DataFrame:
    """Write ``user_1|user_2|sim`` for the merge weight that best predicts the holdout ratings.

    ``percents`` are candidate weights for the rating source of ``edges``; the feature source gets
    the remainder, so 0 and 100 test each source alone. A hit is a recommended item that is new to
    the user and positive in ``holdout``. The weight with the most hits is selected, with ties
    broken by closeness to 50 and then by the lower weight.

    Returns ``rating_pct, n_served, n_hits, recall_at_<k>, chosen``, also stored in ``_report``.
    """
    if not percents or not all(0 <= percent <= 100 for percent in percents):
        raise ValueError("give at least one weight, each from 0 to 100 percent")
    score_cols = F.col("rating_score"), F.col("feature_score")
    sim_cols = {
        str(percent): weighted_mean(*score_cols, percent / 100) for percent in percents
    }
    pairs, summed_ratings = materialize_all(
        merge_sources(resolve_table(spark, edges, "similarity_edges"), k),
        sum_event_ratings(resolve_table(spark, events, "rating_events")),
    )
    recommendations = from_each_similarity(pairs, sim_cols, summed_ratings, k)
    targets = get_holdout_positives(
        resolve_table(spark, holdout, "holdout_ratings")
    ).join(summed_ratings, USER_ITEM_KEY, "anti")

    percent = F.col("method").cast("int")
    ranking_key = F.struct("n_hits", -F.abs(percent - 50), -percent)
    trials = stage(
        compute_reach_and_recall(recommendations, list(sim_cols), targets),
        best=F.max_by("method", ranking_key),
    )
    best_method = trials.figures["best"]
    export_edges(
        pairs.select(*EDGE_KEY, sim_cols[best_method].alias("sim")).dropna(), output
    )
    report = trials.rows.select(
        percent.alias("rating_pct"),
        *["n_served", "n_hits"],
        F.col("recall").alias(f"recall_at_{k}"),
        (F.col("method") == best_method).alias("chosen"),
    )
    return Output(spark, f"{output}/_report").publish(report)
