"""Jobs that generate recommendations for all users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.hashing import hash_salt
from kindred.graph.edges import clean_edges
from kindred.jobs.exports import export_lists
from kindred.jobs.loading import load_latest_ratings, load_edges, load_summed_ratings
from kindred.operators import slope_one
from kindred.operators.ranking import LIST_LENGTH
from kindred.operators.ratings import HOT_ITEM_COUNT, build_item_sets
from kindred.operators.set_similarity import JACCARD_THRESHOLD, find_similar_sets
from kindred.operators.user_based import from_neighbours
from kindred.session import run_concurrently
from kindred.sources.text import LineSource, lines_checksum
from kindred.storage.outputs import Output, content_checksum
from kindred.storage.scratch import mark_staged, materialize, scratch_scope
from kindred.storage.tables import BatchTable


def slope_one_recall(
    spark: SparkSession,
    ratings: LineSource,
    output: str,
    k: int = LIST_LENGTH,
    model: str | None = None,
    drop_zero: bool = True,
) -> DataFrame:
    """Write each user's top-k Slope One recommendations as ``user_id|item_id|score`` text.

    The model is trained on the input ratings unless ``model`` is the path of a saved one. If
    ``drop_zero`` is set, training excludes item pairs whose mean rating difference is zero.
    """
    latest_ratings = materialize(load_latest_ratings(spark, ratings, output))
    if model is None:
        item_pairs = slope_one.train(latest_ratings, drop_zero)
    else:
        item_pairs = slope_one.model_from_deviations(Output(spark, model).read())
    return export_lists(slope_one.recommend(latest_ratings, item_pairs, k), output)


def train_slope_one(
    spark: SparkSession, ratings: LineSource, output: str, drop_zero: bool = True
) -> DataFrame:
    """Train and save a Slope One model: co-rating count and mean difference per ordered item pair."""
    model = slope_one.train(load_latest_ratings(spark, ratings, output), drop_zero)
    return Output(spark, output).publish(
        slope_one.deviations(slope_one.to_directed_model(model))
    )


def neighbour_recall(
    spark: SparkSession,
    ratings: LineSource,
    output: str,
    k: int = LIST_LENGTH,
    hot_n: int = HOT_ITEM_COUNT,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Write user-based collaborative filtering recommendations as ``user_id|item_id|score`` text.

    Summed ratings and neighbours are checkpointed under ``_stages``. Stages already completed with
    the same input and parameters are skipped.
    """
    checksum = lines_checksum(spark, ratings)
    summed_ratings = Output(spark, f"{output}/_stages/ratings").publish_once(
        lambda: load_summed_ratings(spark, ratings, output), source=checksum
    )
    neighbours = Output(spark, f"{output}/_stages/neighbours").publish_once(
        lambda: find_similar_sets(
            build_item_sets(summed_ratings, hot_n), threshold
        ).neighbours(),
        source=checksum,
        hot_n=hot_n,
        threshold=threshold,
    )
    return export_lists(
        from_neighbours(neighbours, summed_ratings, k).drop("n_supporters"), output
    )


def saved_neighbour_recall(
    spark: SparkSession,
    ratings: LineSource,
    similarities: LineSource,
    output: str,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write user-based recommendations as text, using precomputed similarities.

    Accepts the output of any similarity job. Duplicate pairs use their maximum similarity.
    """
    summed_ratings, edges = run_concurrently(
        spark,
        lambda: load_summed_ratings(spark, ratings, output),
        lambda: clean_edges(load_edges(spark, similarities, output, "similarities")),
    )
    return export_lists(from_neighbours(edges, summed_ratings, k), output)


class ScoringRun:
    """Slope One scoring for all users, split into batches so an interrupted run can resume.

    A run persists the ratings, batch assignments and model. Restarts reuse that state and skip
    completed batches until ``begin`` is called with different ratings or parameters.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._ratings = Output(spark, f"{folder}/ratings")
        self._open_run()

    def begin(self, ratings: DataFrame, n_batches: int, k: int = LIST_LENGTH) -> None:
        """Snapshot the input (one rating per user-item pair). Unchanged input resumes the last run."""
        # Hashing in a constant keeps batch assignment independent of the sharding used in scoring.
        batched_ratings = ratings.withColumn(
            "batch", hash_salt(n_batches, F.lit("batch"), "user_id")
        )
        self._ratings.publish_once(
            lambda: batched_ratings.sortWithinPartitions("batch"),
            source=content_checksum(batched_ratings),
            k=k,
        )
        self._open_run()

    def advance(self, max_batches: int | None = None) -> None:
        """Score pending batches, up to ``max_batches`` if set. Each is committed atomically."""
        ratings = self._ratings.read()
        k = self._ratings.notes()["k"]
        model = self._model.publish_once(lambda: slope_one.train(ratings))
        user_count = F.count_distinct("user_id").alias("users")
        batch_stats = sorted(
            ratings.groupBy("batch").agg(F.count("*"), user_count).collect()
        )
        n_users = sum(stats.users for stats in batch_stats)
        pending_batches = [
            stats for stats in batch_stats if stats.batch not in self._lists.versions
        ]
        for batch, n_ratings, _ in pending_batches[:max_batches]:
            users_done = sum(
                stats.users for stats in batch_stats if stats.batch <= batch
            )
            batch_ratings = mark_staged(
                ratings.filter(F.col("batch") == batch), n_ratings
            )
            with scratch_scope():
                recommendations = slope_one.recommend(batch_ratings, model, k)
                self._lists.append(
                    batch,
                    recommendations,
                    users_done=users_done,
                    share_done=users_done / n_users,
                )

    def share_done(self) -> float:
        """Return the fraction of users in completed batches."""
        return self._lists.notes().get("share_done", 0.0)

    def lists(self) -> DataFrame:
        """Return recommendations from completed batches as ``user_id, item_id, score, rank``."""
        return self._lists.read()

    def _open_run(self) -> None:
        spark = self._ratings.spark
        run_dir = f"{self._folder}/run-{len(self._ratings.versions)}"
        schema = "user_id bigint, item_id bigint, score double, rank int"
        self._model = Output(spark, f"{run_dir}/model")
        self._lists = BatchTable(spark, f"{run_dir}/lists", schema)
