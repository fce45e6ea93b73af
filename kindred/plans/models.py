"""Queries that train, save and apply models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.times import utc_midnight
from kindred.models import profiles, ranker
from kindred.models.biases import fit_biases
from kindred.models.embeddings import recommend_from_embeddings, learn_embeddings
from kindred.models.factors import fit_preferences
from kindred.models.rating_model import RatingModel
from kindred.operators import evaluation
from kindred.operators.activity import build_like_markers, label_hits
from kindred.operators.association import mine_association_rules
from kindred.operators.popularity import recommend_popular_by_group
from kindred.operators.ratings import get_rated_pairs
from kindred.plans.common import (
    read_events,
    read_latest_ratings,
    read_totals,
    read_vectors,
)
from kindred.sources.tables import read_table
from kindred.storage.outputs import Output
from kindred.storage.scratch import materialize, new_work_folder

# The ranker scores impressions from RANKER_LAUNCH onwards. It trains on impressions before
# RANKER_TRAINING_END, so that all training labels are known by launch.
RANKER_LAUNCH = utc_midnight(2025, 3, 1)
RANKER_TRAINING_END = utc_midnight(2025, 2, 22)


def factor_recommendations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save latent factors, recommend 10 unrated items per user and publish holdout hit metrics."""
    output = output or new_work_folder(spark, "preference-model")
    totals = materialize(read_totals(spark, data_dir))
    recs = materialize(fit_preferences(totals).save(output).recommend(totals))
    holdout = read_table(spark, data_dir, "holdout_ratings")
    report = evaluation.compare_hits_to_popularity(recs, totals, holdout)
    Output(spark, f"{output}/_hits").publish(report)
    return recs


def factor_rating_predictions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save an explicit-rating factor model, then reload it to predict holdout ratings."""
    output = output or new_work_folder(spark, "rating-model")
    RatingModel.fit(read_latest_ratings(spark, data_dir)).save(output)
    holdout = evaluation.average_holdout_ratings(
        read_table(spark, data_dir, "holdout_ratings")
    )
    return RatingModel.load(spark, output).predict(holdout)


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item biases as a baseline predictor."""
    return fit_biases(read_latest_ratings(spark, data_dir))


def user_segments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cluster users into 12 segments by their feature vectors and save the model."""
    output = output or new_work_folder(spark, "segments")
    model, assignments = profiles.fit_segments(read_vectors(spark, data_dir))
    model.save(output)
    return assignments


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each segment's most popular items to its users, excluding items they have rated."""
    pairs = get_rated_pairs(read_events(spark, data_dir))
    return recommend_popular_by_group(
        user_segments(spark, data_dir), "segment_id", pairs
    )


def feature_principal_components(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Project user features onto five principal components and save the PCA model."""
    output = output or new_work_folder(spark, "components")
    vectors = materialize(read_vectors(spark, data_dir))
    model = profiles.fit_components(vectors)
    model.save(output)
    return profiles.project(vectors, model)


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from baskets as a recall source for the basket page."""
    return mine_association_rules(read_table(spark, data_dir, "basket_lines"))


ASSOCIATION_RULES_SQL = """
WITH contents AS (
    SELECT DISTINCT basket_id, item_id FROM basket_lines
    WHERE item_id IS NOT NULL AND quantity > 0),
baskets AS (SELECT count(DISTINCT basket_id) AS n_all FROM contents),
itemsets AS (
    SELECT items, count(*) AS n FROM (
        SELECT [item_id] AS items FROM contents
        UNION ALL SELECT [a.item_id, b.item_id]
        FROM contents a JOIN contents b USING (basket_id) WHERE a.item_id < b.item_id
        UNION ALL SELECT [a.item_id, b.item_id, c.item_id]
        FROM contents a JOIN contents b USING (basket_id) JOIN contents c USING (basket_id)
        WHERE a.item_id < b.item_id AND b.item_id < c.item_id)
    GROUP BY items HAVING n >= 3 AND n * 1000 >= (SELECT n_all FROM baskets)),
splits AS (
    SELECT list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, n
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets WHERE len(items) > 1))
SELECT antecedent, consequent, splits.n AS n_baskets, splits.n / a.n AS confidence,
       confidence / (c.n / (SELECT n_all FROM baskets)) AS lift
FROM splits JOIN itemsets a ON a.items = antecedent JOIN itemsets c ON c.items = [consequent]
WHERE confidence >= 0.2
"""


def impression_ranker(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a ranker to predict hits from past impressions, then score those since launch."""
    output = output or new_work_folder(spark, "ranker")
    impressions = read_table(spark, data_dir, "impressions")
    events = read_events(spark, data_dir)
    is_train = F.col("shown_at") < RANKER_TRAINING_END
    is_test = F.col("shown_at") >= RANKER_LAUNCH
    features = ranker.build_impression_features(
        impressions.filter(is_train | is_test), events
    )

    train_likes = build_like_markers(events.filter(F.col("arrived_at") < RANKER_LAUNCH))
    model_store = Output(spark, output)
    model_store.publish_files(
        ranker.fit_ranker(label_hits(features.filter(is_train), train_likes)).save
    )

    test_likes = build_like_markers(events.filter(F.col("rated_at") >= RANKER_LAUNCH))
    model = PipelineModel.load(model_store.current_folder())
    return ranker.score_impressions(
        model, label_hits(features.filter(is_test), test_likes)
    )


def item_embeddings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train item embeddings on user interaction sequences and publish them."""
    output = output or new_work_folder(spark, "item-embeddings")
    embeddings = learn_embeddings(read_events(spark, data_dir))
    return Output(spark, output).publish(embeddings)


def embedding_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the items nearest in embedding space to each user's positively rated items."""
    return recommend_from_embeddings(
        item_embeddings(spark, data_dir), read_totals(spark, data_dir)
    )
