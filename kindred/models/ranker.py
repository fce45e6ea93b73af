"""Predict the hit probability of an impression, to rank candidates from the recall stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.times import utc_date
from kindred.operators.activity import channel_or_unknown
from kindred.operators.ratings import USER_ITEM_KEY, is_valid_rating
from kindred.storage.scratch import materialize, materialize_all, stage

# Grouping keys for each set of rating history features.
HISTORY_KEYS = {"pair": USER_ITEM_KEY, "user": ["user_id"], "item": ["item_id"]}
RECENT_DAYS = 14
# Channels are hashed into this many buckets, so a new channel doesn't require retraining.
CHANNEL_HASH_BUCKETS = 256


def build_impression_features(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Deduplicate signed-in impressions and add point-in-time rating history features.

    To prevent label leakage, features only use ratings that arrived before the day of the
    impression.
    """
    examples = impressions.dropna(subset="user_id").distinct()
    examples = materialize(
        examples.withColumn("day", F.unix_date(utc_date("shown_at")))
    )
    ratings = events.filter(is_valid_rating())
    ratings = ratings.withColumn("day", F.unix_date(utc_date("arrived_at")))
    histories = [
        _aggregate_rating_history(examples, ratings, name, keys)
        for name, keys in HISTORY_KEYS.items()
    ]
    for keys, history in zip(
        HISTORY_KEYS.values(), materialize_all(*histories), strict=True
    ):
        examples = examples.join(history, [*keys, "day"])
    return materialize(examples)


def fit_ranker(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``hit`` from impression features.

    Falls back to a constant model unless both classes are present.
    """
    staged = stage(_encode_features(examples), n_hits=F.count_if("hit"))
    n_hits = staged.figures["n_hits"]
    if n_hits in (0, staged.n_rows):
        smoothed_rate = (n_hits + 1) / (staged.n_rows + 2)
        constant_sql = f"SELECT *, double({smoothed_rate}) AS probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    stages = [
        FeatureHasher(
            inputCols=["channel"], outputCol="shelves", numFeatures=CHANNEL_HASH_BUCKETS
        ),
        VectorAssembler(
            inputCols=["shelves", *_feature_expressions()], outputCol="features"
        ),
        LogisticRegression(
            regParam=0.01, maxIter=30, tol=1e-4, probabilityCol="chances"
        ),
    ]
    return Pipeline(stages=stages).fit(
        staged.rows.withColumn("label", F.col("hit").cast("double"))
    )


def score_impressions(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score impressions from their features and return ``impression_id, hit, probability``."""
    scored = model.transform(_encode_features(examples))
    if "chances" in scored.columns:
        scored = scored.withColumn("probability", vector_to_array("chances")[1])
    return scored.select("impression_id", "hit", "probability")


def _aggregate_rating_history(
    impressions: DataFrame, ratings: DataFrame, name: str, keys: Sequence[str]
) -> DataFrame:
    """Aggregate each key's prior ratings for every day on which it has an impression.

    The window runs over one row per key and day, so even a hot key's partition is bounded by the
    number of days.
    """
    # A signed log transform keeps bulk orders and returns from dominating the mean.
    log_rating = F.signum("rating") * F.log1p(F.abs("rating"))
    prior_days = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        ratings.select(*keys, "day", log_rating.alias("strength"))
        .union(impressions.select(*keys, "day", F.lit(None)))
        .groupBy(*keys, "day")
        .agg(
            F.count("strength").alias("n"),
            F.sum("strength").alias("total"),
            F.bool_or(F.col("strength").isNull()).alias("is_shown"),
        )
        .select(
            *keys,
            "day",
            "is_shown",
            F.sum("n").over(prior_days).alias(f"{name}_n"),
            F.sum("total").over(prior_days).alias(f"{name}_total"),
            F.sum("n")
            .over(prior_days.rangeBetween(-RECENT_DAYS, -1))
            .alias(f"{name}_recent"),
        )
        .filter("is_shown")
        .drop("is_shown")
        .fillna(0)
    )


def _feature_expressions() -> dict[str, Column]:
    features = {
        "depth": F.log(F.greatest("slot_no", F.lit(1))),
        "is_familiar": (F.col("pair_n") > 0).cast("double"),
        "familiarity": F.log1p("pair_n"),
    }
    for name in HISTORY_KEYS:
        features[f"{name}_pace"] = F.log1p(f"{name}_recent")
        features[f"{name}_liking"] = F.col(f"{name}_total") / (F.col(f"{name}_n") + 1)
    return features


def _encode_features(examples: DataFrame) -> DataFrame:
    features = [expr.alias(name) for name, expr in _feature_expressions().items()]
    return examples.select("impression_id", "hit", channel_or_unknown(), *features)
