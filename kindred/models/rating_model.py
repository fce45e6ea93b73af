"""Rating prediction from a global mean, user and item biases, and latent factors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.kernels.factors import Objective
from kindred.models.factors import Factors, fit_factors
from kindred.operators.ratings import USER_ITEM_KEY
from kindred.operators.skew import lookup_join, salted_join
from kindred.storage.outputs import Output
from kindred.storage.scratch import materialize, stage

RATING_OBJECTIVE = Objective(rank=8, penalty=0.15, implicit=False)
# Shrinks each bias towards zero, as if it had this many extra neutral ratings.
BIAS_PENALTY = 2.0


@dataclass(frozen=True)
class RatingModel:
    """The global mean rating, plus user and item factor tables that include a ``bias`` column."""

    mean: float
    factors: Factors

    @classmethod
    def fit(cls, ratings: DataFrame, sweeps: int = 5) -> RatingModel:
        """Fit item biases, user biases, then residual factors to ``user_id, item_id, rating``.

        Every step uses Huber loss, so outliers such as bulk orders count but don't dominate.
        """
        staged = stage(ratings, mean=F.avg("rating"))
        mean = staged.figures["mean"] or 0.0
        [median] = staged.rows.approxQuantile("rating", [0.5], 0.001) or [0.0]
        residuals = staged.rows.withColumn("rating", F.col("rating") - median)
        biases = {}
        deviations = residuals.filter(F.col("rating") != 0).select(
            F.abs("rating").alias("size")
        )
        [huber_delta] = deviations.approxQuantile("size", [0.5], 0.001) or [1.0]
        weight = huber_delta / F.greatest(F.abs("rating"), F.lit(huber_delta))
        for key in ("item_id", "user_id"):
            bias = F.sum(weight * F.col("rating")) / (F.sum(weight) + BIAS_PENALTY)
            biases[key] = stage(residuals.groupBy(key).agg(bias.alias("bias")))
            residuals = lookup_join(residuals, biases[key], key)
            residuals = residuals.select(
                *USER_ITEM_KEY, (F.col("rating") - F.col("bias")).alias("rating")
            )
        factors = fit_factors(
            residuals, RATING_OBJECTIVE._replace(usual_error=huber_delta), sweeps
        )
        users = factors.users.join(biases["user_id"].rows, "user_id")
        items = factors.items.join(biases["item_id"].rows, "item_id")
        return cls(
            mean,
            Factors(users, items.withColumn("bias", F.col("bias") + (median - mean))),
        )

    def save(self, folder: str) -> None:
        """Publish the model."""
        self.factors.save(folder, mean=self.mean)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RatingModel:
        """Load the latest saved model from ``folder``."""
        return cls(Output(spark, folder).notes()["mean"], Factors.load(spark, folder))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``known`` and ``predicted``, falling back to the mean for unseen users or items."""
        joined = pairs = materialize(pairs)
        for entity, table in (
            ("user", self.factors.users),
            ("item", self.factors.items),
        ):
            lookup = table.select(
                f"{entity}_id", F.struct("bias", "factors").alias(entity)
            )
            counts = pairs.groupBy(f"{entity}_id").count()
            joined = salted_join(joined, lookup, f"{entity}_id", "left", counts)
        products = F.zip_with("user.factors", "item.factors", lambda x, y: x * y)
        baseline = self.mean + F.col("user.bias") + F.col("item.bias")
        rating = F.aggregate(products, baseline, lambda acc, x: acc + x)
        return joined.select(
            *pairs.columns,
            (F.col("user").isNotNull() & F.col("item").isNotNull()).alias("known"),
            F.coalesce(rating, F.lit(self.mean)).alias("predicted"),
        )
