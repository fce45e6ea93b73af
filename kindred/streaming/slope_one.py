"""A Slope One model updated incrementally from rating events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.ratings import USER_ITEM_KEY, is_valid_rating, get_latest_ratings
from kindred.operators.slope_one import (
    ITEM_PAIR_KEY,
    MODEL_SCHEMA,
    compute_model_deltas,
    train,
)
from kindred.storage.tables import MergedTable, latest_by
from kindred.streaming.live_table import LiveTable


class LiveSlopeOne(LiveTable):
    """Slope One model over the latest rating per user and item: ``item_i, item_j, freq, sum_diff``.

    Each batch pairs only new and changed ratings with the same user's other ratings, and stores the
    resulting deltas. Pairs with a zero sum are retained, since a later rating may change the sum.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id bigint, item_id bigint, rating double, event_id bigint"
        keep_latest = latest_by("event_id")
        self.ratings = MergedTable(
            spark, f"{self.folder}/ratings", schema, USER_ITEM_KEY, keep_latest
        )
        self.result = MergedTable(
            spark, f"{self.folder}/model", MODEL_SCHEMA, ITEM_PAIR_KEY, F.sum
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows.filter(is_valid_rating()).select(
            *USER_ITEM_KEY, "rating", "event_id"
        )

    def update(self, batch_id: int, batch: DataFrame) -> None:
        self.ratings.merge(batch_id, batch)
        batch_ratings = self.ratings.read_batch(batch_id)
        prior_ratings = self.ratings.read(
            before=batch_id, matching=batch_ratings.select("user_id").distinct()
        )
        current_ratings = (
            prior_ratings.withColumn("old_rating", F.col("rating"))
            .unionByName(batch_ratings, allowMissingColumns=True)
            .groupBy(*USER_ITEM_KEY)
            .agg(
                F.max_by("rating", "event_id").alias("rating"),
                F.max("old_rating").alias("old_rating"),
            )
        )
        self.result.append(batch_id, compute_model_deltas(current_ratings))

    def read_until(self, label: int) -> DataFrame:
        """Return the model for only the backfill batches with labels up to and including ``label``."""
        log = self.backfilled
        versions = [
            version
            for version in log.versions
            if log.notes_of(version)["label"] <= label
        ]
        if versions == self.result.versions[: len(versions)]:
            return self.result.read(before=len(versions))
        # Batches were ingested out of order, so no stored version covers exactly these rows.
        events = reduce(DataFrame.unionByName, map(log.read_batch, versions))
        return train(get_latest_ratings(events), drop_zero=False)
