"""Incrementally maintained rating tables and MinHash index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.hashing import item_hashes
from kindred.operators.ratings import (
    USER_ITEM_KEY,
    is_valid_rating,
    sum_ratings,
    get_rejected_ratings,
)
from kindred.session import run_concurrently
from kindred.sources.parsing import parse_rating_lines
from kindred.storage.outputs import Output
from kindred.storage.scratch import broadcast_if_small, materialize, stage
from kindred.storage.tables import BatchTable, EventLog, MergedTable, UpsertTable
from kindred.streaming.live_table import LiveTable


class RatingTotals(LiveTable):
    """Running totals over all ingested text lines: ``user_id, item_id, rating, n_lines``."""

    serial = "line_no"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id bigint, item_id bigint, rating double, n_lines bigint"
        self.rejects = BatchTable(spark, f"{self.folder}/rejects")
        self.result = MergedTable(
            spark, f"{self.folder}/totals", schema, USER_ITEM_KEY, F.sum
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return parse_rating_lines(rows)

    def update(self, batch_id: int, batch: DataFrame) -> None:
        is_valid = F.col("reason").isNull()
        lines = materialize(
            batch.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
        )
        self.rejects.append(
            batch_id, lines.filter(~is_valid).drop(*USER_ITEM_KEY, "rating")
        )
        self.result.append(batch_id, sum_ratings(lines.filter(is_valid)))


class RatingLedger(LiveTable):
    """Rating sum, event count and latest rating by event time for each user and item."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "user_id bigint, item_id bigint, rating_sum double, n_events bigint, "
            "last struct<rated_at: timestamp, event_id: bigint, rating: double>"
        )
        aggregates = {"rating_sum": F.sum, "n_events": F.sum, "last": F.max}
        self.events = EventLog(spark, f"{self.folder}/events", "event_id")
        self.rejects = BatchTable(spark, f"{self.folder}/rejects")
        self.result = MergedTable(
            spark, f"{self.folder}/pairs", schema, USER_ITEM_KEY, aggregates
        )

    def update(self, batch_id: int, batch: DataFrame) -> None:
        valid_events = batch.filter(is_valid_rating()).select(
            "event_id", *USER_ITEM_KEY, "rating", "rated_at"
        )
        new_events, _ = run_concurrently(
            self.spark,
            lambda: self.events.admit(batch_id, valid_events),
            lambda: self.rejects.append(batch_id, get_rejected_ratings(batch)),
        )
        entries = new_events.select(
            *USER_ITEM_KEY,
            F.col("rating").alias("rating_sum"),
            F.lit(1).alias("n_events"),
            F.struct("rated_at", "event_id", "rating").alias("last"),
        )
        self.result.merge(batch_id, entries)

    def read(self) -> DataFrame:
        return self.result.read().select(
            *USER_ITEM_KEY,
            "rating_sum",
            "n_events",
            F.col("last.rating").alias("last_rating"),
            F.col("last.rated_at").alias("last_rated_at"),
        )


class MinHashIndex(LiveTable):
    """MinHash index of the items each user ever rated above zero: ``user_id, table_no, hash_value``.

    The streaming state is one row of minimum hashes per user, regardless of the number of events.
    Each minimum carries the timestamp of the batch that set it, so only changed values are written.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, hot_items: DataFrame):
        """``hot_items`` lists each ``item_id`` to exclude. Later runs reuse the first run's list."""
        super().__init__(spark, folder)
        schema = "user_id bigint, table_no int, hash_value bigint"
        self.hot = Output(spark, f"{self.folder}/hot").publish_once(
            lambda: hot_items.select("item_id")
        )
        self.result = UpsertTable(
            spark, f"{self.folder}/index", schema, ["user_id", "table_no"]
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        # In a streaming query, this is the micro-batch timestamp, which is stable across retries.
        batch_time = F.current_timestamp()
        min_hashes = [
            F.struct(
                F.min(item_hash).alias("value"),
                F.min_by("seen_at", item_hash).alias("seen_at"),
            )
            for item_hash in item_hashes("item_id")
        ]
        return (
            rows.filter(is_valid_rating() & (F.col("rating") > 0))
            .join(broadcast_if_small(stage(self.hot)), "item_id", "anti")
            .withColumn("seen_at", batch_time)
            .groupBy("user_id")
            .agg(F.array(*min_hashes).alias("minima"))
            .select("user_id", F.posexplode("minima").alias("table_no", "least"))
            .filter(F.col("least.seen_at") == batch_time)
            .select("user_id", "table_no", F.col("least.value").alias("hash_value"))
        )

    def update(self, batch_id: int, batch: DataFrame) -> None:
        self.result.upsert(batch_id, batch)
