"""Current user feature vectors and their history, built from feature block updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.operators.activity import build_version_history
from kindred.operators.features import (
    UPDATE_ORDER,
    assemble_vectors,
    block_columns,
    get_latest_blocks,
    latest_value_aggregates,
    get_rejected_updates,
    filter_valid_updates,
)
from kindred.session import run_concurrently
from kindred.sources.blocks import ACTIVE_BLOCKS
from kindred.storage.scratch import materialize
from kindred.storage.tables import BatchTable, MergedTable, UpsertTable, latest_by
from kindred.streaming.live_table import LiveTable

USER_BLOCK_KEY = ["user_id", "block_no"]


class LiveVectors(LiveTable):
    """Feature vectors of users with every block: ``user_id, features, complete_at, updated_at``.

    The streaming state holds one row per user with the latest version of each block, so incomplete
    vectors are buffered there and survive a restart.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id bigint, features array<double>, complete_at timestamp, updated_at timestamp"
        self.rejects = BatchTable(spark, f"{self.folder}/rejects")
        self.result = UpsertTable(spark, f"{self.folder}/vectors", schema, ["user_id"])

    def prepare(self, rows: DataFrame) -> DataFrame:
        first_computed_times = [
            F.min(F.when(F.col("block_no") == block_no, F.col("computed_at")))
            for block_no in range(1, len(ACTIVE_BLOCKS) + 1)
        ]
        block_cols = block_columns(ACTIVE_BLOCKS)
        return (
            filter_valid_updates(rows)
            .groupBy("user_id")
            .agg(
                *latest_value_aggregates(ACTIVE_BLOCKS, UPDATE_ORDER),
                F.greatest(*first_computed_times).alias("complete_at"),
                F.max("computed_at").alias("updated_at"),
            )
            .dropna(subset=block_cols)
            .select(
                "user_id",
                F.concat(*block_cols).alias("features"),
                "complete_at",
                "updated_at",
            )
        )

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        # Rejected rows are filtered out before the aggregation, so they need a separate query.
        rejects_writer = (
            get_rejected_updates(stream)
            .writeStream.option(
                "checkpointLocation", f"{self.folder}/_checkpoints/rejects"
            )
            .trigger(**trigger)
            .foreachBatch(lambda batch, batch_id: self.rejects.append(batch_id, batch))
        )
        return [*super().start(stream, **trigger), rejects_writer.start()]

    def update(self, batch_id: int, batch: DataFrame) -> None:
        self.result.upsert(batch_id, batch)


class FeatureHistory(LiveTable):
    """SCD Type 2 history of feature blocks: ``user_id, block_no, valid_from, valid_to, vals``.

    A late row can split a version and cause a later, previously redundant row to start a new one.
    All readings are therefore retained, and history is rebuilt for the blocks a batch affects.
    """

    serial = "update_id"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = "user_id bigint, block_no int"
        self.rejects = BatchTable(spark, f"{self.folder}/rejects")
        self.readings = MergedTable(
            spark,
            f"{self.folder}/readings",
            f"{key_schema}, computed_at timestamp, update_id bigint, vals array<double>",
            [*USER_BLOCK_KEY, "computed_at"],
            latest_by("update_id"),
        )
        self.result = UpsertTable(
            spark,
            f"{self.folder}/history",
            f"{key_schema}, valid_from timestamp, valid_to timestamp, vals array<double>",
            [*USER_BLOCK_KEY, "valid_from"],
        )

    def update(self, batch_id: int, batch: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self.rejects.append(batch_id, get_rejected_updates(batch)),
            lambda: self.readings.merge(batch_id, filter_valid_updates(batch)),
        )
        affected_keys = materialize(
            self.readings.read_batch(batch_id).select(*USER_BLOCK_KEY).distinct()
        )
        versions = build_version_history(self.readings.read(matching=affected_keys))
        self.result.replace(
            batch_id, self.result.read(matching=affected_keys), versions
        )

    def vectors_at(self, as_of: datetime) -> DataFrame:
        """Return point-in-time ``user_id, features``, for reproducing a past run."""
        is_expired = F.coalesce(F.col("valid_to") <= as_of, F.lit(False))
        valid = self.read().filter((F.col("valid_from") <= as_of) & ~is_expired)
        return assemble_vectors(get_latest_blocks(valid, order=["valid_from"]))
