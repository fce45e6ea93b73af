"""Incremental ingestion from a landing directory into a live table."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from kindred.sources.streams import stream_lines, stream_table
from kindred.streaming.activity import UserSessions, WeeklyHotItems
from kindred.streaming.features import FeatureHistory, LiveVectors
from kindred.streaming.ratings import RatingLedger, RatingTotals
from kindred.streaming.slope_one import LiveSlopeOne

# Single-feed live tables, each mapped to its class and input table name.
LIVE_TABLES = {
    "rating-totals": (RatingTotals, "rating_lines"),
    "rating-ledger": (RatingLedger, "rating_events"),
    "slope-one-model": (LiveSlopeOne, "rating_events"),
    "weekly-hot-items": (WeeklyHotItems, "rating_events"),
    "user-sessions": (UserSessions, "rating_events"),
    "user-vectors": (LiveVectors, "feature_updates"),
    "feature-history": (FeatureHistory, "feature_updates"),
}

TableName = Literal[*LIVE_TABLES]


def catch_up(
    spark: SparkSession,
    table: TableName,
    landing: str,
    output: str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Ingest files that have arrived since the last run into a live table.

    Rating lines are read as text and other feeds as Parquet. The job exits once all available files
    are processed, so it can run on a schedule. An interrupted run resumes on the next invocation.
    """
    table_class, feed = LIVE_TABLES[table]
    if feed == "rating_lines":
        stream = stream_lines(spark, landing, files_per_batch)
    else:
        stream = stream_table(spark, landing, feed, files_per_batch)
    return table_class(spark, output).catch_up(stream)
