"""Assemble feature blocks into one aligned vector per user, and standardize the vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.numeric import all_finite
from kindred.functions.vectors import double_sql
from kindred.sources.blocks import ACTIVE_BLOCKS, FeatureBlock
from kindred.sources.tables import small_table

# Sort key for the versions of a block in the feed; the highest value is the latest.
UPDATE_ORDER = ("computed_at", "update_id")


def update_rejection_reason(blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS) -> Column:
    """Return the reason a feature update fails validation, or null if it is valid."""
    is_active = F.col("block_no").between(1, len(blocks))
    expected_width = F.when(
        is_active, F.element_at(F.lit([b.width for b in blocks]), F.col("block_no"))
    )
    return (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(expected_width.isNull(), "inactive_block")
        .when(~F.array_size("vals").eqNullSafe(expected_width), "wrong_width")
        .when(~all_finite(F.col("vals")), "bad_value")
    )


def filter_valid_updates(
    updates: DataFrame, blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS
) -> DataFrame:
    """Keep updates with a user ID, an active block, the expected width and only finite values."""
    return updates.filter(update_rejection_reason(blocks).isNull())


def get_rejected_updates(
    updates: DataFrame, blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS
) -> DataFrame:
    """Return the updates that fail validation, with a ``reason`` column."""
    return updates.withColumn("reason", update_rejection_reason(blocks)).filter(
        F.col("reason").isNotNull()
    )


def block_columns(blocks: Sequence[FeatureBlock]) -> list[str]:
    """Return the block column names produced by ``get_latest_blocks``."""
    return [f"block_{block_no}" for block_no in range(1, len(blocks) + 1)]


def latest_value_aggregates(
    blocks: Sequence[FeatureBlock], order: Sequence[str]
) -> list[Column]:
    """Build aggregates that select each block's latest ``vals``, or null if the block is missing."""
    return [
        F.max_by("vals", F.when(F.col("block_no") == block_no, F.struct(*order))).alias(
            name
        )
        for block_no, name in enumerate(block_columns(blocks), start=1)
    ]


def get_latest_blocks(
    updates: DataFrame,
    blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS,
    order: Sequence[str] = UPDATE_ORDER,
) -> DataFrame:
    """Return each user's latest blocks as columns, deduplicating and pivoting in a single shuffle."""
    return updates.groupBy("user_id").agg(*latest_value_aggregates(blocks, order))


def assemble_vectors(
    user_blocks: DataFrame,
    blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS,
    missing: Literal["drop", "zero", "null", "error"] = "drop",
) -> DataFrame:
    """Concatenate the blocks in their declared order into ``user_id, features``.

    ``missing`` controls how a missing block is handled: drop the user, fill the block with zeros
    or nulls, or fail the job. Feature indices stay aligned across users in every mode.
    """
    if missing not in ("drop", "zero", "null", "error"):
        raise ValueError(f"unknown rule for missing blocks: {missing}")

    def handle_missing_block(block: FeatureBlock) -> Column:
        if missing == "error":
            return F.raise_error(
                F.format_string("user %s lacks %s", "user_id", F.lit(block.name))
            )
        return F.array_repeat(
            F.lit(0.0 if missing == "zero" else None).cast("double"), block.width
        )

    block_cols = block_columns(blocks)
    if missing == "drop":
        return user_blocks.dropna(subset=block_cols).select(
            "user_id", F.concat(*block_cols).alias("features")
        )
    filled_cols = [
        F.coalesce(name, handle_missing_block(block))
        for name, block in zip(block_cols, blocks, strict=True)
    ]
    return user_blocks.select("user_id", F.concat(*filled_cols).alias("features"))


def find_incomplete_users(
    user_blocks: DataFrame, blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS
) -> DataFrame:
    """Return ``user_id, missing_blocks`` for users who have some blocks but not all."""
    missing_names = [
        F.when(F.col(name).isNull(), block.name)
        for name, block in zip(block_columns(blocks), blocks, strict=True)
    ]
    missing = F.array_compact(F.array(*missing_names)).alias("missing_blocks")
    return user_blocks.filter(F.coalesce(*missing_names).isNotNull()).select(
        "user_id", missing
    )


def build_current_vectors(updates: DataFrame) -> DataFrame:
    """Build ``user_id, features`` from the latest valid updates, for users who have every block."""
    return assemble_vectors(get_latest_blocks(filter_valid_updates(updates)))


def index_features(vectors: DataFrame, max_user_id: int | None = None) -> DataFrame:
    """Explode vectors into ``user_id, feature_idx, feature_value``, with 1-based indices.

    This is the same long format as a rating table. If ``max_user_id`` is set, users with higher
    IDs are excluded.
    """
    if max_user_id is not None:
        vectors = vectors.filter(F.col("user_id") <= max_user_id)
    exploded = vectors.select(
        "user_id", F.posexplode("features").alias("place", "feature_value")
    )
    return exploded.select(
        "user_id", (F.col("place") + 1).alias("feature_idx"), "feature_value"
    )


@dataclass(frozen=True)
class ScalingStats:
    """Per-feature mean and population standard deviation (0 for constant features)."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, vectors: DataFrame) -> ScalingStats:
        """Compute the statistics of each feature, ignoring null values."""
        value_col = "feature_value"
        stddev = F.when(
            F.min(value_col) < F.max(value_col), F.stddev_pop(value_col)
        ).otherwise(0.0)
        by_feature = index_features(vectors).groupBy("feature_idx")
        return cls.from_table(
            by_feature.agg(F.avg(value_col).alias("mean"), stddev.alias("deviation"))
        )

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> ScalingStats:
        """Load the statistics from ``feature_idx, mean, deviation``, with one row per feature."""
        rows = sorted(stats_df.select("feature_idx", "mean", "deviation").collect())
        return cls([row.mean for row in rows], [row.deviation for row in rows])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame that ``from_table`` can load."""
        rows = [(i + 1, mean, self.deviations[i]) for i, mean in enumerate(self.means)]
        return small_table(
            spark, rows, "feature_idx int, mean double, deviation double"
        )

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with z-scores. Constant features become 0, and nulls stay null."""
        z_score_exprs = [
            (
                f"(features[{i}] - {double_sql(self.means[i])}) / {double_sql(stddev)}"
                if stddev
                else f"abs(features[{i}]) * 0"
            )
            for i, stddev in enumerate(self.deviations)
        ]
        scaled = F.expr(f"array({', '.join(z_score_exprs)})").cast("array<double>")
        return vectors.withColumn("features", scaled)
