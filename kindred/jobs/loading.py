"""Jobs that load and validate text inputs.

Each job accepts either a directory path or a DataFrame of lines. Invalid lines never fail a job:
they are quarantined, with a reason, in a table under ``_rejects`` in the output directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.blending import EDGE_KEY
from kindred.operators.features import (
    assemble_vectors,
    find_incomplete_users,
    index_features,
    get_latest_blocks,
)
from kindred.operators.ratings import USER_ITEM_KEY, get_latest_ratings, sum_ratings
from kindred.sources.blocks import ACTIVE_BLOCKS, FeatureBlock
from kindred.sources.text import (
    LineSource,
    read_features,
    read_ratings,
    read_similarities,
)
from kindred.storage.outputs import Output
from kindred.storage.scratch import materialize

RATING_FIELDS = [*USER_ITEM_KEY, "rating"]
# Default maximum user id (inclusive) when ``limit_users`` is set.
MAX_USER_ID = 30_000


def load_ratings(spark: SparkSession, ratings: LineSource, output: str) -> DataFrame:
    """Load rating lines into a typed table with one summed rating per user and item."""
    return Output(spark, output).publish(load_summed_ratings(spark, ratings, output))


def check_ratings(spark: SparkSession, ratings: LineSource, output: str) -> DataFrame:
    """Report every invalid rating line with its location and rejection reason."""
    rejects = read_ratings(spark, ratings).dropna(subset="reason").drop(*RATING_FIELDS)
    return Output(spark, output).publish(rejects)


def assemble_features(
    spark: SparkSession,
    features: LineSource,
    output: str,
    blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS,
) -> DataFrame:
    """Assemble the feature blocks into a table with one validated vector per user."""
    return Output(spark, output).publish(
        load_user_vectors(spark, features, output, blocks)
    )


def list_features(
    spark: SparkSession,
    features: LineSource,
    output: str,
    blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS,
    limit_users: bool = False,
    max_user_id: int = MAX_USER_ID,
) -> DataFrame:
    """Publish complete feature vectors as (user, index, value), the same long format as ratings.

    If ``limit_users`` is set, only user ids up to ``max_user_id`` are included.
    """
    vectors = load_user_vectors(spark, features, output, blocks)
    triples = index_features(vectors, max_user_id if limit_users else None)
    return Output(spark, output).publish(triples)


def load_summed_ratings(
    spark: SparkSession, ratings: LineSource, output: str
) -> DataFrame:
    """Load ratings for the similarity jobs, summing duplicates and ignoring extra fields."""
    return sum_ratings(
        _quarantine(read_ratings(spark, ratings), RATING_FIELDS, output, "ratings")
    )


def load_latest_ratings(
    spark: SparkSession, ratings: LineSource, output: str
) -> DataFrame:
    """Load the last rating line per user-item pair for Slope One. Requires exactly three fields."""
    lines = read_ratings(spark, ratings, extra_fields=False)
    return get_latest_ratings(
        _quarantine(lines, RATING_FIELDS, output, "ratings"), "line_no"
    )


def load_edges(
    spark: SparkSession, similarities: LineSource, output: str, input_name: str
) -> DataFrame:
    """Load valid lines as ``user_1, user_2, sim``. Rejects go to ``_rejects/<input_name>``."""
    fields = [*EDGE_KEY, "sim"]
    return _quarantine(
        read_similarities(spark, similarities), fields, output, input_name
    ).select(fields)


def load_user_vectors(
    spark: SparkSession,
    features: LineSource,
    output: str,
    blocks: Sequence[FeatureBlock] = ACTIVE_BLOCKS,
) -> DataFrame:
    """Load vectors for users with complete features; report the rest in ``_incomplete_users``."""
    lines = read_features(spark, features, blocks)
    valid_lines = _quarantine(
        lines, ["block_no", "user_id", "vals"], output, "features"
    )
    user_blocks = materialize(get_latest_blocks(valid_lines, blocks, order=["line_no"]))
    Output(spark, f"{output}/_incomplete_users").publish(
        find_incomplete_users(user_blocks, blocks)
    )
    return assemble_vectors(user_blocks, blocks)


def _quarantine(
    lines: DataFrame, fields: Sequence[str], output: str, input_name: str
) -> DataFrame:
    """Publish rejected lines and return ``line_no`` and the given fields for valid lines."""
    is_rejected = F.col("reason").isNotNull()
    rejects_output = Output(lines.sparkSession, f"{output}/_rejects/{input_name}")
    rejects_output.publish(lines.filter(is_rejected).drop(*fields))
    return lines.filter(~is_rejected).select("line_no", *fields)
