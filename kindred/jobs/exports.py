"""Pipe-delimited text exports for downstream jobs and systems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.blending import EDGE_KEY
from kindred.operators.ratings import USER_ITEM_KEY
from kindred.session import run_concurrently
from kindred.sources.parsing import MAX_ID
from kindred.storage.outputs import Output
from kindred.storage.scratch import materialize


def export_columns(rows: DataFrame, output: str, columns: Sequence[str]) -> DataFrame:
    """Publish selected columns as text and return the same materialized rows with all columns."""
    rows = materialize(rows)
    Output(rows.sparkSession, output).publish_text(rows.select(*columns))
    return rows


def export_ratings(ratings: DataFrame, output: str) -> DataFrame:
    """Publish ``user_id|item_id|rating`` text that can be reloaded without rejects.

    Rows with out-of-range ids are quarantined in ``_rejects/ratings``. Returns all input rows.
    """
    spark, ratings = ratings.sparkSession, materialize(ratings)
    ids_in_range = F.col("user_id").between(0, MAX_ID) & F.col("item_id").between(
        0, MAX_ID
    )
    rejects = ratings.filter(~ids_in_range).withColumn(
        "reason", F.lit("id_out_of_range")
    )
    run_concurrently(
        spark,
        lambda: Output(spark, f"{output}/_rejects/ratings").publish(rejects),
        lambda: Output(spark, output).publish_text(
            ratings.filter(ids_in_range).select(*USER_ITEM_KEY, "rating")
        ),
    )
    return ratings


def export_edges(edges: DataFrame, output: str) -> DataFrame:
    """Publish edges as ``user_1|user_2|sim`` text."""
    return export_columns(edges, output, [*EDGE_KEY, "sim"])


def export_lists(recommendations: DataFrame, output: str) -> DataFrame:
    """Publish recommendations as ``user_id|item_id|score`` text."""
    return export_columns(recommendations, output, [*USER_ITEM_KEY, "score"])


def export_blocks(
    users: DataFrame, output: str, blocks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Publish each feature block as ``user_id|f1|...|fn`` in its own subdirectory of ``output``."""
    users = materialize(users)
    export_fns = [
        partial(export_columns, users, f"{output}/{name}", ["user_id", *columns])
        for name, columns in blocks.items()
    ]
    run_concurrently(users.sparkSession, *export_fns)
    return users


def export_splits(ratings: DataFrame, output: str) -> DataFrame:
    """Publish ratings to ``train`` and ``test`` under ``output``, based on the ``split`` column."""
    ratings = materialize(ratings)

    def publish_split(split: str) -> None:
        split_df = ratings.filter(F.col("split") == split).select(
            *USER_ITEM_KEY, "rating"
        )
        Output(ratings.sparkSession, f"{output}/{split}").publish_text(split_df)

    run_concurrently(
        ratings.sparkSession,
        partial(publish_split, "train"),
        partial(publish_split, "test"),
    )
    return ratings
