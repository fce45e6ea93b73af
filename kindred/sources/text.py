"""Readers for pipe-delimited inputs.

Each reader accepts a folder path (a plain folder or another job's versioned output) or a DataFrame
of lines with a ``line_no`` column. It parses the text once and returns every line with the columns
documented in ``parsing``. Only rejected lines keep their ``raw_line``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.sources.blocks import FeatureBlock
from kindred.sources.parsing import (
    parse_feature_lines,
    parse_rating_lines,
    parse_similarity_lines,
)
from kindred.storage.outputs import Output, content_checksum
from kindred.storage.scratch import broadcast_if_small, materialize, stage

# Text input for a job: a folder path or a DataFrame of lines.
LineSource = str | DataFrame

LINE_SCHEMA = "raw_line string"


def read_ratings(
    spark: SparkSession, source: LineSource, extra_fields: bool = True
) -> DataFrame:
    """Read and parse ``user_id|item_id|rating`` lines."""
    return _materialize_parsed(
        parse_rating_lines(_read_lines(spark, source), extra_fields)
    )


def read_similarities(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read and parse ``user_1|user_2|sim`` lines."""
    return _materialize_parsed(parse_similarity_lines(_read_lines(spark, source)))


def read_features(
    spark: SparkSession, source: LineSource, blocks: Sequence[FeatureBlock]
) -> DataFrame:
    """Read and parse ``user_id|f1|...|fn`` lines. A source folder has one subfolder per block."""
    if isinstance(source, str):
        block_dfs = [
            _read_lines(spark, f"{source.rstrip('/')}/{name}").withColumn(
                "block_name", F.lit(name)
            )
            for name, _ in blocks
        ]
        source = reduce(DataFrame.union, block_dfs)
    return _materialize_parsed(parse_feature_lines(source, blocks))


def lines_checksum(spark: SparkSession, source: LineSource) -> str:
    """Return an order-independent checksum of the lines, used to detect stale stage outputs."""
    return content_checksum(_read_lines(spark, source).select("raw_line"))


def _read_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    lines = spark.read.schema(LINE_SCHEMA).text(
        Output(spark, source).folders() or [source]
    )
    return lines.select(
        "_metadata.file_name",
        "raw_line",
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _materialize_parsed(parsed: DataFrame) -> DataFrame:
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    materialized = materialize(parsed.withColumn("raw_line", rejected_line))
    return (
        materialized
        if "line_no" in materialized.columns
        else _with_line_numbers(materialized)
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` that runs across all files in name order, without a global sort.

    A task reads each file split sequentially, so a line's number is its position in the split plus
    the line count of all preceding splits. Only the per-split counts need to be sorted.
    """
    split_hash = F.xxhash64("split")
    preceding_window = Window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_preceding = F.coalesce(F.sum("n_lines").over(preceding_window), F.lit(0))
    offsets = stage(
        lines.groupBy("split")
        .agg(F.count("*").alias("n_lines"), F.min("serial").alias("first_serial"))
        .select(
            split_hash.alias("split"),
            (n_preceding + 1 - F.col("first_serial")).alias("shift"),
        )
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    # Distinct join keys let the optimizer eliminate the left join when line_no is unused.
    distinct_offsets = replace(
        offsets, rows=offsets.rows.groupBy("split").agg(F.min("shift").alias("shift"))
    )
    numbered = lines.withColumn("split", split_hash)
    numbered = numbered.join(broadcast_if_small(distinct_offsets), "split", "left")
    return numbered.select(line_no, *lines.columns).drop("split", "serial")
