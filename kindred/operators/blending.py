"""Rescale scores from different sources to a common range and blend them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.session import run_concurrently
from kindred.storage.scratch import stage

EDGE_KEY = ["user_1", "user_2"]

# The range to which every source is rescaled.
RESCALE_RANGE = (3.0, 5.0)


def rescale(
    rows: DataFrame, value: str, bounds: tuple[float, float] = RESCALE_RANGE
) -> DataFrame:
    """Min-max scale ``value`` to ``bounds`` and add the result as ``scaled``.

    If all values are equal, they all map to the lower bound.
    """
    low, high = bounds
    staged = stage(rows, least=F.min(value), greatest=F.max(value))
    min_value = staged.figures["least"]
    max_value = staged.figures["greatest"]
    normalized = (
        F.lit(0.0)
        if min_value == max_value
        else (F.col(value) - min_value) / (max_value - min_value)
    )
    return staged.rows.withColumn("scaled", low + (high - low) * normalized)


def blend_scores(
    sources: Mapping[str, DataFrame],
    keys: Sequence[str],
    value: str,
    bounds: tuple[float, float] = RESCALE_RANGE,
) -> DataFrame:
    """Rescale each named source, then average ``value`` over the sources that contain each key.

    A key isn't penalised for being absent from a source. ``origin`` is the name of the key's only
    source, or 'both'. ``<source>_raw`` and ``<source>_scaled`` hold each source's score, or null.
    """
    spark = next(iter(sources.values())).sparkSession
    projected = [df.select(*keys, value) for df in sources.values()]
    rescale_jobs = [partial(rescale, df, value, bounds) for df in projected]
    tagged = [
        df.withColumn("source", F.lit(name))
        for name, df in zip(
            sources, run_concurrently(spark, *rescale_jobs), strict=True
        )
    ]
    source_scores = [
        F.max(F.when(F.col("source") == name, F.col(column))).alias(f"{name}_{suffix}")
        for name in sources
        for column, suffix in ((value, "raw"), ("scaled", "scaled"))
    ]
    merged = (
        reduce(DataFrame.union, tagged)
        .groupBy(*keys)
        .agg(
            F.avg("scaled").alias(value),
            F.count("*").alias("n_sources"),
            *source_scores,
        )
    )
    single_source = F.coalesce(
        *[F.when(F.col(f"{name}_raw").isNotNull(), name) for name in sources]
    )
    return merged.withColumn(
        "origin", F.when(F.col("n_sources") > 1, "both").otherwise(single_source)
    )


def weighted_mean(first: Column, second: Column, weight: float) -> Column:
    """Return the mean of two scores, weighted by ``weight`` and ``1 - weight`` respectively.

    A score that is null or has zero weight is ignored, and the other is returned unchanged.
    """
    if weight in (0, 1):
        return first if weight else second
    return F.coalesce(weight * first + (1 - weight) * second, first, second)


def merge_saved_edges(sources: Sequence[DataFrame]) -> DataFrame:
    """Sum each pair's similarities per source, then average over the sources that contain it.

    Returns ``user_1, user_2, sim, n_sources``.
    """
    tagged = [
        df.select(*EDGE_KEY, "sim", F.lit(i).alias("source"))
        for i, df in enumerate(sources)
    ]
    sums = [
        F.sum(F.when(F.col("source") == i, F.col("sim"))) for i in range(len(sources))
    ]
    total = sum(F.coalesce(source_sum, F.lit(0.0)) for source_sum in sums)
    n_sources = sum(source_sum.isNotNull().cast("int") for source_sum in sums)
    pairs = reduce(DataFrame.union, tagged).groupBy(*EDGE_KEY)
    return pairs.agg((total / n_sources).alias("sim"), n_sources.alias("n_sources"))
