"""Locality-sensitive hashing signatures: MinHash for item sets, random projections for vectors.

With the default parameters they match those of Spark ML's MinHashLSH and
BucketedRandomProjectionLSH, but support 64-bit ids and never collect a set into a vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.hashing import N_TABLES, item_hashes, projection_bucket
from kindred.functions.numeric import all_finite
from kindred.operators.set_similarity import (
    JACCARD_THRESHOLD,
    SimilarSets,
    find_similar_sets,
)
from kindred.session import run_concurrently
from kindred.sources.blocks import VECTOR_WIDTH
from kindred.sources.tables import small_table
from kindred.storage.scratch import materialize

# Random projection parameters: the bucket width along an axis, and the default seed of Spark ML's
# BucketedRandomProjectionLSH on the JVM.
BUCKET_LENGTH = 2.0
AXES_SEED = 772209414


def minhash_by_user(sets: DataFrame, n_tables: int = N_TABLES) -> DataFrame:
    """Return ``user_id, hashes``. Minima are aggregated map-side, so sets are never collected."""
    min_hashes = F.array(*map(F.min, item_hashes("item_id", n_tables)))
    return sets.groupBy("user_id").agg(min_hashes.alias("hashes"))


def minhash_signatures(sets: DataFrame) -> DataFrame:
    """Return MinHash signatures as ``user_id, table_no, hash_value`` rows."""
    hash_values = F.posexplode("hashes").alias("table_no", "hash_value")
    return minhash_by_user(sets).select("user_id", hash_values)


def find_similar_sets_with_hashes(
    sets: DataFrame, threshold: float = JACCARD_THRESHOLD, n_tables: int = N_TABLES
) -> tuple[SimilarSets, DataFrame]:
    """Run the exact similarity search and ``minhash_by_user`` concurrently and return both."""
    sets = materialize(sets.select("user_id", "item_id"))
    similar_sets, hashes = run_concurrently(
        sets.sparkSession,
        lambda: find_similar_sets(sets, threshold),
        lambda: materialize(minhash_by_user(sets, n_tables)),
    )
    return similar_sets, hashes


def find_sets_sharing_minhash(
    sets: DataFrame, threshold: float = JACCARD_THRESHOLD, n_tables: int = N_TABLES
) -> SimilarSets:
    """Find similar sets that share a MinHash value, with the match count in column ``n_tables``.

    The bucket for a single MinHash value holds a fixed fraction of all users, so joining on it is
    quadratic. Finding the similar sets first and then comparing their hashes gives the same pairs.
    """
    similar_sets, hashes = find_similar_sets_with_hashes(sets, threshold, n_tables)
    n_matches = F.size(
        F.array_remove(signature_matches(F.col("tag_1"), F.col("tag_2")), False)
    )
    return similar_sets.described(
        hashes,
        lambda pairs: pairs.withColumn("n_tables", n_matches).filter("n_tables > 0"),
    )


def signature_matches(left: Column, right: Column) -> Column:
    """Return a boolean array indicating whether two signatures match in each hash table."""
    return F.zip_with(left, right, lambda x, y: x == y)


def generate_projection_axes(
    spark: SparkSession,
    width: int = VECTOR_WIDTH,
    n_axes: int = N_TABLES,
    seed: int = AXES_SEED,
) -> DataFrame:
    """Return ``table_no, axis`` for the axes BucketedRandomProjectionLSH generates from a seed.

    The Spark ML model doesn't expose its axes, so they are recovered by hashing the standard basis
    vectors with a very small bucket length.
    """
    epsilon = 2.0**-200
    rows = list(enumerate(np.eye(width).tolist()))
    basis = small_table(spark, rows, "place int, unit array<double>")
    basis = basis.withColumn("unit", array_to_vector("unit"))
    lsh = BucketedRandomProjectionLSH(
        inputCol="unit",
        outputCol="buckets",
        numHashTables=n_axes,
        bucketLength=epsilon,
        seed=seed,
    )
    buckets = dict(lsh.fit(basis).transform(basis).select("place", "buckets").collect())
    axes = [
        (table_no, [float(buckets[dim][table_no][0]) * epsilon for dim in range(width)])
        for table_no in range(n_axes)
    ]
    return small_table(spark, axes, "table_no bigint, axis array<double>")


def filter_valid_axes(axes: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Keep the rows of a stored ``table_no, axis`` model whose axis has ``width`` finite values."""
    return axes.filter((F.size("axis") == width) & all_finite(F.col("axis")))


def projection_signatures(
    vectors: DataFrame, axes: DataFrame, bucket_length: float = BUCKET_LENGTH
) -> DataFrame:
    """Project each vector onto each axis and return ``user_id, table_no, projection, bucket``."""
    projection = _projection(F.col("axis")).alias("projection")
    projected = _with_axes(vectors, axes).select(
        "user_id", "features", F.inline("axes")
    )
    projected = projected.select("user_id", "table_no", projection)
    return projected.withColumn(
        "bucket", projection_bucket(F.col("projection"), bucket_length)
    )


def with_bucket_tags(
    vectors: DataFrame, axes: DataFrame, bucket_length: float = BUCKET_LENGTH
) -> DataFrame:
    """Add ``tags``, a vector's bucket on each axis, for a search among users who share a bucket."""
    positions = F.transform(
        "axes", lambda table: _projection(table.axis) / bucket_length
    )
    # Doubles outside the 64-bit integer range are already whole numbers, so use them as bucket ids.
    tags = F.transform(
        positions, lambda p: F.coalesce(projection_bucket(p, 1.0).cast("double"), p)
    )
    return _with_axes(vectors, axes).withColumn("tags", tags).drop("axes")


def _with_axes(vectors: DataFrame, axes: DataFrame) -> DataFrame:
    """Add all axes as one column via a scalar subquery, since every vector needs every axis."""
    model = axes.agg(F.sort_array(F.collect_list(F.struct("table_no", "axis"))))
    return vectors.withColumn("axes", model.scalar())


def _projection(axis: Column) -> Column:
    products = F.zip_with("features", axis, lambda value, weight: value * weight)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
