"""Join keys for generating candidate pairs in a set similarity join.

Joining sets on single items matches all users who share an item, which is quadratic in the number
of users. Distinct sets with a similarity above 0.5 share at least two items, so both schemes here
build their keys from item pairs, which dissimilar sets rarely have in common.

A scheme explodes a table of ``items`` arrays into one row per ``key``. Two sets are candidates if
they share a key for which the smaller set has ``as_smaller`` set to true.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# MinHash false negative rate for a pair at the threshold. It drops quickly at higher similarities.
MISS_RATE = 0.02
# With more hash tables than this, MinHash is slower than the exact scheme.
MAX_MINHASH_TABLES = 64


def prefix_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate prefix-filter keys that match every pair of distinct sets above the threshold.

    ``items`` must be sorted in one global order, ideally rarest first. Items are hashed into c
    buckets. Two of the first c + 1 items that two sets share must fall into the same bucket, and
    the minimum overlap implied by the threshold places these items in the prefix of both sets. The
    keys are therefore the same-bucket pairs in the prefix. c grows with set size, which keeps the
    key count linear, and is a power of two, so a larger set's buckets subdivide a smaller set's.
    """
    size = F.size("items").cast("long")
    num, denom = threshold.as_integer_ratio()

    def count_buckets(min_overlap: Column) -> Column:
        return F.pow(2, F.floor(F.log2(F.greatest(min_overlap / 2, F.lit(1))))).cast(
            "int"
        )

    def is_in_bucket(entry: Column) -> Column:
        return F.pmod(F.hash(entry.item), F.col("n_classes")) == F.col("class_no")

    n_buckets = count_buckets(size * num / denom)
    prefix_as_larger = size - F.floor(size * num / denom) + n_buckets
    prefix_as_smaller = (
        size - F.floor(size * 2 * num / (num + denom)) + count_buckets(size)
    )
    indexed = F.transform(
        "items", lambda item, i: F.struct(item.alias("item"), i.alias("place"))
    )
    buckets = (
        sets.withColumns(
            {"n_classes": n_buckets, "front_as_smaller": prefix_as_smaller}
        )
        .withColumn(
            "front",
            F.slice(indexed, 1, F.greatest(prefix_as_larger, "front_as_smaller")),
        )
        .withColumn("class_no", F.explode(F.sequence(F.lit(0), F.col("n_classes") - 1)))
        .withColumn("alike", F.filter("front", is_in_bucket))
    )
    # At low thresholds one shared item is enough for small sets, so items also pair with themselves.
    allow_self_pair = F.greatest(size, F.lit(2)) * num < denom
    first_pos = F.col("first.place")
    second_pos = F.col("second.place")
    second_items = F.array("first") if threshold == 0 else F.col("alike")
    return (
        buckets.withColumn("first", F.explode_outer("alike"))
        .withColumn("second", F.explode_outer(second_items))
        .filter(
            (first_pos < second_pos) | ((first_pos == second_pos) & allow_self_pair)
        )
        .select(
            *sets.columns,
            F.xxhash64("first.item", "second.item").alias("key"),
            (second_pos < F.col("front_as_smaller")).alias("as_smaller"),
        )
    )


def minhash_keys(
    sets: DataFrame, threshold: Fraction, n_tables: int | None = None
) -> DataFrame:
    """Generate one MinHash key per set and hash table.

    A key combines the set's two smallest item hashes, or uses one if the threshold is below 0.5.
    Two sets collide in a table with a probability of about ``similarity ** key_length``. By default
    the number of tables is chosen to keep the false negative rate below ``MISS_RATE``.
    """
    key_length = 2 if threshold >= Fraction(1, 2) else 1
    collision_prob = float(threshold) ** key_length
    if n_tables is None:
        if (1 - collision_prob) ** MAX_MINHASH_TABLES > MISS_RATE:
            return prefix_keys(sets, threshold)
        n_tables = math.ceil(math.log(MISS_RATE) / math.log(1 - collision_prob))
    hashes = F.sort_array(
        F.transform("items", lambda item: F.xxhash64("table_no", item))
    )
    return sets.withColumn(
        "table_no", F.explode(F.sequence(F.lit(1), F.lit(n_tables)))
    ).select(
        *sets.columns,
        F.xxhash64(F.slice(hashes, 1, key_length)).alias("key"),
        F.lit(True).alias("as_smaller"),
    )


def as_join_side(df: DataFrame, side: int) -> DataFrame:
    """Suffix every column except ``key`` with the side number, for use in a self-join."""
    return df.toDF(
        *[name if name == "key" else f"{name}_{side}" for name in df.columns]
    )


def is_smaller_first() -> Column:
    """Check whether a pair is in canonical order: by set size, then by set id."""
    size_1, size_2 = F.col("size_1"), F.col("size_2")
    return (size_1 < size_2) | ((size_1 == size_2) & (F.col("set_1") < F.col("set_2")))


def overlap_upper_bound() -> Column:
    """Return an upper bound on a pair's overlap. Each differing bit implies an unshared item."""
    hamming_distance = F.bit_count(F.col("bits_1").bitwiseXOR(F.col("bits_2")))
    size_1, size_2 = F.col("size_1"), F.col("size_2")
    return F.least(size_1, size_2, F.shiftright(size_1 + size_2 - hamming_distance, 1))


def exceeds_threshold(n_shared: Column, threshold: Fraction) -> Column:
    """Check whether sets of ``size_1`` and ``size_2`` exceed the threshold, using integer math."""
    union_size = F.col("size_1") + F.col("size_2") - n_shared
    return n_shared * threshold.denominator > union_size * threshold.numerator
